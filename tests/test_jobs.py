"""Tests that batch jobs are idempotent and can be rerun after an interruption at any point."""

import json
from datetime import date

import pytest
from riskloom.jobs.accounts import update_averages, update_states
from riskloom.jobs.backlog import process_backlog
from riskloom.jobs.cases import backfill_cases, update_cases
from riskloom.jobs.intake import ingest
from riskloom.jobs.reporting import poll_feed, update_daily_stats
from riskloom.schemas import (
    ACCOUNT_STATE_SCHEMA,
    CASE_UPDATE_SCHEMA,
    CASE_SCHEMA,
    DECISION_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SCORED_EVENT_SCHEMA,
)
from riskloom.sources.inputs import load
from tests.builders import (
    timestamp_at,
    case,
    append_parquet_file,
    make_event,
    logged,
    make_message,
    make_request,
    make_account_state,
    update,
)
from tests.comparison import column, collect_rows

DAY = 86_400


def test_ingestion_resumes_after_interruption_and_reads_only_new_messages(
    spark, tmp_path, output, stop_before
):
    valid_payload = {"account_id": "a", "amount": 1}
    messages_path = append_parquet_file(
        tmp_path / "in",
        RAW_MESSAGE_SCHEMA,
        [make_message(1, valid_payload), make_message(2, "{")],
    )
    stop_before("invalid_messages")
    with pytest.raises(InterruptedError):
        ingest(spark, messages_path, output)
    append_parquet_file(
        tmp_path / "in", RAW_MESSAGE_SCHEMA, [make_message(3, valid_payload)]
    )
    labels = ingest(spark, messages_path, output).valid.labels()
    ingestion = ingest(spark, messages_path, output)
    assert ingestion.valid.labels() == labels
    assert column(ingestion.valid.read(), "message_id", by="message_id") == [1, 3]
    assert column(ingestion.invalid.read(), "payload", by="message_id") == ["{"]


def test_backlog_pipeline_resumes_after_interruption_between_stages(
    spark, tmp_path, output, models, stop_before
):
    blocked_payload = {"transaction_id": "t", "account_id": "a", "amount": 60_000}
    payloads = [
        blocked_payload | {"amount": 5},
        blocked_payload | {"currency": "EURO"},
        blocked_payload,
        "broken",
    ]
    rows = [make_message(n, payload, n) for n, payload in enumerate(payloads)]
    messages_path = append_parquet_file(tmp_path / "in", RAW_MESSAGE_SCHEMA, rows)
    stop_before("fraud_cases/opened")
    with pytest.raises(InterruptedError):
        process_backlog(spark, messages_path, models, output)
    stages = process_backlog(spark, messages_path, models, output)
    assert (
        stages.scorer.events.read().count()
        == stages.enrichment.topic.read().count()
        == 3
    )
    assert stages.ingestion.invalid.read().count() == 1
    assert column(stages.scorer.log.decisions.read(), "source_id", by="source_id") == [
        0
    ]
    assert column(stages.case_store.cases.read(), "source_id", by="source_id") == [1]


def test_state_update_counts_each_request_exactly_once(
    spark, tmp_path, output, stop_before
):
    initial_states = [
        make_account_state(
            "a", txn_velocity_1h=2, last_txn_ts=timestamp_at(-1), avg_amount_30d=7.0
        )
    ]
    states_path = append_parquet_file(
        tmp_path / "states", ACCOUNT_STATE_SCHEMA, initial_states
    )
    requests_path = append_parquet_file(
        tmp_path / "requests", REQUEST_SCHEMA, [make_request(1)]
    )
    stop_before("account_states")
    with pytest.raises(InterruptedError):
        update_states(spark, requests_path, output, states_path)
    assert collect_rows(load(spark, output, "account_states")) == initial_states

    update_states(spark, requests_path, output, states_path)
    append_parquet_file(
        tmp_path / "requests", REQUEST_SCHEMA, [make_request(2, 5, amount=50.0)]
    )
    for _ in range(2):
        update_states(spark, requests_path, output, states_path)
        update_averages(spark, requests_path, output, states_path)
    (row,) = collect_rows(load(spark, output, "account_states"))
    assert tuple(row.values()) == ("a", 4, 40.4, -3.7, timestamp_at(5), 75.0)


def test_state_update_processes_new_request_with_lower_id(spark, tmp_path, output):
    for request_id, seconds in ((900, 0), (7, 5)):
        requests_path = append_parquet_file(
            tmp_path / "requests", REQUEST_SCHEMA, [make_request(request_id, seconds)]
        )
        table = update_states(spark, requests_path, output)
    assert column(table.read(), "txn_velocity_1h", by="account_id") == [2]


def test_poll_feed_appends_only_unseen_events(spark, tmp_path, output):
    events_path = append_parquet_file(
        tmp_path / "events", SCORED_EVENT_SCHEMA, [make_event(n, n) for n in range(7)]
    )
    assert [poll_feed(spark, events_path, output).read().count() for _ in range(2)] == [
        5,
        7,
    ]


def test_case_updates_merge_exactly_once_after_interruption(
    spark, tmp_path, output, stop_before
):
    cases_path = append_parquet_file(
        tmp_path / "cases", CASE_SCHEMA, [case("a"), case("b")]
    )
    rows = [update(1, "A", "CLOSED_FRAUD", 9), update(2, "b", "closed", 9)]
    updates_path = append_parquet_file(
        tmp_path / "updates", CASE_UPDATE_SCHEMA, rows * 2
    )
    stop_before("fraud_cases/updated")
    with pytest.raises(InterruptedError):
        update_cases(spark, updates_path, output, cases_path)
    assert column(load(spark, output, "fraud_cases"), "status", by="case_id") == [
        "OPEN",
        "OPEN",
    ]
    for _ in range(2):
        store = update_cases(spark, updates_path, output, cases_path)
    assert column(store.cases.read(), "status", by="case_id") == [
        "CLOSED_FRAUD",
        "OPEN",
    ]
    assert store.accepted.read().count() == 1
    assert column(store.rejected.read(), "reason", by="update_id") == ["invalid_status"]


def test_case_backfill_is_idempotent(spark, tmp_path, output):
    existing_case = case("a", transaction_id="t1", status="CLOSED_FRAUD")
    cases_path = append_parquet_file(tmp_path / "cases", CASE_SCHEMA, [existing_case])
    rows = [logged(1, decision="BLOCK"), logged(2, decision="REVIEW"), logged(3)]
    decisions_path = append_parquet_file(tmp_path / "log", DECISION_SCHEMA, rows)
    for _ in range(2):
        store = backfill_cases(spark, decisions_path, output, cases_path)
    assert column(store.cases.read(), "status", by="transaction_id") == [
        "CLOSED_FRAUD",
        "OPEN",
    ]


def test_daily_stats_recompute_overwrites_only_the_requested_date(
    spark, tmp_path, output
):
    pos_path, web_path = (
        append_parquet_file(
            tmp_path / channel,
            DECISION_SCHEMA,
            [logged(n, n * DAY, channel=channel) for n in range(3)],
        )
        for channel in ("POS", "WEB")
    )
    update_daily_stats(spark, pos_path, output)
    table = update_daily_stats(
        spark, web_path, output, date(2025, 3, 6), date(2025, 3, 6)
    )
    assert column(table.read(), "channel", by="stat_date") == ["POS", "WEB", "POS"]
