"""Test that streaming results match batch results across restarts, replays and late data."""

import json
from functools import partial
from pathlib import Path

import pytest

from riskloom.operators.activity_runs import activity_runs
from riskloom.operators.window_metrics import (
    BLOCK_RATE,
    DASHBOARD_METRIC,
    with_running_totals,
)
from riskloom.schemas import (
    CASE_UPDATE_SCHEMA,
    CASE_SCHEMA,
    PUBLISHED_MESSAGE_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SCORED_EVENT_SCHEMA,
)
from riskloom.sources import tables
from riskloom.sources.files import SharedPath
from riskloom.sources.topics import BATCH_BYTES_SETTING
from riskloom.streaming.cases import stream_case_updates, stream_cases
from riskloom.streaming.intake import (
    stream_activity_runs,
    stream_enrichment,
    stream_first_requests,
)
from riskloom.streaming.monitoring import stream_board, stream_metric, stream_top_rules
from riskloom.streaming.runner import get_checkpoint_path
from riskloom.streaming.service import run_case_desk
from tests.builders import (
    timestamp_at,
    case,
    append_parquet_file,
    make_event,
    make_df,
    make_message,
    make_request,
    update,
)
from tests.comparison import assert_same_rows, column, collect_rows


def test_enrichment_skips_backlog_only_on_first_run(spark, topic, output, interrupt):
    run_stream = partial(
        stream_enrichment, spark, str(topic), output, skip_backlog=True
    )
    append_parquet_file(topic, RAW_MESSAGE_SCHEMA, [make_message(1, {"n": 1})])
    assert run_stream().topic.read().isEmpty()
    append_parquet_file(
        topic, RAW_MESSAGE_SCHEMA, [make_message(2, {"n": 2}), make_message(3, "[]")]
    )
    interrupt("unenriched_messages", run_stream)
    enrichment = run_stream()
    payloads = column(enrichment.topic.read(), "payload", by="message_id")
    assert [json.loads(payload)["n"] for payload in payloads] == [2]
    assert column(enrichment.failed.read(), "reason", by="message_id") == ["not_object"]


def test_skip_backlog_keeps_later_messages_with_lower_ids(spark, topic, output):
    run_stream = partial(
        stream_enrichment, spark, str(topic), output, skip_backlog=True
    )
    append_parquet_file(topic, RAW_MESSAGE_SCHEMA, [make_message(500 * 2**16, "{}")])
    run_stream()
    multi_partition_ids = [2**16 + 1, 2 * 2**16 + 1, 501 * 2**16]
    append_parquet_file(
        topic,
        RAW_MESSAGE_SCHEMA,
        [make_message(message_id, "{}") for message_id in multi_partition_ids],
    )
    assert (
        column(run_stream().topic.read(), "message_id", by="message_id")
        == multi_partition_ids
    )


def test_backlog_is_processed_in_size_limited_batches(spark, topic, output):
    for message_id in range(3):
        append_parquet_file(topic, RAW_MESSAGE_SCHEMA, [make_message(message_id, "{}")])
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    try:
        output_topic = stream_enrichment(spark, str(topic), output).topic
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert len(output_topic.labels()) == output_topic.read().count() == 3


def test_enrichment_reports_observed_metrics(spark, topic, output):
    rows = [
        make_message(n, payload) for n, payload in enumerate(["{}", "{}", "[]", "{"])
    ]
    stream_enrichment(
        spark,
        append_parquet_file(topic, RAW_MESSAGE_SCHEMA, rows),
        output,
        every="1 second",
    )
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuple(query.recentProgress[0].observedMetrics["enrichment"]) == (4, 2, 1, 1)


def test_missing_checkpoint_raises_instead_of_losing_rows(
    spark, tmp_path, topic, output
):
    messages_path = append_parquet_file(
        topic, RAW_MESSAGE_SCHEMA, [make_message(1, "{}")]
    )
    stream_enrichment(spark, messages_path, output)
    Path(get_checkpoint_path(output, "enrichment")).rename(tmp_path / "misplaced")
    with pytest.raises(FileNotFoundError, match="is gone"):
        stream_enrichment(spark, messages_path, output)


def test_requests_are_deduplicated_across_restarts(spark, topic, output, interrupt):
    run_stream = partial(stream_first_requests, spark, str(topic), output)
    append_parquet_file(
        topic,
        REQUEST_SCHEMA,
        [make_request(2, 0, transaction_id="t1"), make_request(1, 9)],
    )
    run_stream()
    second_batch = [
        make_request(3, -1e8, transaction_id="t1"),
        make_request(4, transaction_id="T1"),
    ]
    append_parquet_file(topic, REQUEST_SCHEMA, second_batch)
    interrupt("first_requests", run_stream)
    assert column(run_stream().read(), "request_id", by="request_id") == [1, 4]


def test_late_request_merges_two_activity_runs(spark, topic, output):
    batches = [
        [
            make_request(1, 0),
            make_request(2, 7200),
            make_request(3, 50_000),
            make_request(4, 0, account_id="b"),
        ],
        [make_request(5, 3600, amount=900.0), make_request(6, 49_000)],
        [make_request(7, 7200), make_request(8, -3601)],
    ]
    for rows in batches:
        tracker = stream_activity_runs(
            spark, append_parquet_file(topic, REQUEST_SCHEMA, rows), output
        )
    assert_same_rows(
        tracker.runs(), activity_runs(make_df(spark, REQUEST_SCHEMA, sum(batches, [])))
    )
    assert sorted(column(tracker.runs(), "requests", by="run_start")) == [1, 1, 2, 4]


def test_case_ingestion_never_overwrites_or_duplicates_cases(
    spark, tmp_path, topic, output, interrupt
):
    cases_path = append_parquet_file(
        tmp_path / "cases", CASE_SCHEMA, [case("a", status="CLOSED_FRAUD")]
    )
    run_stream = partial(stream_cases, spark, str(topic), output, cases_path)
    payload = {"transaction_id": "t-new", "decision": "REVIEW"}
    rows = [
        make_message(1, payload | {"transaction_id": "t-a"}),
        make_message(2, payload, 9),
        make_message(3, "cut {"),
    ]
    append_parquet_file(topic, PUBLISHED_MESSAGE_SCHEMA, rows)
    interrupt("refused_messages", run_stream)
    append_parquet_file(
        topic,
        PUBLISHED_MESSAGE_SCHEMA,
        [rows[1], make_message(4, payload | {"decision": "BLOCK"})],
    )
    cases_df = (
        run_stream()
        .cases.read()
        .orderBy("transaction_id")
        .select("status", "source_id")
    )
    assert [tuple(row) for row in cases_df.collect()] == [
        ("CLOSED_FRAUD", None),
        ("OPEN", 2),
    ]
    assert spark.read.parquet(f"{output}/refused_messages").count() == 1


def test_late_update_sets_note_but_not_status(
    spark, tmp_path, topic, output, interrupt
):
    cases_path = append_parquet_file(tmp_path / "cases", CASE_SCHEMA, [case("a")])
    run_stream = partial(stream_case_updates, spark, str(topic), output, cases_path)
    first_batch = [update(1, "a", "CLOSED_FRAUD", 20), update(2, "nobody", "OPEN", 0)]
    append_parquet_file(topic, CASE_UPDATE_SCHEMA, first_batch)
    run_stream()
    append_parquet_file(
        topic,
        CASE_UPDATE_SCHEMA,
        [*first_batch, update(3, "a", "INVESTIGATING", 10, "late note")],
    )
    interrupt("fraud_cases/updated", run_stream)
    store = run_stream()
    (row,) = collect_rows(
        store.cases.read().select("status", "analyst_notes", "updated_at")
    )
    assert tuple(row.values()) == ("CLOSED_FRAUD", "late note", timestamp_at(20))
    assert (store.accepted.read().count(), store.rejected.read().count()) == (2, 1)


def flagged(message_id: int, transaction_id: str) -> dict:
    return make_message(
        message_id, {"transaction_id": transaction_id, "decision": "REVIEW"}
    )


def test_case_opened_during_update_compaction_is_not_lost(
    spark, tmp_path, topic, output, monkeypatch
):
    cases_path = append_parquet_file(
        tmp_path / "cases", CASE_SCHEMA, [case("a"), case("b")]
    )
    updates_path = tmp_path / "updates"
    original_publish = SharedPath.publish_as

    def open_case_then_publish(staged: SharedPath, target: SharedPath) -> None:
        if "/updated/_merged/" in str(target):
            stream_cases(
                spark,
                append_parquet_file(
                    topic, PUBLISHED_MESSAGE_SCHEMA, [flagged(1, "t-new")]
                ),
                output,
            )
        original_publish(staged, target)

    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 2)
    monkeypatch.setattr(SharedPath, "publish_as", open_case_then_publish)
    for index, (case_id, status) in enumerate(
        [("a", "INVESTIGATING"), ("b", "INVESTIGATING"), ("a", "CLOSED_FRAUD")]
    ):
        append_parquet_file(
            updates_path, CASE_UPDATE_SCHEMA, [update(index, case_id, status, index)]
        )
        store = stream_case_updates(spark, str(updates_path), output, cases_path)
    statuses = column(store.cases.read(), "status", by="transaction_id")
    assert statuses == ["CLOSED_FRAUD", "INVESTIGATING", "OPEN"]


def test_running_case_service_updates_newly_opened_case(
    spark, tmp_path, topic, output, catch_up
):
    updates_path = tmp_path / "updates"
    append_parquet_file(topic, PUBLISHED_MESSAGE_SCHEMA, [flagged(1, "t")])
    append_parquet_file(updates_path, CASE_UPDATE_SCHEMA, [])
    store = run_case_desk(
        spark, str(topic), str(updates_path), output, every="1 second"
    )
    assert len(spark.streams.active) == 2
    catch_up()
    case_id = store.cases.read().first().case_id
    append_parquet_file(
        updates_path,
        CASE_UPDATE_SCHEMA,
        [update(1, case_id.upper(), "CLOSED_FRAUD", 5, "seen")],
    )
    append_parquet_file(
        topic, PUBLISHED_MESSAGE_SCHEMA, [flagged(1, "t"), flagged(2, "u")]
    )
    catch_up()
    cases_df = (
        store.with_update_counts()
        .orderBy("transaction_id")
        .select("status", "updates_applied")
    )
    assert [tuple(row) for row in cases_df.collect()] == [
        ("CLOSED_FRAUD", 1),
        ("OPEN", 0),
    ]


EARLY_EVENTS = [
    make_event(1, 0, rules_triggered=["B"]),
    make_event(2, 1000),
    make_event(3, 5000),
]
LATE_EVENTS = [
    make_event(4, 990, decision="BLOCK", rules_triggered=["A", "B"]),
    make_event(5, 3000),
]


def uncommit_last_batch(output: str, stream_name: str) -> None:
    """Delete the last batch's commit marker to simulate a crash between write and commit."""
    for marker in Path(get_checkpoint_path(output, stream_name), "commits").glob("*1*"):
        marker.unlink()


def run_with_replay(run_stream, topic, output: str, stream_name: str):
    for rows in (EARLY_EVENTS, LATE_EVENTS):
        append_parquet_file(topic, SCORED_EVENT_SCHEMA, rows)
        run_stream()
    uncommit_last_batch(output, stream_name)
    return run_stream().read()


def test_metric_includes_late_events_and_replay_is_idempotent(spark, topic, output):
    run_stream = partial(stream_metric, spark, str(topic), output, "block_rate")
    expected_df = BLOCK_RATE.over(
        make_df(spark, SCORED_EVENT_SCHEMA, EARLY_EVENTS + LATE_EVENTS)
    )
    assert_same_rows(
        run_with_replay(run_stream, topic, output, "block-rate"), expected_df
    )


def test_late_events_update_running_totals_of_later_windows(spark, topic, output):
    dashboard_df = run_with_replay(
        partial(stream_board, spark, str(topic), output), topic, output, "board"
    )
    events_df = make_df(spark, SCORED_EVENT_SCHEMA, EARLY_EVENTS + LATE_EVENTS)
    assert_same_rows(
        dashboard_df, with_running_totals(DASHBOARD_METRIC.over(events_df))
    )
    assert column(dashboard_df, "total_scored", by="window_end")[-1] == 5


def test_empty_batch_leaves_dashboard_unchanged(spark, topic, output):
    before, after = (
        collect_rows(
            stream_board(
                spark, append_parquet_file(topic, SCORED_EVENT_SCHEMA, rows), output
            ).read()
        )
        for rows in (EARLY_EVENTS, [])
    )
    assert before
    assert_same_rows(after, before)


def test_top_rules_counts_replayed_batch_once(spark, topic, output):
    run_stream = partial(stream_top_rules, spark, str(topic), output)
    top_rules_df = run_with_replay(run_stream, topic, output, "top-rules")
    assert sorted(map(tuple, top_rules_df.collect())) == [(1, "B", 2), (2, "A", 1)]
