from datetime import timedelta
from fractions import Fraction

import pytest

from riskloom.operators.account_state import (
    advance_account_states,
    attach_account_state,
)
from riskloom.operators.activity_runs import activity_runs
from riskloom.operators.trailing import (
    compute_trailing_averages,
    compute_trailing_hour_counts,
)
from riskloom.schemas import ACCOUNT_STATE_SCHEMA, REQUEST_SCHEMA
from tests.builders import (
    timestamp_at,
    make_df,
    make_edge_case_history,
    make_request,
    make_account_state,
)
from tests.comparison import assert_same_rows, column, collect_rows

HOUR = timedelta(hours=1)


def place(row: dict) -> tuple:
    return row["received_at"], row["request_id"]


def compute_states_sequentially(requests: list[dict], states: list[dict]) -> list[dict]:
    state_by_account = {row["account_id"]: dict(row) for row in states}
    enriched_rows = []
    for row in sorted(requests, key=place):
        state = state_by_account.setdefault(
            row["account_id"], make_account_state(row["account_id"])
        )
        idle_time = state["last_txn_ts"] and row["received_at"] - state["last_txn_ts"]
        velocity = (
            (state["txn_velocity_1h"] or 0)
            if idle_time is not None and idle_time <= HOUR
            else 0
        )
        has_location = None not in (state["last_lat"], state["last_lon"])
        state_snapshot = {
            name: state[name] for name in ACCOUNT_STATE_SCHEMA if name != "account_id"
        }
        state_columns = {
            "velocity": velocity,
            "previous_at": state["last_txn_ts"],
            "minutes_since_last": (
                None if idle_time is None else idle_time.total_seconds() / 60
            ),
            "last_lat": state["last_lat"] if has_location else None,
            "last_lon": state["last_lon"] if has_location else None,
            "avg_amount_30d": state["avg_amount_30d"],
            "state_before": state_snapshot
            | {"txn_velocity_1h": state["txn_velocity_1h"] or 0},
        }
        enriched_rows.append(row | state_columns)
        state.update(txn_velocity_1h=velocity + 1, last_txn_ts=row["received_at"])
        if row["latitude"] and row["longitude"] is not None:
            state.update(last_lat=row["latitude"], last_lon=row["longitude"])
    return enriched_rows


@pytest.mark.parametrize("seed", range(3))
def test_sharded_state_matches_sequential_processing(spark, tiny_shards, seed):
    requests, states = make_edge_case_history(seed)
    input_dfs = make_df(spark, REQUEST_SCHEMA, requests), make_df(
        spark, ACCOUNT_STATE_SCHEMA, states
    )
    assert_same_rows(
        attach_account_state(*input_dfs), compute_states_sequentially(requests, states)
    )


def test_incremental_state_matches_full_history(spark):
    requests, states = make_edge_case_history(7)
    sorted_requests = sorted(requests, key=place)
    first_batch_df, second_batch_df = (
        make_df(spark, REQUEST_SCHEMA, batch)
        for batch in (sorted_requests[:140], sorted_requests[140:])
    )
    updated_states_df = advance_account_states(
        make_df(spark, ACCOUNT_STATE_SCHEMA, states), first_batch_df
    )
    assert_same_rows(
        attach_account_state(second_batch_df, updated_states_df),
        compute_states_sequentially(requests, states)[140:],
    )


def test_activity_run_ends_only_when_gap_exceeds_one_hour(spark):
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        [make_request(1, 0), make_request(2, 3600), make_request(3, 7200.000001)],
    )
    enriched_df = attach_account_state(
        requests_df, make_df(spark, ACCOUNT_STATE_SCHEMA, [])
    )
    assert column(enriched_df, "velocity", by="request_id") == [0, 1, 0]
    assert column(activity_runs(requests_df), "requests", by="run_start") == [2, 1]


def test_partial_location_is_kept_in_state_but_not_attached(spark):
    states_df = make_df(
        spark,
        ACCOUNT_STATE_SCHEMA,
        [make_account_state("a", last_lat=5.0, last_txn_ts=timestamp_at(-1))],
    )
    requests_df = make_df(spark, REQUEST_SCHEMA, [make_request(1, longitude=None)])
    (enriched_row,) = collect_rows(attach_account_state(requests_df, states_df))
    (state_row,) = collect_rows(advance_account_states(states_df, requests_df))
    assert (enriched_row["last_lat"], state_row["last_lat"], state_row["last_lon"]) == (
        None,
        5.0,
        None,
    )


def test_trailing_hour_counts_match_brute_force(spark, tiny_shards):
    requests, _ = make_edge_case_history(3)
    expected = [
        sum(
            other["account_id"] == row["account_id"]
            and place(other) < place(row)
            and row["received_at"] - other["received_at"] <= HOUR
            for other in requests
        )
        for row in requests
    ]
    counts_df = compute_trailing_hour_counts(make_df(spark, REQUEST_SCHEMA, requests))
    assert column(counts_df, "hour_count", by="request_id") == expected


def test_trailing_averages_keep_precision_after_extreme_amounts(spark, tiny_shards):
    requests, _ = make_edge_case_history(4)
    requests.append(make_request(1000, -1, account_id="busy", amount=1e300))
    amount_by_day = {
        0: 1e300,
        1: 1e19,
        30: 1e18,
        31: 5.0,
        62: 0.1 + 0.2,
        63: 1e308,
        64: 1e308,
        65: 1.0,
    }
    for day, amount in amount_by_day.items():
        requests.append(
            make_request(1001 + day, day * 86_400, account_id="rich", amount=amount)
        )
    lookback, expected = timedelta(days=30), []
    for row in requests:
        window_amounts = [
            Fraction(str(other["amount"]))
            for other in requests
            if other["account_id"] == row["account_id"]
            and timedelta(0) < row["received_at"] - other["received_at"] <= lookback
        ]
        mean = float(sum(window_amounts) / max(len(window_amounts), 1))
        expected.append(
            pytest.approx(mean, rel=1e-12, abs=0) if window_amounts else None
        )
    averages_df = compute_trailing_averages(make_df(spark, REQUEST_SCHEMA, requests))
    assert column(averages_df, "avg_amount_30d", by="request_id") == expected
