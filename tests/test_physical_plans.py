"""Tests for the physical plan optimizations that keep jobs efficient on a large cluster."""

import re

import pytest

from riskloom.jobs.stores import DecisionLog, account_state_table
from riskloom.operators.keys import build_key_filter
from riskloom.plans import cases, dashboard
from riskloom.schemas import SCORED_EVENT_SCHEMA
from riskloom.sources.inputs import load, resolve_table_path
from tests.builders import make_event, make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_micro_batch_pushes_down_key_filters_and_skips_log_scan(
    spark, small_data, output, plan_of
):
    log = DecisionLog(
        spark, output, resolve_table_path(spark, small_data, "fraud_decisions")
    )
    state_table = account_state_table(
        spark, output, resolve_table_path(spark, small_data, "account_states")
    )
    events_df = make_df(
        spark, SCORED_EVENT_SCHEMA, [make_event(1), make_event(2, account_id="b")]
    )
    additions_df = log.additions(events_df, is_micro_batch=True)
    assert all("/logged_ids/" in path for path in additions_df.inputFiles())
    assert re.search(
        r"PushedFilters: .*In\(transaction_id, \[t1,t2\]", plan_of(additions_df)
    )
    filtered_states_df = state_table.read(build_key_filter(events_df, "account_id"))
    assert re.search(
        r"PushedFilters: .*In\(account_id, \[a,b\]", plan_of(filtered_states_df)
    )
    single_date_df = log.decisions.read().filter("log_date = DATE '2025-01-10'")
    assert re.search(
        r"PartitionFilters: .*log_date#\d+ = 2025-01-10", plan_of(single_date_df)
    )


def test_list_cases_uses_top_k_and_predicate_pushdown(spark, small_data, plan_of):
    plan = plan_of(cases.list_cases(spark, small_data))
    assert "TakeOrderedAndProject" in extract_operators(
        plan
    ) and "Exchange" not in extract_operators(plan)
    assert "EqualTo(status,OPEN)" in plan


def test_decision_feed_applies_group_limit_before_each_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(dashboard.decision_feed(spark, small_data))
    partial_limits = re.findall(r"row_number\(\), \d+, Partial", plan)
    assert len(partial_limits) == extract_operators(plan).count("Exchange")


def test_score_histogram_prunes_unused_columns(spark, small_data, plan_of):
    plan = plan_of(dashboard.score_histogram(spark, small_data))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<raw_score:double>"]
