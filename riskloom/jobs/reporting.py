"""Reporting tables and views over fraud decisions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.clock import utc_midnight
from riskloom.operators.dashboard import get_unseen_decisions
from riskloom.operators.log_reports import (
    DAILY_STATS_SCHEMA,
    compute_daily_stats,
    compute_summary_stats,
)
from riskloom.schemas import SCORED_EVENT_SCHEMA
from riskloom.sources.inputs import read_input
from riskloom.sources.tables import Table, generate_batch_label


def update_daily_stats(
    spark: SparkSession,
    decisions: str,
    output: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> Table:
    """Recompute daily statistics for a UTC date range, or for the entire log by default.

    The table is partitioned and keyed by date, so the upsert replaces the rows for recomputed
    dates and leaves other dates unchanged.
    """
    decisions_df = read_input(spark, "fraud_decisions", decisions)
    if first_date:
        decisions_df = decisions_df.filter(
            col("created_at") >= utc_midnight(first_date)
        )
    if last_date:
        decisions_df = decisions_df.filter(
            col("created_at") < utc_midnight(last_date + timedelta(days=1))
        )
    date_cols = ["stat_date"]
    table = Table(
        spark, f"{output}/daily_fraud_stats", DAILY_STATS_SCHEMA, date_cols, date_cols
    )
    table.upsert(generate_batch_label(), compute_daily_stats(decisions_df))
    return table


def poll_feed(spark: SparkSession, events: str, output: str) -> Table:
    """Append the latest unseen decisions to the analyst feed."""
    feed = Table(
        spark,
        f"{output}/decision_feed",
        {**SCORED_EVENT_SCHEMA, "feed_position": "int"},
    )
    scored_df = read_input(spark, "scored_events", events)
    seen_ids_df = feed.read().select("transaction_id")
    feed.append(generate_batch_label(), get_unseen_decisions(scored_df, seen_ids_df))
    return feed


def create_stats_view(decisions_df: DataFrame, name: str = "fraud_stats") -> DataFrame:
    """Register the decision log's summary statistics as the temporary view ``name``."""
    compute_summary_stats(decisions_df).createOrReplaceTempView(name)
    return decisions_df.sparkSession.table(name)
