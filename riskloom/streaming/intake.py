"""Streaming jobs that process raw messages and requests upstream of scoring."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.intake import Enrichment
from riskloom.operators.activity_runs import (
    ACTIVITY_RUNS,
    get_changed_runs,
    aggregate_hourly_segments,
)
from riskloom.operators.enrichment import enrich_messages, build_outcome_aggregates
from riskloom.operators.keys import build_key_filter, deduplicate_new_rows
from riskloom.schemas import RAW_MESSAGE_SCHEMA, REQUEST_SCHEMA
from riskloom.session import cached
from riskloom.sources.inputs import read_input
from riskloom.sources.tables import Table
from riskloom.sources.topics import read_topic
from riskloom.streaming.runner import run_stream


def stream_enrichment(
    spark: SparkSession,
    messages: str,
    output: str,
    skip_backlog: bool = False,
    every: str | None = None,
) -> Enrichment:
    """Enrich raw messages with risk attributes and republish them, quarantining failures.

    Each batch's counts of enriched, failed and undecodable messages appear in the stream's
    progress reports, as the observed metric ``enrichment``.
    """
    query_name = "enrichment"
    enrichment = Enrichment(spark, output)
    raw_df = read_topic(spark, messages, RAW_MESSAGE_SCHEMA)

    def write_batch(label: str, batch_df: DataFrame) -> None:
        enrichment.write(batch_df, label)

    enriched_df = enrich_messages(raw_df).observe(
        query_name, *build_outcome_aggregates()
    )
    run_stream(
        enriched_df, query_name, output, write_batch, every, skip_backlog=skip_backlog
    )
    return enrichment


def stream_first_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    decisions: str | None = None,
    every: str | None = None,
) -> Table:
    """Deduplicate requests, keeping the first for each transaction ID with no stored decision.

    The output table also serves as the deduplication state, so IDs never expire.
    """
    table = Table(
        spark, f"{output}/first_requests", REQUEST_SCHEMA, sort_by=["transaction_id"]
    )

    def write_batch(label: str, batch_df: DataFrame) -> None:
        decisions_df = read_input(spark, "fraud_decisions", decisions)
        seen_ids_df = (
            table.read()
            .select("transaction_id")
            .union(decisions_df.select("transaction_id"))
        )
        seen_ids_df = seen_ids_df.filter(build_key_filter(batch_df, "transaction_id"))
        table.append(
            label,
            deduplicate_new_rows(
                batch_df, seen_ids_df, "transaction_id", ["request_id"]
            ),
        )

    requests_df = read_topic(spark, requests, REQUEST_SCHEMA, whole_deliveries=True)
    run_stream(requests_df, "first-requests", output, write_batch, every)
    return table


class RunTracker:
    """Maintains the ``activity_runs`` table, handling arbitrarily late requests."""

    def __init__(self, spark: SparkSession, output: str):
        schema = {**ACTIVITY_RUNS, "superseded": "boolean"}
        self._table = Table(
            spark, f"{output}/activity_runs", schema, ["account_id", "run_start"]
        )

    def runs(self, accounts_df: DataFrame | None = None) -> DataFrame:
        """Return the current activity runs, optionally only for the given accounts."""
        read_filters = (
            ()
            if accounts_df is None
            else (build_key_filter(accounts_df, "account_id"), accounts_df)
        )
        return (
            self._table.read(*read_filters)
            .filter("NOT superseded")
            .select(*ACTIVITY_RUNS)
        )

    def add(self, label: str, requests: DataFrame) -> None:
        """Merge one micro-batch into the activity runs of the affected accounts."""
        with cached(aggregate_hourly_segments(requests)) as segments_df:
            existing_df = self.runs(segments_df.select("account_id").distinct())
            self._table.upsert(label, get_changed_runs(existing_df, segments_df))


def stream_activity_runs(
    spark: SparkSession, requests: str, output: str, every: str | None = None
) -> RunTracker:
    """Sessionize each account's requests into the activity runs used by the velocity rule."""
    tracker = RunTracker(spark, output)
    requests_df = read_topic(spark, requests, REQUEST_SCHEMA).select(
        "account_id", "received_at", "amount"
    )
    run_stream(requests_df, "activity-runs", output, tracker.add, every)
    return tracker
