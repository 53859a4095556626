"""Jobs that maintain the account state table independently of scoring."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, timestamp_micros

from riskloom.operators.account_state import advance_account_states
from riskloom.operators.keys import filter_new_keys
from riskloom.operators.trailing import refresh_averages
from riskloom.schemas import ACCOUNT_STATE_SCHEMA, Schema
from riskloom.sources.inputs import read_input
from riskloom.sources.tables import Table, generate_batch_label


def _audited_state_table(
    spark: SparkSession, output: str, seed_path: str | None, audit_schema: Schema
) -> Table:
    """Return the state table with audit columns describing how the latest run changed each row."""
    table = Table(
        spark,
        f"{output}/account_states",
        {**ACCOUNT_STATE_SCHEMA, **audit_schema},
        ["account_id"],
    )
    table.seed(read_input(spark, "account_states", seed_path))
    return table


def update_states(
    spark: SparkSession, requests: str, output: str, states: str | None = None
) -> Table:
    """Apply requests to the account state table without scoring them.

    Each run first records its request ids in ``folded_requests``. They count as applied once the
    state table has a version with the same batch label, so a rerun processes only the remaining
    requests, regardless of id order. Scoring jobs update the state themselves, so don't use this
    job for requests scored into the same output directory.
    """
    table = _audited_state_table(spark, output, states, {"change": "string"})
    request_log = Table(spark, f"{output}/folded_requests", {"request_id": "bigint"})
    pending_df = read_input(spark, "txn_requests", requests)
    if committed_labels := set(request_log.labels()) & set(table.labels()):
        pending_df = filter_new_keys(
            pending_df, request_log.written_under(*committed_labels), "request_id"
        )
    (max_received_us,) = pending_df.selectExpr("max(unix_micros(received_at))").first()
    if max_received_us is not None or not committed_labels:
        label = generate_batch_label()
        as_of = (
            None if max_received_us is None else timestamp_micros(lit(max_received_us))
        )
        request_log.append(label, pending_df)
        table.snapshot(label, advance_account_states(table.read(), pending_df, as_of))
    return table


def update_averages(
    spark: SparkSession, requests: str, output: str, states: str | None = None
) -> Table:
    """Refresh the 30-day average amounts in the account state table, preserving other columns."""
    audit_schema = {
        "recent_requests": "bigint",
        "previous_average": "double",
        "is_new": "boolean",
    }
    table = _audited_state_table(spark, output, states, audit_schema)
    refreshed_df = refresh_averages(
        table.read(), read_input(spark, "txn_requests", requests)
    )
    table.snapshot(generate_batch_label(), refreshed_df)
    return table
