"""Sessionise requests into activity runs: maximal per-account sequences with no idle gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, unix_micros, when

from riskloom.functions.clock import floor_to
from riskloom.operators.account_state import IDLE_TIMEOUT_US
from riskloom.policy import VELOCITY_LIMIT

ACTIVITY_RUNS = {
    "account_id": "string",
    "run_start": "timestamp",
    "run_end": "timestamp",
    "requests": "bigint",
    "max_amount": "double",
    "over_limit": "bigint",
}


def aggregate_hourly_segments(requests: DataFrame) -> DataFrame:
    """Aggregate requests into one segment per account and clock hour.

    An idle gap cannot fit within an hour, so each segment belongs to a single run.
    """
    hour = floor_to(unix_micros("received_at"), IDLE_TIMEOUT_US).alias("_hour")
    segments = requests.groupBy("account_id", hour).agg(
        F.min("received_at").alias("run_start"),
        F.max("received_at").alias("run_end"),
        count("*").alias("requests"),
        F.max("amount").alias("max_amount"),
    )
    return segments.drop("_hour")


def _with_run_start(segments: DataFrame) -> DataFrame:
    """Add the start time of the run that each segment belongs to. Segments may overlap."""
    window = Window.partitionBy("account_id").orderBy("run_start")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (
        unix_micros("run_start") - unix_micros(max_previous_end) <= IDLE_TIMEOUT_US
    )
    with_starts = segments.withColumn(
        "_own_start", when(continues_run, None).otherwise(col("run_start"))
    )
    return with_starts.withColumn("joined_start", F.max("_own_start").over(window))


def _merge_segments(segments: DataFrame) -> DataFrame:
    runs = segments.groupBy("account_id", col("joined_start").alias("run_start")).agg(
        F.max("run_end").alias("run_end"),
        F.sum("requests").alias("requests"),
        F.max("max_amount").alias("max_amount"),
    )
    over_limit = greatest(col("requests") - (VELOCITY_LIMIT + 1), lit(0))
    return runs.withColumn("over_limit", over_limit)


def activity_runs(requests: DataFrame) -> DataFrame:
    """Return one row per run. ``over_limit`` counts its requests that trigger the velocity rule."""
    return _merge_segments(_with_run_start(aggregate_hourly_segments(requests)))


def get_changed_runs(stored_runs: DataFrame, new_segments: DataFrame) -> DataFrame:
    """Return the runs created or updated by new segments, however late they arrive.

    A late segment can move a run's start or merge two runs. A stored run whose start no longer
    begins a run is returned with ``superseded`` set to true.
    """
    earliest_starts = new_segments.groupBy("account_id").agg(
        F.min("run_start").alias("_earliest")
    )
    candidate_runs = (
        stored_runs.join(earliest_starts, "account_id")
        .filter(unix_micros("_earliest") - unix_micros("run_end") <= IDLE_TIMEOUT_US)
        .select(*new_segments.columns, lit(True).alias("_was_stored"))
    )
    combined = _with_run_start(
        new_segments.unionByName(candidate_runs, allowMissingColumns=True)
    )
    superseded_runs = combined.filter(
        "_was_stored AND run_start > joined_start"
    ).selectExpr("account_id", "run_start", "true AS superseded")
    current_runs = _merge_segments(combined).withColumn("superseded", lit(False))
    return current_runs.unionByName(superseded_runs, allowMissingColumns=True)
