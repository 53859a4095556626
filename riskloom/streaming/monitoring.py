"""Streaming jobs that maintain the monitoring tables.

Each window's counters are stored in its output row, and each batch increments the affected windows.
There is no watermark, so arbitrarily late events still update their windows. When reading a live
scorer's events, corrected decisions update the windows as well.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from riskloom.operators import window_metrics
from riskloom.operators.corrections import LIVE_COLUMNS, counter_changes, first_answers
from riskloom.operators.dashboard import count_rule_hits, top_rules
from riskloom.operators.window_metrics import (
    DASHBOARD_METRIC,
    DASHBOARD_TOTALS,
    WindowMetric,
    with_running_totals,
)
from riskloom.schemas import SCORED_EVENT_SCHEMA
from riskloom.session import cached, scale_shuffle_partitions
from riskloom.sources.tables import Table
from riskloom.sources.topics import read_topic
from riskloom.streaming.runner import run_stream

METRICS = {
    "decision_rate": window_metrics.DECISION_RATE,
    "block_rate": window_metrics.BLOCK_RATE,
    "score_quantiles": window_metrics.SCORE_QUANTILES,
    "latency_quantiles": window_metrics.LATENCY_QUANTILES,
}

TOP_RULES_SCHEMA = {"rule_rank": "int", "rule_name": "string", "hits": "bigint"}


def _read_events(spark: SparkSession, events: str) -> DataFrame:
    return read_topic(spark, events, SCORED_EVENT_SCHEMA | LIVE_COLUMNS)


def _get_counters_and_window_filter(
    batch_df: DataFrame, metric: WindowMetric
) -> tuple[DataFrame, Column]:
    """Return a batch's counters and a scan filter for windows ending after its earliest event."""
    min_scored_at_us, row_count = batch_df.agg(
        F.min(unix_micros("scored_at")), count("*")
    ).first()
    is_affected = col("window_end") > timestamp_micros(
        lit(min_scored_at_us).cast("bigint")
    )
    return (
        metric.count_windows(scale_shuffle_partitions(batch_df, row_count)),
        is_affected,
    )


def _run_metric_stream(
    events: DataFrame,
    metric: WindowMetric,
    table_name: str,
    output: str,
    every: str | None,
) -> Table:
    table = Table(
        events.sparkSession, f"{output}/{table_name}", metric.schema, metric.key
    )

    def write_batch(label: str, batch_df: DataFrame) -> None:
        increments_df, is_affected = _get_counters_and_window_filter(batch_df, metric)
        with cached(increments_df):
            existing_df = table.read(is_affected, increments_df.select(*metric.key))
            windows_df = metric.add_up(
                increments_df.union(existing_df.select(*increments_df.columns))
            )
            table.upsert(label, windows_df.withColumns(metric.figures()))

    run_stream(events, table_name.replace("_", "-"), output, write_batch, every)
    return table


def stream_metric(
    spark: SparkSession, events: str, output: str, metric: str, every: str | None = None
) -> Table:
    """Maintain a table of decision_rate, block_rate, score_quantiles or latency_quantiles."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {metric!r}")
    changes_df = counter_changes(_read_events(spark, events))
    return _run_metric_stream(changes_df, METRICS[metric], metric, output, every)


def stream_scoring_delay(
    spark: SparkSession, events: str, output: str, every: str | None = None
) -> Table:
    """Track a running scorer's throughput and its latency from arrival to decision.

    ``events`` is a scoring stream's ``scored_events`` directory. Windows use processing time.
    """
    initial_decisions_df = first_answers(_read_events(spark, events))
    delays_df = initial_decisions_df.selectExpr(
        "decided_at AS scored_at", "processing_time_ms"
    )
    return _run_metric_stream(
        delays_df, window_metrics.SCORING_DELAY, "scoring_delay", output, every
    )


def stream_board(
    spark: SparkSession, events: str, output: str, every: str | None = None
) -> Table:
    """Maintain the monitoring dashboard: running totals, block rate, latency and their bands.

    A late event also increases the running totals of every later window, so each batch rewrites
    all windows from its earliest one onward.
    """
    schema = {**DASHBOARD_METRIC.schema, **dict.fromkeys(DASHBOARD_TOTALS, "bigint")}
    table = Table(spark, f"{output}/monitoring_board", schema, DASHBOARD_METRIC.key)

    def write_batch(label: str, batch_df: DataFrame) -> None:
        increments_df, is_affected = _get_counters_and_window_filter(
            batch_df, DASHBOARD_METRIC
        )
        total_exprs = (
            f"coalesce(max({name}), 0) AS {name}" for name in DASHBOARD_TOTALS
        )
        prior_totals = (
            table.read(~is_affected).selectExpr(*total_exprs).first().asDict()
        )
        affected_df = table.read(is_affected).select(*increments_df.columns)
        with cached(
            DASHBOARD_METRIC.add_up(increments_df.union(affected_df))
        ) as windows_df:
            table.upsert(
                label,
                with_running_totals(windows_df, prior_totals).withColumns(
                    DASHBOARD_METRIC.figures()
                ),
            )

    changes_df = counter_changes(_read_events(spark, events))
    run_stream(changes_df, "board", output, write_batch, every)
    return table


def stream_top_rules(
    spark: SparkSession, events: str, output: str, every: str | None = None
) -> Table:
    """Maintain a ranking of the rules that fire most often.

    For a live scorer's events, only initial decisions count. The state is one counter per rule.
    """
    table = Table(spark, f"{output}/top_rules", TOP_RULES_SCHEMA)

    def write_batch(label: str, hits_df: DataFrame) -> None:
        with cached(hits_df):
            # Spark commits a batch's state only if the batch is fully consumed, even on a replay.
            hits_df.count()
            table.snapshot(label, top_rules(hits_df))

    hits_df = count_rule_hits(first_answers(_read_events(spark, events)))
    # Spark creates one state store per shuffle partition, and a few counters need only one.
    single_partition_conf = {"spark.sql.shuffle.partitions": "1"}
    run_stream(
        hits_df,
        "top-rules",
        output,
        write_batch,
        every,
        "complete",
        single_partition_conf,
    )
    return table
