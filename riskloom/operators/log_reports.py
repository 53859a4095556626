"""Summary statistics and reports over the stored decision log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    sequence,
    substring,
    unix_micros,
    xxhash64,
)

from riskloom.functions.clock import HOUR_US, utc_date
from riskloom.functions.display import age_text, severity_band, format_euro_amount
from riskloom.functions.json_values import string_list
from riskloom.functions.numbers import rounded_mean, rounded_ratio
from riskloom.policy import (
    APPROVE,
    BLOCK,
    LIVE_MODEL_VERSION,
    REVIEW,
    STANDARD_POLICY,
    Policy,
)

SUMMARY_STATS_SCHEMA = {
    "total_transactions": "bigint",
    "total_approved": "bigint",
    "total_review": "bigint",
    "total_blocked": "bigint",
    "avg_score": "decimal(5,4)",
    "avg_processing_ms": "decimal(8,2)",
    "block_rate_pct": "decimal(5,2)",
}
DAILY_STATS_SCHEMA = {"stat_date": "date", "channel": "string", **SUMMARY_STATS_SCHEMA}

# Percentile rank error is at most 1 / accuracy; HLL sketches with 2^15 buckets have ~0.6% error.
PERCENTILE_ACCURACY = 10_000
SKETCH_BITS = 15


def _build_summary_aggregates() -> list[Column]:
    blocked_count_sql = f"count_if(decision = '{BLOCK}')"
    aggregates = {
        "total_transactions": count("*"),
        "total_approved": count_if(col("decision") == APPROVE),
        "total_review": count_if(col("decision") == REVIEW),
        "total_blocked": expr(blocked_count_sql),
        "avg_score": rounded_mean("score", 4),
        "avg_processing_ms": rounded_mean("processing_time_ms", 2),
        "block_rate_pct": rounded_ratio(f"100 * {blocked_count_sql}", "count(*)", 2),
    }
    return [
        aggregates[name].cast(dtype).alias(name)
        for name, dtype in SUMMARY_STATS_SCHEMA.items()
    ]


def _with_age(decision_log: DataFrame, as_of: Column | None) -> DataFrame:
    if as_of is None:
        as_of = decision_log.select(F.max("created_at")).scalar()
    return decision_log.withColumn(
        "_age_us", unix_micros(as_of) - unix_micros("created_at")
    )


def compute_summary_stats(
    decision_log: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Return one row of totals and averages, plus the decision count for the hour before ``as_of``.

    ``as_of`` defaults to the latest decision time; pass ``current_timestamp()`` for a live view.
    """
    last_hour_count = count_if(col("_age_us") < HOUR_US).alias("txn_last_hour")
    return _with_age(decision_log, as_of).agg(
        *_build_summary_aggregates(), last_hour_count
    )


def compute_daily_stats(decision_log: DataFrame) -> DataFrame:
    """The headline figures per UTC date and channel."""
    grouped = decision_log.groupBy(utc_date("created_at").alias("stat_date"), "channel")
    return grouped.agg(*_build_summary_aggregates())


def format_decision_report(
    decision_log: DataFrame,
    as_of: Column | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Format decisions for display, with ages relative to ``as_of`` (default: latest decision)."""
    rules_text = array_join(string_list("rules_triggered"), ", ")
    return _with_age(decision_log, as_of).select(
        "decision_id",
        substring("transaction_id", 1, 8).alias("short_id"),
        format_euro_amount("amount").alias("amount_text"),
        expr("coalesce(nullif(channel, ''), '?') AS channel_text"),
        expr("int(round(score * 100)) AS score_pct"),
        severity_band(
            col("score"), policy.review_from, policy.block_from, "orange"
        ).alias("score_band"),
        coalesce(nullif(rules_text, lit("")), lit("—")).alias("rules_text"),
        age_text("_age_us").alias("age_text"),
    )


def summarize_model_usage(
    bundles: DataFrame,
    decision_log: DataFrame,
    current_version: str = LIVE_MODEL_VERSION,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return one row per model version that has a bundle or appears in the decision log."""
    model_metadata = bundles.selectExpr(
        "model_version",
        "model_type",
        "features",
        "size(array_distinct(nodes.tree)) AS trees",
    )
    usage = (
        decision_log.filter("model_version IS NOT NULL")
        .groupBy("model_version")
        .agg(
            count("*").alias("decisions"),
            F.min("created_at").alias("first_used"),
            F.max("created_at").alias("last_used"),
        )
    )
    return model_metadata.join(usage, "model_version", "full").select(
        "model_version",
        (col("model_version") == current_version).alias("is_current"),
        "model_type",
        "features",
        "trees",
        lit(policy.review_from).alias("review_from"),
        lit(policy.block_from).alias("block_from"),
        expr("coalesce(decisions, 0) AS decisions"),
        "first_used",
        "last_used",
    )


def estimate_percentiles(
    decision_log: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate score and latency percentiles per model version using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        decision_log.selectExpr(
            "coalesce(model_version, 'unknown') AS model_version",
            "stack(2, 'score', double(score), 'processing_time_ms', double(processing_time_ms))"
            " AS (measure, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("model_version", "measure")
        .agg(
            count("*").alias("samples"),
            percentile_approx("value", fractions, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "estimates")))
        .selectExpr(
            "model_version",
            "measure",
            "key AS percentile",
            "samples",
            "value AS estimate",
        )
    )


def estimate_distinct_accounts(decision_log: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct accounts per UTC date and decision.

    The log is aggregated once into daily HyperLogLog sketches, which are unioned for 7-day counts.
    """
    # Hash the ID first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("account_id"), SKETCH_BITS)
    daily_sketches = (
        decision_log.filter("created_at IS NOT NULL")
        .groupBy(utc_date("created_at").alias("day"), "decision")
        .agg(count("*").alias("decisions"), sketch.alias("sketch"))
    )
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("stat_date"), "decision")
        .agg(
            expr("max(if(days_later = 0, decisions, NULL)) AS decisions"),
            expr(
                "max(if(days_later = 0, hll_sketch_estimate(sketch), NULL)) AS accounts"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS accounts_7d"),
        )
        .filter("decisions IS NOT NULL")
    )
