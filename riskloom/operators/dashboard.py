"""Analyst dashboard metrics from scored events. A rescored transaction counts once per scoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    timestamp_micros,
    unix_micros,
)

from riskloom.functions.clock import SECOND_US, ceil_to
from riskloom.functions.histograms import Histogram
from riskloom.functions.numbers import rounded_ratio
from riskloom.operators.keys import deduplicate_by_key
from riskloom.operators.ranking import get_top_rows
from riskloom.operators.skew import OrderedShards
from riskloom.policy import DECISIONS
from riskloom.session import materialize

RECENT_EVENT_LIMIT = 1000
TOP_RULE_LIMIT = 7
POLL_INTERVAL_US = 2 * SECOND_US
CHART_POLLS = 60
FEED_ROWS_PER_POLL = 5

_DECISION_COUNT_COLUMNS = {decision.lower(): decision for decision in DECISIONS}


def _latest_first_order() -> list[Column]:
    return [desc("scored_at"), desc("event_id")]


def get_latest_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` events with a 1-based ``feed_position``."""
    return get_top_rows(events, _latest_first_order(), limit, "feed_position")


def summarize_recent_events(
    events: DataFrame, limit: int = RECENT_EVENT_LIMIT
) -> DataFrame:
    """Return one row of counts, percentages and means for the latest events, or zeros if empty."""

    def ratio_metric(
        name: str, numerator: str, denominator: str, scale: int, data_type: str
    ) -> Column:
        ratio = rounded_ratio(numerator, denominator, scale)
        return coalesce(ratio, lit(0)).cast(data_type).alias(name)

    # Fall back to a floating-point mean if any latency is too large for exact decimal arithmetic.
    fits_decimal = "abs(processing_time_ms) < 1e15"
    totals = get_latest_events(events, limit).selectExpr(
        "count(*) AS total",
        *(
            f"count_if(decision = '{decision}') AS {name}"
            for name, decision in _DECISION_COUNT_COLUMNS.items()
        ),
        "sum(CAST(score AS decimal(38, 20))) AS scores",
        f"sum(CAST(if({fits_decimal}, processing_time_ms, 0) AS decimal(38, 18))) AS latency",
        f"if(every({fits_decimal}), NULL, avg(processing_time_ms / 1024) * 1024) AS huge_mean",
        "count(processing_time_ms) AS timed",
    )
    exact_mean = ratio_metric("exact_mean", "latency", "timed", 2, "double")
    return totals.select(
        "total",
        *_DECISION_COUNT_COLUMNS,
        ratio_metric("approve_pct", "100 * approve", "total", 0, "int"),
        ratio_metric("review_pct", "100 * review", "total", 0, "int"),
        ratio_metric("block_rate_pct", "100 * block", "total", 2, "double"),
        ratio_metric("avg_score", "scores", "total", 4, "double"),
        coalesce(F.round("huge_mean", 2), exact_mean).alias("avg_latency_ms"),
    )


def count_rule_hits(events: DataFrame) -> DataFrame:
    """Count ``hits`` per triggered rule. Also supports streaming DataFrames."""
    triggered_rules = events.select(explode("rules_triggered").alias("rule_name"))
    return triggered_rules.groupBy("rule_name").agg(count("*").alias("hits"))


def top_rules(rule_hits: DataFrame, limit: int = TOP_RULE_LIMIT) -> DataFrame:
    """Return the most triggered rules from ``count_rule_hits``, with their ``rule_rank``."""
    return get_top_rows(rule_hits, [desc("hits"), asc("rule_name")], limit, "rule_rank")


def build_rule_leaderboard(
    events: DataFrame, recent_limit: int = RECENT_EVENT_LIMIT
) -> DataFrame:
    """Return all-time and recent hit counts per rule, ranking the top rules by recent hits."""
    rank = F.row_number().over(Window.orderBy(desc("hits"), "rule_name"))
    recent_hits = count_rule_hits(get_latest_events(events, recent_limit)).select(
        "rule_name", col("hits").alias("recent_hits"), rank.alias("rank")
    )
    return (
        count_rule_hits(events)
        .join(recent_hits, "rule_name", "left")
        .selectExpr(
            "rule_name",
            "hits",
            "coalesce(recent_hits, 0) AS recent_hits",
            f"if(rank <= {TOP_RULE_LIMIT}, rank, NULL) AS recent_rank",
        )
    )


def count_by_decision(events: DataFrame) -> DataFrame:
    """Count scored events and distinct transactions per decision, plus the overall event count."""
    totals = events.groupBy("decision").agg(
        count("*").alias("scorings"),
        count_distinct("transaction_id").alias("transaction_ids"),
    )
    return totals.withColumn("all_scorings", events.select(count("*")).scalar())


def build_cumulative_histogram(events: DataFrame, histogram: Histogram) -> DataFrame:
    """Return one row per bucket (unbounded bucket last), each with the overall count and sum."""
    counts = events.selectExpr(
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in histogram.counters.items()
        ),
        f"coalesce(sum({histogram.column}), 0) AS total_sum",
    )
    bounds = lit([float(bound) for bound in histogram.bounds])
    buckets = posexplode(array(*histogram.counters)).alias(
        "bucket_no", "cumulative_count"
    )
    return counts.select("*", buckets).select(
        "bucket_no",
        get(bounds, "bucket_no").alias("upper_bound"),
        "cumulative_count",
        col(histogram.total).alias("total_count"),
        "total_sum",
    )


def _poll_time_us(scored_at: Column) -> Column:
    return ceil_to(unix_micros(scored_at), POLL_INTERVAL_US)


def _get_latest_events_per_poll(events: DataFrame, limit: int) -> DataFrame:
    """Return each poll's latest events. Spark applies the limit in every task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("poll_at").orderBy(*_latest_first_order())
    )
    return (
        events.withColumn("poll_at", timestamp_micros(_poll_time_us(col("scored_at"))))
        .withColumn("feed_position", row_number)
        .filter(col("feed_position") <= limit)
    )


def get_unseen_decisions(
    events: DataFrame, seen_transactions: DataFrame, limit: int = FEED_ROWS_PER_POLL
) -> DataFrame:
    """Return one feed poll: the latest events for transactions not in ``seen_transactions``."""
    first_events = deduplicate_by_key(
        events, "transaction_id", ["scored_at", "event_id"]
    )
    return get_latest_events(
        first_events.join(seen_transactions, "transaction_id", "left_anti"), limit
    )


def replay_feed(events: DataFrame, limit: int = FEED_ROWS_PER_POLL) -> DataFrame:
    """Replay every feed poll, returning its latest events for transactions not scored before."""
    feed_events = events.select(
        "event_id", "transaction_id", "decision", "score", "scored_at"
    )
    first_events = deduplicate_by_key(
        feed_events, "transaction_id", ["scored_at", "event_id"]
    )
    return _get_latest_events_per_poll(first_events, limit).select(
        "poll_at", "feed_position", "event_id", "transaction_id", "decision", "score"
    )


def replay_decision_chart(
    events: DataFrame, buffer: int = RECENT_EVENT_LIMIT
) -> DataFrame:
    """Compute each poll's decision counts and deltas over the last ``buffer`` events.

    Events evicted before the next poll are never visible, so they are dropped before numbering.
    Event n enters the sliding window at slot n and is evicted at slot n + ``buffer``. Summing a
    slot's entries gives its deltas and, as a difference of running totals, the resulting counts.
    """
    indicators = {
        name: f"int(decision = '{decision}')"
        for name, decision in _DECISION_COUNT_COLUMNS.items()
    }
    visible_events = materialize(
        _get_latest_events_per_poll(
            events.select("scored_at", "event_id", "decision"), buffer
        ).selectExpr(
            "poll_at", "unix_micros(scored_at) AS at_us", "event_id", "decision"
        )
    )
    running_totals = OrderedShards.plan(
        visible_events, [], ["at_us", "event_id"]
    ).look_back(visible_events, sums={"number": "1", **indicators})

    def build_slot_entry(slot: str, poll_at: str, sign: str) -> str:
        fields = (
            f"{sign}({name} + {indicator}) AS {name}, {sign}{indicator} AS {name}_delta"
            for name, indicator in indicators.items()
        )
        return f"struct({slot} AS slot, {poll_at} AS poll_at, {', '.join(fields)})"

    delta_columns = [f"{name}_delta" for name in indicators]
    inserted = build_slot_entry("number", "poll_at", "+")
    evicted = build_slot_entry(f"number + {buffer}", "NULL", "-")
    slots = (
        running_totals.selectExpr(f"inline(array({inserted}, {evicted}))")
        .groupBy("slot")
        .agg(
            F.max("poll_at").alias("poll_at"),
            *(F.sum(name).alias(name) for name in (*indicators, *delta_columns)),
        )
    )
    polls = (
        slots.filter("poll_at IS NOT NULL")
        .groupBy("poll_at")
        .agg(
            *(max_by(name, "slot").alias(name) for name in indicators),
            *(F.sum(name).alias(name) for name in delta_columns),
        )
    )
    age_us = visible_events.selectExpr(
        "max(unix_micros(poll_at))"
    ).scalar() - unix_micros("poll_at")
    return polls.withColumn("on_chart", age_us < CHART_POLLS * POLL_INTERVAL_US)
