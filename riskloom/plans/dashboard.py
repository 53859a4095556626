"""Queries for the analyst dashboard and the all-time monitoring panels."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.histograms import LATENCY_HISTOGRAM, SCORE_HISTOGRAM
from riskloom.operators import dashboard
from riskloom.plans.decisions import BLOCK_RATE_SQL, ROUNDED_MEAN_SQL
from riskloom.sources.inputs import load


def recent_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent decisions for the analyst feed."""
    return dashboard.get_latest_events(
        load(spark, data_dir, "scored_events"), 20
    ).select(
        "feed_position",
        "event_id",
        "transaction_id",
        "account_id",
        "amount",
        "channel",
        "score",
        "decision",
        "risk_level",
        "rules_triggered",
        "top_risk_factors",
        "processing_time_ms",
        "scored_at",
    )


NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY scored_at DESC, event_id DESC)::INT AS feed_position, *
FROM scored_events
"""

RECENT_DECISIONS_SQL = f"""
SELECT feed_position, event_id, transaction_id, account_id, amount, channel, score, decision,
       risk_level, rules_triggered, top_risk_factors, processing_time_ms, scored_at
FROM ({NEWEST_FIRST_SQL}) WHERE feed_position <= 20
"""


def recent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard counts, percentages and averages over the last 1,000 decisions."""
    return dashboard.summarize_recent_events(load(spark, data_dir, "scored_events"))


RECENT_STATS_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (decision = 'APPROVE') AS approve,
       count(*) FILTER (decision = 'REVIEW') AS review,
       count(*) FILTER (decision = 'BLOCK') AS block,
       coalesce((200 * approve + total) // nullif(2 * total, 0), 0)::INT AS approve_pct,
       coalesce((200 * review + total) // nullif(2 * total, 0), 0)::INT AS review_pct,
       coalesce({BLOCK_RATE_SQL}, 0) AS block_rate_pct,
       coalesce({ROUNDED_MEAN_SQL.format("score::DECIMAL(18, 8)", 4)}, 0) AS avg_score,
       coalesce({ROUNDED_MEAN_SQL.format("processing_time_ms::DECIMAL(18, 6)", 2)}, 0)
           AS avg_latency_ms
FROM ({NEWEST_FIRST_SQL}) WHERE feed_position <= 1000
"""


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's hits overall and in the last 1,000 decisions, ranked by recent hits."""
    return dashboard.build_rule_leaderboard(load(spark, data_dir, "scored_events"))


RULE_COUNTS_SQL = f"""
WITH counted AS (
    SELECT rule_name, count(*) AS hits, count(*) FILTER (feed_position <= 1000) AS recent_hits
    FROM (SELECT feed_position, unnest(rules_triggered) AS rule_name FROM ({NEWEST_FIRST_SQL}))
    GROUP BY rule_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY recent_hits DESC, rule_name) place FROM counted)
SELECT rule_name, hits, recent_hits,
       if(place <= 7 AND recent_hits > 0, place, NULL)::INT AS recent_rank
FROM ranked
"""


def decision_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored events per decision and in total."""
    return dashboard.count_by_decision(load(spark, data_dir, "scored_events"))


DECISION_TOTALS_SQL = """
SELECT decision, count(*) AS scorings, count(DISTINCT transaction_id) AS transaction_ids,
       (SELECT count(*) FROM scored_events) AS all_scorings
FROM scored_events GROUP BY decision
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative histogram of unrounded scores, with their sum and count."""
    return dashboard.build_cumulative_histogram(
        load(spark, data_dir, "scored_events"), SCORE_HISTOGRAM
    )


SCORE_BUCKETS_SQL = """
SELECT tenth::INT AS bucket_no, if(tenth <= 10, tenth / 10, NULL) AS upper_bound
FROM range(12) AS tenths(tenth)
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT bucket_no, upper_bound,
       count(raw_score) FILTER (upper_bound IS NULL OR raw_score <= upper_bound) cumulative_count,
       count(raw_score) AS total_count, coalesce(sum(raw_score), 0) AS total_sum
FROM ({SCORE_BUCKETS_SQL}) LEFT JOIN scored_events ON true GROUP BY bucket_no, upper_bound
"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative histogram of scoring latency in ms, with its sum and count."""
    events = load(spark, data_dir, "scored_events")
    return dashboard.build_cumulative_histogram(
        events, LATENCY_HISTOGRAM
    ).withColumnsRenamed({"upper_bound": "upper_bound_ms", "total_sum": "total_sum_ms"})


LATENCY_BUCKETS_SQL = """
SELECT place::INT AS bucket_no,
       [5, 10, 20, 30, 50, 75, 100, 200, 500][place + 1]::DOUBLE AS upper_bound
FROM range(10) AS places(place)
"""

LATENCY_HISTOGRAM_SQL = f"""
SELECT bucket_no, upper_bound AS upper_bound_ms,
       count(processing_time_ms) FILTER (upper_bound IS NULL OR processing_time_ms <= upper_bound)
           AS cumulative_count,
       count(processing_time_ms) AS total_count,
       coalesce(sum(processing_time_ms), 0) AS total_sum_ms
FROM ({LATENCY_BUCKETS_SQL}) LEFT JOIN scored_events ON true GROUP BY bucket_no, upper_bound
"""


def decision_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dashboard's decision chart over all events, with count deltas between polls."""
    return dashboard.replay_decision_chart(load(spark, data_dir, "scored_events"))


POLL_TIME_SQL = (
    "scored_at + to_microseconds((2000000 - epoch_us(scored_at) % 2000000) % 2000000)"
)

DECISION_DELTAS_SQL = f"""
WITH polls AS (
    SELECT {POLL_TIME_SQL} AS poll_at,
           count(*) FILTER (decision = 'APPROVE') OVER buffer AS approve,
           count(*) FILTER (decision = 'REVIEW') OVER buffer AS review,
           count(*) FILTER (decision = 'BLOCK') OVER buffer AS block
    FROM scored_events
    WINDOW buffer AS (ORDER BY scored_at, event_id ROWS 999 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY poll_at ORDER BY scored_at DESC, event_id DESC) = 1)
SELECT *, approve - lag(approve, 1, 0) OVER chart AS approve_delta,
       review - lag(review, 1, 0) OVER chart AS review_delta,
       block - lag(block, 1, 0) OVER chart AS block_delta,
       poll_at > max(poll_at) OVER () - INTERVAL 120 SECOND AS on_chart
FROM polls WINDOW chart AS (ORDER BY poll_at)
"""


def decision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the analyst feed over all events, with up to five new decisions per poll."""
    return dashboard.replay_feed(load(spark, data_dir, "scored_events"))


DECISION_FEED_SQL = f"""
WITH unseen AS (
    SELECT *, {POLL_TIME_SQL} AS poll_at FROM scored_events
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at, event_id) = 1)
SELECT poll_at,
       row_number() OVER (PARTITION BY poll_at ORDER BY scored_at DESC, event_id DESC)::INT
           AS feed_position,
       event_id, transaction_id, decision, score
FROM unseen QUALIFY feed_position <= 5
"""
