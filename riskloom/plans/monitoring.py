"""Queries that stream the scored events into the monitoring tables and return those tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.histograms import LATENCY_HISTOGRAM
from riskloom.operators.window_metrics import DASHBOARD_METRIC, DASHBOARD_TOTALS
from riskloom.plans.dashboard import LATENCY_BUCKETS_SQL, SCORE_BUCKETS_SQL
from riskloom.plans.scoring import scorer_locations
from riskloom.sources.inputs import load
from riskloom.streaming.monitoring import stream_board, stream_metric, stream_top_rules
from riskloom.streaming.replay import Replay
from riskloom.streaming.service import run_live_board


def _build_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(load(spark, data_dir, "scored_events"), "event_id")


def _run_metric_stream(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return _build_replay(spark, data_dir).through(stream_metric, metric=metric).read()


def decision_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transactions per second for each decision over a one-minute sliding window."""
    rates_df = _run_metric_stream(spark, data_dir, "decision_rate")
    return rates_df.select("window_end", "decision", "scorings", "per_second")


# One row per event and sliding window containing it. Windows are {seconds} seconds long.
WINDOWED_EVENTS_SQL = """
SELECT *, scored_at + to_microseconds(ahead * 15000000 - epoch_us(scored_at) % 15000000) window_end
FROM scored_events, generate_series(1, {seconds} // 15) AS windows(ahead)
"""

DECISION_RATE_SQL = f"""
SELECT window_end, decision, count(*) AS scorings, count(*) / 60 AS per_second
FROM ({WINDOWED_EVENTS_SQL.format(seconds=60)}) GROUP BY ALL
"""


def block_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of blocked transactions over a five-minute sliding window."""
    rates_df = _run_metric_stream(spark, data_dir, "block_rate")
    return rates_df.select("window_end", "scorings", "blocked", "block_rate_pct")


SLIDING_BLOCK_RATE_SQL = f"""
SELECT window_end, count(*) AS scorings, count(*) FILTER (decision = 'BLOCK') AS blocked,
       100 * blocked / scorings AS block_rate_pct
FROM ({WINDOWED_EVENTS_SQL.format(seconds=300)}) GROUP BY window_end
"""


def score_quantiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 scores over a five-minute sliding window.

    Quantiles are interpolated from fixed histogram buckets.
    """
    quantiles_df = _run_metric_stream(spark, data_dir, "score_quantiles")
    return quantiles_df.select("window_end", "scorings", "p50", "p90", "p99")


# Quantiles of {value} at {percents}, interpolated from {buckets}: one list per {seconds} window.
BUCKET_QUANTILES_SQL = f"""
WITH cumulative AS (
    SELECT window_end, bucket_no, upper_bound, count(*) AS samples,
           count(*) FILTER (upper_bound IS NULL OR {{value}} <= upper_bound) AS reached
    FROM ({WINDOWED_EVENTS_SQL}), ({{buckets}})
    WHERE {{value}} IS NOT NULL GROUP BY window_end, bucket_no, upper_bound),
steps AS (
    SELECT *, lag(upper_bound, 1, 0) OVER ladder AS lower_bound,
           lag(reached, 1, 0) OVER ladder AS below
    FROM cumulative WINDOW ladder AS (PARTITION BY window_end ORDER BY bucket_no))
SELECT window_end, samples, list(
           lower_bound + coalesce(upper_bound - lower_bound, 0)
                         * (pct * samples / 100 - below) / (reached - below) ORDER BY pct) AS q
FROM steps, unnest({{percents}}) AS wanted(pct)
WHERE 100 * below < pct * samples AND pct * samples <= 100 * reached
GROUP BY window_end, samples
"""

SCORE_QUANTILE_LISTS_SQL = BUCKET_QUANTILES_SQL.format(
    seconds=300, value="raw_score", percents=[50, 90, 99], buckets=SCORE_BUCKETS_SQL
)

SCORE_QUANTILES_SQL = f"""
SELECT window_end, samples AS scorings, q[1] AS p50, q[2] AS p90, q[3] AS p99
FROM ({SCORE_QUANTILE_LISTS_SQL})
"""


def latency_quantiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency over one- and five-minute sliding windows.

    Quantiles are interpolated from fixed histogram buckets.
    """
    quantiles_df = _run_metric_stream(spark, data_dir, "latency_quantiles")
    return quantiles_df.select(
        "window_seconds", "window_end", "samples", "p50_ms", "p95_ms", "p99_ms"
    )


LATENCY_QUANTILE_LISTS_SQL = BUCKET_QUANTILES_SQL.format(
    seconds="{}",
    value="processing_time_ms",
    percents=[50, 95, 99],
    buckets=LATENCY_BUCKETS_SQL,
)

LATENCY_QUANTILES_SQL = f"""
SELECT window_seconds, window_end, samples, q[1] AS p50_ms, q[2] AS p95_ms, q[3] AS p99_ms
FROM (SELECT 60 AS window_seconds, * FROM ({LATENCY_QUANTILE_LISTS_SQL.format(60)})
      UNION ALL SELECT 300, * FROM ({LATENCY_QUANTILE_LISTS_SQL.format(300)}))
"""


def monitoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard: running totals, five-minute block rate and latency, and alert bands."""
    dashboard_df = _build_replay(spark, data_dir).through(stream_board).read()
    return dashboard_df.select(
        "window_end", *DASHBOARD_TOTALS, *DASHBOARD_METRIC.figure_types
    ).drop("latency_mean_ms")


BAND_SQL = """CASE WHEN round({0}, 6) >= {2} THEN 'red' WHEN round({0}, 6) >= {1} THEN 'yellow'
                   WHEN {0} IS NOT NULL THEN 'green' END"""

MONITORING_DASHBOARD_SQL = f"""
WITH totals AS (
    SELECT DISTINCT scored_at, count(*) OVER so_far AS total_scored,
           count(*) FILTER (decision = 'BLOCK') OVER so_far AS total_blocked,
           count(*) FILTER (decision = 'REVIEW') OVER so_far AS total_review
    FROM scored_events WINDOW so_far AS (ORDER BY scored_at))
SELECT window_end, total_scored, total_blocked, total_review, block_rate_pct,
       q[1] AS latency_p50_ms, q[3] AS latency_p99_ms,
       {BAND_SQL.format("block_rate_pct", 5, 15)} AS block_rate_band,
       {BAND_SQL.format("q[1]", 30, 50)} AS p50_band,
       {BAND_SQL.format("q[3]", 40, 80)} AS p99_band
FROM ({SLIDING_BLOCK_RATE_SQL})
LEFT JOIN ({LATENCY_QUANTILE_LISTS_SQL.format(300)}) USING (window_end)
ASOF JOIN totals ON window_end > scored_at
"""


def live_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from a running scorer's final decisions and measured latency."""
    replay = Replay.in_order(load(spark, data_dir, "txn_requests"), "request_id")
    dashboard_df = replay.through(
        run_live_board, **scorer_locations(spark, data_dir)
    ).read()
    return dashboard_df.selectExpr(
        "window_end",
        *DASHBOARD_TOTALS,
        "block_rate_pct",
        "block_rate_band",
        f"{LATENCY_HISTOGRAM.total} AS samples",
        *(f"latency_{stat}_ms" for stat in ("p50", "p99", "mean", "max")),
        "p50_band",
        "p99_band",
    )


def top_rules_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven most frequently triggered rules."""
    return _build_replay(spark, data_dir).through(stream_top_rules).read()


TOP_RULES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, rule_name)::INT AS rule_rank,
       rule_name, count(*) AS hits
FROM (SELECT unnest(rules_triggered) AS rule_name FROM scored_events)
GROUP BY rule_name QUALIFY rule_rank <= 7
"""
