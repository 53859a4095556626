"""Queries on account state and recent account activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.accounts import update_averages, update_states
from riskloom.operators import features, trailing
from riskloom.operators.account_state import attach_account_state
from riskloom.policy import VELOCITY_LIMIT
from riskloom.session import create_scratch_dir
from riskloom.sources.inputs import load, resolve_table_path
from riskloom.streaming.intake import stream_activity_runs
from riskloom.streaming.replay import Replay


def load_requests_and_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the request history and the account state snapshot that precedes it."""
    return load(spark, data_dir, "txn_requests"), load(
        spark, data_dir, "account_states"
    )


def account_state_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's velocity, last timestamp and last position just before each request."""
    return attach_account_state(*load_requests_and_states(spark, data_dir)).select(
        "request_id",
        "account_id",
        "velocity",
        "previous_at",
        "minutes_since_last",
        "last_lat",
        "last_lon",
    )


STATE_BEFORE_REQUEST_SQL = """
WITH stepped AS (
    SELECT request_id, account_id, received_at, txn_velocity_1h,
           coalesce(lag(received_at) OVER history, last_txn_ts) AS previous_at,
           coalesce(
               last_value(if(latitude != 0 AND longitude IS NOT NULL, [latitude, longitude], NULL)
                          IGNORE NULLS)
                   OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               if(last_lat IS NOT NULL AND last_lon IS NOT NULL, [last_lat, last_lon], NULL)
           ) AS place
    FROM txn_requests LEFT JOIN account_states USING (account_id)
    WINDOW history AS (PARTITION BY account_id ORDER BY received_at, request_id)),
gaps AS (SELECT *, epoch_us(received_at) - epoch_us(previous_at) AS gap_us FROM stepped),
runs AS (
    SELECT *, count(*) FILTER (gap_us IS NULL OR gap_us > 3600000000)
                  OVER (PARTITION BY account_id ORDER BY received_at, request_id) AS run
    FROM gaps)
SELECT request_id, account_id,
       row_number() OVER (PARTITION BY account_id, run ORDER BY received_at, request_id) - 1
           + if(run = 0, coalesce(txn_velocity_1h, 0), 0) AS velocity,
       previous_at, gap_us / 60000000 AS minutes_since_last,
       place[1] AS last_lat, place[2] AS last_lon
FROM runs
"""


def account_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requests into a copy of the account state table and return the updated table."""
    requests_path = resolve_table_path(spark, data_dir, "txn_requests")
    states_path = resolve_table_path(spark, data_dir, "account_states")
    return update_states(
        spark, requests_path, create_scratch_dir(spark), states_path
    ).read()


STATE_AFTER_REQUESTS_SQL = f"""
WITH active AS (
    SELECT account_id, max(received_at) AS last_at,
           last(velocity ORDER BY received_at, request_id) + 1 AS run_length,
           last([latitude, longitude] ORDER BY received_at, request_id)
               FILTER (latitude != 0 AND longitude IS NOT NULL) AS place
    FROM txn_requests JOIN ({STATE_BEFORE_REQUEST_SQL}) USING (request_id, account_id)
    GROUP BY account_id)
SELECT account_id,
       if(coalesce(last_at, stored.last_txn_ts)
              >= (SELECT max(received_at) FROM txn_requests) - INTERVAL 3600 SECOND,
          coalesce(run_length, stored.txn_velocity_1h, 0), 0) AS txn_velocity_1h,
       coalesce(place[1], stored.last_lat) AS last_lat,
       coalesce(place[2], stored.last_lon) AS last_lon,
       coalesce(last_at, stored.last_txn_ts) AS last_txn_ts,
       avg_amount_30d,
       CASE WHEN stored.account_id IS NULL THEN 'inserted'
            WHEN last_at IS NULL THEN 'kept' ELSE 'updated' END AS change
FROM account_states AS stored FULL JOIN active USING (account_id)
"""


def velocity_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests as a stream and sessionize them into activity runs per account."""
    replay = Replay.in_order(load(spark, data_dir, "txn_requests"), "request_id")
    return replay.through(stream_activity_runs).runs()


ACTIVITY_RUNS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(received_at)
              - lag(epoch_us(received_at)) OVER (PARTITION BY account_id ORDER BY received_at) gap
    FROM txn_requests),
runs AS (
    SELECT *, count(*) FILTER (gap > 3600000000)
                  OVER (PARTITION BY account_id ORDER BY received_at) AS run
    FROM gaps)
SELECT account_id, min(received_at) AS run_start, max(received_at) AS run_end,
       count(*) AS requests, max(amount) AS max_amount, greatest(count(*) - 11, 0) AS over_limit
FROM runs GROUP BY account_id, run
"""


def trailing_hour_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's exact trailing-hour count with the run-based velocity rules use."""
    requests, states = load_requests_and_states(spark, data_dir)
    run_velocities = attach_account_state(requests, states).select(
        "request_id", "velocity"
    )
    return run_velocities.join(
        trailing.compute_trailing_hour_counts(requests), "request_id"
    ).selectExpr(
        "request_id",
        "hour_count",
        "velocity AS run_velocity",
        f"velocity > {VELOCITY_LIMIT} AND hour_count <= {VELOCITY_LIMIT} AS rule_differs",
    )


TRAILING_HOUR_VELOCITY_SQL = f"""
WITH counted AS (
    SELECT request_id,
           count(*) OVER (PARTITION BY account_id ORDER BY epoch_us(received_at)
                          RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
           + row_number() OVER (PARTITION BY account_id, received_at ORDER BY request_id) - 1
               AS hour_count
    FROM txn_requests)
SELECT request_id, hour_count, velocity AS run_velocity,
       velocity > 10 AND hour_count <= 10 AS rule_differs
FROM counted JOIN ({STATE_BEFORE_REQUEST_SQL}) USING (request_id)
"""


def trailing_average_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's 30-day average before each request and the amount's z-score."""
    averages = trailing.compute_trailing_averages(load(spark, data_dir, "txn_requests"))
    zscore = F.round(features.amount_zscore(), 6).alias("amount_zscore")
    return averages.select("request_id", "history_count", "avg_amount_30d", zscore)


TRAILING_AVERAGE_AMOUNT_SQL = """
WITH averaged AS (
    SELECT request_id, amount, count(*) OVER month AS history_count,
           avg(amount::DECIMAL(26, 8)) OVER month AS average
    FROM txn_requests
    WINDOW month AS (PARTITION BY account_id ORDER BY epoch_us(received_at)
                     RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING))
SELECT request_id, history_count, average::DOUBLE AS avg_amount_30d,
       if(average != 0,
          round(greatest(-5, least(10, (amount - average) / greatest(0.3 * average, 1))), 6),
          0) AS amount_zscore
FROM averaged
"""


def account_average_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the 30-day averages in a copy of the account state table and return the changes."""
    requests_path = resolve_table_path(spark, data_dir, "txn_requests")
    states_path = resolve_table_path(spark, data_dir, "account_states")
    refreshed = update_averages(
        spark, requests_path, create_scratch_dir(spark), states_path
    ).read()
    return refreshed.select(
        "account_id", "recent_requests", "avg_amount_30d", "previous_average", "is_new"
    )


REFRESHED_AVERAGES_SQL = """
WITH recent AS (
    SELECT account_id, count(*) AS requests, avg(amount) AS average FROM txn_requests
    WHERE received_at >= (SELECT max(received_at) FROM txn_requests) - INTERVAL 720 HOUR
    GROUP BY account_id)
SELECT account_id, coalesce(requests, 0) AS recent_requests,
       coalesce(average, stored.avg_amount_30d) AS avg_amount_30d,
       stored.avg_amount_30d AS previous_average, stored.account_id IS NULL AS is_new
FROM account_states AS stored FULL JOIN recent USING (account_id)
"""
