"""Queries for per-request signals, rule evaluation and model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import features
from riskloom.operators.rules import (
    filter_decided_by_rules,
    with_rule_flags,
    with_rule_results,
)
from riskloom.operators.signals import with_signals, with_time_features
from riskloom.plans.accounts import STATE_BEFORE_REQUEST_SQL, load_requests_and_states
from riskloom.policy import IMPOSSIBLE_TRAVEL, STANDARD_RULES
from riskloom.sources.inputs import load


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_signals(*load_requests_and_states(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's hour, day of week and weekend flag.

    Uses the client's timestamp string if it is valid, falling back to ``received_at``.
    """
    time_features_df = with_time_features(load(spark, data_dir, "txn_requests"))
    return time_features_df.select(
        "request_id", "hour", "day_of_week", "is_weekend", "used_fallback"
    )


TIME_FEATURES_SQL = r"""
WITH written AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received_utc, if(
        regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'),
        try_cast("timestamp"[:10] AS DATE)
            + to_hours(coalesce(try_cast("timestamp"[12:13] AS INT), 0)),
        NULL) AS as_written
    FROM txn_requests)
SELECT request_id,
       hour(coalesce(as_written, received_utc))::INT AS hour,
       (isodow(coalesce(as_written, received_utc)) - 1)::INT AS day_of_week,
       (isodow(coalesce(as_written, received_utc)) >= 6)::INT AS is_weekend,
       as_written IS NULL AS used_fallback
FROM written
"""


def travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's distance from the account's last location; flag impossible travel."""
    distances_df = _load_signals(spark, data_dir).filter("distance_km IS NOT NULL")
    return distances_df.selectExpr(
        "request_id",
        "account_id",
        "distance_km",
        "minutes_since_last",
        f"coalesce({IMPOSSIBLE_TRAVEL}, false) AS impossible",
    )


TRAVEL_DISTANCE_SQL = f"""
SELECT request_id, account_id,
       2 * 6371 * asin(sqrt(greatest(0, least(1,
           sin(radians(latitude - last_lat) / 2) ** 2
           + cos(radians(last_lat)) * cos(radians(latitude))
             * sin(radians(longitude - last_lon) / 2) ** 2)))) AS distance_km,
       minutes_since_last,
       (distance_km > 800 AND minutes_since_last < 120) IS TRUE AS impossible
FROM txn_requests JOIN ({STATE_BEFORE_REQUEST_SQL}) USING (request_id, account_id)
WHERE latitude != 0 AND longitude != 0 AND last_lat IS NOT NULL
"""


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule independently for every request.

    Flag columns are named after the rules, lowercased and without the priority prefix.
    """
    flag_cols = (
        col(rule.name).alias(rule.name.split("_", 1)[1].lower())
        for rule in STANDARD_RULES
    )
    return with_rule_flags(_load_signals(spark, data_dir)).select(
        "request_id", *flag_cols
    )


RULE_FLAGS_SQL = f"""
SELECT request_id,
       upper(country_destination) IN ('IR', 'KP', 'SY', 'CU', 'MM', 'BY') AS sanctioned_country,
       amount > 50000 AS amount_limit,
       velocity > 10 AS high_velocity,
       impossible IS TRUE AS impossible_travel,
       new_merchant_flag AND amount > 2000 AS new_merchant_high_amount,
       merchant_mcc IN ('7995', '5933', '5912') AND amount > 500 AS high_risk_mcc,
       hour BETWEEN 1 AND 5 AND amount > 500 AS night_transaction,
       amount IN (500, 1000, 2000, 5000, 10000, 20000, 50000) AS round_amount
FROM txn_requests
JOIN ({STATE_BEFORE_REQUEST_SQL}) USING (request_id)
JOIN ({TIME_FEATURES_SQL}) USING (request_id)
LEFT JOIN ({TRAVEL_DISTANCE_SQL}) USING (request_id)
"""


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's rule score and its ordered list of triggered rules."""
    results_df = with_rule_results(_load_signals(spark, data_dir))
    return results_df.select("request_id", "rule_score", "rules_triggered", "terminal")


RULE_RESULTS_FROM_FLAGS_SQL = """
    CASE WHEN sanctioned_country THEN 100 WHEN amount_limit THEN 97
         ELSE least(100, 40 * high_velocity::INT + 50 * impossible_travel::INT
                         + 25 * new_merchant_high_amount::INT + 20 * high_risk_mcc::INT
                         + 15 * night_transaction::INT + 5 * round_amount::INT)
    END / 100 AS rule_score,
    CASE WHEN sanctioned_country THEN ['P0_SANCTIONED_COUNTRY']
         WHEN amount_limit THEN ['P0_AMOUNT_LIMIT']
         ELSE list_where(
             ['P1_HIGH_VELOCITY', 'P1_IMPOSSIBLE_TRAVEL', 'P2_NEW_MERCHANT_HIGH_AMOUNT',
              'P2_HIGH_RISK_MCC', 'P2_NIGHT_TRANSACTION', 'P3_ROUND_AMOUNT'],
             [high_velocity, impossible_travel, new_merchant_high_amount,
              high_risk_mcc, night_transaction, round_amount])
    END AS rules_triggered,
    sanctioned_country OR amount_limit AS terminal
"""

RULE_RESULTS_SQL = (
    f"SELECT request_id, {RULE_RESULTS_FROM_FLAGS_SQL} FROM ({RULE_FLAGS_SQL})"
)


def rules_only_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests blocked by rules alone, with the rules they triggered."""
    return filter_decided_by_rules(_load_signals(spark, data_dir)).selectExpr(
        "request_id",
        "transaction_id",
        "account_id",
        "amount",
        "rule_score",
        "rules_triggered",
        "get(rules_triggered, 0) AS top_factor",
    )


RULES_ONLY_BLOCKS_SQL = f"""
SELECT request_id, transaction_id, account_id, amount, rule_score, rules_triggered,
       rules_triggered[1] AS top_factor
FROM txn_requests JOIN ({RULE_RESULTS_SQL}) USING (request_id)
WHERE rule_score >= 0.95
"""


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score relative to the account's stored 30-day average."""
    return features.with_stored_average(
        *load_requests_and_states(spark, data_dir)
    ).select(
        "request_id",
        features.amount_baseline().alias("baseline"),
        features.amount_zscore().alias("amount_zscore"),
    )


AMOUNT_ZSCORE_SQL = """
SELECT request_id, if(avg_amount_30d != 0, avg_amount_30d, amount) AS baseline,
       greatest(-5, least(10, (amount - baseline) / greatest(0.3 * baseline, 1))) AS amount_zscore
FROM txn_requests LEFT JOIN account_states USING (account_id)
"""


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for every request, exactly as computed at serving time."""
    return features.with_features(_load_signals(spark, data_dir)).select(
        "request_id", "features.*"
    )


SERVED_FEATURES_SQL = f"""
SELECT request_id, amount, hour::DOUBLE AS hour, day_of_week::DOUBLE AS day_of_week,
       is_weekend::DOUBLE AS is_weekend,
       CASE WHEN upper(country_destination)
                 IN ('ES', 'FR', 'DE', 'GB', 'IT', 'PT', 'US', 'JP', 'AU', 'CA') THEN 0
            WHEN upper(country_destination) IN ('RU', 'CN', 'IR', 'KP', 'SY', 'VE') THEN 2
            ELSE 1 END::DOUBLE AS country_risk,
       new_merchant_flag::DOUBLE AS new_merchant,
       least(velocity, 25)::DOUBLE AS txn_velocity_1h,
       amount_zscore, 0::DOUBLE AS geo_distance_km, device_age_days,
       CASE merchant_mcc WHEN '7995' THEN 3 WHEN '5933' THEN 2 WHEN '6011' THEN 1
            ELSE 0 END::DOUBLE AS merchant_mcc_risk
FROM txn_requests
JOIN ({STATE_BEFORE_REQUEST_SQL}) USING (request_id)
JOIN ({TIME_FEATURES_SQL}) USING (request_id)
JOIN ({AMOUNT_ZSCORE_SQL}) USING (request_id)
"""
