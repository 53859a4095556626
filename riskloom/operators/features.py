"""Model features as computed at serving time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    upper,
)

from riskloom.functions.lookups import classify_code
from riskloom.operators.skew import lookup
from riskloom.schemas import FEATURES

# The model's risk codes by destination (default 1) and by merchant category (default 0).
# They intentionally differ from the lists used by the rules and by enrichment.
COUNTRY_RISK_CODES = {0: "ES FR DE GB IT PT US JP AU CA", 2: "RU CN IR KP SY VE"}
MERCHANT_RISK_CODES = {3: "7995", 2: "5933", 1: "6011"}

MAX_SERVED_VELOCITY = 25


def amount_baseline() -> Column:
    """Return the account's ``avg_amount_30d``, or the request amount if that is null or 0."""
    return expr("coalesce(nullif(avg_amount_30d, 0), amount)")


def amount_zscore() -> Column:
    """Return the amount's approximate z-score against its baseline, clipped to [-5, 10].

    No standard deviation is stored per account, so 30% of the baseline (at least 1) is used.
    """
    baseline = amount_baseline()
    zscore = (col("amount") - baseline) / greatest(baseline * 0.3, lit(1.0))
    return greatest(lit(-5.0), least(zscore, lit(10.0)))


def with_stored_average(requests: DataFrame, account_states: DataFrame) -> DataFrame:
    """Add the account's stored ``avg_amount_30d`` without computing the rest of its state."""
    averages = account_states.select("account_id", "avg_amount_30d")
    return lookup(requests, averages, "account_id", spread_by="request_id")


def build_serving_features(real_distance: bool = False) -> Column:
    """Build the feature struct for a row of ``with_signals``.

    The live scorer serves the travel distance as 0; set ``real_distance`` to use the measured one.
    """
    derived_features = {
        "country_risk": classify_code(
            upper("country_destination"), COUNTRY_RISK_CODES, 1
        ),
        "new_merchant": col("new_merchant_flag"),
        "txn_velocity_1h": least("velocity", lit(MAX_SERVED_VELOCITY)),
        "amount_zscore": amount_zscore(),
        "geo_distance_km": coalesce("distance_km", lit(0)) if real_distance else lit(0),
        "merchant_mcc_risk": classify_code(col("merchant_mcc"), MERCHANT_RISK_CODES, 0),
    }
    feature_columns = (
        derived_features.get(name, col(name)).cast("double").alias(name)
        for name in FEATURES
    )
    return struct(*feature_columns)


def with_features(signals: DataFrame, real_distance: bool = False) -> DataFrame:
    """Add the struct column ``features``."""
    return signals.withColumn("features", build_serving_features(real_distance))
