"""Signals: derived request features used by the rules and the model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, weekday, when

from riskloom.functions.clock import utc_date, utc_hour
from riskloom.functions.numbers import haversine_km
from riskloom.operators.account_state import attach_account_state

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def with_time_features(requests: DataFrame) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Monday is 0), ``is_weekend`` and ``used_fallback``.

    Date and hour are parsed from ``timestamp`` without time zone conversion, because night-time
    activity is defined in the payer's local time. If it is not a valid ISO 8601 string, they fall
    back to ``received_at`` in UTC.
    """
    local_date = when(
        col("timestamp").rlike(_ISO_TIMESTAMP_PATTERN),
        expr("try_cast(left(timestamp, 10) AS date)"),
    )
    used_fallback = isnull("_written_date")
    local_hour = expr("if(length(timestamp) > 10, int(substring(timestamp, 12, 2)), 0)")
    day_of_week = weekday(coalesce("_written_date", utc_date("received_at")))
    return (
        requests.withColumn("_written_date", local_date)
        .withColumns(
            {
                "hour": when(used_fallback, utc_hour("received_at")).otherwise(
                    local_hour
                ),
                "day_of_week": day_of_week,
                "is_weekend": (day_of_week >= 5).cast("int"),
                "used_fallback": used_fallback,
            }
        )
        .drop("_written_date")
    )


def with_travel_distance(requests_with_state: DataFrame) -> DataFrame:
    """Add ``distance_km`` from the last known position; null if either position is missing.

    Terminals without a GPS fix send 0, so a request coordinate of 0 is treated as missing.
    """
    distance = haversine_km("last_lat", "last_lon", "latitude", "longitude")
    has_gps_fix = expr("latitude != 0 AND longitude != 0")
    return requests_with_state.withColumn("distance_km", when(has_gps_fix, distance))


def with_signals(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Add account state, travel distance and time features to every request."""
    return with_time_features(
        with_travel_distance(attach_account_state(requests, states))
    )
