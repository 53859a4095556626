"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, trunc

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Options for ``to_json``: keep null fields and write ISO 8601 UTC timestamps with microseconds.
MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def floor_to(micros: Column, step_us: int) -> Column:
    """Round ``micros`` down to a multiple of ``step_us``, including for pre-epoch values."""
    return micros - pmod(micros, lit(step_us))


def ceil_to(micros: Column, step_us: int) -> Column:
    """Round ``micros`` up to a multiple of ``step_us``."""
    return micros + pmod(-micros, lit(step_us))


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on ``day``. Filters on this value are pushed down to the Parquet scan."""
    return datetime.combine(day, time.min, UTC)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    micros = f"unix_micros({timestamp_col})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {DAY_US})) div {DAY_US}))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour of day of a timestamp column."""
    return expr(f"int(pmod(unix_micros({timestamp_col}), {DAY_US}) div {HOUR_US})")


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of a timestamp column's UTC week."""
    return trunc(utc_date(timestamp_col), "week")
