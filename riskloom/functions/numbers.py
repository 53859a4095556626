"""Numeric formulas. Arguments are column names or SQL expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, expr, least, lit, sqrt, when

EARTH_RADIUS_KM = 6371


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between points in degrees; null if any coordinate is null."""
    haversine = expr(
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # Floating-point error can push the term just outside [0, 1], so clamp it. Check for nulls
    # separately, because least() skips them and would return 1.0.
    has_coordinates = expr(f"{lat_a} + {lon_a} + {lat_b} + {lon_b} IS NOT NULL")
    clamped = least(F.abs(haversine), lit(1.0))
    return when(has_coordinates, asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM))


def rounded_ratio(numerator: str, count: str, scale: int) -> Column:
    """Divide an integer or decimal by a count, rounding half away from zero; null if count is 0.

    Decimal division already rounds its result, so rounding again could change the last digit.
    Integer division into half-units is exact and avoids this double rounding.
    """
    unit = Decimal(1).scaleb(-scale)
    half_units = f"abs({numerator}) div (nullif({count}, 0) * {unit / 2:f})"
    return expr(f"if({numerator} < 0, -1, 1) * (({half_units} + 1) div 2) * {unit:f}")


def rounded_mean(decimal_col: str, scale: int) -> Column:
    """Return an aggregate expression for the exact mean of a decimal column, rounded once."""
    return rounded_ratio(f"sum({decimal_col})", f"count({decimal_col})", scale)
