"""Display formatting for analyst-facing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, format_number, lit, translate, when

from riskloom.functions.clock import HOUR_US, MINUTE_US, SECOND_US


def format_euro_amount(amount_col: str) -> Column:
    """Format a scale-2 decimal in Spanish notation, which groups thousands only from 10,000 up."""
    formatted = when(
        F.abs(amount_col) >= 10_000, format_number(amount_col, 2)
    ).otherwise(col(amount_col).cast("string"))
    return concat(lit("€"), translate(formatted, ",.", ".,"))


def age_text(age_us: str) -> Column:
    """Format a microsecond duration as whole seconds, minutes or hours: ``59s``, ``7m``, ``3h``."""
    return expr(
        f"""CASE WHEN {age_us} < {MINUTE_US} THEN concat({age_us} div {SECOND_US}, 's')
                 WHEN {age_us} < {HOUR_US} THEN concat({age_us} div {MINUTE_US}, 'm')
                 ELSE concat({age_us} div {HOUR_US}, 'h') END"""
    )


def severity_band(
    value: Column,
    warning_threshold: float,
    red_threshold: float,
    warning_color: str = "yellow",
) -> Column:
    """Map a value to green, ``warning_color`` or red. Thresholds are inclusive; null stays null."""
    return (
        when(value >= red_threshold, "red")
        .when(value >= warning_threshold, warning_color)
        .when(value.isNotNull(), "green")
    )
