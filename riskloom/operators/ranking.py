"""Top-k selection with row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def get_top_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
    offset: int = 0,
) -> DataFrame:
    """Return the first ``limit`` rows after ``offset``, with their global rank in ``rank_col``.

    The limit is applied first, so each task keeps only its local top rows and only the final
    rows are numbered. ``rank_col`` is the first output column.
    """
    top_rows = df.orderBy(*order_by).offset(offset).limit(limit)
    rank = row_number().over(Window.orderBy(*order_by)) + offset
    return top_rows.select(rank.alias(rank_col), "*")
