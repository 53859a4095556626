"""Helpers for key filter pushdown and first-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from riskloom.session import MAX_PUSHDOWN_KEYS


def build_key_filter(df: DataFrame, key: str) -> Column:
    """Build a pushdown filter that matches at least the string or integer ``key`` values in ``df``.

    A small batch produces an IN list, which enables data skipping on a sorted table. A larger
    batch would read most of the table anyway, so the filter then matches every row.
    """
    key_rows = df.select(key).limit(MAX_PUSHDOWN_KEYS + 1).collect()
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return lit(True)
    literals = sorted(
        f"string(x'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in {row[0] for row in key_rows} - {None}
    )
    return expr(f"{key} IN ({', '.join(literals)})") if literals else lit(False)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Spark applies the rank limit in every task before the shuffle, so a hot key shuffles only one
    row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _anti_join_stored(
    df: DataFrame, stored: DataFrame, incoming_keys: DataFrame
) -> DataFrame:
    # Semi-join ``stored`` to the incoming keys first. Spark broadcasts the keys of a small batch,
    # so a large stored table is scanned for one column and never shuffled.
    existing_keys = stored.select(*incoming_keys.columns).join(
        incoming_keys, incoming_keys.columns, "left_semi"
    )
    return df.join(existing_keys, incoming_keys.columns, "left_anti")


def filter_new_keys(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is not in ``stored``. Keys must be unique within ``df``."""
    return _anti_join_stored(df, stored, df.select(key))


def deduplicate_new_rows(
    df: DataFrame, stored: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row, ordered by ``order_by``, for each key that is not in ``stored``."""
    return _anti_join_stored(
        deduplicate_by_key(df, key, order_by), stored, df.select(key).distinct()
    )
