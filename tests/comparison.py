"""DataFrame comparison helpers that ignore row order and tolerate floating-point error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, col_name: str, by: str) -> list:
    """Return the values of ``col_name``, sorted by the ``by`` column."""
    return [row[col_name] for row in sorted(collect_rows(df), key=lambda row: row[by])]


def run_duckdb_query(sql: str, data_dir) -> list[dict]:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(value) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.4f}"
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return "|".join(map(_sort_key, value))
    return repr(value)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _values_equal(list(actual.items()), list(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, checking column order but ignoring row order."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"
    assert len(actual) == len(expected)
