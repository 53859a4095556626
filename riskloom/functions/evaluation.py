"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import DataFrame


def prevent_recomputation(df: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters from recomputing the given columns.

    Catalyst inlines a column's expression into every filter that references it, which would repeat
    a JSON parse or a whole rule set each time. A generator acts as a predicate pushdown barrier.
    """
    other_cols = (f"`{name}`" for name in df.columns if name not in col_names)
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(col_names)})))")
