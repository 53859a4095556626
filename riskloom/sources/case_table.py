"""Case table that supports concurrent writes from intake and analysts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from riskloom.operators.case_intake import OPENED_CASES
from riskloom.operators.case_updates import (
    UPDATE_VERSION_SCHEMA,
    with_null_update_versions,
)
from riskloom.sources.tables import Table

_ANALYST_UPDATE_COLUMNS = (
    "status",
    "analyst_notes",
    "updated_at",
    *UPDATE_VERSION_SCHEMA,
)


class CaseTable:
    """Merge-on-read case store with a separate table per writer to prevent lost updates.

    Intake writes cases to ``opened``. Cases modified by analysts are also stored in ``updated``.
    """

    def __init__(self, spark: SparkSession, location: str):
        opened_schema = {**OPENED_CASES, "withdrawn": "boolean"}
        self.opened = Table(
            spark,
            f"{location}/opened",
            opened_schema,
            ["case_id"],
            sort_by=["transaction_id"],
        )
        self.updated = Table(
            spark,
            f"{location}/updated",
            OPENED_CASES | UPDATE_VERSION_SCHEMA,
            ["case_id"],
        )

    def labels(self) -> list[str]:
        return self.opened.labels()

    def read(
        self, where: Column | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current cases, excluding withdrawn cases that no analyst has updated."""
        # Snapshot the updates first, so each one has a matching case in the later snapshot.
        updates_df = self.updated.read(where, matching)
        updates_df = updates_df.select(
            "case_id", struct(*_ANALYST_UPDATE_COLUMNS).alias("_work")
        )
        cases_df = with_null_update_versions(self.opened.read(where, matching)).join(
            updates_df, "case_id", "left"
        )
        merged_cols = {
            name: expr(f"if(_work IS NULL, {name}, _work.{name})")
            for name in _ANALYST_UPDATE_COLUMNS
        }
        retained_df = cases_df.filter("withdrawn IS NOT TRUE OR _work IS NOT NULL")
        return retained_df.withColumns(merged_cols).select(*self.updated.schema)
