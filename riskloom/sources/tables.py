"""Parquet output tables with atomic, idempotent writes.

Each write goes to a hidden staging directory, which is then renamed to
``commit=<number>.<kind>.<label>``. Readers therefore never see a partial write. A write whose label
is already committed is skipped, which makes retries and replayed micro-batches safe. Nothing is
overwritten or deleted. A table supports one writer at a time and requires a file system with
atomic directory renames.

For tables that serve lookups, consecutive small commits are compacted into sorted copies under
``_merged``, which reads use instead. A compacted copy replaces only the commits it was built from.
"""

import logging
import threading
import uuid
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, rank

from riskloom.operators.keys import filter_new_keys
from riskloom.schemas import Schema, to_ddl
from riskloom.session import scale_shuffle_partitions, materialize
from riskloom.sources.files import SharedPath

logger = logging.getLogger(__name__)

SEED_LABEL = "seed"

# Fan-in of each level of tiered compaction. Both the number of times a row is rewritten and the
# number of directories a read opens grow logarithmically with the number of commits.
COMMITS_PER_MERGE = 16

# Much of the data is IDs and JSON text, which Spark's default codec compresses poorly.
_COMPRESSION = "zstd"

_APPEND = "append"
_UPSERT = "upsert"
_SNAPSHOT = "snapshot"
_METADATA_FILE = "_note.json"
_MERGED = "_merged"


class _Commit(NamedTuple):
    """A committed write.

    A compacted commit takes its last source commit's number, and uses the first one's as its label.
    """

    number: str
    kind: str
    label: str
    is_merged: bool = False

    @property
    def first(self) -> int:
        return int(self.label if self.is_merged else self.number)

    @property
    def folder(self) -> str:
        return f"commit={self.number}.{self.kind}.{self.label}"


class Table:
    """An output table. Upserts require a ``key``.

    Seed data and compacted commits are sorted by ``sort_by`` (default: ``key``) for fast lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by or key)
        self._root = SharedPath(spark, location)
        self._numbering = threading.Lock()

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._commits(label))

    def create(self) -> None:
        """Create the table directory so that a stream can read from it before the first write."""
        self._root.make_folder()

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it has no commits yet.

        Columns missing from ``rows`` are filled with nulls.
        """
        if not self._commits():
            missing_columns = {
                name: lit(None) for name in self.schema.keys() - set(rows.columns)
            }
            self._write(
                _APPEND, SEED_LABEL, self._sorted(rows.withColumns(missing_columns))
            )

    def append(self, label: str, rows: DataFrame, metadata: dict | None = None) -> None:
        """Append rows, optionally storing a small metadata document with the commit."""
        self._write(_APPEND, label, rows, metadata)

    def missing(self, rows: DataFrame, id_column: str) -> DataFrame | None:
        """Return rows whose unique ``id_column`` is not in the table, or ``None`` if all exist."""
        if not self._commits():
            return rows
        new_df = materialize(filter_new_keys(rows, self.read(), id_column))
        return None if new_df.isEmpty() else new_df

    def append_missing(self, rows: DataFrame, id_column: str) -> None:
        """Append the rows whose unique ``id_column`` is not yet in the table."""
        new_df = self.missing(rows, id_column)
        if new_df is not None:
            self.append(generate_batch_label(), new_df)

    def upsert(self, label: str, rows: DataFrame) -> None:
        """Upsert ``rows``, superseding all earlier rows with the same key."""
        self._write(_UPSERT, label, rows)

    def snapshot(self, label: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(_SNAPSHOT, label, rows)

    def read(
        self, where: Column | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``where`` and semi-joined to ``matching``.

        Both are applied before deduplication, so they may only use columns that no upsert changes.
        """
        active_commits = self._live_commits()
        df = self._current(active_commits, where, matching)
        needs_dedup = len(active_commits) > 1 and any(
            commit.kind == _UPSERT for commit in active_commits
        )
        if needs_dedup and where is None and matching is None:
            return scale_shuffle_partitions(df, self._scan(active_commits).count())
        return df

    def unranked(self, where: Column | None = None) -> DataFrame:
        """Like ``read``, but without deduplication, so superseded rows may be included."""
        return self._scan(self._live_commits(), where).selectExpr(*self.schema)

    def every_version(self) -> DataFrame:
        """Return all rows ever written, including superseded versions."""
        return self._scan(self._commits()).selectExpr(*self.schema)

    def written_under(self, *labels: str) -> DataFrame:
        """Return the rows of the commits with these labels."""
        label_set = set(labels)
        commits = [commit for commit in self._commits() if commit.label in label_set]
        return self._scan(commits).selectExpr(*self.schema)

    def note(self, label: str) -> dict:
        """Return the metadata stored with the commit labeled ``label``."""
        (commit,) = self._commits(label)
        return (self._root / commit.folder).read_json(_METADATA_FILE)

    def _home(self, is_merged: bool) -> SharedPath:
        return self._root / _MERGED if is_merged else self._root

    def _commits(self, label: str = "*", is_merged: bool = False) -> list[_Commit]:
        dir_names = self._home(is_merged).names(f"commit=*.*.{label}")
        return [
            _Commit(*name.removeprefix("commit=").split("."), is_merged)
            for name in dir_names
        ]

    def _live_commits(self) -> list[_Commit]:
        """Return the commits back to the last snapshot, newest first, preferring compacted ones."""
        commits, active_commits = self._commits(), []
        compactions = self._commits(is_merged=True) if len(commits) > 2 else []
        widest_by_number = {
            compaction.number: compaction for compaction in reversed(compactions)
        }
        for commit in reversed(commits):
            if not active_commits or (
                active_commits[-1].kind != _SNAPSHOT
                and commit.first < active_commits[-1].first
            ):
                active_commits.append(widest_by_number.get(commit.number, commit))
        return active_commits

    def _current(
        self,
        live: list[_Commit],
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        upsert_commits = [commit for commit in live if commit.kind == _UPSERT]
        base_commits = [commit for commit in live if commit.kind != _UPSERT]
        if matching is None and upsert_commits and base_commits:
            # Deduplicate only the upserted rows to avoid sorting the bulk of the table.
            base_df = self._scan(base_commits, where)
            updates_df = self._newest(self._scan(upsert_commits, where))
            join_condition = expr(
                " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
            )
            unchanged_df = base_df.alias("old").join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            return unchanged_df.unionByName(updates_df).selectExpr(*self.schema)
        df = self._scan(live, where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if upsert_commits and len(live) > 1:
            df = self._newest(df)
        return df.selectExpr(*self.schema)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self._sort_by) if self._sort_by else rows

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("commit"))
        )
        return (
            versions_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )

    def _scan(
        self, commits: Collection[_Commit], where: Column | None = None
    ) -> DataFrame:
        schema = {**self.schema, "commit": "string"}
        dfs = []
        for is_merged, group in groupby(commits, lambda commit: commit.is_merged):
            base_path = str(self._home(is_merged))
            reader = self.spark.read.schema(to_ddl(schema)).option(
                "basePath", base_path
            )
            dfs.append(
                reader.parquet(*(f"{base_path}/{commit.folder}" for commit in group))
            )
        df = reduce(DataFrame.unionByName, dfs or [create_empty_df(self.spark, schema)])
        return df if where is None else df.filter(where)

    def _write(
        self, kind: str, label: str, rows: DataFrame, metadata: dict | None = None
    ) -> None:
        if not label.replace("-", "").isalnum():
            raise ValueError(f"label {label!r} may hold only letters, digits and '-'")
        if self.has(label):
            return
        staged = self._staged(rows)
        if metadata is not None:
            staged.write_json(_METADATA_FILE, metadata)
        # Writer threads may commit concurrently, and reads require unique commit numbers.
        with self._numbering:
            commit_number = max(
                (int(commit.number) + 1 for commit in self._commits()), default=0
            )
            self._publish(staged, _Commit(f"{commit_number:010d}", kind, label))
        if self._sort_by and commit_number and commit_number % COMMITS_PER_MERGE == 0:
            self._merge_up_to(commit_number)

    def _merge_up_to(self, last: int) -> None:
        span = COMMITS_PER_MERGE
        while last % (span * COMMITS_PER_MERGE) == 0:
            span *= COMMITS_PER_MERGE
        source_commits = [
            commit
            for commit in self._live_commits()
            if last - span < commit.first <= last
        ]
        if len(source_commits) > 1:
            kind = max(
                (commit.kind for commit in source_commits),
                key=(_APPEND, _UPSERT, _SNAPSHOT).index,
            )
            compacted_commit = _Commit(
                source_commits[0].number,
                kind,
                f"{source_commits[-1].first:010d}",
                is_merged=True,
            )
            self._home(is_merged=True).make_folder()
            self._publish(
                self._staged(self._sorted(self._current(source_commits))),
                compacted_commit,
            )

    def _staged(self, rows: DataFrame) -> SharedPath:
        staged = self._root.staging_child()
        writer = conform_to_schema(rows, self.schema).write
        writer.parquet(
            str(staged), partitionBy=self._partition_by, compression=_COMPRESSION
        )
        return staged

    def _publish(self, staged: SharedPath, commit: _Commit) -> None:
        target = self._home(commit.is_merged) / commit.folder
        staged.publish_as(target)
        logger.info("wrote %s", target)


def generate_batch_label() -> str:
    """Generate a unique commit label for a batch run that does its own deduplication."""
    return f"run-{uuid.uuid4().hex[:16]}"


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the schema's types."""
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        f"CAST(NULL AS {data_type}) `{name}`" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_columns).limit(0)
