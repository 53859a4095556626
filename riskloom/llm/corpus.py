"""The document DataFrame wrapper and Spark utilities shared by the operators."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from riskloom.functions.evaluation import prevent_recomputation
from riskloom.llm.arrays import CHUNK_BYTES, iter_chunks
from riskloom.session import create_scratch_dir

# Per-row size in addition to the text, so that a bucket of empty texts is also bounded.
ROW_OVERHEAD_BYTES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CORE_COLUMN_TYPES = {"doc_id": "bigint", "text": "string"}


class Corpus:
    """Documents with a ``text`` column and, for cross-document operators, an integer ``doc_id``.

    These rules hold for every operator:

    - Each row is a separate document, even if it duplicates another row or its id.
    - Documents are ordered by ``doc_id`` with nulls last, and ties are broken by a hash of the
      text. The order of identical rows is arbitrary.
    - Null text is treated as empty, and an empty input produces an empty result.
    - Other columns pass through regardless of name, except that a result column replaces any
      input column with the same name (case-insensitive).

    In ``rows``, ``doc_id``, ``text`` and the columns in ``using`` keep their names. All others
    get positional aliases to avoid collisions with intermediate columns.
    """

    def __init__(self, documents: DataFrame, using: tuple[str, ...] = ()):
        self.spark = documents.sparkSession
        self._names = documents.columns
        self._slots = [f"_column{index}" for index in range(len(self._names))]
        for name in {*_CORE_COLUMN_TYPES, *using} & set(self._names):
            self._slots[self._names.index(name)] = name
        casts = {
            name: col(name).cast(dtype) for name, dtype in _CORE_COLUMN_TYPES.items()
        }
        applicable_casts = {
            name: column for name, column in casts.items() if name in self._slots
        }
        self.rows = documents.toDF(*self._slots).withColumns(applicable_casts)

    @cached_property
    def _counts(self) -> tuple[int, int]:
        return tuple(self.rows.agg(count("*"), count_distinct("doc_id")).first())

    @property
    def size(self) -> int:
        """The number of documents."""
        return self._counts[0]

    @property
    def has_unique_ids(self) -> bool:
        """Whether every ``doc_id`` is non-null and unique."""
        return self._counts[0] == self._counts[1]

    @cached_property
    def weight(self) -> int:
        """The total text size in bytes, plus ``ROW_OVERHEAD_BYTES`` per document."""
        row_bytes = (
            coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
        )
        return self.rows.agg(F.sum(row_bytes)).first()[0] or 0

    @cached_property
    def keyed(self) -> DataFrame:
        """``rows`` with a unique ``key`` column that increases in document order.

        The key is ``doc_id``, or a generated surrogate key if any id is duplicated or null.
        """
        if self.has_unique_ids:
            return self.rows.withColumn("key", col("doc_id"))
        # Using a temporary row id as a tiebreaker spreads identical rows across range partitions.
        indexed_df = checkpoint_phase(
            self.rows.withColumn("key", monotonically_increasing_id())
        )
        sorted_df = indexed_df.orderBy(
            asc_nulls_last("doc_id"), xxhash64("text"), "key"
        )
        return checkpoint_phase(
            sorted_df.withColumn("key", monotonically_increasing_id())
        )

    @property
    def texts(self) -> DataFrame:
        return self.keyed.select("key", "text")

    def buckets(self, bucket_bytes: int) -> int:
        """Return the number of buckets of size ``bucket_bytes`` needed to hold the corpus."""
        return max(1, math.ceil(self.weight / bucket_bytes))

    def result(self, df: DataFrame, **new_columns: Column | str) -> DataFrame:
        """Select the input columns from ``df`` under their original names, plus ``new_columns``."""
        pending = {
            name: (col(value) if isinstance(value, str) else value).alias(name)
            for name, value in new_columns.items()
        }
        columns = []
        for internal_name, name in zip(self._slots, self._names, strict=True):
            if name.lower() not in new_columns:
                columns.append(col(internal_name).alias(name))
            elif name.lower() in pending:
                columns.append(pending.pop(name.lower()))
        return df.select(*columns, *pending.values())


def hash_bucket(num_buckets: int, seed: int = 0) -> Column:
    """Assign documents uniformly to buckets using a seeded hash of ``key``."""
    return pmod(xxhash64(lit(seed), "key"), lit(num_buckets)).cast("int")


def sort_deterministically(keyed_df: DataFrame) -> DataFrame:
    """Sort each partition by ``key``, before a step that routes rows based on their neighbours.

    This ensures a task retried after executor loss sends every row to the same partition.
    """
    return keyed_df.sortWithinPartitions("key")


def with_arrow_result(
    df: DataFrame,
    func: Callable[..., pa.Array],
    input_cols: list[str],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add a ``computed`` column by applying ``func`` to Arrow arrays of ``input_cols``.

    Each call receives about ``chunk_bytes`` of the first input column. Columns not in
    ``input_cols`` stay in the JVM.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch.field(0), chunk_bytes):
                yield func(*chunk.flatten())

    computed = arrow_udf(apply, result_type)(struct(*input_cols))
    return prevent_recomputation(df.withColumn("computed", computed), "computed")


def with_spans(df: DataFrame, spans_df: DataFrame, how: str = "left") -> DataFrame:
    """Join each row to its list of (start, end) ``spans`` on ``key``.

    The size of each list is bounded by the length of the row's text.
    """
    span_list = collect_list(struct("start", "end")).alias("spans")
    return df.join(spans_df.groupBy("key").agg(span_list), "key", how)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each action ends, rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_phase(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared scratch storage and delete its upstream shuffle files.

    Executor loss then only recomputes the current phase, and shuffle files don't accumulate on
    disk across phases.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
