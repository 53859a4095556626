"""Skew-resistant window functions and joins.

A hot key, such as a pooled account, a shared device or a frequently edited case, would send all
its rows to one task. These helpers detect hot keys by sampling and shard or salt only those keys.
Sampling affects partitioning, never the result.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

SHARD_COLUMN = "_shard"

# Session config: keys with fewer rows than this are never sharded or salted.
MIN_SHARD_ROWS_SETTING = "spark.riskloom.minShardRows"
DEFAULT_MIN_SHARD_ROWS = 512

SHARDS_PER_PARTITION = 4
MAX_SHARDS = 32_768
SAMPLES_PER_SHARD = 32


def _sample_rows(df: DataFrame) -> tuple[DataFrame | None, int]:
    """Return a sample of ``df`` and the number of sampled rows that represent one full shard.

    The sample is capped at about ``MAX_SHARDS * SAMPLES_PER_SHARD`` rows regardless of input size,
    and is ``None`` if all rows fit in one shard.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    row_count = df.count()
    rows_per_shard = max(
        int(spark.conf.get(MIN_SHARD_ROWS_SETTING, str(DEFAULT_MIN_SHARD_ROWS))),
        math.ceil(row_count / min(SHARDS_PER_PARTITION * num_partitions, MAX_SHARDS)),
    )
    samples_per_shard = min(SAMPLES_PER_SHARD, rows_per_shard)
    return (
        df.sample(samples_per_shard / rows_per_shard, seed=0)
        if row_count > rows_per_shard
        else None
    ), samples_per_shard


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _build_key_hash_filter(keys: Sequence[str], hashes: set[int]) -> Column:
    hash_literals = ", ".join(f"{value}L" for value in sorted(hashes))
    return (
        F.expr(f"{_key_hash_sql(keys)} IN ({hash_literals})") if hashes else lit(False)
    )


@dataclass(frozen=True)
class OrderedShards:
    """Range-partitions the ordered rows of each hot key into shards of similar size.

    Shard 0 holds a hot key's first range and all rows of other keys; later ranges get increasing
    shard IDs. A window partitioned by key and shard then needs only aggregates of the preceding
    shards. If ``keys`` is empty, the whole table is treated as one ordered group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple, ...]
    cut_type: str

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedShards":
        """Choose shard boundaries by counting and sampling ``df``, which should be cheap to scan.

        ``keys`` and the numeric ``order_by`` columns must be non-null. At most about
        ``MAX_SHARDS`` boundaries, each a small numeric tuple, are collected to the driver.
        """
        fields = [f"c{index}" for index in range(len(order_by) + 1)]
        sort_keys = df.selectExpr(_key_hash_sql(keys), *order_by).toDF(*fields)
        sample, samples_per_shard = _sample_rows(sort_keys)
        boundaries = []
        if sample is not None:
            row_number = F.row_number().over(
                Window.partitionBy(fields[0]).orderBy(*fields[1:])
            )
            boundary_rows = sample.withColumn("place", row_number).filter(
                f"place % {samples_per_shard} = 0"
            )
            boundaries = sorted(
                {tuple(row) for row in boundary_rows.drop("place").collect()}
            )
        return cls(
            tuple(keys),
            tuple(order_by),
            tuple(boundaries),
            sort_keys.schema.simpleString(),
        )

    def is_cut(self) -> Column:
        """Return whether a row's key is split across multiple shards."""
        return _build_key_hash_filter(
            self.keys, {boundary[0] for boundary in self.cuts}
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SHARD_COLUMN`` using a binary search over the shard boundaries."""
        if not self.cuts:
            return df.withColumn(SHARD_COLUMN, lit(0))
        boundaries_json = json.dumps(
            [
                {f"c{i}": value for i, value in enumerate(boundary)}
                for boundary in self.cuts
            ]
        )
        boundaries_sql = f"from_json('{boundaries_json}', 'array<{self.cut_type}>')"
        sort_exprs = (_key_hash_sql(self.keys), *self.order)
        sort_key_sql = ", ".join(
            f"{expr} AS c{index}" for index, expr in enumerate(sort_exprs)
        )
        steps = ", ".join(
            str(2**bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        search_sql = f"""aggregate(
            array({steps}), 0,
            (passed, step) ->
                if(get({boundaries_sql}, passed + step - 1) <= struct({sort_key_sql}), passed + step, passed),
            passed -> if(get({boundaries_sql}, passed - 1).c0 = {sort_exprs[0]}, passed, 0))"""
        return df.withColumn(
            SHARD_COLUMN, when(self.is_cut(), F.expr(search_sql)).otherwise(0)
        )

    def look_back(
        self,
        df: DataFrame,
        sums: Mapping[str, str] | None = None,
        latest: Mapping[str, str] | None = None,
        highest: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running aggregates over each key's preceding rows, excluding the current row.

        Each mapping is from output column name to SQL expression: ``sums`` computes its sum (0 for
        the first row), ``latest`` its last non-null value and ``highest`` its maximum.
        """
        sums, latest, highest = sums or {}, latest or {}, highest or {}
        shard_keys = [*self.keys, SHARD_COLUMN]

        def build_running_aggregates(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_by).orderBy(*order_by)
            window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                **{name: coalesce(F.sum(name).over(window), lit(0)) for name in sums},
                **{name: last(name, ignorenulls=True).over(window) for name in latest},
                **{name: F.max(name).over(window) for name in highest},
            }

        value_columns = {
            name: F.expr(expr) for name, expr in {**sums, **latest, **highest}.items()
        }
        df = self.assign(df).withColumns({**value_columns, "_is_input": lit(True)})
        if self.cuts:
            sort_key = struct(*self.order)
            shard_aggregates = (
                df.filter(self.is_cut())
                .groupBy(*shard_keys)
                .agg(
                    *(F.sum(name).alias(name) for name in sums),
                    *(F.max(name).alias(name) for name in highest),
                    *(
                        max_by(name, when(isnotnull(name), sort_key)).alias(name)
                        for name in latest
                    ),
                )
            )
            # Seed each shard with one row that aggregates the preceding shards. Its order columns
            # are null, so it sorts first.
            seed_rows = shard_aggregates.withColumns(
                build_running_aggregates(self.keys, [SHARD_COLUMN])
            )
            df = df.unionByName(seed_rows, allowMissingColumns=True)
        windowed = df.withColumns(build_running_aggregates(shard_keys, self.order))
        return windowed.filter("_is_input").drop("_is_input", SHARD_COLUMN)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hot keys, grouped by the number of salt buckets each key needs."""

    by_shares: Mapping[int, set[int]]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys by counting and sampling ``df``, which should be cheap to scan."""
        sample, samples_per_shard = _sample_rows(
            df.selectExpr(f"{_key_hash_sql([key])} AS hash")
        )
        hashes_by_bucket_count = defaultdict(set)
        if sample is not None:
            hot_key_counts = (
                sample.groupBy("hash").count().filter(f"count > {samples_per_shard}")
            )
            for key_hash, sample_count in hot_key_counts.collect():
                hashes_by_bucket_count[
                    2 ** math.ceil(math.log2(sample_count / samples_per_shard))
                ].add(key_hash)
        return cls(hashes_by_bucket_count)

    def lookup(
        self, df: DataFrame, lookup_table: DataFrame, key: str, spread_by: str
    ) -> DataFrame:
        """Left-join ``lookup_table``, which must have one row per ``key``.

        Rows with a hot key are salted with a hash of ``spread_by``, and the matching
        ``lookup_table`` row is replicated to every salt bucket.
        """
        if not self.by_shares:
            return df.join(lookup_table, key, "left")
        bucket_cases = (
            when(_build_key_hash_filter([key], hashes), n)
            for n, hashes in self.by_shares.items()
        )
        num_buckets = coalesce(*bucket_cases, lit(1)).cast("bigint")
        salted = df.withColumn("_salt", pmod(xxhash64(spread_by), num_buckets))
        replicated = lookup_table.withColumn(
            "_salt", explode(sequence(lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def lookup(
    df: DataFrame,
    lookup_table: DataFrame,
    key: str,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_table``, which must have one row per ``key``, salting hot keys in ``df``.

    If ``df`` is expensive to scan, pass ``key_source`` to detect hot keys from it instead.
    """
    hot_keys = HotKeys.find(df if key_source is None else key_source, key)
    return hot_keys.lookup(df, lookup_table, key, spread_by)
