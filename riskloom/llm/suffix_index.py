"""An incremental suffix array index, stored as levels of exponentially increasing size.

Each new batch gets its own suffix array, which is sort-merge joined with the existing levels to
find shared suffixes. Levels hold 1, 2, 4, ... batches, and two levels of equal size are compacted
into one. A batch is therefore joined with at most log2(batches) levels and rewritten at most that
many times (the logarithmic method of Bentley and Saxe).

The arrays are sparse: they contain only suffixes that start at a minimiser, sorted by a
fixed-length prefix (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015).
Identical long substrings share a minimiser, so no match is missed. Each level is a bucketed, sorted
Parquet table, which lets Spark join and merge levels bucket by bucket without a shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    inline,
    lead,
    row_number,
    struct,
)

from riskloom.llm.arrays import extract_slices, flatten_bytes, iter_text_chunks
from riskloom.llm.corpus import sort_deterministically, releasing_shuffles
from riskloom.llm.minimisers import Minimisers
from riskloom.session import cached
from riskloom.sources.files import SharedPath

MATCH_BYTES = 200
SORT_DEPTH = 48

# Chunk size for the map-side combine, which deduplicates strings before the shuffle.
COMBINE_CHUNK_BYTES = 4 << 20

# A suffix's location: its document key, and the byte range covering all long substrings whose
# minimiser is at the start of that suffix.
_LOCATION_SCHEMA = "key bigint, start int, length int"
_LOCATION_COLUMNS = ("key", "start", "length")
_SETTINGS_FILE = "index.json"


def null_out_duplicates(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the strings with all but first occurrences nulled, and a mask of non-unique ones."""
    codes = strings.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return pc.if_else(is_first, strings, None), np.bincount(codes)[codes] > 1


def _sample_suffixes(
    minimisers: Minimisers, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, COMBINE_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["text"])
        runs = minimisers.runs(data, offsets)
        prefixes = extract_slices(
            data, runs.minimiser_start, runs.minimiser_start + minimisers.gram
        )
        suffixes, has_duplicate = null_out_duplicates(prefixes)
        columns = {
            "suffix": suffixes,
            "matched": has_duplicate | runs.periodic,
            "key": chunk["key"].take(runs.text),
            "start": (runs.start - offsets[runs.text]).astype(np.int32),
            "length": (runs.end - runs.start).astype(np.int32),
        }
        yield pa.record_batch(columns)


def merge_scan(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Return the previously unreported locations of suffixes present in both levels."""
    joined_df = newer.alias("new").hint("merge").join(older.alias("old"), "suffix")
    locations = (
        struct(*(f"{side}.{name}" for name in _LOCATION_COLUMNS))
        for side in ("new", "old")
    )
    return joined_df.select(inline(array(*locations))).filter("key IS NOT NULL")


def merge_levels(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two levels. Shared suffixes get a null location, as a scan already reported them."""
    joined_df = newer.alias("new").hint("merge")
    joined_df = joined_df.join(
        older.alias("old"), expr("new.suffix = old.suffix"), "full"
    )
    location_exprs = (
        f"CASE WHEN old.suffix IS NULL THEN new.{name} WHEN new.suffix IS NULL THEN old.{name} END"
        f" AS {name}"
        for name in _LOCATION_COLUMNS
    )
    return joined_df.selectExpr(
        "coalesce(new.suffix, old.suffix) AS suffix", *location_exprs
    )


class SuffixIndex:
    """An append-only suffix index in a shared folder. Concurrent writers are not supported.

    Each level has one row per distinct suffix. The location is null once the suffix has matched.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = SharedPath(spark, folder)
        settings = self._root.read_json(_SETTINGS_FILE)
        self.sections = settings["sections"]
        self.match_bytes = settings["match_bytes"]
        self.minimisers = Minimisers(self.match_bytes, settings["depth"])

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        sections: int,
        match_bytes: int = MATCH_BYTES,
    ) -> "SuffixIndex":
        """Create an empty index with ``sections`` buckets per level, each processed by one task."""
        depth = min(SORT_DEPTH, (match_bytes + 1) // 2)
        settings = {"sections": sections, "match_bytes": match_bytes, "depth": depth}
        SharedPath(spark, folder).write_json(_SETTINGS_FILE, settings)
        return cls(spark, folder)

    @property
    def batches(self) -> int:
        return len(self._root.names("batch-*"))

    def levels(self) -> list[DataFrame]:
        """Return the levels, largest first: one for each set bit in the batch count."""
        num_batches = self.batches
        sizes = (
            1 << bit
            for bit in reversed(range(num_batches.bit_length()))
            if num_batches >> bit & 1
        )
        return [self._level(num_batches & -2 * size, size) for size in sizes]

    def matches(self) -> DataFrame:
        """Return the byte spans (``key``, ``start``, ``end``) around all duplicate suffixes.

        Every repeated substring of ``match_bytes`` bytes is contained in one of these spans.
        """
        paths = [
            f"{self._root}/{batch}/matches" for batch in self._root.names("batch-*")
        ]
        locations_df = self._spark.read.schema(_LOCATION_SCHEMA).parquet(*paths)
        return locations_df.selectExpr("key", "start", "start + length AS end")

    def add(self, texts: DataFrame) -> None:
        """Atomically index a batch of ``text`` rows, whose bigint ``key`` values must be new."""
        staging_dir = self._root.staging_child()
        batch_id = self.batches
        with cached(self._scan_batch(texts)) as scanned_df:
            location_exprs = (
                f"if(matched, NULL, {name}) AS {name}" for name in _LOCATION_COLUMNS
            )
            self._write(
                scanned_df.filter("leads").selectExpr("suffix", *location_exprs),
                staging_dir / "level",
            )
            new_level_df = self._read(staging_dir / "level")
            match_dfs = [scanned_df.filter("matched").select(*_LOCATION_COLUMNS)]
            match_dfs += [
                merge_scan(new_level_df, level_df) for level_df in self.levels()
            ]
            with releasing_shuffles(self._spark):
                reduce(DataFrame.unionByName, match_dfs).write.parquet(
                    str(staging_dir / "matches")
                )
        staging_dir.publish_as(self._root / f"batch-{batch_id}")

    def _scan_batch(self, texts: DataFrame) -> DataFrame:
        """Partition and sort a batch's suffixes, and flag duplicates within the batch."""
        sample_fn = partial(_sample_suffixes, self.minimisers)
        suffixes_df = sort_deterministically(texts.select("key", "text"))
        suffixes_df = suffixes_df.mapInArrow(
            sample_fn, f"suffix binary, matched boolean, {_LOCATION_SCHEMA}"
        )
        # Duplicates nulled by the map-side combine only carry a location, so partition them by it.
        partition_key = expr("coalesce(suffix, binary(concat(key, ' ', start)))")
        window = Window.partitionBy("route").orderBy(asc_nulls_last("suffix"))
        is_first = row_number().over(window) == 1
        is_last = lead("key").over(window).isNull()
        flag_columns = {
            "leads": is_first & col("suffix").isNotNull(),
            "matched": col("matched") | ~(is_first & is_last),
        }
        partitioned_df = suffixes_df.withColumn("route", partition_key).repartition(
            self.sections, "route"
        )
        return partitioned_df.withColumns(flag_columns).drop("route")

    def _level(self, first_batch: int, size: int) -> DataFrame:
        """Read the level of ``size`` batches from ``first_batch``, merging its halves on demand."""
        if size == 1:
            return self._read(self._root / f"batch-{first_batch}" / "level")
        folder = self._root / f"level-{first_batch}-{size}"
        half = size // 2
        if not folder.exists():
            staging_dir = self._root.staging_child()
            halves = self._level(first_batch + half, half), self._level(
                first_batch, half
            )
            self._write(merge_levels(*halves), staging_dir)
            staging_dir.publish_as(folder)
        return self._read(folder)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as Spark supports bucketing only for catalog tables."""
        name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, level_df: DataFrame, folder: SharedPath) -> None:
        writer = level_df.write.bucketBy(self.sections, "suffix").sortBy("suffix")
        with self._table_name() as name:
            writer.saveAsTable(
                name, format="parquet", path=str(folder), compression="zstd"
            )

    def _read(self, folder: SharedPath) -> DataFrame:
        with self._table_name() as name:
            self._spark.sql(
                f"""CREATE TABLE {name} (suffix binary, {_LOCATION_SCHEMA}) USING parquet
                CLUSTERED BY (suffix) SORTED BY (suffix) INTO {self.sections} BUCKETS
                LOCATION {{folder}}""",
                folder=str(folder),
            )
            return self._spark.table(name)
