"""An append-only, date-partitioned table with small-file compaction."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    input_file_block_length,
    input_file_block_start,
    input_file_name,
    lit,
    pmod,
)

from riskloom.functions.clock import utc_date
from riskloom.schemas import Schema, to_ddl
from riskloom.sources.files import SharedPath
from riskloom.sources.tables import Table

DATE_PARTITION_COLUMN = "log_date"
TARGET_FILE_BYTES = 128 << 20

_MANIFEST_FILE = "_contents.json"


def get_file_stats_by_date(df: DataFrame) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each date partition."""
    splits_df = df.select(
        DATE_PARTITION_COLUMN,
        input_file_name().alias("file"),
        input_file_block_start().alias("start"),
        input_file_block_length().alias("bytes"),
    )
    aggregates = count_distinct("file").alias("files"), F.sum("bytes").alias("bytes")
    return splits_df.distinct().groupBy(DATE_PARTITION_COLUMN).agg(*aggregates)


def _repartition_for_compaction(df: DataFrame, target_bytes: int) -> DataFrame:
    """Repartition to one partition per output file. Collects only one row per date."""
    date_stats = get_file_stats_by_date(df).collect()
    file_counts = [
        min(math.ceil(size / target_bytes), num_files)
        for _, num_files, size in date_stats
    ]
    layout = zip(
        (row[DATE_PARTITION_COLUMN] for row in date_stats),
        accumulate(file_counts),
        file_counts,
        strict=True,
    )
    layout_df = df.sparkSession.createDataFrame(
        layout, "_date date, _end int, _files int"
    )
    joined_df = df.join(
        broadcast(layout_df), col(DATE_PARTITION_COLUMN).eqNullSafe(col("_date"))
    )
    partition_id = col("_end") - 1 - pmod(F.hash(*df.columns), col("_files"))
    return joined_df.repartitionById(max(sum(file_counts), 1), partition_id).select(
        *df.columns
    )


class DatePartitionedLog:
    """A log partitioned by the UTC date of ``time_column`` into ``log_date=<date>`` directories.

    Compaction rewrites whole partitions into a hidden directory, which is published by an atomic
    rename along with a manifest of the appends it covers. It never modifies an append, so it can
    run concurrently with the writer.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: Schema, time_column: str
    ):
        self.appends = Table(
            spark,
            location,
            {**schema, DATE_PARTITION_COLUMN: "date"},
            partition_by=[DATE_PARTITION_COLUMN],
        )
        self._time_column = time_column
        self._compactions = SharedPath(spark, location) / "_compacted"

    def labels(self) -> list[str]:
        return self.appends.labels()

    def seed(self, df: DataFrame) -> None:
        self.appends.seed(self._by_date(df))

    def append(self, label: str, df: DataFrame) -> None:
        self.appends.append(label, self._by_date(df))

    def read(self) -> DataFrame:
        """Return every row exactly once. Filters on ``log_date`` prune partitions."""
        manifest = self._contents()
        return self._rows(manifest["folders"], self.labels()[manifest["appends"] :])

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite each partition with new rows into the fewest files of about ``target_bytes``."""
        manifest = self._contents()
        pending_labels = self.labels()[manifest["appends"] :]
        if not pending_labels:
            return
        dates = [
            day
            for (day,) in self._rows({}, pending_labels)
            .select(DATE_PARTITION_COLUMN)
            .distinct()
            .collect()
        ]
        is_affected = col(DATE_PARTITION_COLUMN).isin(dates) | (
            col(DATE_PARTITION_COLUMN).isNull() & lit(None in dates)
        )
        affected_df = self._rows(manifest["folders"], pending_labels).filter(
            is_affected
        )
        staging_dir = self._compactions.staging_child()
        _repartition_for_compaction(affected_df, target_bytes).write.parquet(
            str(staging_dir), partitionBy=DATE_PARTITION_COLUMN
        )

        num_compacted = manifest["appends"] + len(pending_labels)
        compaction_dir = f"appends={num_compacted:010d}"
        compaction_by_partition = manifest["folders"] | dict.fromkeys(
            staging_dir.names(f"{DATE_PARTITION_COLUMN}=*"), compaction_dir
        )
        staging_dir.write_json(
            _MANIFEST_FILE,
            {"appends": num_compacted, "folders": compaction_by_partition},
        )
        staging_dir.publish_as(self._compactions / compaction_dir)

    def _by_date(self, df: DataFrame) -> DataFrame:
        # Unlike repartition, rebalance splits a skewed date across multiple tasks.
        return df.withColumn(DATE_PARTITION_COLUMN, utc_date(self._time_column)).hint(
            "rebalance", DATE_PARTITION_COLUMN
        )

    def _contents(self) -> dict:
        """Return the latest manifest: the compacted append count and each partition's directory."""
        for latest in self._compactions.names("appends=*")[-1:]:
            return (self._compactions / latest).read_json(_MANIFEST_FILE)
        return {"appends": 0, "folders": {}}

    def _rows(
        self, compaction_by_partition: dict[str, str], labels: list[str]
    ) -> DataFrame:
        appended_df = self.appends.written_under(*labels)
        if not compaction_by_partition:
            return appended_df
        reader = self.appends.spark.read.schema(to_ddl(self.appends.schema))
        paths = (
            f"{self._compactions}/{compaction_dir}/{partition}"
            for partition, compaction_dir in compaction_by_partition.items()
        )
        compacted_df = reader.option("basePath", str(self._compactions)).parquet(*paths)
        return compacted_df.select(*appended_df.columns).unionByName(appended_df)
