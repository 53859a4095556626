"""File-based topics: append-only directories of Parquet files, read as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.schemas import Schema, to_ddl

# Session config for the approximate input size of a micro-batch when processing a backlog.
BATCH_BYTES_SETTING = "spark.riskloom.maxBatchBytes"
DEFAULT_BATCH_BYTES = 4 << 30


def read_topic(
    spark: SparkSession, location: str, schema: Schema, whole_deliveries: bool = False
) -> DataFrame:
    """Read a file-based topic as a stream, rate-limited to bound the micro-batch size.

    Files published together are unordered, so rate limiting may deliver messages out of order.
    Jobs that keep the first message per key should set ``whole_deliveries``, which disables the
    limit and reads all available files in one micro-batch.
    """
    reader = spark.readStream.schema(to_ddl(schema))
    if not whole_deliveries:
        max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(location, recursiveFileLookup=True)


def with_arrival_time(topic_df: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the wall-clock time at which the row's file was written to the topic."""
    return topic_df.withColumn("arrived_at", col("_metadata.file_modification_time"))
