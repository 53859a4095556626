"""Relays between Kafka and file-based topics. Requires Spark's Kafka connector on the classpath.

The jobs themselves read and write only file-based topics, which gives them exactly-once
publishing. Delivery to Kafka is at-least-once.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import PUBLISHED_MESSAGE_SCHEMA, RAW_MESSAGE_SCHEMA, Schema
from riskloom.sources.tables import Table
from riskloom.sources.topics import read_topic
from riskloom.streaming.runner import run_stream

MAX_KAFKA_PARTITIONS = 2**16


def from_kafka_records(records_df: DataFrame, schema: Schema) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase within each partition."""
    message_id_expr = f"offset * {MAX_KAFKA_PARTITIONS} + partition"
    return records_df.selectExpr(message_id_expr, "timestamp", "string(value)").toDF(
        *schema
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records."""
    return messages.selectExpr("binary(payload) AS value")


def relay_from_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str,
    output: str,
    scored: bool = False,
    skip_backlog: bool = False,
    every: str | None = None,
) -> Table:
    """Copy raw or scored JSON messages from a Kafka topic to a file-based topic."""
    if scored:
        table = Table(spark, f"{output}/scored_messages", PUBLISHED_MESSAGE_SCHEMA)
    else:
        table = Table(spark, f"{output}/txn_messages", RAW_MESSAGE_SCHEMA)
    records_df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest" if skip_backlog else "earliest")
        .load()
    )
    query_name = "scored-from-kafka" if scored else "raw-from-kafka"
    run_stream(
        from_kafka_records(records_df, table.schema),
        query_name,
        output,
        table.append,
        every,
    )
    return table


def relay_to_kafka(
    spark: SparkSession,
    messages: str,
    brokers: str,
    topic: str,
    output: str,
    every: str | None = None,
) -> None:
    """Publish a file-based topic's messages to Kafka, checkpointing under ``output``."""

    def write_batch(_label: str, batch_df: DataFrame) -> None:
        writer = batch_df.write.format("kafka").option(
            "kafka.bootstrap.servers", brokers
        )
        writer.option("topic", topic).save()

    records_df = to_kafka_records(read_topic(spark, messages, PUBLISHED_MESSAGE_SCHEMA))
    run_stream(records_df, f"to-kafka-{topic}", output, write_batch, every)
