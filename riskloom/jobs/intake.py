"""Jobs that ingest raw messages and enrich requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.operators import enrichment, validation
from riskloom.schemas import (
    ACCOUNT_PROFILE_SCHEMA,
    PUBLISHED_MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)
from riskloom.session import cached, run_concurrently
from riskloom.sources.inputs import repartition_small_input, read_input
from riskloom.sources.tables import Table

ENRICHED_REQUESTS = {
    **REQUEST_SCHEMA,
    "merchant_risk_level": "string",
    "country_risk_level": "string",
    **ACCOUNT_PROFILE_SCHEMA,
    "has_profile": "boolean",
    "enriched_at": "timestamp",
}


def _append_messages(table: Table, df: DataFrame, label: str | None) -> None:
    """Append a micro-batch under ``label``, or only new message ids if no label is given."""
    if label:
        table.append(label, df)
    else:
        table.append_missing(df, "message_id")


class Ingestion:
    """Routes raw messages to the typed ``transactions`` table or to ``invalid_messages``."""

    def __init__(self, spark: SparkSession, output: str):
        self.valid = Table(spark, f"{output}/transactions", validation.INGESTED)
        self.invalid = Table(
            spark, f"{output}/invalid_messages", validation.QUARANTINED
        )

    def write(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Write a micro-batch under ``label``, or only new messages if no label is given."""
        payload_if_invalid = expr("if(faults != '', payload, NULL)")
        checked_df = validation.check_messages(messages_df).withColumn(
            "payload", payload_if_invalid
        )
        with cached(checked_df):
            run_concurrently(
                self.valid.spark,
                lambda: _append_messages(
                    self.valid, validation.valid_transactions(checked_df), label
                ),
                lambda: _append_messages(
                    self.invalid, validation.invalid_messages(checked_df), label
                ),
            )


class Enrichment:
    """Routes messages to the ``enriched_messages`` topic or to ``unenriched_messages``."""

    def __init__(self, spark: SparkSession, output: str):
        self.topic = Table(
            spark, f"{output}/enriched_messages", PUBLISHED_MESSAGE_SCHEMA
        )
        self.failed = Table(
            spark, f"{output}/unenriched_messages", validation.QUARANTINED
        )

    def write(self, enriched_df: DataFrame, label: str | None = None) -> None:
        """Write the result of ``enrich_messages``."""
        with cached(enriched_df):
            run_concurrently(
                self.topic.spark,
                lambda: _append_messages(
                    self.topic, enrichment.build_enriched_payloads(enriched_df), label
                ),
                lambda: _append_messages(
                    self.failed, enrichment.get_failed_messages(enriched_df), label
                ),
            )


def ingest(spark: SparkSession, messages: str, output: str) -> Ingestion:
    """Validate raw JSON messages, load valid ones into a typed table and quarantine the rest."""
    ingestion = Ingestion(spark, output)
    ingestion.write(
        repartition_small_input(read_input(spark, "txn_messages", messages))
    )
    return ingestion


def enrich(
    spark: SparkSession, requests: str, output: str, profiles: str | None = None
) -> Table:
    """Write requests enriched with merchant, country and account risk attributes."""
    table = Table(spark, f"{output}/enriched_requests", ENRICHED_REQUESTS)
    enriched_df = enrichment.enrich_requests(
        repartition_small_input(read_input(spark, "txn_requests", requests)),
        read_input(spark, "account_profiles", profiles),
    )
    table.append_missing(enriched_df, "request_id")
    return table
