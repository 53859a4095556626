"""Streaming job that maintains the outcome of every disputed payment."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.chargebacks import (
    DISPUTE_SCHEMA,
    OUTCOME_SCHEMA,
    PAYMENT_SCHEMA,
    notices_to_disputes,
    get_earliest_requests,
    merge_disputes,
    match_payments,
    validate_notices,
)
from riskloom.operators.keys import filter_new_keys, build_key_filter
from riskloom.schemas import CHARGEBACK_SCHEMA, REQUEST_SCHEMA
from riskloom.session import cached, run_concurrently
from riskloom.sources.tables import Table
from riskloom.sources.topics import read_topic
from riskloom.streaming.runner import run_stream


class DisputeTracker:
    """Maintains ``dispute_outcomes``, persisting all notices and payments so state never expires.

    A watermarked stream-stream join would evict a request before its notice arrived.
    """

    def __init__(self, spark: SparkSession, output: str):
        notice_key = ["notice_id"]
        payment_key = ["transaction_id"]
        quarantine_schema = {**CHARGEBACK_SCHEMA, "reason": "string"}
        self.notices = Table(
            spark, f"{output}/valid_notices", CHARGEBACK_SCHEMA, sort_by=notice_key
        )
        self.invalid = Table(
            spark, f"{output}/invalid_notices", quarantine_schema, sort_by=notice_key
        )
        self.payments = Table(
            spark, f"{output}/known_payments", PAYMENT_SCHEMA, sort_by=payment_key
        )
        self.outcomes = Table(
            spark, f"{output}/dispute_outcomes", OUTCOME_SCHEMA, key=payment_key
        )

    def add(self, label: str, notices: DataFrame, requests: DataFrame) -> None:
        """Persist one micro-batch and upsert the affected outcomes."""
        key_filter = build_key_filter(notices, "notice_id")
        existing_df = self.notices.read(key_filter).unionByName(
            self.invalid.read(key_filter).drop("reason")
        )
        with cached(
            filter_new_keys(validate_notices(notices), existing_df, "notice_id")
        ) as new_notices_df:
            new_notices_df = new_notices_df.hint("rebalance")
            run_concurrently(
                self.outcomes.spark,
                lambda: self.notices.append(
                    label, new_notices_df.filter("reason IS NULL")
                ),
                lambda: self.invalid.append(
                    label, new_notices_df.filter("reason IS NOT NULL")
                ),
                lambda: self.payments.append(label, get_earliest_requests(requests)),
            )
        if not self.outcomes.has(label):
            self._update_outcomes(label)

    def _update_outcomes(self, label: str) -> None:
        new_disputes_df = notices_to_disputes(self.notices.written_under(label))
        new_payments_df = self.payments.written_under(label)
        affected_ids_df = new_disputes_df.select("transaction_id").union(
            new_payments_df.select("transaction_id")
        )
        existing_df = self.outcomes.read(
            build_key_filter(affected_ids_df, "transaction_id"),
            affected_ids_df.distinct(),
        )
        with cached(
            merge_disputes(
                new_disputes_df.unionByName(existing_df.select(*DISPUTE_SCHEMA))
            )
        ) as disputes_df:
            disputed_ids_df = disputes_df.select("transaction_id")
            payments_df = self.payments.read(
                build_key_filter(disputed_ids_df, "transaction_id"), disputed_ids_df
            )
            self.outcomes.upsert(
                label, match_payments(disputes_df, payments_df).hint("rebalance")
            )


def stream_chargebacks(
    spark: SparkSession,
    notices: str,
    requests: str,
    output: str,
    every: str | None = None,
) -> DisputeTracker:
    """Join chargeback notices to their requests, regardless of arrival order or delay."""
    tracker = DisputeTracker(spark, output)
    payments_df = read_topic(spark, requests, REQUEST_SCHEMA).select(*PAYMENT_SCHEMA)
    combined_df = read_topic(spark, notices, CHARGEBACK_SCHEMA).unionByName(
        payments_df, allowMissingColumns=True
    )

    def write_batch(label: str, batch_df: DataFrame) -> None:
        notices_df = batch_df.filter("notice_id IS NOT NULL").select(*CHARGEBACK_SCHEMA)
        tracker.add(
            label,
            notices_df,
            batch_df.filter("request_id IS NOT NULL").select(*PAYMENT_SCHEMA),
        )

    run_stream(combined_df, "chargebacks", output, write_batch, every)
    return tracker
