"""Tests that live scoring responds immediately and converges to the batch result despite late data."""

import time

import pytest
from pyspark.sql.functions import col
from riskloom.operators.window_metrics import DASHBOARD_METRIC
from riskloom.schemas import ACCOUNT_STATE_SCHEMA, RAW_MESSAGE_SCHEMA, REQUEST_SCHEMA
from riskloom.sources.inputs import load
from riskloom.streaming.monitoring import stream_scoring_delay
from riskloom.streaming.replay import Replay
from riskloom.streaming.service import run_service
from tests.builders import (
    MADRID,
    PARIS,
    timestamp_at,
    append_parquet_file,
    make_message,
)
from tests.comparison import column

IMPOSSIBLE_TRAVEL_RULES = ["P1_IMPOSSIBLE_TRAVEL"]


def test_service_scores_low_traffic_topic_and_corrects_cases_on_late_data(
    spark, topic, output, models, catch_up
):
    def make_payment(
        message_id: int,
        seconds: float,
        transaction_id: str,
        account_id: str,
        **overrides,
    ):
        ids = {"transaction_id": transaction_id, "account_id": account_id}
        return make_message(
            message_id, {"amount": 1600, **ids, **MADRID, **overrides}, seconds
        )

    topic.mkdir()
    stages = run_service(spark, str(topic), models, output, every="1 second")
    first_batch = [
        make_payment(1, 0, "abroad", "a", **PARIS),
        make_payment(2, 600, "cleared later", "a"),
        make_payment(3, 600, "flagged later", "b"),
        make_message(4, "{"),
        make_payment(5, 600, "retried", "c", amount=60_000),
    ]
    late_batch = [
        make_payment(6, 300, "home", "a", amount=5),
        make_payment(7, 300, "away", "b", **PARIS),
        make_payment(8, 300, "retried", "c", amount=60_000),
    ]
    for rows, expected_source_ids in ((first_batch, [2, 5]), (late_batch, [3, 8])):
        append_parquet_file(topic, RAW_MESSAGE_SCHEMA, rows)
        catch_up()
        assert (
            column(stages.case_store.cases.read(), "source_id", by="source_id")
            == expected_source_ids
        )
    assert stages.ingestion.invalid.read().count() == 1


def test_replay_latency_excludes_pause_before_delivery(spark):
    def record_timestamps(_spark, topic: str, output: str) -> list[float]:
        topic_df = spark.read.parquet(topic, recursiveFileLookup=True)
        (arrival_ms,) = topic_df.selectExpr(
            "max(unix_millis(_metadata.file_modification_time))"
        ).first()
        timestamps.extend([arrival_ms, time.time_ns() // 1_000_000])
        return timestamps

    timestamps = []
    Replay(spark.range(2), col("id")).through(record_timestamps)
    assert timestamps == sorted(timestamps) and len(timestamps) == 4
