"""Multi-stream pipelines: the live service, scoring with a dashboard, and case management."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.intake import Ingestion
from riskloom.jobs.stores import CaseStore
from riskloom.operators.validation import as_requests
from riskloom.policy import LIVE_MODEL_VERSION, STANDARD_POLICY, Policy
from riskloom.schemas import RAW_MESSAGE_SCHEMA
from riskloom.session import run_concurrently
from riskloom.sources.tables import Table
from riskloom.sources.topics import read_topic, with_arrival_time
from riskloom.streaming.cases import (
    stream_case_updates,
    stream_cases,
    stream_corrected_cases,
)
from riskloom.streaming.monitoring import stream_board
from riskloom.streaming.runner import run_stream
from riskloom.streaming.scoring import LiveScorer, stream_scores


class ServiceStages(NamedTuple):
    """The service's pipeline stages, which expose its output tables."""

    ingestion: Ingestion
    scorer: LiveScorer
    case_store: CaseStore


def run_service(
    spark: SparkSession,
    messages: str,
    models: str,
    output: str,
    states: str | None = None,
    decisions: str | None = None,
    cases: str | None = None,
    model_version: str = LIVE_MODEL_VERSION,
    policy: Policy = STANDARD_POLICY,
    every: str | None = None,
) -> ServiceStages:
    """Validate and score messages from the raw topic, and open cases for flagged results.

    Scoring and case ingestion run as two separately checkpointed streams, connected by the
    response and correction topics.
    """
    ingestion = Ingestion(spark, output)
    scorer = LiveScorer(spark, output, models, states, decisions, model_version, policy)

    def validate_and_score(commit_label: str, batch_df: DataFrame) -> None:
        ingestion.write(batch_df.drop("arrived_at"), commit_label)
        arrival_times_df = batch_df.selectExpr("message_id AS request_id", "arrived_at")
        requests_df = as_requests(ingestion.valid.written_under(commit_label))
        scorer.answer(commit_label, requests_df.join(arrival_times_df, "request_id"))

    raw_df = with_arrival_time(read_topic(spark, messages, RAW_MESSAGE_SCHEMA))
    run_stream(raw_df, "service", output, validate_and_score, every)
    topic_paths = scorer.topic.location, scorer.corrections.location
    case_store = stream_corrected_cases(spark, *topic_paths, output, cases, every)
    return ServiceStages(ingestion, scorer, case_store)


def run_live_board(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    states: str | None = None,
    decisions: str | None = None,
    model_version: str = LIVE_MODEL_VERSION,
    policy: Policy = STANDARD_POLICY,
    every: str | None = None,
) -> Table:
    """Score a request topic and stream the scorer's decisions and latency to the dashboard."""
    scorer = stream_scores(
        spark, requests, models, output, states, decisions, model_version, policy, every
    )
    return stream_board(spark, scorer.events.location, output, every)


def run_case_desk(
    spark: SparkSession,
    messages: str,
    updates: str,
    output: str,
    cases: str | None = None,
    every: str | None = None,
) -> CaseStore:
    """Open cases and apply analyst updates as two concurrent streams on one case table.

    Either stream can be stopped and restarted with its own command while the other keeps running.
    """
    case_store = CaseStore(spark, output, cases)
    run_concurrently(
        spark,
        lambda: stream_cases(spark, messages, output, every=every),
        lambda: stream_case_updates(spark, updates, output, every=every),
    )
    return case_store
