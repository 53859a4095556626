"""End-to-end batch pipeline for a backlog of raw messages."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from riskloom.jobs.intake import Enrichment, Ingestion, ingest
from riskloom.jobs.scoring import Scorer
from riskloom.jobs.stores import CaseStore
from riskloom.operators.case_intake import EVENT_TIME_ORDER, candidates_from_events
from riskloom.operators.enrichment import enrich_messages
from riskloom.operators.validation import as_requests
from riskloom.policy import LIVE_MODEL_VERSION, STANDARD_POLICY, Policy
from riskloom.session import run_concurrently
from riskloom.sources.inputs import repartition_small_input, read_input


class BacklogStages(NamedTuple):
    """The stages of a pipeline run, which expose its output tables."""

    ingestion: Ingestion
    enrichment: Enrichment
    scorer: Scorer
    case_store: CaseStore


def process_backlog(
    spark: SparkSession,
    messages: str,
    models: str,
    output: str,
    states: str | None = None,
    decisions: str | None = None,
    cases: str | None = None,
    model_version: str = LIVE_MODEL_VERSION,
    policy: Policy = STANDARD_POLICY,
) -> BacklogStages:
    """Validate, enrich and score raw messages, log the decisions and open cases.

    Each stage writes only the rows missing from its tables, so a rerun resumes an interrupted run.
    """
    enrichment = Enrichment(spark, output)
    raw_df = repartition_small_input(read_input(spark, "txn_messages", messages))
    ingestion, scorer, store, _ = run_concurrently(
        spark,
        lambda: ingest(spark, messages, output),
        lambda: Scorer(spark, output, models, states, decisions, model_version, policy),
        lambda: CaseStore(spark, output, cases),
        lambda: enrichment.write(enrich_messages(raw_df)),
    )
    scorer.score_new(as_requests(ingestion.valid.read()))
    for label in scorer.events.labels():
        if not store.cases.opened.has(label):
            candidates_df = candidates_from_events(scorer.events.written_under(label))
            store.open_cases(label, candidates_df, EVENT_TIME_ORDER)
    return BacklogStages(ingestion, enrichment, scorer, store)
