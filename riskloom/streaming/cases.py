"""Streaming jobs that open and update fraud cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.jobs.stores import CaseStore
from riskloom.operators import case_intake
from riskloom.operators.corrections import REVISED_MESSAGES
from riskloom.operators.keys import build_key_filter
from riskloom.schemas import CASE_UPDATE_SCHEMA, PUBLISHED_MESSAGE_SCHEMA
from riskloom.session import cached, run_concurrently
from riskloom.sources.tables import Table
from riskloom.sources.topics import read_topic
from riskloom.streaming.runner import run_stream

REFUSED_MESSAGES_SCHEMA = {**PUBLISHED_MESSAGE_SCHEMA, "reason": "string"}


def _write_refused_messages(output: str, label: str, candidates_df: DataFrame) -> None:
    """Write messages that cannot be decoded or stored to dead-letter table ``refused_messages``."""
    invalid_df = candidates_df.filter("reason IS NOT NULL").selectExpr(
        "source_id AS message_id", "created_at AS published_at", "payload", "reason"
    )
    dead_letter_table = Table(
        candidates_df.sparkSession,
        f"{output}/refused_messages",
        REFUSED_MESSAGES_SCHEMA,
    )
    dead_letter_table.append(label, invalid_df)


def stream_cases(
    spark: SparkSession,
    messages: str,
    output: str,
    cases: str | None = None,
    skip_backlog: bool = False,
    every: str | None = None,
) -> CaseStore:
    """Open at most one case per flagged transaction on the scored topic.

    The message with the lowest ID opens a transaction's case, and later messages do not change it.
    Messages that cannot be decoded or stored go to ``refused_messages``.
    """
    store = CaseStore(spark, output, cases)

    def write_batch(label: str, batch_df: DataFrame) -> None:
        with cached(batch_df) as candidates_df:
            run_concurrently(
                spark,
                lambda: store.open_cases(
                    label, candidates_df, case_intake.DELIVERY_ORDER
                ),
                lambda: _write_refused_messages(output, label, candidates_df),
            )

    scored_df = read_topic(
        spark, messages, PUBLISHED_MESSAGE_SCHEMA, whole_deliveries=True
    )
    candidates_df = case_intake.candidates_from_messages(scored_df)
    run_stream(
        candidates_df,
        "case-intake",
        output,
        write_batch,
        every,
        skip_backlog=skip_backlog,
    )
    return store


def stream_corrected_cases(
    spark: SparkSession,
    messages: str,
    corrections: str,
    output: str,
    cases: str | None = None,
    every: str | None = None,
) -> CaseStore:
    """Open cases from a live scorer's decisions and apply its corrections to them.

    The cases always reflect the latest revision of each decision, regardless of message arrival
    order. A correction never overwrites analyst input.
    """
    store = CaseStore(spark, output, cases)
    schema = case_intake.REVISED_CANDIDATES
    opened_table = store.cases.opened
    history_table = Table(
        spark, f"{output}/case_candidates", schema, sort_by=["transaction_id"]
    )

    def write_batch(label: str, batch_df: DataFrame) -> None:
        with cached(batch_df) as candidates_df:
            run_concurrently(
                spark,
                lambda: history_table.append(
                    label, candidates_df.filter("reason IS NULL")
                ),
                lambda: _write_refused_messages(output, label, candidates_df),
            )
        affected_ids_df = history_table.written_under(label).select("transaction_id")
        read_filters = (
            build_key_filter(affected_ids_df, "transaction_id"),
            affected_ids_df.distinct(),
        )
        opened_table.upsert(
            label,
            case_intake.build_case_upserts(
                history_table.read(*read_filters), opened_table.read(*read_filters)
            ),
        )

    scored_df = read_topic(spark, messages, PUBLISHED_MESSAGE_SCHEMA).withColumn(
        "revision", lit(0)
    )
    combined_df = scored_df.unionByName(
        read_topic(spark, corrections, REVISED_MESSAGES)
    )
    run_stream(
        case_intake.revised_candidates(combined_df),
        "corrected-cases",
        output,
        write_batch,
        every,
    )
    return store


def stream_case_updates(
    spark: SparkSession,
    updates: str,
    output: str,
    cases: str | None = None,
    every: str | None = None,
) -> CaseStore:
    """Merge analyst updates into the case table, handling late and duplicate updates."""
    store = CaseStore(spark, output, cases)
    updates_df = read_topic(spark, updates, CASE_UPDATE_SCHEMA)
    run_stream(updates_df, "case-updates", output, store.merge_updates, every)
    return store
