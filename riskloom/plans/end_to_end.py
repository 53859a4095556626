"""Queries that run the end-to-end pipeline from raw messages to cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from riskloom.jobs.backlog import process_backlog
from riskloom.plans.decisions import REQUEST_FITS_LOG_SQL
from riskloom.plans.intake import ENRICHED_MESSAGES_SQL, VALID_TRANSACTIONS_SQL
from riskloom.plans.scoring import DECIDED_REQUESTS_SQL, scorer_locations
from riskloom.session import create_scratch_dir
from riskloom.sources.inputs import load, resolve_table_path
from riskloom.streaming.replay import Replay
from riskloom.streaming.service import run_service


def _build_locations(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return scorer_locations(
        spark, data_dir, decisions="fraud_decisions", cases="fraud_cases"
    )


def _flag_source_messages(df: DataFrame, flag_col: str) -> DataFrame:
    new_rows = df.filter("source_id IS NOT NULL")
    return new_rows.selectExpr("source_id AS message_id", f"true AS {flag_col}")


def messages_to_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the backlog and return the outcome of each valid message."""
    messages_path = resolve_table_path(spark, data_dir, "txn_messages")
    output_dir = create_scratch_dir(spark)
    stages = process_backlog(
        spark, messages_path, output=output_dir, **_build_locations(spark, data_dir)
    )
    attributes = from_json("payload", "country_risk_level string, kyc_level string")
    enriched = stages.enrichment.topic.read().select(
        "message_id", attributes.alias("attributes")
    )
    return (
        stages.scorer.events.read()
        .withColumnRenamed("event_id", "message_id")
        .join(enriched, "message_id")
        .join(
            _flag_source_messages(stages.scorer.log.decisions.read(), "logged"),
            "message_id",
            "left",
        )
        .join(
            _flag_source_messages(stages.case_store.cases.read(), "case_opened"),
            "message_id",
            "left",
        )
        .selectExpr(
            "message_id",
            "attributes.*",
            "score",
            "decision",
            "risk_level",
            "rules_triggered",
            "logged IS NOT NULL AS logged",
            "case_opened IS NOT NULL AS case_opened",
        )
    )


DECIDED_MESSAGES_SQL = f"""
WITH txn_requests AS (SELECT message_id AS request_id, * FROM ({VALID_TRANSACTIONS_SQL})),
eligible AS (
    SELECT *, round(raw_score, 4) AS score,
           {REQUEST_FITS_LOG_SQL}
               AND transaction_id NOT IN (SELECT transaction_id FROM fraud_decisions) AS may_log,
           decision != 'APPROVE' AND greatest(length(transaction_id), length(account_id)) <= 64
               AND try_cast(amount::VARCHAR AS DECIMAL(15, 2)) IS NOT NULL
               AND transaction_id NOT IN (SELECT transaction_id FROM fraud_cases) AS may_open
    FROM ({DECIDED_REQUESTS_SQL}))
SELECT *,
       may_log AND count(*) FILTER (may_log) OVER so_far = 1 AS logged,
       may_open AND count(*) FILTER (may_open) OVER so_far = 1 AS case_opened
FROM eligible WINDOW so_far AS (PARTITION BY transaction_id ORDER BY received_at, message_id)
"""

MESSAGE_OUTCOMES_SQL = f"""
SELECT message_id, country_risk_level, kyc_level, score, decision, risk_level, rules_triggered,
       logged, case_opened
FROM ({DECIDED_MESSAGES_SQL}) JOIN ({ENRICHED_MESSAGES_SQL}) USING (message_id)
"""


def messages_to_cases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw messages through the streaming service and return the newly opened cases."""
    replay = Replay.in_order(load(spark, data_dir, "txn_messages"), "message_id")
    stages = replay.through(run_service, **_build_locations(spark, data_dir))
    new_cases = stages.case_store.cases.read().filter("source_id IS NOT NULL")
    return new_cases.selectExpr(
        "source_id AS message_id",
        "account_id",
        "amount",
        "score",
        "decision",
        "status",
        "risk_level",
        "rules_triggered",
        "created_at",
    )


CASES_FROM_MESSAGES_SQL = f"""
SELECT message_id, account_id, amount::VARCHAR::DECIMAL(15, 2) AS amount,
       score::DECIMAL(5, 4) AS score, decision, 'OPEN' AS status, risk_level, rules_triggered,
       received_at AS created_at
FROM ({DECIDED_MESSAGES_SQL}) WHERE case_opened
"""
