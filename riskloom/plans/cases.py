"""Queries that create, update, list and audit cases."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.cases import backfill_cases, update_cases
from riskloom.operators import case_intake, case_review, case_updates
from riskloom.plans.decisions import (
    DECODED_MESSAGES_SQL,
    JSON_STRINGS_SQL,
    ROUNDED_MEAN_SQL,
)
from riskloom.session import create_scratch_dir
from riskloom.sources.inputs import repartition_small_input, load, resolve_table_path
from riskloom.streaming.cases import stream_case_updates, stream_cases
from riskloom.streaming.replay import Replay
from riskloom.streaming.service import run_case_desk

_INTAKE_COLUMNS = (
    "transaction_id",
    "case_id",
    "account_id",
    "amount",
    "score",
    "decision",
    "status",
    "risk_level",
    "rules_triggered",
    "created_at",
)


def _load_cases_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "fraud_cases"), load(spark, data_dir, "case_updates")


def case_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scored topic into a copy of the case table and return that table."""
    replay = Replay.in_order(load(spark, data_dir, "scored_messages"), "message_id")
    store = replay.through(
        stream_cases, cases=resolve_table_path(spark, data_dir, "fraud_cases")
    )
    return store.cases.read().selectExpr(
        *_INTAKE_COLUMNS, "source_id IS NOT NULL AS is_new"
    )


CASE_ID_SQL = r"""regexp_replace(
    sha256('case:' || transaction_id), '^(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-a\4-\5')"""

QUALIFYING_MESSAGES_SQL = f"""
WITH flagged AS MATERIALIZED (
    SELECT * FROM scored_messages JOIN ({DECODED_MESSAGES_SQL}) USING (message_id)
    WHERE decision IN ('REVIEW', 'BLOCK')),
defaulted AS (
    SELECT message_id, published_at, transaction_id, decision,
        json_type(payload, '$.risk_level') AS risk_type,
        json_type(payload, '$.rules_triggered') AS rules_type,
        if(json_exists(payload, '$.account_id'), account_id, 'UNKNOWN') AS account_id,
        try_cast(if(json_exists(payload, '$.amount'), amount, 0)::VARCHAR AS DECIMAL(15, 2)) amount,
        try_cast(if(json_exists(payload, '$.score'), score, 0)::VARCHAR AS DECIMAL(5, 4)) AS score,
        if(risk_type IS NULL, 'MEDIUM', risk_level) AS risk_level,
        if(rules_type IS NULL, [], rules_triggered) AS rules_triggered
    FROM flagged)
SELECT * FROM defaulted
WHERE length(transaction_id) <= 64 AND length(account_id) <= 64
  AND amount IS NOT NULL AND score IS NOT NULL
  AND (risk_type = 'NULL' OR length(risk_level) <= 20)
  AND (rules_type = 'NULL' OR rules_triggered IS NOT NULL)
"""

CASES_AFTER_INTAKE_SQL = f"""
SELECT {", ".join(_INTAKE_COLUMNS)}, false AS is_new FROM fraud_cases
UNION ALL
SELECT transaction_id, {CASE_ID_SQL}, account_id, amount, score, decision, 'OPEN', risk_level,
       rules_triggered, published_at, true
FROM ({QUALIFYING_MESSAGES_SQL}) ANTI JOIN fraud_cases USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1
"""


def cases_created_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case creation attempts and cases actually opened per decision."""
    messages = repartition_small_input(load(spark, data_dir, "scored_messages"))
    candidates = case_intake.candidates_from_messages(messages)
    return case_intake.creation_totals(candidates, load(spark, data_dir, "fraud_cases"))


CASES_CREATED_TOTALS_SQL = f"""
WITH tried AS (SELECT decision, count(*) AS attempts FROM ({QUALIFYING_MESSAGES_SQL}) GROUP BY ALL),
opened AS (SELECT decision, count(*) AS n FROM ({CASES_AFTER_INTAKE_SQL}) WHERE is_new GROUP BY ALL)
SELECT decision, attempts, coalesce(n, 0) AS cases_opened
FROM tried LEFT JOIN opened USING (decision)
"""


def backfill_missing_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill cases missed by intake into a copy of the case table and return the new rows."""
    decisions_path = resolve_table_path(spark, data_dir, "fraud_decisions")
    cases_path = resolve_table_path(spark, data_dir, "fraud_cases")
    store = backfill_cases(spark, decisions_path, create_scratch_dir(spark), cases_path)
    return store.cases.read().filter("source_id IS NOT NULL").select(*_INTAKE_COLUMNS)


MISSING_CASES_SQL = f"""
SELECT transaction_id, {CASE_ID_SQL} AS case_id, account_id, amount, score, decision,
       'OPEN' AS status, risk_level,
       coalesce({JSON_STRINGS_SQL.format("rules_triggered")}, []) AS rules_triggered, created_at
FROM fraud_decisions ANTI JOIN fraud_cases USING (transaction_id)
WHERE decision IN ('REVIEW', 'BLOCK')
"""


def validate_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each analyst update as accepted, invalid status or unknown case."""
    cases, updates = _load_cases_and_updates(spark, data_dir)
    classified = case_updates.classify_updates(updates, cases)
    return classified.select(
        "update_id", "case_id", "status", "requested_at", "outcome"
    )


STATUS_LIST_SQL = "['OPEN', 'INVESTIGATING', 'CLOSED_FRAUD', 'CLOSED_FALSE_POSITIVE']"

UPDATE_OUTCOMES_SQL = f"""
SELECT DISTINCT update_id, case_id, status, requested_at,
       CASE WHEN list_contains({STATUS_LIST_SQL}, status) IS NOT TRUE THEN 'invalid_status'
            WHEN lower(case_id) NOT IN (SELECT case_id FROM fraud_cases) THEN 'unknown_case'
            ELSE 'accepted' END AS outcome
FROM case_updates
"""

ACCEPTED_UPDATES_SQL = f"""
SELECT DISTINCT * REPLACE (lower(case_id) AS case_id) FROM case_updates
WHERE update_id IN (SELECT update_id FROM ({UPDATE_OUTCOMES_SQL}) WHERE outcome = 'accepted')
"""


def apply_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the analyst updates into a copy of the case table and return that table."""
    updates_path, cases_path = (
        resolve_table_path(spark, data_dir, name)
        for name in ("case_updates", "fraud_cases")
    )
    store = update_cases(spark, updates_path, create_scratch_dir(spark), cases_path)
    return store.with_update_counts().select(
        "case_id",
        "transaction_id",
        "status",
        "analyst_notes",
        "created_at",
        "updated_at",
        "updates_applied",
    )


UPDATED_CASES_SQL = f"""
WITH folded AS (
    SELECT case_id, count(*) AS applied, max(requested_at) AS last_at,
           last(status ORDER BY requested_at, update_id) AS last_status,
           last(analyst_notes ORDER BY requested_at, update_id)
               FILTER (analyst_notes IS NOT NULL) AS last_notes
    FROM ({ACCEPTED_UPDATES_SQL}) GROUP BY case_id)
SELECT case_id, transaction_id, coalesce(last_status, status) AS status,
       coalesce(last_notes, analyst_notes) AS analyst_notes, created_at,
       coalesce(last_at, updated_at) AS updated_at, coalesce(applied, 0) AS updates_applied
FROM fraud_cases LEFT JOIN folded USING (case_id)
"""


def case_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the analyst updates into a copy of the case table and return that table."""
    replay = Replay.in_order(load(spark, data_dir, "case_updates"), "update_id")
    store = replay.through(
        stream_case_updates, cases=resolve_table_path(spark, data_dir, "fraud_cases")
    )
    return store.cases.read().select("case_id", "status", "analyst_notes", "updated_at")


CURRENT_CASE_STATUS_SQL = (
    f"SELECT case_id, status, analyst_notes, updated_at FROM ({UPDATED_CASES_SQL})"
)


def case_desk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake and analyst updates concurrently on a copy of the case table and return it."""
    message_replay = Replay.in_order(
        load(spark, data_dir, "scored_messages"), "message_id"
    )
    update_replay = Replay.in_order(load(spark, data_dir, "case_updates"), "update_id")
    store = message_replay.through(
        run_case_desk,
        update_replay,
        cases=resolve_table_path(spark, data_dir, "fraud_cases"),
    )
    return store.with_update_counts().selectExpr(
        "transaction_id",
        "case_id",
        "account_id",
        "amount",
        "score",
        "decision",
        "status",
        "analyst_notes",
        "created_at",
        "updated_at",
        "updates_applied",
        "source_id IS NOT NULL AS is_new",
    )


CASES_AFTER_INTAKE_AND_UPDATES_SQL = f"""
SELECT opened.transaction_id, case_id, account_id, amount, score, decision,
       if(is_new, 'OPEN', updated.status) AS status, analyst_notes, opened.created_at,
       if(is_new, opened.created_at, updated_at) AS updated_at,
       coalesce(updates_applied, 0) AS updates_applied, is_new
FROM ({CASES_AFTER_INTAKE_SQL}) AS opened LEFT JOIN ({UPDATED_CASES_SQL}) AS updated USING (case_id)
"""


def case_update_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted analyst updates per target status."""
    cases, updates = _load_cases_and_updates(spark, data_dir)
    return case_updates.count_updates_by_status(updates, cases)


CASE_UPDATE_TOTALS_SQL = f"""
SELECT status, count(*) AS updates, count(DISTINCT case_id) AS cases
FROM ({ACCEPTED_UPDATES_SQL}) GROUP BY status
"""


def filter_cases(
    spark: SparkSession,
    data_dir: str,
    status: str = "OPEN",
    risk_level: str = "CRITICAL",
) -> DataFrame:
    """Filter stored cases by status and risk level, defaulting to open, critical cases."""
    return case_review.filter_cases(
        load(spark, data_dir, "fraud_cases"), status, risk_level
    )


OPEN_CRITICAL_CASES_SQL = """
SELECT * FROM fraud_cases WHERE status = 'OPEN' AND risk_level = 'CRITICAL'
"""


def list_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of stored open cases, newest first (limit 100, offset 10)."""
    cases = load(spark, data_dir, "fraud_cases")
    return case_review.paginate_cases(cases, status="OPEN", limit=100, offset=10)


OPEN_CASE_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, case_id)::INT AS list_position, *
FROM fraud_cases WHERE status = 'OPEN'
QUALIFY list_position BETWEEN 11 AND 110
"""


def open_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst queue: the 10 newest open cases after applying all updates."""
    updated_cases = case_updates.apply_updates(
        *_load_cases_and_updates(spark, data_dir)
    )
    return case_review.paginate_cases(
        updated_cases, status="OPEN", limit=10
    ).selectExpr(
        "list_position AS queue_position",
        "case_id",
        "account_id",
        "amount",
        "score",
        "decision",
        "rules_triggered",
        "created_at",
    )


OPEN_CASE_QUEUE_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, case_id)::INT AS queue_position,
       case_id, account_id, amount, score, decision, rules_triggered, created_at
FROM fraud_cases
WHERE case_id IN (SELECT case_id FROM ({UPDATED_CASES_SQL}) WHERE status = 'OPEN')
QUALIFY queue_position <= 10
"""


def get_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each case ID referenced by an analyst update and flag whether it was found."""
    cases, updates = _load_cases_and_updates(spark, data_dir)
    return case_review.find_cases(cases, updates.selectExpr("case_id AS requested_id"))


REQUESTED_CASES_SQL = """
SELECT requested_id, case_id IS NOT NULL AS found, fraud_cases.*
FROM (SELECT DISTINCT case_id AS requested_id FROM case_updates)
LEFT JOIN fraud_cases ON case_id = lower(requested_id)
"""


def case_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored case table by status and decision."""
    return case_review.summarize_cases(load(spark, data_dir, "fraud_cases"))


CASE_STATS_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (status = 'OPEN') AS open,
       count(*) FILTER (status = 'INVESTIGATING') AS investigating,
       count(*) FILTER (status = 'CLOSED_FRAUD') AS closed_fraud,
       count(*) FILTER (status = 'CLOSED_FALSE_POSITIVE') AS closed_false_positive,
       count(*) FILTER (decision = 'BLOCK') AS blocks,
       count(*) FILTER (decision = 'REVIEW') AS reviews,
       ({ROUNDED_MEAN_SQL.format("score", 4)})::DECIMAL(5, 4) AS avg_score
FROM fraud_cases
"""


def decision_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the decision log and case table from lost or duplicate writes."""
    decisions, cases = (
        load(spark, data_dir, name) for name in ("fraud_decisions", "fraud_cases")
    )
    return case_review.reconcile(decisions, cases)


RECONCILIATION_SQL = """
SELECT transaction_id, CASE
           WHEN case_id IS NULL AND d.decision IN ('REVIEW', 'BLOCK') THEN 'missing_case'
           WHEN case_id IS NULL THEN NULL
           WHEN decision_id IS NULL THEN 'missing_decision'
           WHEN d.decision NOT IN ('REVIEW', 'BLOCK') THEN 'unflagged_decision'
           WHEN d.account_id != c.account_id OR d.amount != c.amount OR d.score != c.score
                OR d.decision != c.decision OR d.risk_level IS DISTINCT FROM c.risk_level
           THEN 'values_differ' END AS problem,
       decision_id, d.decision AS logged_decision, d.amount AS logged_amount,
       case_id, c.decision AS case_decision, c.amount AS case_amount
FROM fraud_decisions AS d FULL JOIN fraud_cases AS c USING (transaction_id)
WHERE problem IS NOT NULL
"""


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each case's SCD Type 2 status history, flagging periods that reopen the case."""
    return case_updates.build_status_history(*_load_cases_and_updates(spark, data_dir))


CASE_STATUS_HISTORY_SQL = f"""
WITH timeline AS (
    SELECT case_id, 0 AS step, status, updated_at AS valid_from FROM fraud_cases
    UNION ALL
    SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY requested_at, update_id),
           status, requested_at
    FROM ({ACCEPTED_UPDATES_SQL})),
changes AS (
    SELECT * FROM timeline
    QUALIFY step = 0
         OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY case_id ORDER BY step))
SELECT case_id, (row_number() OVER periods)::INT AS period_no, status, valid_from,
       lead(valid_from) OVER periods AS valid_to,
       (status IN ('OPEN', 'INVESTIGATING')
        AND lag(status) OVER periods IN ('CLOSED_FRAUD', 'CLOSED_FALSE_POSITIVE')) IS TRUE reopened
FROM changes WINDOW periods AS (PARTITION BY case_id ORDER BY step)
"""


def case_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day case count and earliest creation time per date and status."""
    return case_updates.compute_daily_backlog(*_load_cases_and_updates(spark, data_dir))


CASE_BACKLOG_SQL = f"""
WITH updates AS (
    SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS day FROM ({ACCEPTED_UPDATES_SQL})),
dates AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS stat_date
    FROM updates),
standing AS (
    SELECT stat_date, created_at, coalesce(
        (SELECT last(updates.status ORDER BY requested_at, update_id) FROM updates
         WHERE updates.case_id = fraud_cases.case_id AND day <= stat_date),
        fraud_cases.status) AS status
    FROM fraud_cases, dates)
SELECT stat_date, status, count(standing.status) AS cases, min(created_at) AS oldest_created_at
FROM (SELECT stat_date, unnest({STATUS_LIST_SQL}) AS status FROM dates)
LEFT JOIN standing USING (stat_date, status)
GROUP BY stat_date, status
"""


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision from analyst verdicts on the cases that triggered it."""
    updated_cases = case_updates.apply_updates(
        *_load_cases_and_updates(spark, data_dir)
    )
    return case_review.verdicts_by_rule(updated_cases)


RULE_PRECISION_SQL = f"""
WITH fired AS (
    SELECT unnest(if(len(rules_triggered) > 0, list_distinct(rules_triggered), ['NO_RULE']))
               AS rule_name,
           updated.status
    FROM fraud_cases JOIN ({UPDATED_CASES_SQL}) AS updated USING (case_id))
SELECT rule_name, count(*) AS cases,
       count(*) FILTER (status = 'CLOSED_FRAUD') AS confirmed,
       count(*) FILTER (status = 'CLOSED_FALSE_POSITIVE') AS false_positives,
       cases - confirmed - false_positives AS undecided,
       confirmed / nullif(confirmed + false_positives, 0) AS "precision"
FROM fired GROUP BY rule_name
"""
