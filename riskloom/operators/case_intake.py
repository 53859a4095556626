"""Case creation: at most one case per flagged transaction.

Scored events, scored messages and logged decisions are each normalised into *candidates*: rows with
a case's values, a ``source_id`` and a ``created_at``. A candidate with a non-null ``reason`` failed
validation and can't be stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    every,
    expr,
    isnotnull,
    lit,
    min_by,
)

from riskloom.functions.identifiers import derived_uuid
from riskloom.functions.json_values import Member, read_members, string_list
from riskloom.operators.decision_log import misfit
from riskloom.operators.keys import deduplicate_by_key, deduplicate_new_rows
from riskloom.policy import FLAGGED_DECISIONS
from riskloom.schemas import CASE_SCHEMA, SCORING_RESULT_SCHEMA

# Case table schema as written by jobs. ``source_id`` identifies the record that opened a case and
# is null for imported cases.
OPENED_CASES = {**CASE_SCHEMA, "source_id": "bigint"}

# Sort orders for deduplicating a transaction's candidates: keep the first delivered or first scored.
DELIVERY_ORDER = ("source_id",)
EVENT_TIME_ORDER = ("created_at", "source_id")

_CONSTRAINED_COLUMNS = ("transaction_id", "account_id", "amount", "score", "risk_level")
_VALUE_COLUMNS = (*_CONSTRAINED_COLUMNS, "decision", "rules_triggered")

# Schema for one revision of a message's candidate. Corrections are kept even if no longer flagged.
REVISED_CANDIDATES = {
    "source_id": "bigint",
    "revision": "int",
    "created_at": "timestamp",
    **{name: SCORING_RESULT_SCHEMA[name] for name in _VALUE_COLUMNS},
}


def _is_flagged() -> Column:
    return col("decision").isin(*FLAGGED_DECISIONS)


def candidates_from_events(events: DataFrame) -> DataFrame:
    """Build candidates from the scored events that were flagged."""
    flagged = events.filter(_is_flagged())
    candidates = flagged.selectExpr(
        "event_id AS source_id", "scored_at AS created_at", *_VALUE_COLUMNS
    )
    return candidates.withColumn("reason", misfit(_CONSTRAINED_COLUMNS))


def candidates_from_log(decision_log: DataFrame) -> DataFrame:
    """Build candidates from the flagged rows of the decision log.

    The stored decision is authoritative, as it can't be recomputed from the rounded stored score.
    """
    flagged = decision_log.filter(_is_flagged())
    return flagged.selectExpr(
        "decision_id AS source_id", "created_at", *_VALUE_COLUMNS
    ).withColumns(
        {
            "rules_triggered": coalesce(string_list("rules_triggered"), array()),
            "reason": lit(None).cast("string"),
        }
    )


def candidates_from_messages(messages: DataFrame) -> DataFrame:
    """Build candidates from flagged and undecodable messages, retaining the ``payload``."""
    return revised_candidates(messages.withColumn("revision", lit(0))).drop("revision")


def revised_candidates(messages: DataFrame) -> DataFrame:
    """Build candidates from flagged, undecodable and corrected (``revision`` > 0) messages."""
    members = {name: Member(name) for name in _VALUE_COLUMNS}
    account = members["account_id"]
    amount = members["amount"]
    score = members["score"]
    risk = members["risk_level"]
    rules = members["rules_triggered"]
    parsed_columns = {
        "transaction_id": expr(members["transaction_id"].string),
        "account_id": expr(f"if({account.is_absent}, 'UNKNOWN', {account.string})"),
        "amount": expr(f"if({amount.is_absent}, 0, {amount.number})"),
        "score": expr(f"if({score.is_absent}, 0, {score.number})"),
        "risk_level": expr(f"if({risk.is_absent}, 'MEDIUM', {risk.string})"),
        "decision": expr(members["decision"].string),
        "rules_triggered": string_list(f"if({rules.is_absent}, '[]', {rules.nested})"),
    }
    required = ("transaction_id", "account_id", "amount", "score")
    type_error_conditions = {name: f"{name} IS NULL" for name in required} | {
        optional.name: f"{optional.name} IS NULL AND NOT {optional.is_null}"
        for optional in (risk, rules)
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}: wrong_type'"
        for name, condition in type_error_conditions.items()
    )
    reason = coalesce(
        "payload_fault", expr(f"CASE {when_clauses} END"), misfit(_CONSTRAINED_COLUMNS)
    )
    return (
        read_members(messages, _VALUE_COLUMNS)
        .withColumns(parsed_columns)
        .filter(_is_flagged() | isnotnull("payload_fault") | (col("revision") > 0))
        .withColumn("reason", reason)
        .withColumnsRenamed({"message_id": "source_id", "published_at": "created_at"})
        .select(*REVISED_CANDIDATES, "reason", "payload")
    )


def _to_cases(candidates: DataFrame) -> DataFrame:
    """Convert deduplicated candidates to case rows.

    The case id is derived from the transaction id, so retries produce the same id.
    """
    case_columns = {
        "case_id": derived_uuid("case", "transaction_id"),
        "amount": col("amount").cast(CASE_SCHEMA["amount"]),
        "score": col("score").cast(CASE_SCHEMA["score"]),
        "status": lit("OPEN"),
        "analyst_notes": lit(None).cast("string"),
        "updated_at": col("created_at"),
        "withdrawn": ~_is_flagged(),
    }
    return candidates.withColumns(case_columns).selectExpr(*OPENED_CASES, "withdrawn")


def build_new_cases(
    candidates: DataFrame, cases: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Build the cases to append from the first valid candidate of each transaction without a case."""
    valid_candidates = candidates.filter("reason IS NULL").selectExpr(
        "source_id", "created_at", *_VALUE_COLUMNS
    )
    return _to_cases(
        deduplicate_new_rows(valid_candidates, cases, "transaction_id", order_cols)
    )


def build_case_upserts(candidates: DataFrame, cases: DataFrame) -> DataFrame:
    """Build the cases to upsert, given all revisions of the affected transactions' valid candidates.

    A case takes its values from its transaction's earliest message that is still flagged, and is
    ``withdrawn`` if none remains after corrections. Imported cases are never modified.
    """
    latest_revisions = deduplicate_by_key(candidates, "source_id", [desc("revision")])
    deduplicated = deduplicate_by_key(
        latest_revisions, "transaction_id", [~_is_flagged(), *EVENT_TIME_ORDER]
    )
    existing = cases.selectExpr("transaction_id", "source_id IS NOT NULL AS _is_ours")
    joined = deduplicated.join(existing, "transaction_id", "left")
    return _to_cases(joined.filter(coalesce("_is_ours", _is_flagged())))


def creation_totals(candidates: DataFrame, cases: DataFrame) -> DataFrame:
    """Count case creation ``attempts`` and the resulting ``cases_opened`` per decision."""
    attempt_counts = [
        count_if(col("decision") == name).alias(name) for name in FLAGGED_DECISIONS
    ]
    transactions = (
        candidates.filter("reason IS NULL")
        .select("transaction_id", "decision", "source_id")
        .unionByName(cases.select("transaction_id"), allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            min_by("decision", "source_id").alias("first_decision"),
            every(isnotnull("source_id")).alias("is_new"),
            *attempt_counts,
        )
    )
    decision_structs = ", ".join(
        f"""struct('{name}' AS decision, sum({name}) AS attempts,
                   count_if(is_new AND first_decision = '{name}') AS cases_opened)"""
        for name in FLAGGED_DECISIONS
    )
    return transactions.selectExpr(f"inline(array({decision_structs}))").filter(
        "attempts > 0"
    )
