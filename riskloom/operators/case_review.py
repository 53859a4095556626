"""Case lookup, pagination, summaries and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    when,
)

from riskloom.functions.numbers import rounded_mean
from riskloom.operators.case_updates import STATUSES
from riskloom.operators.ranking import get_top_rows
from riskloom.policy import BLOCK, FLAGGED_DECISIONS, REVIEW
from riskloom.schemas import CASE_SCHEMA

MAX_PAGE_SIZE = 100
NO_RULE = "NO_RULE"


def filter_cases(
    cases: DataFrame, status: str | None = None, risk_level: str | None = None
) -> DataFrame:
    """Return the cases that match both filters exactly. A None or empty filter is ignored."""
    for name, value in {"status": status, "risk_level": risk_level}.items():
        if value:
            cases = cases.filter(col(name) == value)
    return cases


def paginate_cases(
    cases: DataFrame,
    status: str | None = None,
    risk_level: str | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the filtered cases, newest first, with a 1-based ``list_position``.

    Ties are broken by case id, so pages neither overlap nor leave gaps.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be from 1 to {MAX_PAGE_SIZE}, not {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, not {offset}")
    newest_first = [desc_nulls_first("created_at"), asc("case_id")]
    filtered = filter_cases(cases, status, risk_level)
    return get_top_rows(filtered, newest_first, limit, "list_position", offset)


def find_case(cases: DataFrame, case_id: str) -> DataFrame:
    """Return the case with this id (case-insensitive), or an empty DataFrame if there is none."""
    return cases.filter(col("case_id") == case_id.lower())


def find_cases(cases: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per distinct ``requested_id``, with a ``found`` flag and any matching case."""
    requested_ids = requests.select("requested_id").distinct()
    joined = requested_ids.join(cases, lower("requested_id") == col("case_id"), "left")
    return joined.select(
        "requested_id", isnotnull("case_id").alias("found"), *cases.columns
    )


def summarize_cases(cases: DataFrame) -> DataFrame:
    """Return one row with the total case count, counts by status and decision, and mean score."""
    return cases.agg(
        count("*").alias("total"),
        *(
            count_if(col("status") == status).alias(status.lower())
            for status in STATUSES
        ),
        count_if(col("decision") == BLOCK).alias("blocks"),
        count_if(col("decision") == REVIEW).alias("reviews"),
        rounded_mean("score", 4).cast(CASE_SCHEMA["score"]).alias("avg_score"),
    )


def verdicts_by_rule(cases: DataFrame) -> DataFrame:
    """Count analyst verdicts per triggered rule and compute each rule's precision."""
    triggered_rules = array_distinct("rules_triggered")
    rules = when(size(triggered_rules) > 0, triggered_rules).otherwise(lit([NO_RULE]))
    return (
        cases.select(explode(rules).alias("rule_name"), "status")
        .groupBy("rule_name")
        .agg(
            count("*").alias("cases"),
            expr("count_if(status = 'CLOSED_FRAUD') AS confirmed"),
            expr("count_if(status = 'CLOSED_FALSE_POSITIVE') AS false_positives"),
        )
        .selectExpr(
            "*",
            "cases - confirmed - false_positives AS undecided",
            "try_divide(confirmed, confirmed + false_positives) AS precision",
        )
    )


def reconcile(decision_log: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row per transaction with a mismatch between the decision log and the case table."""
    compared_fields = "struct(account_id, amount, score, decision, risk_level)"
    logged_decisions = decision_log.selectExpr(
        "transaction_id", "decision_id", f"{compared_fields} AS logged"
    )
    opened_cases = cases.selectExpr(
        "transaction_id", "case_id", f"{compared_fields} AS opened"
    )
    is_flagged = col("logged.decision").isin(*FLAGGED_DECISIONS)
    mismatch_type = (
        when(isnull("case_id"), when(is_flagged, "missing_case"))
        .when(isnull("decision_id"), "missing_decision")
        .when(~is_flagged, "unflagged_decision")
        .when(~col("logged").eqNullSafe(col("opened")), "values_differ")
    )
    return (
        logged_decisions.join(opened_cases, "transaction_id", "full")
        .withColumn("problem", mismatch_type)
        .filter("problem IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "problem",
            "decision_id",
            "logged.decision AS logged_decision",
            "logged.amount AS logged_amount",
            "case_id",
            "opened.decision AS case_decision",
            "opened.amount AS case_amount",
        )
    )
