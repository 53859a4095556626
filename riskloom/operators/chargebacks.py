"""Chargeback dispute outcomes, detector evaluation and common-point-of-purchase analysis."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from riskloom.functions.clock import DAY_US
from riskloom.model.bundle import ModelBundle
from riskloom.model.inference import margin, probability
from riskloom.operators.keys import deduplicate_by_key
from riskloom.operators.scoring import blended_score, decision
from riskloom.operators.skew import lookup
from riskloom.policy import BLOCK, FLAGGED_DECISIONS, Policy
from riskloom.session import materialize

PENDING, FRAUD, NOT_FRAUD = VALID_OUTCOMES = ("PENDING", "FRAUD", "NOT_FRAUD")

# Card data is assumed to have been compromised at most this long before an account's first fraud.
EXPOSURE_WINDOW_US = 14 * DAY_US

# A payment is identified by its transaction id and represented by its earliest request.
PAYMENT_SCHEMA = {
    "transaction_id": "string",
    "request_id": "bigint",
    "account_id": "string",
    "received_at": "timestamp",
}

# Partial aggregate of a dispute's notices. These rows can be merged in any order.
DISPUTE_SCHEMA = {
    "transaction_id": "string",
    "reported_at": "timestamp",
    "notice_id": "bigint",
    "outcome": "string",
    "loss_eur": "decimal(15,2)",
    "notices": "bigint",
    "ever_fraud": "boolean",
    "first_reported_at": "timestamp",
}

OUTCOME_SCHEMA = {
    **DISPUTE_SCHEMA,
    **PAYMENT_SCHEMA,
    "overturned": "boolean",
    "days_to_notice": "double",
}

_TOTAL_LOSS_TYPE = "decimal(25,2)"


def validate_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate notices and add a rejection ``reason``, which is null for valid ones."""
    outcome = col("outcome")
    reason = when(outcome.isNull(), "missing_outcome")
    reason = reason.when(~outcome.isin(*VALID_OUTCOMES), "unknown_outcome")
    return notices.distinct().withColumn("reason", reason)


def notices_to_disputes(valid_notices: DataFrame) -> DataFrame:
    """Convert each notice to a single-notice dispute row."""
    initial_aggregates = {
        "notices": lit(1).cast("bigint"),
        "ever_fraud": col("outcome") == FRAUD,
        "first_reported_at": col("reported_at"),
    }
    return valid_notices.withColumns(initial_aggregates).select(*DISPUTE_SCHEMA)


def merge_disputes(disputes: DataFrame) -> DataFrame:
    """Merge disputes to one row per transaction, using the latest notice's outcome and loss."""
    latest_notice_columns = ("reported_at", "notice_id", "outcome", "loss_eur")
    merged = disputes.groupBy("transaction_id").agg(
        F.max(struct(*latest_notice_columns)).alias("last"),
        F.sum("notices").alias("notices"),
        F.max("ever_fraud").alias("ever_fraud"),
        F.min("first_reported_at").alias("first_reported_at"),
    )
    return merged.select("*", "last.*").select(*DISPUTE_SCHEMA)


def get_earliest_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest request for each transaction id."""
    return deduplicate_by_key(requests, "transaction_id", ["received_at", "request_id"])


def match_payments(disputes: DataFrame, requests: DataFrame) -> DataFrame:
    """Join merged disputes to payments as ``OUTCOME_SCHEMA`` rows, keeping unmatched disputes."""
    payments = get_earliest_requests(requests.select(*PAYMENT_SCHEMA))
    notice_delay_us = unix_micros("first_reported_at") - unix_micros("received_at")
    derived_columns = {
        "overturned": col("ever_fraud") & (col("outcome") != FRAUD),
        "days_to_notice": notice_delay_us / DAY_US,
    }
    return disputes.join(payments, "transaction_id", "left").withColumns(
        derived_columns
    )


def dispute_outcomes(notices: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``OUTCOME_SCHEMA`` rows from the full notice and request tables."""
    valid_notices = validate_notices(notices).filter("reason IS NULL")
    return match_payments(merge_disputes(notices_to_disputes(valid_notices)), requests)


def build_alert_conditions(policy: Policy) -> dict[str, Column]:
    """Return alert conditions for the policy and each rule, named without its priority prefix."""
    return {
        **{
            re.sub(r"^P\d+_", "", rule.name).lower(): col(rule.name)
            for rule in policy.rules
        },
        "flagged": col("decision").isin(*FLAGGED_DECISIONS),
        "blocked": col("decision") == BLOCK,
    }


def score_and_label_payments(
    inputs: DataFrame, outcomes: DataFrame, model: ModelBundle, policy: Policy
) -> DataFrame:
    """Return each payment in ``scoring_inputs`` with its rule flags, decision and dispute outcome."""
    passthrough_columns = (*PAYMENT_SCHEMA, *(rule.name for rule in policy.rules))
    fraud_probability = probability(margin(model, col("features")))
    raw_score = blended_score(col("rule_score"), fraud_probability, policy)
    payments = get_earliest_requests(
        inputs.select(*passthrough_columns, raw_score.alias("raw_score"))
    )
    payments = payments.withColumn("decision", decision(col("raw_score"), policy))
    labels = outcomes.select("transaction_id", "outcome", "loss_eur")
    return payments.join(labels, "transaction_id", "left")


def detector_results(
    payments: DataFrame, alert_conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute each detector's confusion matrix, precision, recall, and caught and missed losses.

    Pending disputes are excluded.
    """
    flags = {
        f"_alarm_{index}": condition
        for index, condition in enumerate(alert_conditions.values())
    }
    metric_structs = ", ".join(
        f"""struct(
            '{name}' AS detector,
            count_if(is_fraud AND {flag}) AS caught,
            count_if(is_fraud AND NOT {flag}) AS missed,
            count_if(NOT is_fraud AND {flag}) AS false_alarms,
            count_if(NOT is_fraud AND NOT {flag}) AS passed,
            coalesce(sum(if({flag}, loss, NULL)), 0)::{_TOTAL_LOSS_TYPE} AS caught_loss_eur,
            coalesce(sum(if({flag}, NULL, loss)), 0)::{_TOTAL_LOSS_TYPE} AS missed_loss_eur)"""
        for name, flag in zip(alert_conditions, flags, strict=True)
    )
    is_fraud = col("outcome").eqNullSafe(FRAUD)
    return (
        payments.filter(~col("outcome").eqNullSafe(PENDING))
        .withColumns(
            {"is_fraud": is_fraud, "loss": when(is_fraud, col("loss_eur")), **flags}
        )
        .selectExpr(f"inline(array({metric_structs}))")
        .selectExpr(
            "*",
            "try_divide(caught, caught + false_alarms) AS precision",
            "try_divide(caught, caught + missed) AS recall",
        )
    )


def find_common_points_of_purchase(
    requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Per merchant, count accounts whose first confirmed fraud came soon after a purchase there.

    ``lift`` is the merchant's victim rate divided by the rate across all merchants.
    """
    defrauded_accounts = (
        outcomes.filter((col("outcome") == FRAUD) & col("request_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("received_at").alias("fraud_at"), F.sum("loss_eur").alias("loss"))
    )
    purchases = requests.select(
        "request_id", "merchant_id", "account_id", "received_at"
    )
    time_to_fraud_us = unix_micros("fraud_at") - unix_micros("received_at")
    merchant_stats = materialize(
        lookup(purchases, defrauded_accounts, "account_id", "request_id")
        .groupBy("merchant_id", "account_id")
        .agg(
            F.max(time_to_fraud_us.between(1, EXPOSURE_WINDOW_US)).alias("is_victim"),
            F.max("loss").alias("loss"),
        )
        .groupBy("merchant_id")
        .agg(
            count("*").alias("accounts"),
            count_if("is_victim").alias("victims"),
            expr(
                f"coalesce(sum(if(is_victim, loss, 0)), 0)::{_TOTAL_LOSS_TYPE} AS victim_loss_eur"
            ),
        )
    )
    baseline_rate = merchant_stats.selectExpr("sum(victims) / sum(accounts)").scalar()
    victim_rate = col("victims") / col("accounts")
    return merchant_stats.withColumns(
        {"victim_rate": victim_rate, "lift": try_divide(victim_rate, baseline_rate)}
    )
