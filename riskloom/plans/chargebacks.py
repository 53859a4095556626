"""Queries that match chargebacks to payments and use them to evaluate rules and merchants."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.chargebacks import backtest_outcomes
from riskloom.operators.chargebacks import (
    find_common_points_of_purchase,
    dispute_outcomes,
)
from riskloom.plans.rules import RULE_FLAGS_SQL
from riskloom.plans.scoring import DECIDED_REQUESTS_SQL, scorer_locations
from riskloom.session import create_scratch_dir
from riskloom.sources.inputs import load
from riskloom.streaming.chargebacks import stream_chargebacks
from riskloom.streaming.replay import Replay


def chargeback_matching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the chargeback and request streams and return each disputed payment's outcome."""
    notice_replay = Replay.in_order(load(spark, data_dir, "chargebacks"), "notice_id")
    request_replay = Replay.in_order(
        load(spark, data_dir, "txn_requests"), "request_id"
    )
    outcomes = notice_replay.through(stream_chargebacks, request_replay).outcomes.read()
    return outcomes.select(
        "transaction_id",
        "outcome",
        "loss_eur",
        "reported_at",
        "notices",
        "overturned",
        "request_id",
        "account_id",
        "received_at",
        "days_to_notice",
    )


PAYMENTS_SQL = """
SELECT transaction_id, request_id, account_id, received_at FROM txn_requests
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, request_id) = 1
"""

DISPUTE_OUTCOMES_SQL = f"""
WITH latest AS (
    SELECT *, count(*) OVER dispute AS notices, min(reported_at) OVER dispute AS first_at,
           bool_or(outcome = 'FRAUD') OVER dispute AND outcome != 'FRAUD' AS overturned
    FROM (SELECT DISTINCT * FROM chargebacks WHERE outcome IN ('PENDING', 'FRAUD', 'NOT_FRAUD'))
    WINDOW dispute AS (PARTITION BY transaction_id)
    QUALIFY row_number() OVER (dispute ORDER BY reported_at DESC, notice_id DESC) = 1)
SELECT transaction_id, outcome, loss_eur, reported_at, notices, overturned,
       request_id, account_id, received_at,
       (epoch_us(first_at) - epoch_us(received_at)) / 86400e6 AS days_to_notice
FROM latest LEFT JOIN ({PAYMENTS_SQL}) USING (transaction_id)
"""


def outcome_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule and the overall policy against confirmed fraud and losses."""
    locations = scorer_locations(
        spark, data_dir, requests="txn_requests", notices="chargebacks"
    )
    return backtest_outcomes(
        spark, output=create_scratch_dir(spark), **locations
    ).detector_results


DETECTOR_RESULTS_SQL = f"""
WITH alarms AS (
    UNPIVOT (
        SELECT request_id, sanctioned_country, amount_limit, high_velocity, impossible_travel,
               new_merchant_high_amount, high_risk_mcc, night_transaction, round_amount,
               decision != 'APPROVE' AS flagged, decision = 'BLOCK' AS blocked
        FROM ({RULE_FLAGS_SQL})
        JOIN (SELECT request_id, decision FROM ({DECIDED_REQUESTS_SQL})) USING (request_id))
    ON COLUMNS(* EXCLUDE request_id) INTO NAME detector VALUE alarm),
judged AS (
    SELECT payment.request_id, outcome IS NOT DISTINCT FROM 'FRAUD' AS fraud, loss_eur
    FROM ({PAYMENTS_SQL}) AS payment LEFT JOIN ({DISPUTE_OUTCOMES_SQL}) USING (transaction_id)
    WHERE outcome IS DISTINCT FROM 'PENDING')
SELECT detector,
       count(*) FILTER (fraud AND alarm) AS caught,
       count(*) FILTER (fraud AND NOT alarm) AS missed,
       count(*) FILTER (NOT fraud AND alarm) AS false_alarms,
       count(*) FILTER (NOT fraud AND NOT alarm) AS passed,
       coalesce(sum(loss_eur) FILTER (fraud AND alarm), 0)::DECIMAL(25, 2) AS caught_loss_eur,
       coalesce(sum(loss_eur) FILTER (fraud AND NOT alarm), 0)::DECIMAL(25, 2) AS missed_loss_eur,
       caught / nullif(caught + false_alarms, 0) AS "precision",
       caught / nullif(caught + missed, 0) AS recall
FROM alarms JOIN judged USING (request_id)
GROUP BY detector
"""


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-merchant rate and lift of accounts first defrauded soon after paying there."""
    requests = load(spark, data_dir, "txn_requests")
    outcomes = dispute_outcomes(load(spark, data_dir, "chargebacks"), requests)
    return find_common_points_of_purchase(requests, outcomes)


MERCHANT_VICTIMS_SQL = f"""
WITH defrauded AS (
    SELECT account_id, min(received_at) AS fraud_at, sum(loss_eur) AS loss
    FROM ({DISPUTE_OUTCOMES_SQL}) WHERE outcome = 'FRAUD' GROUP BY account_id),
customers AS (
    SELECT merchant_id, account_id, loss,
           bool_or(epoch_us(fraud_at) - epoch_us(received_at) BETWEEN 1 AND 14 * 86400e6) AS victim
    FROM txn_requests LEFT JOIN defrauded USING (account_id) GROUP BY ALL),
merchants AS (
    SELECT merchant_id, count(*) AS accounts, count(*) FILTER (victim) AS victims,
           coalesce(sum(loss) FILTER (victim), 0)::DECIMAL(25, 2) AS victim_loss_eur
    FROM customers GROUP BY merchant_id)
SELECT *, victims / accounts AS victim_rate,
       victim_rate / (nullif(sum(victims) OVER (), 0) / sum(accounts) OVER ()) AS lift
FROM merchants
"""
