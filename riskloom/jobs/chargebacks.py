"""Evaluate the policy and merchants against confirmed fraud."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from riskloom.model.bundle import load_model
from riskloom.operators import chargebacks
from riskloom.operators.scoring import scoring_inputs
from riskloom.policy import LIVE_MODEL_VERSION, STANDARD_POLICY, Policy
from riskloom.session import materialize
from riskloom.sources.inputs import read_input


class OutcomeBacktest(NamedTuple):
    """Output tables of a backtest."""

    payments: DataFrame
    detector_results: DataFrame
    unmatched_fraud: DataFrame


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def backtest_outcomes(
    spark: SparkSession,
    requests: str,
    notices: str,
    models: str,
    output: str,
    states: str | None = None,
    model_version: str = LIVE_MODEL_VERSION,
    policy: Policy = STANDARD_POLICY,
) -> OutcomeBacktest:
    """Count the confirmed fraud that each rule and the overall policy would detect or miss.

    Writes ``payments`` (for investigating false negatives), ``detector_results`` and
    ``unmatched_fraud`` (totals for confirmed fraud with no matching request in the history).
    """
    requests_df = read_input(spark, "txn_requests", requests)
    notices_df = read_input(spark, "chargebacks", notices)
    outcomes_df = materialize(chargebacks.dispute_outcomes(notices_df, requests_df))
    inputs_df = scoring_inputs(
        requests_df, read_input(spark, "account_states", states), policy
    )
    model = load_model(spark, models, model_version)
    scored_df = chargebacks.score_and_label_payments(
        inputs_df, outcomes_df, model, policy
    )
    payments_df = _write_and_read_back(scored_df, f"{output}/payments")
    results_df = chargebacks.detector_results(
        payments_df, chargebacks.build_alert_conditions(policy)
    )
    unmatched_df = outcomes_df.filter(
        (col("outcome") == chargebacks.FRAUD) & isnull("request_id")
    )
    totals_df = unmatched_df.selectExpr(
        "count(*) AS frauds", "coalesce(sum(loss_eur), 0) AS loss_eur"
    )
    return OutcomeBacktest(
        payments_df,
        _write_and_read_back(results_df, f"{output}/detector_results"),
        _write_and_read_back(totals_df, f"{output}/unmatched_fraud"),
    )
