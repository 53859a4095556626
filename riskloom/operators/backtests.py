"""Backtests over request history. Each takes ``scoring_inputs`` and scans it once."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from riskloom.model.bundle import ModelBundle
from riskloom.model.inference import margin, probability
from riskloom.operators.features import build_serving_features
from riskloom.operators.rules import rule_score, with_rule_flags
from riskloom.operators.scoring import blended_score, decision
from riskloom.policy import APPROVE, BLOCK, REVIEW, STANDARD_POLICY, Policy


class _Variant(NamedTuple):
    """A scoring configuration to compare with others on the same requests."""

    rule_score: Column
    probability: Column
    policy: Policy


def _probability(model: ModelBundle, features_col: str = "features") -> Column:
    return probability(margin(model, col(features_col)))


def _decision_transitions(
    inputs: DataFrame, *extra_aggs: Column, **variants: _Variant
) -> DataFrame:
    """Group by the variants' decisions and compute request counts, ``extra_aggs`` and mean scores."""
    scored = inputs.withColumns(
        {name: blended_score(*variant) for name, variant in variants.items()}
    )
    decisions = [
        decision(col(name), variant.policy).alias(f"{name}_decision")
        for name, variant in variants.items()
    ]
    mean_scores = [avg(name).alias(f"avg_{name}_score") for name in variants]
    return scored.groupBy(*decisions).agg(
        count("*").alias("requests"), *extra_aggs, *mean_scores
    )


def compare_models(
    inputs: DataFrame,
    live: ModelBundle,
    candidate: ModelBundle,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Summarise how decisions would change if ``candidate`` replaced the live model."""
    return _decision_transitions(
        inputs,
        count_distinct("account_id").alias("accounts"),
        live=_Variant(col("rule_score"), _probability(live), policy),
        candidate=_Variant(col("rule_score"), _probability(candidate), policy),
    )


def compare_served_distance(
    inputs: DataFrame, model: ModelBundle, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Summarise how decisions would change if the model were served the real travel distance."""
    return _decision_transitions(
        inputs.withColumn("_with_distance", build_serving_features(real_distance=True)),
        served=_Variant(col("rule_score"), _probability(model), policy),
        distance=_Variant(
            col("rule_score"), _probability(model, "_with_distance"), policy
        ),
    )


def compare_policies(
    inputs: DataFrame,
    model: ModelBundle,
    candidate: Policy,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Summarise how decisions would change if ``candidate`` replaced the policy used for ``inputs``."""
    without_flags = inputs.drop(*(rule.name for rule in policy.rules))
    return _decision_transitions(
        with_rule_flags(without_flags, candidate.rules).withColumn(
            "probability", _probability(model)
        ),
        count_distinct("account_id").alias("accounts"),
        live=_Variant(col("rule_score"), col("probability"), policy),
        candidate=_Variant(rule_score(candidate.rules), col("probability"), candidate),
    )


def ablate_rules(
    inputs: DataFrame, model: ModelBundle, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per rule with its hit count and the decision counts if it were disabled."""

    def decision_for(score: Column) -> Column:
        return decision(blended_score(score, col("probability"), policy), policy)

    decisions = {"decision": decision_for(col("rule_score"))}
    rule_structs = []
    for rule in policy.rules:
        ablated_col = f"_without_{rule.name}"
        other_rules = [other for other in policy.rules if other != rule]
        decisions[ablated_col] = decision_for(rule_score(other_rules))
        rule_structs.append(f"""struct(
                '{rule.name}' AS rule_name,
                count_if(array_contains(rules_triggered, '{rule.name}')) AS hits,
                count_if({ablated_col} != decision) AS decisions_changed,
                count_if({ablated_col} = '{APPROVE}') AS approved,
                count_if({ablated_col} = '{REVIEW}') AS reviewed,
                count_if({ablated_col} = '{BLOCK}') AS blocked)""")
    return (
        inputs.withColumn("probability", _probability(model))
        .withColumns(decisions)
        .selectExpr(f"inline(array({', '.join(rule_structs)}))")
    )
