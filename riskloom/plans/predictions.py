"""Queries for the live model's predictions and their SHAP explanations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from riskloom.model import inference
from riskloom.model.bundle import ModelBundle, load_model
from riskloom.operators.features import with_features
from riskloom.operators.signals import with_signals
from riskloom.plans.accounts import load_requests_and_states
from riskloom.plans.rules import SERVED_FEATURES_SQL
from riskloom.policy import LIVE_MODEL_VERSION
from riskloom.schemas import FEATURES
from riskloom.sources.inputs import resolve_table_path


def load_stored_model(
    spark: SparkSession, data_dir: str, version: str = LIVE_MODEL_VERSION
) -> ModelBundle:
    """Load a model from the ``model_bundles`` table, defaulting to the live version."""
    return load_model(
        spark, resolve_table_path(spark, data_dir, "model_bundles"), version
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(with_signals(*load_requests_and_states(spark, data_dir)))


def _compute_explanations(
    spark: SparkSession, data_dir: str, model: ModelBundle, places: int | None = None
) -> DataFrame:
    explanation = inference.explain_prediction(model, col("features"), places=places)
    return _load_features(spark, data_dir).select(
        "request_id", explanation.alias("explained")
    )


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's log-odds and probability of fraud with the live model."""
    margin = inference.margin(
        load_stored_model(spark, data_dir), col("features")
    ).alias("margin")
    margins_df = _load_features(spark, data_dir).select("request_id", margin)
    return margins_df.withColumn("probability", inference.probability(col("margin")))


FEATURE_LIST_SQL = f"[{', '.join(FEATURES)}]"

TREE_NODES_SQL = f"""
SELECT model_version, base_margin, tree, node, feature, threshold, left_node, right_node,
       leaf_value, cover, list_position({list(FEATURES)}, feature) AS input,
       means[list_position(features, feature)] AS mean,
       scales[list_position(features, feature)] AS scale
FROM (SELECT * EXCLUDE (nodes), unnest(nodes, recursive := true) FROM model_bundles)
"""

# For each row in {rows}, keyed by {id}, traverses every tree of the models matching {models}.
LEAVES_REACHED_SQL = f"""
WITH RECURSIVE nodes AS (SELECT * FROM ({TREE_NODES_SQL}) WHERE {{models}}),
inputs AS (SELECT {{id}} AS id, {FEATURE_LIST_SQL} AS x FROM ({{rows}})),
walk AS (
    SELECT id, model_version, tree, node FROM inputs, nodes WHERE node = 0
    UNION ALL
    SELECT id, model_version, tree, if((x[input] - mean) / scale < threshold, left_node, right_node)
    FROM walk JOIN nodes USING (model_version, tree, node) JOIN inputs USING (id)
    WHERE leaf_value IS NULL)
SELECT id AS {{id}}, model_version, base_margin, tree, leaf_value
FROM walk JOIN nodes USING (model_version, tree, node) WHERE leaf_value IS NOT NULL
"""

PREDICTIONS_SQL = f"""
SELECT {{id}}, model_version, base_margin + sum(leaf_value) AS margin,
       1 / (1 + exp(-margin)) AS probability
FROM ({LEAVES_REACHED_SQL}) GROUP BY {{id}}, model_version, base_margin
"""

IS_LIVE_MODEL_SQL = "model_version = '1.0.0'"

LIVE_PROBABILITY_SQL = f"""
SELECT request_id, margin, probability
FROM ({PREDICTIONS_SQL.format(rows=SERVED_FEATURES_SQL, id="request_id", models=IS_LIVE_MODEL_SQL)})
"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each request's model output into exact per-feature SHAP values."""
    model = load_stored_model(spark, data_dir)
    shap_values = inference.contributions_by_feature(model, col("explained"))
    return _compute_explanations(spark, data_dir, model, places=6).select(
        "request_id",
        F.round(lit(inference.base_value(model)), 6).alias("base_value"),
        *(shap_values[name].alias(f"shap_{name}") for name in FEATURES),
    )


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's three most influential features and their contributions."""
    model = load_stored_model(spark, data_dir)
    factors = posexplode(inference.top_factors(model, col("explained")))
    ranked_df = _compute_explanations(spark, data_dir, model).select(
        "request_id", factors
    )
    return ranked_df.selectExpr("request_id", "pos + 1 AS factor_rank", "col.*")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their impact on the live model's output across all requests."""
    return inference.rank_features(
        _load_features(spark, data_dir), load_stored_model(spark, data_dir)
    )
