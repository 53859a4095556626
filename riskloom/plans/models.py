"""Queries for training data preparation, model training and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from riskloom.jobs.scoring import score
from riskloom.jobs.training import train
from riskloom.model import evaluation, inference, preparation
from riskloom.model.bundle import collect_bundles, load_model, save_model
from riskloom.model.training import DEFAULT_BOOSTING_SETTINGS, BoostingSettings
from riskloom.plans.predictions import (
    IS_LIVE_MODEL_SQL,
    LEAVES_REACHED_SQL,
    PREDICTIONS_SQL,
    load_stored_model,
)
from riskloom.plans.rules import SERVED_FEATURES_SQL, build_features
from riskloom.schemas import FEATURES
from riskloom.session import create_scratch_dir
from riskloom.sources.inputs import repartition_small_input, load, resolve_table_path

RETRAINED_VERSION = "2.0.0"


def _load_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.usable_rows(load(spark, data_dir, "training_rows"))


def _load_prediction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(_load_usable_rows(spark, data_dir))


USABLE_ROWS_SQL = (
    "SELECT * FROM training_rows WHERE label IN (0, 1) AND COLUMNS(*) IS NOT NULL"
)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legitimate and fraudulent rows as a deterministically shuffled training set."""
    shuffled_df = preparation.with_shuffle_position(_load_usable_rows(spark, data_dir))
    return shuffled_df.select("row_id", "shuffle_position", *FEATURES, "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 80/20 train/test split that preserves class proportions exactly."""
    split_df = preparation.stratified_split(_load_usable_rows(spark, data_dir))
    return split_df.select("row_id", "label", "subset")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all labelled rows using a scaler fitted on the training split only."""
    split_df = preparation.stratified_split(_load_usable_rows(spark, data_dir))
    scaler = preparation.Scaler.fit(split_df.filter("subset = 'train'"))
    scaled_cols = (
        column.alias(f"z_{name}") for name, column in scaler.columns().items()
    )
    return split_df.select("row_id", "label", "subset", *scaled_cols)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that balance fraudulent and legitimate rows in training."""
    return preparation.class_weights(_load_usable_rows(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
WITH sizes AS (
    SELECT label, count(*) AS usable_rows, count(*) - round(count(*) / 5)::BIGINT AS train_rows
    FROM ({USABLE_ROWS_SQL}) GROUP BY label),
weighted AS (
    SELECT *, if(label = 0, 1, sum(if(label = 0, train_rows, 0)) OVER () / train_rows) AS weight
    FROM sizes)
SELECT *, weight * train_rows AS total_weight FROM weighted
"""


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, and return its predictions on the held-out rows."""
    training_path = resolve_table_path(spark, data_dir, "training_rows")
    training_run = train(
        spark, training_path, create_scratch_dir(spark), RETRAINED_VERSION
    )
    test_auc = training_run.summary.read().select("test_auc").scalar()
    return training_run.predictions.read().withColumn("test_auc", test_auc)


def retrain_and_score(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Train a new model version, then score and explain all requests with the saved model."""
    output_dir = create_scratch_dir(spark)
    training_path = resolve_table_path(spark, data_dir, "training_rows")
    requests_path = resolve_table_path(spark, data_dir, "txn_requests")
    states_path = resolve_table_path(spark, data_dir, "account_states")
    training_run = train(spark, training_path, output_dir, RETRAINED_VERSION, settings)
    scorer = score(
        spark,
        requests_path,
        training_run.registry,
        output_dir,
        states_path,
        model_version=RETRAINED_VERSION,
    )
    contributions = (col("shap_values")[name] for name in FEATURES)
    explained_margin = sum(contributions, inference.base_value(scorer.model))
    return scorer.events.read().select(
        col("event_id").alias("request_id"),
        "rule_score",
        isnotnull("probability").alias("model_used"),
        "probability",
        explained_margin.alias("explained_margin"),
        col("top_risk_factors")[0]["factor"].alias("top_factor"),
        "score",
        "decision",
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every model to a registry, reload it and predict on the labelled rows."""
    registry_dir = create_scratch_dir(spark)
    models = collect_bundles(load(spark, data_dir, "model_bundles"))
    for model in models:
        save_model(spark, registry_dir, model)
    reloaded_models = [
        load_model(spark, registry_dir, model.version) for model in models
    ]
    probability = inference.probability(col("margin")).alias("probability")
    margins_df = evaluation.margins_by_model(
        _load_prediction_inputs(spark, data_dir), reloaded_models
    )
    return margins_df.select("model_version", "row_id", probability)


LABELLED_PREDICTIONS_SQL = f"""
SELECT * FROM ({PREDICTIONS_SQL.format(rows=USABLE_ROWS_SQL, id="row_id", models="{models}")})
JOIN training_rows USING (row_id)
"""

PROBABILITY_BY_MODEL_SQL = f"""
SELECT model_version, row_id, probability FROM ({LABELLED_PREDICTIONS_SQL.format(models="true")})
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every stored model on the labelled rows."""
    models = collect_bundles(load(spark, data_dir, "model_bundles"))
    return evaluation.auc_by_model(_load_prediction_inputs(spark, data_dir), models)


# Rank-sum (Mann-Whitney) AUC over the labels and margins in {rows}, grouped by {by}.
RANK_SUM_AUC_SQL = """
SELECT {by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY margin)
                + (count(*) OVER (PARTITION BY {by}, margin) - 1) / 2 AS mid_rank
      FROM ({rows}))
GROUP BY {by}
"""

AUC_BY_MODEL_SQL = RANK_SUM_AUC_SQL.format(
    by="model_version", rows=LABELLED_PREDICTIONS_SQL.format(models="true")
)


def auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's held-out AUC after each boosting round."""
    return evaluation.auc_by_tree_count(
        _load_prediction_inputs(spark, data_dir), load_stored_model(spark, data_dir)
    )


STAGED_MARGINS_SQL = f"""
SELECT (tree + 1)::INT AS trees_used, label,
       base_margin + sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree) AS margin
FROM ({LEAVES_REACHED_SQL.format(rows=USABLE_ROWS_SQL, id="row_id", models=IS_LIVE_MODEL_SQL)})
JOIN training_rows USING (row_id)
"""

AUC_BY_TREE_COUNT_SQL = f"""
SELECT trees_used, auc FROM ({RANK_SUM_AUC_SQL.format(by="trees_used", rows=STAGED_MARGINS_SQL)})
"""


def _predict_with_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_predictions(
        _load_prediction_inputs(spark, data_dir), load_stored_model(spark, data_dir)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live model's per-class precision, recall, F1 and support.

    Also includes macro averages, weighted averages and overall accuracy.
    """
    return evaluation.class_report(_predict_with_live_model(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH judged AS (
    SELECT label, (probability > 0.5)::INT AS prediction
    FROM ({LABELLED_PREDICTIONS_SQL.format(models=IS_LIVE_MODEL_SQL)})),
classes AS (
    SELECT line, count(*) FILTER (label = class) AS support,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS p,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM judged, (VALUES ('Legit', 0), ('Fraud', 1)) AS named(line, class) GROUP BY line),
lines AS (
    SELECT line, p AS "precision", r AS recall, f AS f1, support FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
                     weighted_avg(f, support), sum(support)::BIGINT FROM classes)
SELECT *, (SELECT avg((label = prediction)::INT) FROM judged) AS accuracy FROM lines
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's confusion matrix, precision and recall at 5% to 95% thresholds."""
    return evaluation.sweep_thresholds(_predict_with_live_model(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT pct::INT AS threshold_pct,
       count(*) FILTER (probability >= pct / 100 AND label = 1) AS true_positives,
       count(*) FILTER (probability >= pct / 100 AND label = 0) AS false_positives,
       count(*) FILTER (probability < pct / 100 AND label = 1) AS false_negatives,
       count(*) FILTER (probability < pct / 100 AND label = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM ({LABELLED_PREDICTIONS_SQL.format(models=IS_LIVE_MODEL_SQL)}), range(5, 100, 5) AS cutoffs(pct)
GROUP BY pct
"""


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live model's predicted probability with the observed fraud rate per bin."""
    return evaluation.calibration(_predict_with_live_model(spark, data_dir))


MODEL_CALIBRATION_SQL = f"""
SELECT pct::INT AS probability_from_pct, count(*) AS labelled_rows,
       avg(probability) AS mean_probability, avg(label) AS fraud_rate
FROM ({LABELLED_PREDICTIONS_SQL.format(models=IS_LIVE_MODEL_SQL)})
ASOF JOIN range(0, 100, 10) AS bands(pct) ON probability >= pct / 100
GROUP BY pct
"""


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's training and serving distributions to detect drift."""
    return evaluation.feature_drift(
        _load_usable_rows(spark, data_dir), build_features(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT true AS trained, {", ".join(FEATURES)} FROM ({USABLE_ROWS_SQL})
    UNION ALL SELECT false, {", ".join(FEATURES)} FROM ({SERVED_FEATURES_SQL})),
shares AS (
    SELECT *,
           count(*) FILTER (trained) OVER up_to / nullif(count(*) FILTER (trained) OVER whole, 0)
           - count(*) FILTER (NOT trained) OVER up_to
             / nullif(count(*) FILTER (NOT trained) OVER whole, 0) AS gap
    FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE trained) INTO NAME feature VALUE x)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY round(x, 6)))
SELECT feature,
       avg(x) FILTER (trained) AS train_mean, stddev_pop(x) FILTER (trained) AS train_stddev,
       avg(x) FILTER (NOT trained) AS serve_mean,
       stddev_pop(x) FILTER (NOT trained) AS serve_stddev,
       max(abs(gap)) AS max_cdf_gap
FROM shares GROUP BY feature
"""
