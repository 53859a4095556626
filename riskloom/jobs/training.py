"""Train, evaluate and save a model."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr, lit

from riskloom.model.bundle import is_saved, load_model, save_model
from riskloom.model.evaluation import (
    REPORT_SCHEMA,
    area_under_roc,
    class_report,
    with_predictions,
)
from riskloom.model.preparation import stratified_split, unusable_rows, usable_rows
from riskloom.model.training import (
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    fit_model,
)
from riskloom.schemas import TRAINING_ROW_SCHEMA
from riskloom.sources.inputs import read_input
from riskloom.sources.tables import Table

UNUSABLE_ROWS = {**TRAINING_ROW_SCHEMA, "reason": "string"}
PREDICTIONS = {
    "row_id": "bigint",
    "label": "int",
    "probability": "double",
    "prediction": "int",
}
SUMMARY = {"test_auc": "double", "test_rows": "bigint", "unusable_rows": "bigint"}

_COMMIT_LABEL = "evaluation"


class TrainingRun:
    """Outputs of a training run: the ``models`` registry and ``evaluation/<version>`` tables."""

    def __init__(self, spark: SparkSession, output: str, version: str):
        self.registry = f"{output}/models"
        eval_dir = f"{output}/evaluation/{version}"
        self.unusable = Table(spark, f"{eval_dir}/unusable_rows", UNUSABLE_ROWS)
        self.predictions = Table(spark, f"{eval_dir}/test_predictions", PREDICTIONS)
        self.report = Table(spark, f"{eval_dir}/class_report", REPORT_SCHEMA)
        self.summary = Table(spark, f"{eval_dir}/summary", SUMMARY)


def train(
    spark: SparkSession,
    rows: str,
    output: str,
    version: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> TrainingRun:
    """Train, save and evaluate a model using an 80/20 train/test split of the labelled rows.

    Evaluation uses the model reloaded from the registry. A version that is already saved is
    not retrained; a rerun only completes its evaluation.
    """
    run = TrainingRun(spark, output, version)
    labelled_df = read_input(spark, "training_rows", rows)
    run.unusable.append(_COMMIT_LABEL, unusable_rows(labelled_df))
    split_df = stratified_split(usable_rows(labelled_df), settings.seed)
    if not is_saved(spark, run.registry, version):
        fitted_model = fit_model(split_df.filter("subset = 'train'"), version, settings)
        save_model(spark, run.registry, fitted_model)

    model = load_model(spark, run.registry, version)
    run.predictions.append(
        _COMMIT_LABEL, with_predictions(split_df.filter("subset = 'test'"), model)
    )
    predictions_df = run.predictions.read()
    run.report.append(_COMMIT_LABEL, class_report(predictions_df))
    summary_df = area_under_roc(predictions_df, "probability").select(
        col("auc").alias("test_auc"),
        expr("coalesce(positives + negatives, 0) AS test_rows"),
        lit(run.unusable.read().count()).alias("unusable_rows"),
    )
    run.summary.append(_COMMIT_LABEL, summary_df)
    return run
