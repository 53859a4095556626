"""Training of boosted trees, as a model bundle or as a classifier for MLlib pipelines."""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from riskloom.model.boosting import boosted_trees
from riskloom.model.bundle import ModelBundle, Node
from riskloom.model.preparation import FRAUD, LABELS, LEGITIMATE, SEED, Scaler
from riskloom.schemas import FEATURES
from riskloom.session import resolve_checkpoint_root, create_scratch_dir

MODEL_TYPE = "boosted_trees"

TASK_COST_IN_ROWS = 3_000
MAX_ROWS_PER_TASK = 2_000_000
TREES_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Rows are sampled per tree, and columns per split."""

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    seed: int = SEED
    # Fraud is concentrated in the extreme tails of amount and distance, which need fine bins.
    bins: int = 256
    # Leaf values aren't regularized, so tiny leaves would overfit to mislabelled rows.
    min_leaf_rows: int = 20

    def __post_init__(self) -> None:
        for name, minimum in {
            "trees": 1,
            "depth": 0,
            "bins": 2,
            "min_leaf_rows": 1,
        }.items():
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")
        for name in ("learning_rate", "row_sample", "column_sample"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")

    @classmethod
    def from_json(cls, text: str) -> "BoostingSettings":
        """Parse settings from a JSON object, using defaults for missing fields."""
        return cls(**json.loads(text))


DEFAULT_BOOSTING_SETTINGS = BoostingSettings()


def _task_count(rows: int) -> int:
    """Return the number of training partitions for a given row count.

    Boosting runs thousands of short stages, and every task adds histograms to merge. The optimal
    task count therefore grows with the square root of the row count, until tasks get too large.
    It must not depend on the cluster, since it determines which rows each tree samples.
    """
    return math.ceil(max(math.sqrt(rows / TASK_COST_IN_ROWS), rows / MAX_ROWS_PER_TASK))


def _class_counts_and_weights(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and weights by label. Fraud's weight is the legitimate-to-fraud ratio."""
    counts_by_label = dict(train.groupBy("label").count().collect())
    if not counts_by_label:
        raise ValueError("there are no usable rows to train on")
    class_counts = np.array([counts_by_label.get(label, 0) for label in LABELS])
    weights = np.ones(len(LABELS))
    if class_counts.all():
        weights[FRAUD] = class_counts[LEGITIMATE] / class_counts[FRAUD]
    return class_counts, weights


def _prepare_examples(train: DataFrame, scaler: Scaler, rows: int) -> DataFrame:
    """Return the scaled features and label, deterministically partitioned and sorted.

    Rows are sampled by position, so a fixed layout makes the fit independent of the input files.
    The checkpoint preserves that layout if an executor is lost, and keeps every stage small.
    """
    resolve_checkpoint_root(train.sparkSession)
    return (
        train.repartition(_task_count(rows), "row_id")
        .sortWithinPartitions("row_id")
        .select(
            *(column.alias(name) for name, column in scaler.columns().items()), "label"
        )
        .checkpoint()
    )


def fit_classifier(
    train: DataFrame, scaler: Scaler, settings: BoostingSettings
) -> GBTClassificationModel:
    """Fit the same trees as ``fit_model`` with MLlib, which is much slower on large datasets."""
    class_counts, weights = _class_counts_and_weights(train)
    examples = _prepare_examples(train, scaler, class_counts.sum()).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        "label",
        lit(weights.tolist())[col("label")].alias("weight"),
    )
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.column_sample)),
        seed=settings.seed,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        weightCol="weight",
        checkpointInterval=TREES_PER_CHECKPOINT,
    )
    return classifier.fit(examples)


def _extract_nodes(
    spark: SparkSession, classifier: GBTClassificationModel
) -> tuple[Node, ...]:
    model_dir = f"{create_scratch_dir(spark)}/classifier"
    classifier.save(model_dir)
    tree_weights = classifier.treeWeights
    nodes = []
    for tree_id, node_data in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData").collect()
    ):
        cover = node_data.impurityStats[0]
        if node_data.leftChild < 0:
            # MLlib's weighted sum of trees is half the log-odds.
            leaf_value = 2 * tree_weights[tree_id] * node_data.prediction
            nodes.append(
                Node(tree_id, node_data.id, None, None, None, None, leaf_value, cover)
            )
        else:
            # MLlib routes values equal to the threshold left; a bundle routes them right.
            threshold = math.nextafter(
                node_data.split.leftCategoriesOrThreshold[0], math.inf
            )
            feature = FEATURES[node_data.split.featureIndex]
            children = node_data.leftChild, node_data.rightChild
            nodes.append(
                Node(tree_id, node_data.id, feature, threshold, *children, None, cover)
            )
    return tuple(sorted(nodes))


def to_bundle(
    spark: SparkSession,
    classifier: GBTClassificationModel,
    scaler: Scaler,
    version: str,
) -> ModelBundle:
    """Convert an MLlib classifier to a bundle that predicts the same probabilities."""
    nodes = _extract_nodes(spark, classifier)
    return ModelBundle(
        version, MODEL_TYPE, FEATURES, scaler.means, scaler.scales, 0.0, nodes
    )


def fit_model(
    train: DataFrame, version: str, settings: BoostingSettings
) -> ModelBundle:
    """Fit the scaler, class weights and trees using only ``train``."""
    scaler = Scaler.fit(train)
    class_counts, weights = _class_counts_and_weights(train)
    nodes = boosted_trees(
        _prepare_examples(train, scaler, class_counts.sum()),
        class_counts,
        weights,
        settings,
    )
    return ModelBundle(
        version, MODEL_TYPE, FEATURES, scaler.means, scaler.scales, 0.0, nodes
    )
