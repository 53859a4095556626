import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark import CPickleSerializer

from riskloom.model import boosting, training, tree_growth
from riskloom.model.preparation import Scaler
from riskloom.schemas import FEATURES, TRAINING_ROW_SCHEMA
from tests.builders import make_df

SMALL_MODEL_SETTINGS = training.BoostingSettings(trees=3, depth=3, min_leaf_rows=5)


def make_noisy_rows(num_rows: int) -> list[dict]:
    rng = random.Random(num_rows)
    rows = [
        {"row_id": n, **{name: rng.random() for name in FEATURES}}
        for n in range(num_rows)
    ]
    return [
        row | {"label": int(row["amount"] * row["hour"] > rng.random())} for row in rows
    ]


@pytest.mark.parametrize(
    ("rows", "settings"),
    [
        (make_noisy_rows(500), replace(SMALL_MODEL_SETTINGS, trees=10)),
        (make_noisy_rows(11_000), replace(SMALL_MODEL_SETTINGS, bins=32, seed=7)),
        (
            make_noisy_rows(700),
            replace(SMALL_MODEL_SETTINGS, bins=600, row_sample=1, column_sample=1),
        ),
        ([row | {"label": 1} for row in make_noisy_rows(30)], SMALL_MODEL_SETTINGS),
    ],
    ids=["past a checkpoint", "sampled edges", "wide bins", "one label"],
)
def test_trees_match_mllib(spark, rows, settings):
    train_df = make_df(spark, TRAINING_ROW_SCHEMA, rows)
    model = training.fit_model(train_df, "test", settings)
    scaler = Scaler(model.means, model.scales)
    classifier = training.fit_classifier(train_df, scaler, settings)
    expected = training.to_bundle(spark, classifier, scaler, "test")
    for node, expected_node in zip(model.nodes, expected.nodes, strict=True):
        assert (
            node._replace(
                leaf_value=expected_node.leaf_value, cover=expected_node.cover
            )
            == expected_node
        )
        expected_stats = [expected_node.leaf_value or 0.0, expected_node.cover]
        assert [node.leaf_value or 0.0, node.cover] == pytest.approx(
            expected_stats, rel=1e-12
        )


def test_training_pass_reads_all_rows_with_bounded_tasks_and_bytes(spark, monkeypatch):
    pass_stats, original_grow = [], boosting._grow

    def spy_grow(sample_rdd, *args):
        block_sizes = sample_rdd.map(
            lambda block: (len(block[1]), len(CPickleSerializer().dumps(block)))
        )
        pass_stats.append((sample_rdd.getNumPartitions(), *block_sizes.reduce(np.add)))
        return original_grow(sample_rdd, *args)

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    monkeypatch.setattr(training, "TASK_COST_IN_ROWS", 10)
    train_df = make_df(spark, TRAINING_ROW_SCHEMA, make_noisy_rows(4000))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = training.fit_model(
        train_df, "test", replace(SMALL_MODEL_SETTINGS, trees=1, row_sample=1)
    )
    ((num_tasks, num_rows, num_bytes),) = pass_stats
    assert (num_tasks, num_rows) == (
        boosting.TASK_MULTIPLE,
        4000,
    ) and num_bytes < 24 * num_rows
    assert model.nodes[0].cover == pytest.approx(
        2 * train_df.filter("label = 0").count()
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_histogram_subtraction_skips_large_nodes_without_changing_trees(
    spark, monkeypatch
):
    train_df = make_df(spark, TRAINING_ROW_SCHEMA, make_noisy_rows(3000))
    settings = replace(SMALL_MODEL_SETTINGS, row_sample=1)
    expected = training.fit_model(train_df, "test", settings)
    row_counts = []
    original_aggregate = boosting._added_up

    def spy_aggregate(*args):
        histograms = original_aggregate(*args)
        row_counts.append(histograms[..., tree_growth.ROWS].sum() / len(FEATURES))
        return histograms

    monkeypatch.setattr(boosting, "_added_up", spy_aggregate)
    monkeypatch.setattr(boosting, "MIN_SUBTRACTED_ROWS", 100, raising=False)
    model = training.fit_model(train_df, "test", settings)
    assert [count for count in row_counts if count > 1500] == [3000] * settings.trees
    for node, expected_node in zip(model.nodes, expected.nodes, strict=True):
        assert (
            node._replace(
                leaf_value=expected_node.leaf_value, cover=expected_node.cover
            )
            == expected_node
        )
        expected_stats = [expected_node.leaf_value or 0.0, expected_node.cover]
        assert [node.leaf_value or 0.0, node.cover] == pytest.approx(
            expected_stats, rel=1e-12
        )


@pytest.mark.parametrize(
    "field", ["trees", "bins", "min_leaf_rows", "learning_rate", "row_sample"]
)
def test_rejects_invalid_settings(field):
    with pytest.raises(ValueError, match=field):
        replace(SMALL_MODEL_SETTINGS, **{field: 0})
