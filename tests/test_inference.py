import json
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from riskloom.model import inference
from riskloom.model.bundle import ModelBundle, ModelError, Node, load_model, save_model
from riskloom.model.tree_tables import TreeTables, compute_leaf_bounds
from riskloom.plans import predictions, rules
from riskloom.schemas import FEATURES
from tests.brute_force import compute_shapley_values
from tests.builders import make_df, make_small_model
from tests.comparison import assert_same_rows, collect_rows

FEATURE_VALUES = (-2.0, -1.0, 0.0, 1.0, 2.0)


def make_random_model(seed: int) -> ModelBundle:
    """Build random trees of depth 0 to 7 whose paths may have repeated or contradictory splits."""
    rng, nodes = random.Random(seed), []

    def build_subtree(tree_id: int, node_ids: count, depth: int) -> Node:
        node_id = next(node_ids)
        if depth == 0 or (node_id and rng.random() < 0.15):
            value = rng.gauss(0, 1)
            cover = rng.uniform(0.1, 50)
            node = Node(tree_id, node_id, None, None, None, None, value, cover)
        else:
            left = build_subtree(tree_id, node_ids, depth - 1)
            right = build_subtree(tree_id, node_ids, depth - 1)
            split = (
                rng.choice(FEATURES[:-1]),
                rng.choice(FEATURE_VALUES),
                left.node,
                right.node,
            )
            node = Node(tree_id, node_id, *split, None, left.cover + right.cover)
        nodes.append(node)
        return node

    for tree_id, depth in enumerate((0, 1, 3, 6, 6, 7)):
        build_subtree(tree_id, count(), depth)
    feature_order = tuple(rng.sample(FEATURES, len(FEATURES)))
    means, scales = (
        tuple(rng.choice((0.5, 1.0, 2.0)) for _ in feature_order) for _ in range(2)
    )
    return ModelBundle(
        "test", "boosted_trees", feature_order, means, scales, -1.0, tuple(nodes)
    )


@pytest.mark.parametrize("seed", range(3))
def test_explanations_match_brute_force_shapley_values(spark, seed):
    model = make_random_model(seed)
    rng = random.Random(seed)
    rows = [
        {name: rng.choice((*FEATURE_VALUES, 5.0, 1e300)) for name in FEATURES}
        for _ in range(40)
    ]
    features = struct(*FEATURES)
    results_df = make_df(spark, dict.fromkeys(FEATURES, "double"), rows).withColumns(
        {
            "explained": inference.explain_prediction(
                model, features, only_if=col("hour") != 0
            ),
            "margin": inference.margin(model, features),
            "staged": inference.staged_margins(model, features),
        }
    )
    for row in collect_rows(results_df):
        base_value, margin, contributions = compute_shapley_values(model, row)
        assert inference.base_value(model) == pytest.approx(base_value)
        assert row["margin"] == row["staged"][-1] == pytest.approx(margin)
        if row["hour"] == 0:
            assert row["explained"] is None
        else:
            assert row["explained"]["contributions"] == pytest.approx(
                contributions, abs=1e-12
            )
            assert (
                row["explained"]["contributions"][model.features.index(FEATURES[-1])]
                == 0
            )


def test_explain_peak_memory_does_not_grow_with_tree_count():
    model, peak_bytes = make_random_model(0), []
    trees = compute_leaf_bounds(model.nodes, model.features)
    rows = np.random.default_rng(0).normal(size=(4096, len(FEATURES)))
    for copies in (1, 20):
        tables = TreeTables(trees * copies, len(FEATURES), explaining=True)
        tracemalloc.start()
        margins, _ = tables.explain(rows, 0.0)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert (margins == tables.leaf_values(rows).cumsum(axis=0)[-1]).all()
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


@pytest.fixture(scope="module")
def shapley_values(spark, small_data) -> dict[int, dict[str, float]]:
    """Return the live model's brute-force Shapley values per request, largest magnitude first."""
    model = predictions.load_stored_model(spark, small_data)
    values_by_request = {}
    for row in collect_rows(rules.build_features(spark, small_data)):
        pairs = zip(model.features, compute_shapley_values(model, row)[2], strict=True)
        values_by_request[row["request_id"]] = dict(
            sorted(pairs, key=lambda pair: -abs(pair[1]))
        )
    return values_by_request


def test_explain_predictions(spark, small_data, shapley_values):
    explanations = collect_rows(predictions.explain_predictions(spark, small_data))
    assert len(explanations) == len(shapley_values)
    for row in explanations:
        contributions = {name: row[f"shap_{name}"] for name in FEATURES}
        assert contributions == pytest.approx(
            shapley_values[row["request_id"]], abs=5.1e-7
        )


def test_top_risk_factors(spark, small_data, shapley_values):
    expected = [
        {
            "request_id": request_id,
            "factor_rank": rank,
            "factor": name,
            "contribution": round(value, 4),
        }
        for request_id, contributions in shapley_values.items()
        for rank, (name, value) in zip((1, 2, 3), contributions.items(), strict=False)
    ]
    assert_same_rows(predictions.top_risk_factors(spark, small_data), expected)


def test_feature_importance(spark, small_data, shapley_values):
    shap_rows = list(shapley_values.values())
    mean_abs_shap = {
        name: sum(abs(row[name]) for row in shap_rows) / len(shap_rows)
        for name in FEATURES
    }
    top1_counts, top3_counts = (
        Counter(name for row in shap_rows for name in list(row)[:n]) for n in (1, 3)
    )
    expected = [
        (
            name,
            rank,
            round(mean_abs_shap[name], 6),
            top1_counts[name],
            top3_counts[name],
        )
        for rank, name in enumerate(
            sorted(mean_abs_shap, key=mean_abs_shap.get, reverse=True), 1
        )
    ]
    ranked_df = predictions.feature_importance(spark, small_data).orderBy(
        "importance_rank"
    )
    assert [tuple(row) for row in ranked_df.collect()] == expected


def test_saved_model_round_trips_and_is_immutable(spark, tmp_path):
    model = replace(make_random_model(0), version="_odd/version: é*")
    for _ in range(2):
        save_model(spark, str(tmp_path), model)
    assert load_model(spark, str(tmp_path), model.version) == model
    with pytest.raises(ModelError, match="another model"):
        save_model(spark, str(tmp_path), replace(model, base_margin=0.0))
    with pytest.raises(ModelError, match="no model of version 9"):
        load_model(spark, str(tmp_path), "9")


@pytest.mark.parametrize("part", ["nodes", "scales", "features"])
def test_load_model_reports_missing_field(spark, tmp_path, part):
    record = {
        name: value for name, value in vars(make_small_model()).items() if name != part
    }
    (tmp_path / "1.0.0.bundle.json").write_text(json.dumps(record))
    with pytest.raises(ModelError, match=f"lacks its {part}"):
        load_model(spark, str(tmp_path), "1.0.0")
