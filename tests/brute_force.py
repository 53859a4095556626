"""Brute-force reference implementations used to verify the optimized ones."""

from math import comb

import numpy as np

from riskloom.model.bundle import ModelBundle


def compute_shapley_values(
    model: ModelBundle, features: dict
) -> tuple[float, float, list[float]]:
    """Return the base value, margin and Shapley values by evaluating every feature subset."""
    num_features = len(model.features)
    subsets = np.arange(2**num_features)
    nodes = {(node.tree, node.node): node for node in model.nodes}

    def compute_expected_values(node) -> np.ndarray:
        if node.leaf_value is not None:
            return np.full(len(subsets), node.leaf_value)
        index = model.features.index(node.feature)
        left = nodes[node.tree, node.left_node]
        right = nodes[node.tree, node.right_node]
        left_values = compute_expected_values(left)
        right_values = compute_expected_values(right)
        scaled = (features[node.feature] - model.means[index]) / model.scales[index]
        branch_values = left_values if scaled < node.threshold else right_values
        weighted_mean = (
            left_values * left.cover + right_values * right.cover
        ) / node.cover
        return np.where(subsets >> index & 1, branch_values, weighted_mean)

    subset_values = model.base_margin + sum(
        compute_expected_values(node) for node in model.nodes if node.node == 0
    )
    subset_sizes = sum(subsets >> index & 1 for index in range(num_features))
    weights = np.array(
        [
            1 / (num_features * comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    shapley_values = []
    for index in range(num_features):
        without_feature = subsets[subsets >> index & 1 == 0]
        contributions = (
            subset_values[without_feature | 1 << index] - subset_values[without_feature]
        )
        shapley_values.append(
            float(weights[subset_sizes[without_feature]] @ contributions)
        )
    return float(subset_values[0]), float(subset_values[-1]), shapley_values


def compute_pairwise_auc(rows: list[dict], score_col: str) -> float:
    """Return the fraction of (fraud, legitimate) pairs ranked correctly, counting ties as half."""
    fraud, legit = (
        np.array([r[score_col] for r in rows if r["label"] == label])
        for label in (1, 0)
    )
    return float((np.sign(fraud[:, None] - legit[None, :]).mean() + 1) / 2)


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
