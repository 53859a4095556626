"""NumPy routines for growing one regression tree: histogram building and split finding.

Node ids use binary heap indexing: the root is 1, and the children of n are 2n and 2n + 1. The
*stats* of a set of rows are its weight, row count, and weighted sums of targets and squared targets.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

WEIGHT, ROWS, SUM, SQUARES = range(4)

# Rows per chunk; small enough for the intermediate arrays to stay in the CPU cache.
_CHUNK_ROWS = 8_192

_LN2_HIGH = 6.93147180369123816490e-01
_LN2_LOW = 1.90821492927058770002e-10
_EXP_COEFFICIENTS = (
    4.13813679705723846039e-08,
    -1.65339022054652515390e-06,
    6.61375632143793436117e-05,
    -2.77777777770155933842e-03,
    1.66666666666666019037e-01,
)

# Maps a node id to its split feature and the last bin routed to the left child.
Splits = dict[int, tuple[int, int]]


def _chunk_slices(rows: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK_ROWS) for start in range(0, rows, _CHUNK_ROWS))


def route_to_nodes(bins: np.ndarray, splits: Splits, depth: int) -> np.ndarray:
    """Return each row's node id at ``depth``, given ``bins`` of shape (features, rows).

    Rows that reach a leaf earlier are routed left for the remaining levels.
    """
    node_ids = np.ones(bins.shape[1], np.min_scalar_type((2 << depth) - 1))
    for level in range(depth):
        goes_right = np.zeros(len(node_ids), bool)
        for node, (feature, last_bin) in splits.items():
            if node >> level == 1:
                goes_right |= (node_ids == node) & (bins[feature] > last_bin)
        node_ids += node_ids + goes_right.view(np.uint8)
    return node_ids


def update_margins(
    margins: np.ndarray, bins: np.ndarray, splits: Splits, leaf_values: np.ndarray
) -> np.ndarray:
    """Add one tree's output to the margins. ``leaf_values`` is indexed by node id at full depth."""
    return margins + leaf_values.take(
        route_to_nodes(bins, splits, len(leaf_values).bit_length() - 2)
    )


def _exp(x: np.ndarray) -> np.ndarray:
    """Compute the exponential with fdlibm's algorithm, as in Java's ``StrictMath``.

    ``np.exp`` rounds differently across CPUs, which can change the winner among tied splits.
    """
    exponent = np.rint(x / np.log(2))
    high = x - exponent * _LN2_HIGH
    low = exponent * _LN2_LOW
    remainder = high - low
    square, series = remainder * remainder, 0.0
    for coefficient in _EXP_COEFFICIENTS:
        series = square * (coefficient + series)
    correction = remainder - series
    return np.ldexp(
        1.0 - ((low - remainder * correction / (2.0 - correction)) - high),
        exponent.astype(np.int32),
    )


def residuals(signed_labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative log-loss gradient, for labels of -1 or 1 and half-log-odds margins."""
    result = 4.0 * signed_labels
    for chunk in _chunk_slices(len(result)):
        result[chunk] /= 1.0 + _exp(2.0 * signed_labels[chunk] * margins[chunk])
    return result


def histogram(
    block: tuple[np.ndarray, np.ndarray, np.ndarray],
    class_weights: np.ndarray,
    splits: Splits,
    nodes: Sequence[int],
    bin_counts: Sequence[int],
) -> np.ndarray:
    """Aggregate a block's stats by node and bin, with the features' bins concatenated.

    All ``nodes`` must be on the same tree level.
    """
    bins, labels, targets = block
    depth = nodes[0].bit_length() - 1
    max_bins = max(bin_counts)
    node_ids = route_to_nodes(bins, splits, depth)
    if len(nodes) < 1 << depth:
        row_indices = np.flatnonzero(
            reduce(np.logical_or, (node_ids == node for node in nodes))
        )
        bins, labels, targets, node_ids = (
            array.take(row_indices, axis=-1) for array in (*block, node_ids)
        )
    size = len(nodes) * max_bins
    node_offsets = np.zeros(2 << depth, np.min_scalar_type(size))
    node_offsets[nodes] = range(0, size, max_bins)
    # Pack two stats into each complex number to halve the number of scatter-adds.
    packed_stats = np.zeros((len(bins), 2, size), complex)
    for chunk in _chunk_slices(len(node_ids)):
        weights_and_counts = (class_weights + 1j).take(labels[chunk])
        sums = np.empty_like(weights_and_counts)
        np.multiply(weights_and_counts.real, targets[chunk], out=sums.real)
        np.multiply(sums.real, targets[chunk], out=sums.imag)
        for indices, stats in zip(
            bins[:, chunk] + node_offsets.take(node_ids[chunk]),
            packed_stats,
            strict=True,
        ):
            indices = indices.astype(np.intp)
            np.add.at(stats[0], indices, weights_and_counts)
            np.add.at(stats[1], indices, sums)
    by_feature = packed_stats.reshape(len(bins), 2, len(nodes), -1).transpose(
        0, 2, 3, 1
    )
    trimmed = [
        stats[:, :count] for stats, count in zip(by_feature, bin_counts, strict=True)
    ]
    return np.ascontiguousarray(np.concatenate(trimmed, axis=1)).view(float)


def subtract_histogram(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Return the histogram of rows not in ``child``, zeroing empty bins to clear rounding error."""
    sibling = parent - child
    sibling[sibling[:, ROWS] == 0] = 0
    return sibling


def variance(stats: np.ndarray) -> np.ndarray:
    """Return the weighted variance of the targets summarised by ``stats``."""
    weight = stats[..., WEIGHT]
    weighted_sum = stats[..., SUM]
    return (stats[..., SQUARES] - weighted_sum * weighted_sum / weight) / weight


def find_best_split(
    histograms: dict[int, np.ndarray], node_stats: np.ndarray | None, min_rows: int
) -> tuple[np.ndarray, tuple | None]:
    """Return a node's stats and the split with the largest variance reduction.

    ``histograms`` maps each candidate feature to its histogram; ties go to the first split. Pass
    ``node_stats`` if already known. The split is (feature, last left bin, left stats, right stats),
    or None if no valid split has a positive gain.
    """
    cumulative = [bins.cumsum(axis=0) for bins in histograms.values()]
    left = np.concatenate([stats[:-1] for stats in cumulative])
    right = np.concatenate([stats[-1] - stats[:-1] for stats in cumulative])
    if node_stats is None:
        node_stats = left[0] + right[0] if len(left) else cumulative[0][0]
    valid_indices = np.flatnonzero(
        np.minimum(left[:, ROWS], right[:, ROWS]) >= min_rows
    )
    if not len(valid_indices):
        return node_stats, None
    left = left[valid_indices]
    right = right[valid_indices]
    gain = variance(node_stats)
    weight = left[:, WEIGHT] + right[:, WEIGHT]
    for side in (left, right):
        gain = gain - side[:, WEIGHT] / weight * variance(side)
    best = gain.argmax()
    if gain[best] <= 0:
        return node_stats, None
    feature_offsets = np.cumsum([0, *(len(stats) - 1 for stats in cumulative)])
    feature_index = feature_offsets.searchsorted(valid_indices[best], "right") - 1
    last_bin = valid_indices[best] - feature_offsets[feature_index]
    return node_stats, (
        list(histograms)[feature_index],
        last_bin,
        left[best],
        right[best],
    )


def bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, bins: int
) -> np.ndarray:
    """Return thresholds that divide a feature's sample into at most ``bins`` bins of similar weight.

    Zero is assigned the sample's ``expected_weight`` minus the weight of the nonzero values.
    """
    is_nonzero = values != 0
    distinct, inverse = np.unique(values[is_nonzero], return_inverse=True)
    value_weights = np.bincount(inverse, weights[is_nonzero])
    zero_weight = expected_weight - value_weights.sum()
    if zero_weight > np.finfo(float).eps * len(inverse) * 100:
        zero_index = distinct.searchsorted(0.0)
        distinct = np.insert(distinct, zero_index, 0.0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    edges = []
    cumulative = value_weights.cumsum().tolist()
    target = expected_weight / bins
    for midpoint, below, above in zip(
        midpoints, cumulative, cumulative[1:], strict=False
    ):
        if abs(below - target) < abs(above - target):
            edges.append(midpoint)
            target += expected_weight / bins
    return np.array(edges)
