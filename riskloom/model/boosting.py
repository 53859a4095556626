"""Gradient boosting over cached blocks of binned rows.

Each level of each tree is one Spark job, in which tasks aggregate their rows into histograms. That
takes thousands of passes, so rows are stored as arrays with one byte per feature, not as objects.
Only histograms and one bounded sample are collected to the driver.

Binning, sampling, loss and splits match MLlib's ``GBTClassifier``, so the same seed produces the
same model in both, up to floating-point summation error.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.model import tree_growth
from riskloom.model.bundle import Node
from riskloom.model.tree_growth import (
    ROWS,
    SUM,
    WEIGHT,
    Splits,
    find_best_split,
    bin_edges,
    histogram,
    update_margins,
    subtract_histogram,
    residuals,
    variance,
)
from riskloom.schemas import FEATURES

if TYPE_CHECKING:
    from riskloom.model.training import BoostingSettings

# Serialize tree_growth with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_growth)

# A task processes its blocks sequentially, so this bounds its runtime rather than its memory.
ROWS_PER_TASK = 4_000_000
# Task counts are multiples of 12, which most core counts divide evenly. Deriving them from the
# cluster size would make the summation order, and thus split tie-breaking, cluster-dependent.
TASK_MULTIPLE = 12
# One bit per tree in a mask byte. Margins are checkpointed at the start of each new mask.
TREES_PER_MASK = 8
MIN_EDGE_SAMPLE = 10_000
# Minimum node size for histogram subtraction. Smaller nodes would gain little, and would be more
# affected by rounding errors inherited from their ancestors.
MIN_SUBTRACTED_ROWS = 500_000


class _RandomSampler:
    """Row and feature sampling for one fit, using Spark's own random number generators."""

    def __init__(self, spark: SparkSession, settings: "BoostingSettings"):
        self._settings = settings
        self._node_seeds = spark._jvm.java.util.Random()
        self._numbers = spark._jvm.org.apache.spark.util.random.XORShiftRandom()

    def edge_sample(self, rows: DataFrame, share: float) -> DataFrame:
        """Sample the rows used to compute bin edges."""
        spark = rows.sparkSession
        self._numbers.setSeed(self._settings.seed)
        sample = rows._jdf.javaRDD().sample(False, share, self._numbers.nextInt())
        return DataFrame(
            spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
        )

    def row_masks(self) -> list[str]:
        """Return SQL for one bitmask per eight trees, marking which trees sample the row."""
        first_seed = self._settings.seed + 1
        fraction = float(self._settings.row_sample)
        masks = (
            " | ".join(
                f"if(rand({seed}L) < {fraction}D, {1 << n}, 0)"
                for n, seed in enumerate(seeds)
            )
            for seeds in batched(
                range(first_seed, first_seed + self._settings.trees), TREES_PER_MASK
            )
        )
        return [f"smallint({mask}) AS _mask{n}" for n, mask in enumerate(masks)]

    def columns(self, tree_index: int) -> Iterator[list[int]]:
        """Yield the candidate split features for each successive node, by reservoir sampling."""
        subset_size = math.ceil(self._settings.column_sample * len(FEATURES))
        self._node_seeds.setSeed(self._settings.seed + tree_index)
        while True:
            self._numbers.setSeed(self._node_seeds.nextLong())
            reservoir = list(range(subset_size))
            for feature in range(subset_size, len(FEATURES)):
                if (
                    slot := int(self._numbers.nextDouble() * (feature + 1))
                ) < subset_size:
                    reservoir[slot] = feature
            yield reservoir


@dataclass(frozen=True)
class _Tree:
    """A fitted tree's splits and node totals, keyed by heap index (children at 2i and 2i + 1)."""

    splits: Splits
    totals: dict[int, np.ndarray]

    def value(self, heap_index: int) -> float | None:
        """Return the mean target shared by all leaves under a node, or ``None`` if they differ."""
        if heap_index in self.splits:
            left = self.value(2 * heap_index)
            return (
                left if left is None or left == self.value(2 * heap_index + 1) else None
            )
        totals = self.totals[heap_index]
        return float(totals[SUM] / totals[WEIGHT]) if totals[WEIGHT] else 0.0

    def steps(self, learning_rate: float) -> np.ndarray:
        """Return the margin update for each heap index, taken from the leaf at or above it."""
        values = np.zeros(1 << max(self.totals).bit_length())
        for heap_index in range(1, len(values)):
            is_leaf = heap_index in self.totals and heap_index not in self.splits
            values[heap_index] = (
                self.value(heap_index) if is_leaf else values[heap_index // 2]
            )
        return values * learning_rate

    def nodes(
        self, tree_index: int, learning_rate: float, edges: list, heap_index=1, number=0
    ) -> list[Node]:
        """Convert the subtree at ``heap_index`` to bundle nodes, numbered depth-first."""
        cover = float(self.totals[heap_index][WEIGHT])
        value = self.value(heap_index)
        if value is not None:
            # Training margins are half the log-odds.
            return [
                Node(
                    tree_index,
                    number,
                    None,
                    None,
                    None,
                    None,
                    2 * learning_rate * value,
                    cover,
                )
            ]
        left = self.nodes(tree_index, learning_rate, edges, 2 * heap_index, number + 1)
        right = self.nodes(
            tree_index, learning_rate, edges, 2 * heap_index + 1, number + 1 + len(left)
        )
        feature, last_bin = self.splits[heap_index]
        # A bin includes its upper edge, but a bundle routes values equal to the threshold right.
        threshold = math.nextafter(edges[feature][last_bin], math.inf)
        split = FEATURES[feature], threshold, left[0].node, right[0].node
        return [Node(tree_index, number, *split, None, cover), *left, *right]


def _compute_bin_edges(
    examples: DataFrame,
    class_counts: np.ndarray,
    class_weights: np.ndarray,
    bins: int,
    sampler: _RandomSampler,
) -> list[np.ndarray]:
    """Compute each feature's bin edges from a sample whose size depends only on the bin count."""
    row_count = int(class_counts.sum())
    bins = min(bins, row_count)
    fraction = min(max(bins**2, MIN_EDGE_SAMPLE) / row_count, 1.0)
    sample = sampler.edge_sample(examples, fraction).toArrow()
    weights = class_weights[sample["label"].to_numpy()]
    expected_weight = fraction * float(class_counts @ class_weights)
    return [
        bin_edges(sample[name].to_numpy(), weights, expected_weight, bins)
        for name in FEATURES
    ]


def _build_blocks(
    examples: DataFrame, rows: int, edges: list[np.ndarray], sampler: _RandomSampler
) -> RDD:
    """Pack each partition into three arrays: bin indices (feature by row), labels and row masks."""
    num_features = len(FEATURES)
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = {"bins": [], "flags": []}
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            chunks["bins"].append(
                np.array(list(map(np.searchsorted, edges, columns)), bin_dtype)
            )
            chunks["flags"].append(np.array(columns[num_features:], np.uint8))
        if chunks["bins"]:
            packed = {
                name: [np.hstack(arrays).tobytes()] for name, arrays in chunks.items()
            }
            yield pa.record_batch(
                {"number": [TaskContext.get().partitionId()], **packed}
            )

    def unpack(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins = np.frombuffer(block.bins, bin_dtype).reshape(num_features, -1)
        flags = np.frombuffer(block.flags, np.uint8).reshape(-1, bins.shape[1])
        return bins, flags[0], flags[1:]

    num_tasks = TASK_MULTIPLE * math.ceil(rows / (TASK_MULTIPLE * ROWS_PER_TASK))
    num_partitions = examples.rdd.getNumPartitions()
    num_tasks = min(num_tasks, num_partitions)
    return (
        examples.selectExpr(*FEATURES, "label", *sampler.row_masks())
        .mapInArrow(pack, "number bigint, bins binary, flags binary")
        .repartitionById(
            num_tasks, expr(f"int(number * {num_tasks} div {num_partitions})")
        )
        .sortWithinPartitions("number")
        .rdd.map(unpack)
    )


def _select_tree_mask(blocks: RDD, tree_index: int) -> RDD:
    """Keep only the mask covering this tree, since the masks make up most of a block's size."""
    return blocks.map(
        lambda block: (*block[:2], block[2][tree_index // TREES_PER_MASK])
    )


def _sample_rows(blocks: RDD, margins: RDD, tree_index: int) -> RDD:
    """Return the bins, labels and targets of the rows sampled for a tree.

    The first tree fits the labels as -1/+1; later trees fit the residuals.
    """

    def sample_block(pair: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (bins, labels, mask), margin = pair
        row_indices = np.flatnonzero(mask & (1 << tree_index % TREES_PER_MASK) > 0)
        signed_labels = 2.0 * labels[row_indices] - 1
        targets = (
            residuals(signed_labels, margin[row_indices])
            if tree_index
            else signed_labels
        )
        return bins.take(row_indices, axis=1), labels[row_indices], targets

    return blocks.zip(margins).map(sample_block)


def _update_block_margins(
    blocks: RDD, margins: RDD, splits: Splits, margin_updates: np.ndarray
) -> RDD:
    return blocks.zip(margins).map(
        lambda pair: update_margins(pair[1], pair[0][0], splits, margin_updates)
    )


def _added_up(
    blocks: RDD, measure: Callable[..., np.ndarray], *arguments
) -> np.ndarray:
    return blocks.map(lambda block: measure(block, *arguments)).reduce(np.add)


def _uses_histogram_subtraction(heap_index: int, totals: dict[int, np.ndarray]) -> bool:
    """Return whether a node is the larger sibling and has at least ``MIN_SUBTRACTED_ROWS`` rows."""
    if heap_index == 1:
        return False
    node_key, sibling_key = ((totals[i][ROWS], i) for i in (heap_index, heap_index ^ 1))
    return node_key > sibling_key and node_key[0] >= MIN_SUBTRACTED_ROWS


def _grow(
    sample: RDD,
    class_weights: np.ndarray,
    bin_counts: list[int],
    columns: Iterator[list[int]],
    settings: "BoostingSettings",
) -> _Tree:
    """Grow one tree level by level, with one pass over its sample per level.

    Most rows fall in a few large nodes, whose histograms are computed as parent minus sibling.
    """
    splits = {}
    totals = {}
    histograms = {}
    frontier = [1]
    offsets = np.cumsum([0, *bin_counts]).tolist()
    while frontier:
        level_nodes, frontier = frontier, []
        nodes_to_scan = sorted(
            {
                i ^ 1 if _uses_histogram_subtraction(i, totals) else i
                for i in level_nodes
            }
        )
        scanned_histograms = _added_up(
            sample, histogram, class_weights, splits, nodes_to_scan, bin_counts
        )
        parent_histograms = histograms
        histograms = dict(zip(nodes_to_scan, scanned_histograms, strict=True))
        for heap_index in level_nodes:
            if heap_index not in histograms:
                histograms[heap_index] = subtract_histogram(
                    parent_histograms[heap_index // 2], histograms[heap_index ^ 1]
                )
            node_histogram = histograms[heap_index]
            candidates = {
                i: node_histogram[offsets[i] : offsets[i + 1]] for i in next(columns)
            }
            totals[heap_index], split = find_best_split(
                candidates, totals.get(heap_index), settings.min_leaf_rows
            )
            if split is None or not settings.depth:
                continue
            feature, last_bin, *child_totals = split
            splits[heap_index] = feature, int(last_bin)
            for child, stats in enumerate(child_totals, 2 * heap_index):
                totals[child] = stats
                if (
                    child < 2**settings.depth
                    and abs(variance(stats)) >= np.finfo(float).eps
                ):
                    frontier.insert(0, child)
    return _Tree(splits, totals)


def boosted_trees(
    examples: DataFrame,
    class_counts: np.ndarray,
    class_weights: np.ndarray,
    settings: "BoostingSettings",
) -> tuple[Node, ...]:
    """Fit boosted trees to predict ``label``, given each class's row count and per-row weight.

    ``examples`` must have stable partitioning and row order, since rows are sampled by position.
    """
    sampler = _RandomSampler(examples.sparkSession, settings)
    edges = _compute_bin_edges(
        examples, class_counts, class_weights, settings.bins, sampler
    )
    bin_counts = [len(feature_edges) + 1 for feature_edges in edges]
    cached_rdds, nodes = [], []

    def persist(rows: RDD) -> RDD:
        # Pickle blocks individually; otherwise each zip first reserializes both sides in Python.
        pickled = rows._reserialize(CPickleSerializer())
        # A serialized storage level would compress the pickles and decompress them on every pass.
        cached_rdds.append(pickled.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return cached_rdds[-1]

    def unpersist_all_except(*retained: RDD) -> None:
        for rdd in set(cached_rdds) - set(retained):
            cached_rdds.remove(rdd.unpersist())

    try:
        packed = persist(
            _build_blocks(examples, int(class_counts.sum()), edges, sampler)
        )
        packed.checkpoint()
        packed.count()
        margins = packed.map(lambda block: np.zeros(len(block[1])))
        for tree_index in range(settings.trees):
            margins = persist(margins)
            if tree_index % TREES_PER_MASK == 0:
                blocks = persist(_select_tree_mask(packed, tree_index))
                margins.checkpoint()
            sample = persist(_sample_rows(blocks, margins, tree_index))
            tree = _grow(
                sample, class_weights, bin_counts, sampler.columns(tree_index), settings
            )
            unpersist_all_except(packed, blocks, margins)
            learning_rate = settings.learning_rate if tree_index else 1.0
            nodes += tree.nodes(tree_index, learning_rate, edges)
            margins = _update_block_margins(
                blocks, margins, tree.splits, tree.steps(learning_rate)
            )
    finally:
        unpersist_all_except()
    return tuple(nodes)
