"""Trees as lookup tables, for vectorised scoring of Arrow batches.

Each leaf is an axis-aligned box in feature space. The thresholds of a few neighbouring leaves
divide that space into a small grid, and both the trees' output and its Shapley values are constant
within a cell. They are precomputed per cell, so a row costs about one lookup per tree.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

# Maximum number of cells in a grid shared by several leaves.
_MAX_CELLS = 512

# NumPy gathers 32-byte rows much faster than wider ones, so tables are split into 32-byte blocks.
_LOOKUP_BLOCK_VALUES = 4
_LOOKUP_BLOCK_GRIDS = 16


def compute_leaf_bounds(nodes, features) -> list[np.ndarray]:
    """Return each tree's leaves as records of leaf value, per-feature bounds and cover share.

    The share is the fraction of training weight that follows the path's splits on that feature.
    """
    num_features = len(features)
    feature_fields = [
        (name, "f8", (num_features,)) for name in ("low", "high", "share")
    ]
    leaf_dtype = np.dtype([("value", "f8"), *feature_fields])
    nodes_by_id = {(node.tree, node.node): node for node in nodes}

    def iter_leaves(node, low, high, share):
        if node.leaf_value is not None:
            yield node.leaf_value, low, high, share
            return
        axis = features.index(node.feature)
        threshold = node.threshold
        branches = (
            (node.left_node, -np.inf, threshold),
            (node.right_node, threshold, np.inf),
        )
        for child_id, start, end in branches:
            child = nodes_by_id[node.tree, child_id]
            child_low = low.copy()
            child_high = high.copy()
            child_share = share.copy()
            child_low[axis] = max(low[axis], start)
            child_high[axis] = min(high[axis], end)
            child_share[axis] *= child.cover / node.cover
            yield from iter_leaves(child, child_low, child_high, child_share)

    root_state = (
        [-np.inf] * num_features,
        [np.inf] * num_features,
        [1.0] * num_features,
    )
    roots = sorted(node for node in nodes if node.node == 0)
    return [
        np.array(list(iter_leaves(root, *root_state)), leaf_dtype) for root in roots
    ]


class _Grid:
    """A subset of one tree's leaves and the grid of cells defined by their thresholds."""

    def __init__(self, tree: int, leaves: np.ndarray):
        self.tree, self.leaves = tree, leaves
        bounds = np.concatenate([leaves["low"], leaves["high"]]).T.tolist()
        self.starts = [
            sorted({-np.inf, *axis_bounds} - {np.inf}) for axis_bounds in bounds
        ]
        self.shape = [len(axis_starts) for axis_starts in self.starts]

    def split_to_fit(self) -> Iterator["_Grid"]:
        """Recursively halve the leaves until each grid fits ``_MAX_CELLS`` or has a single leaf."""
        if len(self.leaves) == 1 or np.prod(self.shape, dtype=float) <= _MAX_CELLS:
            yield self
        else:
            for half in np.array_split(self.leaves, 2):
                yield from _Grid(self.tree, half).split_to_fit()

    def _inside(self, axes) -> np.ndarray:
        """Return an (axis, leaf, cell) mask of the cells within each leaf's bounds on each axis."""
        cell_coords = np.indices(self.shape).reshape(len(self.shape), -1)
        mask = np.empty((len(axes), len(self.leaves), cell_coords.shape[1]), bool)
        for i, axis in enumerate(axes):
            low = self.leaves["low"][:, [axis]]
            high = self.leaves["high"][:, [axis]]
            starts = np.array(self.starts[axis])
            mask[i] = ((low <= starts) & (starts < high))[:, cell_coords[axis]]
        return mask

    def outputs(self) -> np.ndarray:
        """Return the value of the leaf containing each cell, or 0 if there is none."""
        in_leaf = self._inside(np.flatnonzero(np.array(self.shape) > 1)).all(axis=0)
        return (self.leaves["value"][:, None] * in_leaf).sum(axis=0)

    def shapley_values(self) -> np.ndarray:
        """Return these leaves' contribution to the path-dependent Shapley values, by cell and feature.

        A leaf's value function is a product with one factor per feature: an in-bounds indicator if
        the feature is known, else the cover share. Its Shapley value is the integral along the
        diagonal of that product's gradient (Owen, "Multilinear extensions of games", 1972). The
        integrand is a polynomial, so Gauss-Legendre quadrature is exact.
        """
        axes = np.flatnonzero(np.array(self.shape) > 1)
        share = self.leaves["share"].T[axes, :, None]
        slope = self._inside(axes) - share
        degree = int((share != 1).sum(axis=0).max())
        values = np.zeros((slope.shape[2], len(self.shape)))
        for point, weight in zip(
            *np.polynomial.legendre.leggauss(degree // 2 + 1), strict=True
        ):
            factors = share + slope * ((point + 1) / 2)
            weighted_value = factors.prod(axis=0) * (
                self.leaves["value"][:, None] * (weight / 2)
            )
            values[:, axes] += (slope / factors * weighted_value).sum(axis=1).T
        return values


def _cell_offset_blocks(
    grids: tuple[_Grid, ...], starts: list[np.ndarray]
) -> dict[int, np.ndarray]:
    """Map each axis these grids split on to its flat cell index offsets, by interval and grid."""
    blocks = {}
    for column, grid in enumerate(grids):
        strides = np.cumprod([1, *grid.shape[:0:-1]])[::-1]
        for axis, axis_starts in enumerate(starts):
            if grid.shape[axis] > 1:
                offsets = blocks.setdefault(
                    axis, np.zeros((len(axis_starts), _LOOKUP_BLOCK_GRIDS), np.uint16)
                )
                coords = np.searchsorted(grid.starts[axis], axis_starts, "right") - 1
                offsets[:, column] = coords * strides[axis]
    return blocks


def _value_blocks(grid: _Grid, columns: np.ndarray) -> dict[int, np.ndarray]:
    """Return the nonzero blocks of a table with outputs in column 0 and Shapley values in ``columns``."""
    outputs = grid.outputs()
    num_blocks = len(columns) // _LOOKUP_BLOCK_VALUES + 1
    table = np.zeros((len(outputs), num_blocks * _LOOKUP_BLOCK_VALUES))
    table[:, 0], table[:, columns] = outputs, grid.shapley_values()
    return {
        i: block.copy()
        for i, block in enumerate(np.hsplit(table, num_blocks))
        if block.any()
    }


class TreeTables:
    """Lookup tables for evaluating all trees on rows of scaled features.

    The much larger Shapley value tables are built only when ``explaining`` is true.
    """

    def __init__(self, trees: list[np.ndarray], num_features: int, explaining: bool):
        self._trees = len(trees)
        grids = [
            grid
            for indexed_tree in enumerate(trees)
            for grid in _Grid(*indexed_tree).split_to_fit()
        ]
        self._tree_of_grid = [grid.tree for grid in grids]
        self._outputs = [grid.outputs() for grid in grids]
        self._starts = [
            np.unique([-np.inf, *(s for grid in grids for s in grid.starts[axis])])
            for axis in range(num_features)
        ]
        self._steps = [
            _cell_offset_blocks(batch, self._starts)
            for batch in batched(grids, _LOOKUP_BLOCK_GRIDS)
        ]
        # Put the least-used split features in the last block, so that many grids can omit it.
        unused_counts = [
            sum(grid.shape[axis] == 1 for grid in grids) for axis in range(num_features)
        ]
        self._columns = 1 + np.argsort(unused_counts, kind="stable").argsort()
        self._explanations = [
            _value_blocks(grid, self._columns) for grid in grids if explaining
        ]

    def _cells(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cell index of every row, one grid at a time.

        Indices are computed for a few grids at a time, so they stay in the CPU cache for any model.
        """
        axes = zip(self._starts, rows.T, strict=True)
        intervals = [
            np.searchsorted(starts, values, "right") - 1 for starts, values in axes
        ]
        for batch_index, offset_blocks in enumerate(self._steps):
            cells = np.zeros((len(rows), _LOOKUP_BLOCK_GRIDS), np.uint16)
            for axis, offsets in offset_blocks.items():
                cells += offsets.take(intervals[axis], axis=0)
            for cell in cells.T[
                : len(self._outputs) - batch_index * _LOOKUP_BLOCK_GRIDS
            ]:
                yield cell.astype(np.intp)

    def leaf_values(self, rows: np.ndarray) -> np.ndarray:
        """Return the value of the leaf each row reaches in each tree, with shape (trees, rows)."""
        values = np.zeros((self._trees, len(rows)))
        cells = self._cells(rows)
        for tree, outputs, cell in zip(
            self._tree_of_grid, self._outputs, cells, strict=True
        ):
            values[tree] += outputs.take(cell)
        return values

    def explain(
        self, rows: np.ndarray, base_margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's margin and the Shapley values, the latter with shape (rows, features)."""
        totals = np.zeros(
            (
                len(self._columns) // _LOOKUP_BLOCK_VALUES + 1,
                len(rows),
                _LOOKUP_BLOCK_VALUES,
            )
        )
        totals[0, :, 0] = base_margin
        totals = list(totals)
        for blocks, cell in zip(self._explanations, self._cells(rows), strict=True):
            for block_index, values in blocks.items():
                totals[block_index] += values.take(cell, axis=0)
        table = np.hstack(totals)
        return table[:, 0], table.take(self._columns, axis=1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
