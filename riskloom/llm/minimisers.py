"""Minimisers: select one short n-gram per window, based only on the window's contents.

Identical windows select the same n-gram at any position, so it can serve as a partition key.
Adjacent windows usually share a minimiser too, so they can be shuffled together as a single run.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.llm.arrays import (
    gram_hashes,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    iter_text_chunks,
)

# Approximate count at which an n-gram is common, estimated from a sample sized to contain 32 of them.
COMMON_OCCURRENCES = 16_000
_SAMPLED_OCCURRENCES = 32
_MAX_COMMON_GRAMS = 1 << 20

_BLOCK_WINDOWS = 1 << 15
_POSITION_BITS = 20
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser. Positions index the flat symbol array.

    A run is ``periodic`` if its windows select the same n-gram at more than one position.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimiser_start: np.ndarray
    minimiser_hash: np.ndarray
    periodic: np.ndarray

    def buckets(self, num_buckets: int) -> np.ndarray:
        return (mix64(self.minimiser_hash) % num_buckets).astype(np.int64)


class Minimisers:
    """Selects the n-gram of length ``gram`` with the smallest hash in every ``window`` symbols.

    Hashes in ``common_hashes`` rank last, so they are selected only if a window has no alternative.
    This avoids the skew of sending every window around a boilerplate phrase to the same partition.
    """

    def __init__(self, window: int, gram: int, common_hashes: np.ndarray | None = None):
        if not 1 <= gram <= window <= _POSITION_MASK - _BLOCK_WINDOWS:
            raise ValueError(
                "a window must hold a gram, and be shorter than a million symbols"
            )
        self.window, self.gram = window, gram
        self._choices = window - gram + 1
        self._is_common = None
        if common_hashes is not None and len(common_hashes):
            bits = (16 * len(common_hashes)).bit_length()
            self._shift = 64 - bits
            self._is_common = np.zeros(1 << bits, bool)
            self._is_common[common_hashes >> self._shift] = True

    def avoiding_common(
        self, texts: DataFrame, to_symbols: Callable[[pa.Array], np.ndarray]
    ) -> "Minimisers":
        """Return a copy that deprioritises the n-grams that are common in a sample of ``texts``.

        Collects at most 8 MB of hashes to the driver. They affect only partitioning, not results.
        """
        gram = self.gram

        def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                hashes = gram_hashes(to_symbols(chunk["text"]), gram).view(np.int64)
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["gram", "seen"]
                )

        common_grams = (
            texts.sample(_SAMPLED_OCCURRENCES / COMMON_OCCURRENCES, seed=0)
            .mapInArrow(count_grams, "gram bigint, seen bigint")
            .groupBy("gram")
            .agg(F.sum("seen").alias("seen"))
            .filter(col("seen") >= _SAMPLED_OCCURRENCES)
            .orderBy(desc("seen"))
            .limit(_MAX_COMMON_GRAMS)
        )
        return Minimisers(
            self.window, gram, common_grams.toArrow()["gram"].to_numpy().view(np.uint64)
        )

    def _choose(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of the minimum hash in each window, taking the leftmost on ties."""
        ranks = hashes >> (_POSITION_BITS + 1) << _POSITION_BITS
        ranks |= np.arange(len(hashes), dtype=np.uint64)
        if self._is_common is not None:
            ranks[self._is_common.take((hashes >> self._shift).view(np.int64))] |= (
                1 << 63
            )
        covered = 1
        while covered < self._choices:
            step = min(covered, self._choices - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered += step
        return (ranks & _POSITION_MASK).view(np.int64)

    def runs(self, symbols: np.ndarray, offsets: np.ndarray) -> MinimiserRuns:
        """Group the windows of every text into runs, each shorter than twice the window length."""
        num_windows = max(len(symbols) - self.window + 1, 0)
        block_runs = [
            tuple(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, bool))
        ]
        for block_start in range(0, num_windows, _BLOCK_WINDOWS):
            block_end = min(block_start + _BLOCK_WINDOWS, num_windows)
            hashes = gram_hashes(
                symbols[block_start : block_end + self.window - 1], self.gram
            )
            min_positions = self._choose(hashes)
            is_run_start = run_start_mask(hashes.take(min_positions))
            is_run_start[
                offsets[slice(*np.searchsorted(offsets, [block_start, block_end]))]
                - block_start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            positions = min_positions[run_starts]
            last_positions = min_positions[np.roll(run_starts, -1) - 1]
            block_runs.append(
                (
                    block_start + run_starts,
                    block_start + positions,
                    hashes[positions],
                    positions != last_positions,
                )
            )
        starts, positions, hashes, periodic = map(
            np.concatenate, zip(*block_runs, strict=True)
        )

        # Drop windows that cross a text boundary, and split the long runs produced by periodic text.
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        limits = np.minimum(
            np.append(starts, num_windows)[1:], offsets[text_idx + 1] - self.window + 1
        )
        num_splits = np.maximum(-((starts - limits) // self._choices), 0)
        run_idx = parent_indices(num_splits)
        starts = starts[run_idx] + concat_ranges(0, num_splits) * self._choices
        ends = np.minimum(starts + self._choices, limits[run_idx]) + self.window - 1
        return MinimiserRuns(
            text_idx[run_idx],
            starts,
            ends,
            positions[run_idx],
            hashes[run_idx],
            periodic[run_idx],
        )
