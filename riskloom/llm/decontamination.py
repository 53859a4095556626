"""Detect benchmark text in training documents using spaced seeds, allowing token substitutions.

A seed hashes only the tokens selected by a fixed mask, so substitutions elsewhere do not change it.
Benchmark and training seeds are joined, and each hit is verified against its surrounding tokens.
The masks are lossless: for any allowed substitutions in a window, some mask skips all of them.

A seed from a question template can occur in thousands of items and perhaps a third of all
documents. Hits on these hot keys are not compared pairwise. They are expanded into exact seeds,
which skip only the substituted positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from riskloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    iter_chunks,
    hash_multipliers,
    iter_text_chunks,
)
from riskloom.llm.bloom import BloomFilter
from riskloom.llm.corpus import Corpus, checkpoint_phase
from riskloom.llm.words import Words

_SEED_SCHEMA = "seed bigint, context binary"

# Context bytes to refine per chunk. Kept small because each context yields hundreds of exact seeds.
_REFINE_CHUNK_BYTES = 128 << 10


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed matcher for ``window`` consecutive tokens with up to ``substitutions`` mismatches.

    In a mask, 1 marks a hashed token and 0 an ignored one. An item shorter than the window must
    match exactly and in full; an item shorter than every mask is never matched.

    Each hit is verified against at most ``most_contexts`` benchmark contexts. Seeds with more
    contexts are matched using exact seeds instead, which gives the same result.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    most_contexts: int = 64

    def __post_init__(self):
        if any(
            len(mask) > self.window or set(mask) - {"0"} != {"1"} for mask in self.masks
        ):
            raise ValueError(
                "a mask is a pattern of 1 and 0 that is no longer than the window"
            )
        placements = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(hashed.isdisjoint(replaced) for hashed in placements):
                raise ValueError(f"the masks would miss substitutions at {replaced}")

    @property
    def slack(self) -> int:
        """Maximum offset, in tokens, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))

    def hashes(self, tokens: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each mask's length and its seed at every position of a flat token hash array."""
        for mask_idx, mask in enumerate(self.masks):
            seeds = np.zeros(max(len(tokens) - len(mask) + 1, 0), np.uint64)
            for pos, weight in enumerate(hash_multipliers(len(mask), seed=mask_idx)):
                if mask[pos] == "1":
                    seeds += tokens[pos : pos + len(seeds)] * weight
            yield len(mask), seeds

    def extract(
        self, texts: pa.Array, known: BloomFilter | None = None
    ) -> Iterator[dict]:
        """Yield the seeds of ``texts`` as columns, optionally prefiltered by ``known``.

        A seed's context holds the hashes of all tokens in any window containing the seed, padded
        with 0 at positions outside the text.
        """
        words = Words.folded(texts)
        tokens = words.hashes()
        for mask_length, seeds in self.hashes(tokens):
            positions = (
                np.arange(len(seeds)) if known is None else known.candidates(seeds)
            )
            text_idx = np.searchsorted(words.offsets, positions, "right") - 1
            within_text = positions + mask_length <= words.offsets[text_idx + 1]
            positions = positions[within_text]
            text_idx = text_idx[within_text]
            text_start = words.offsets[text_idx]
            text_end = words.offsets[text_idx + 1]
            context_idx = positions[:, None] + np.arange(-self.slack, self.window)
            in_bounds = (context_idx >= text_start[:, None]) & (
                context_idx < text_end[:, None]
            )
            context = (tokens.take(context_idx, mode="clip") | 1) * in_bounds
            yield {
                "text": text_idx,
                "text_tokens": text_end - text_start,
                "position": positions - text_start,
                "seed": seeds[positions].view(np.int64),
                "context": to_binary_array(
                    context.ravel(), np.arange(len(text_idx) + 1) * context_idx.shape[1]
                ),
            }

    def _tokens_of(self, contexts: pa.Array) -> np.ndarray:
        return (
            flatten_bytes(contexts)[0]
            .view(np.uint64)
            .reshape(-1, self.slack + self.window)
        )

    def refine(self, contexts: pa.Array) -> tuple[np.ndarray, ...]:
        """Expand contexts into exact seeds, where equal seeds imply that their windows match.

        A full window yields one seed per combination of ignored tokens; a shorter window, used for
        short items, yields a single seed. Returns arrays of context indices, window starts relative
        to the hit, window lengths and seeds.
        """
        tokens, results = self._tokens_of(contexts), []
        for length in range(self.window - self.slack, self.window + 1):
            ignored_sets = combinations(
                range(length), self.substitutions * (length == self.window)
            )
            masks = [
                [pos not in ignored for pos in range(length)]
                for ignored in ignored_sets
            ]
            weights = np.array(masks) * hash_multipliers(length, seed=-length)
            windows = sliding_window_view(
                tokens[:, : self.slack + length], length, axis=1
            )
            rows, shifts = np.nonzero(windows.all(axis=2))
            seeds = (windows[rows, shifts] @ weights.T).ravel()
            rows, starts = (
                np.repeat(values, len(masks)) for values in (rows, shifts - self.slack)
            )
            results.append((rows, starts, np.full(len(seeds), length), seeds))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def verify(self, hits: pa.RecordBatch) -> pa.RecordBatch:
        """Return the token span of each hit's matching windows, dropping false positives."""
        train_tokens = self._tokens_of(hits["context"])
        test_tokens = self._tokens_of(hits["item_context"])
        mismatches = np.where(
            (train_tokens == 0) | (test_tokens == 0),
            self.window,
            train_tokens != test_tokens,
        )
        mismatches = np.pad(mismatches.cumsum(axis=1), ((0, 0), (1, 0)))
        length = hits["length"].to_numpy()
        shifts = np.arange(self.slack + 1)
        window_mismatches = (
            np.take_along_axis(mismatches, shifts + length[:, None], 1)
            - mismatches[:, shifts]
        )
        is_match = (
            window_mismatches
            <= np.where(length == self.window, self.substitutions, 0)[:, None]
        )
        position = hits["position"].to_numpy()
        spans = {
            "key": hits["key"],
            "item_id": hits["item_id"],
            "start": position - self.slack + is_match.argmax(axis=1),
            "end": position + length - is_match[:, ::-1].argmax(axis=1),
        }
        return pa.record_batch(spans).filter(is_match.any(axis=1))


def _benchmark_seeds(benchmark: DataFrame, seeding: SpacedSeeds) -> DataFrame:
    """Return the distinct benchmark seeds and contexts, each with its smallest ``item_id``."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for seeds in seeding.extract(chunk["text"]):
                item_ids = chunk["item_id"].take(seeds["text"])
                length = np.minimum(seeds["text_tokens"], seeding.window)
                columns = [item_ids, length, seeds["seed"], seeds["context"]]
                yield pa.record_batch(columns, ["item_id", "length", "seed", "context"])

    items = Corpus(benchmark, using=("item_id",)).rows.selectExpr(
        "bigint(item_id)", "text"
    )
    return (
        items.mapInArrow(
            extract_seeds, f"item_id bigint, length bigint, {_SEED_SCHEMA}"
        )
        .groupBy("seed", col("context").alias("item_context"), "length")
        .agg(F.min("item_id").alias("item_id"))
    )


def _find_seed_hits(
    seeding: SpacedSeeds, known: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the ``known`` Bloom filter, with their key, position and context."""
    for chunk in iter_text_chunks(batches):
        for seeds in seeding.extract(chunk["text"], known):
            keys = chunk["key"].take(seeds["text"])
            columns = [keys, seeds["position"], seeds["seed"], seeds["context"]]
            yield pa.record_batch(columns, ["key", "position", "seed", "context"])


def _find_spans_by_comparison(
    corpus: Corpus, test_seeds: DataFrame, seeding: SpacedSeeds
) -> DataFrame:
    """Find overlap spans by comparing each hit with every benchmark context of its seed."""
    find_hits = partial(
        _find_seed_hits, seeding, BloomFilter(test_seeds.select("seed"))
    )
    training_seeds = corpus.texts.mapInArrow(
        find_hits, f"key bigint, position bigint, {_SEED_SCHEMA}"
    )
    # No downstream step needs rows partitioned by seed, so AQE can split a heavily leaked (skewed) seed.
    return training_seeds.join(test_seeds, "seed").mapInArrow(
        lambda batches: map(seeding.verify, batches),
        "key bigint, item_id bigint, start bigint, end bigint",
    )


def _expand_to_exact_seeds(test_seeds: DataFrame, seeding: SpacedSeeds) -> DataFrame:
    """Expand ``test_seeds`` into distinct exact seeds, each with its smallest ``item_id``."""

    def refine_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["item_context"], _REFINE_CHUNK_BYTES):
                rows, _, lengths, seeds = seeding.refine(chunk["item_context"])
                columns = {
                    "seed": seeds.view(np.int64),
                    "item_id": chunk["item_id"].take(rows),
                }
                yield pa.record_batch(columns).filter(
                    lengths == chunk["length"].to_numpy()[rows]
                )

    refined = test_seeds.mapInArrow(refine_seeds, "seed bigint, item_id bigint")
    return checkpoint_phase(
        refined.groupBy("seed").agg(F.min("item_id").alias("item_id"))
    )


def _find_spans_by_exact_join(
    corpus: Corpus, test_seeds: DataFrame, seeding: SpacedSeeds
) -> DataFrame:
    """Find overlap spans with a many-to-one join on deduplicated exact seeds."""
    exact_seeds = _expand_to_exact_seeds(test_seeds, seeding)
    coarse_filter = BloomFilter(test_seeds.select("seed").distinct())
    exact_filter = BloomFilter(exact_seeds.select("seed"))

    def refine_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in _find_seed_hits(seeding, coarse_filter, batches):
            for chunk in iter_chunks(hits, hits["context"], _REFINE_CHUNK_BYTES):
                refined = seeding.refine(chunk["context"])
                candidate_idx = exact_filter.candidates(refined[-1])
                rows, starts, lengths, seeds = (
                    column[candidate_idx] for column in refined
                )
                starts += chunk["position"].to_numpy()[rows]
                columns = [
                    chunk["key"].take(rows),
                    starts,
                    starts + lengths,
                    seeds.view(np.int64),
                ]
                candidates = pa.table(columns, ["key", "start", "end", "seed"])
                deduplicated = candidates.group_by(
                    candidates.column_names, use_threads=False
                ).aggregate([])
                yield from deduplicated.to_batches()

    windows = corpus.texts.mapInArrow(
        refine_hits, "key bigint, start bigint, end bigint, seed bigint"
    )
    matched = windows.join(exact_seeds, "seed").groupBy("key", "start", "end")
    return matched.agg(F.min("item_id").alias("item_id"))


def find_overlap_spans(
    corpus: Corpus, benchmark: DataFrame, seeding: SpacedSeeds
) -> DataFrame:
    """Return verified overlaps as ``key``, ``item_id`` and document token offsets ``start``, ``end``."""
    test_seeds = checkpoint_phase(_benchmark_seeds(benchmark, seeding))
    hot_seeds = checkpoint_phase(
        test_seeds.groupBy("seed").count().filter(col("count") > seeding.most_contexts)
    )
    rare, common = (
        test_seeds.join(hot_seeds, "seed", how) for how in ("left_anti", "left_semi")
    )
    spans = _find_spans_by_comparison(corpus, rare, seeding)
    return (
        spans
        if hot_seeds.isEmpty()
        else spans.unionByName(_find_spans_by_exact_join(corpus, common, seeding))
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeding: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap a benchmark item, given as ``text`` and an integer ``item_id``.

    Tokens are case-insensitive runs of letters and digits. Adds ``contaminated`` (whether there is
    any overlap), ``overlap_tokens`` (the number of document tokens covered by overlaps) and
    ``first_item`` (the smallest id of an overlapping item).

    Every row is checked on its full text and returned, including rows with null or duplicate ids.
    Null and empty texts on either side never match, and an empty benchmark flags nothing. Duplicate
    items count once, and items with a null id still match. Empty input returns no rows. Other
    columns pass through unless an output column has the same name.
    """
    corpus = Corpus(documents)
    span_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_token_count = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    overlaps = (
        find_overlap_spans(corpus, benchmark, seeding)
        .withColumn("fresh", new_token_count)
        .groupBy("key")
        .agg(F.sum("fresh").alias("tokens"), F.min("item_id").alias("item_id"))
    )
    return corpus.result(
        corpus.keyed.join(overlaps, "key", "left"),
        contaminated=col("tokens").isNotNull(),
        overlap_tokens=coalesce("tokens", lit(0)),
        first_item="item_id",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeding: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents flagged by ``flag_contamination``, preserving the input schema."""
    corpus = Corpus(documents)
    flagged = flag_contamination(corpus.rows, benchmark, seeding)
    return corpus.result(flagged.filter("NOT contaminated"))
