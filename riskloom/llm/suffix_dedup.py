"""Exact substring deduplication, using the suffix array index in ``suffix_index``.

The index finds candidate spans around duplicate suffixes. Only those spans are reprocessed, to
extend each match to the exact byte range covered by long repeated substrings.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from riskloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    extract_slices,
    flatten_bytes,
    flatten_spans,
    gram_hashes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    duplicate_indices,
    run_start_mask,
    iter_text_chunks,
    sliding_windows,
    remove_spans,
)
from riskloom.llm.corpus import (
    Corpus,
    sort_deterministically,
    checkpoint_phase,
    with_arrow_result,
    with_spans,
)
from riskloom.llm.minimisers import Minimisers
from riskloom.llm.suffix_index import (
    COMBINE_CHUNK_BYTES,
    MATCH_BYTES,
    SuffixIndex,
    null_out_duplicates,
)
from riskloom.session import create_scratch_dir

BATCHES = 4

# Target bytes of text per index section (bucket) and per match extension bucket, respectively.
SECTION_BYTES = 64 << 20
_EXTENSION_CHUNK_BYTES = 2 << 20

_COMPARE_BATCH_SIZE = 1 << 14
_CONTEXT_SCHEMA = "bucket bigint, context binary, copied boolean, key bigint, start bigint, end bigint"


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of all ``length``-byte substrings that occur more than once.

    Hashes only group the candidates; a byte comparison rules out hash collisions.
    """
    _, starts = sliding_windows(offsets, length)
    hashes = gram_hashes(data, length)
    candidates = starts[duplicate_indices(hashes[starts])]
    is_repeated = np.zeros(len(data), bool)
    while len(candidates):
        windows = sliding_window_view(data, length)
        is_first = run_start_mask(hashes[candidates])
        references = candidates[is_first][np.cumsum(is_first)[~is_first] - 1]
        candidates = candidates[~is_first]
        is_equal = np.empty(len(candidates), bool)
        for batch_start in range(0, len(candidates), _COMPARE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _COMPARE_BATCH_SIZE)
            is_equal[batch] = (
                windows[candidates[batch]] == windows[references[batch]]
            ).all(axis=1)
        is_repeated[candidates[is_equal]] = is_repeated[references[is_equal]] = True
        candidates = candidates[~is_equal]
    return np.flatnonzero(is_repeated)


def _extract_contexts(
    minimisers: Minimisers, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes around each suffix in the matched spans, with their shuffle bucket."""
    for chunk in iter_text_chunks(batches, COMBINE_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["text"])
        starts, ends = flatten_spans(chunk["spans"], offsets)
        span_data, span_offsets = flatten_bytes(extract_slices(data, starts, ends))
        runs = minimisers.runs(span_data, span_offsets)
        contexts, has_duplicate = null_out_duplicates(
            extract_slices(span_data, runs.start, runs.end)
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = (starts - offsets[text_indices] - span_offsets[:-1])[runs.text]
        keys = chunk["key"].to_numpy()[text_indices[runs.text]]
        fallback_buckets = (mix64(keys.view(np.uint64)) % buckets).view(np.int64)
        has_context = contexts.is_valid().to_numpy(zero_copy_only=False)
        columns = {
            "bucket": np.where(has_context, runs.buckets(buckets), fallback_buckets),
            "context": contexts,
            "copied": has_duplicate,
            "key": keys,
            "start": runs.start + shift,
            "end": runs.end + shift,
        }
        yield pa.record_batch(columns)


def _extend_matches(contexts: pa.Table, length: int) -> pa.Table:
    keys, starts, ends = (contexts[name].to_numpy() for name in ("key", "start", "end"))
    deduplicated, has_duplicate = null_out_duplicates(
        contexts["context"].combine_chunks().fill_null(b"")
    )
    has_duplicate |= contexts["copied"].to_numpy()
    data, offsets = flatten_bytes(deduplicated)
    repeat_starts = find_repeat_starts(data, offsets, length)
    span_starts, span_ends = merge_spans(repeat_starts, repeat_starts + length)
    row_indices = np.searchsorted(offsets, span_starts, "right") - 1
    shift = starts[row_indices] - offsets[row_indices]
    return pa.table(
        {
            "key": np.append(keys[row_indices], keys[has_duplicate]),
            "start": np.append(span_starts + shift, starts[has_duplicate]),
            "end": np.append(span_ends + shift, ends[has_duplicate]),
        }
    )


def find_repeated_byte_spans(index: SuffixIndex, texts: DataFrame) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that exactly cover the long repeated substrings.

    ``texts`` must contain all rows that were added to ``index``.
    """
    matches_df = index.matches()
    length = index.match_bytes
    matched_bytes = matches_df.selectExpr("sum(end - start)").first()[0] or 0
    buckets = max(index.sections, matched_bytes // _EXTENSION_CHUNK_BYTES)
    minimisers = index.minimisers.avoiding_common(
        texts, lambda chunk: flatten_bytes(chunk)[0]
    )

    def extend_bucket(contexts: pa.Table) -> pa.Table:
        return _extend_matches(contexts, length)

    matched_texts_df = sort_deterministically(with_spans(texts, matches_df, "inner"))
    contexts_df = matched_texts_df.mapInArrow(
        partial(_extract_contexts, minimisers, buckets), _CONTEXT_SCHEMA
    )
    return contexts_df.groupBy("bucket").applyInArrow(
        extend_bucket, "key bigint, start bigint, end bigint"
    )


def _split_by_key_range(texts: DataFrame, count: int) -> list[DataFrame]:
    """Split rows into contiguous key ranges of similar size, for data skipping on sorted files."""
    percentiles = [i / count for i in range(1, count + 1)]
    split_points = texts.agg(percentile_approx("key", percentiles)).first()[0] or []
    bounds = [-(2**63) - 1, *sorted(set(split_points[:-1]) - {2**63 - 1}), 2**63 - 1]
    return [
        texts.filter(col("key").between(low + 1, high))
        for low, high in pairwise(bounds)
    ]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    starts, ends = flatten_spans(spans, offsets)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = run_start_mask(text_indices) | (starts != np.roll(ends, 1))
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    text_indices = text_indices[is_run_start]
    run_offsets = np.searchsorted(starts, offsets)
    runs = to_struct_array(
        start=starts - offsets[text_indices], end=ends - offsets[text_indices]
    )
    return to_struct_array(
        bytes=np.diff(offsets),
        removed=np.diff(lengths_to_offsets(ends - starts)[run_offsets]),
        runs=to_list_array(runs, run_offsets),
        kept=remove_spans(data, offsets, starts, ends),
    )


def remove_repeated_bytes(
    documents: DataFrame, match_bytes: int = MATCH_BYTES, batches: int = BATCHES
) -> DataFrame:
    """Remove every substring of ``match_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as their original UTF-8 bytes. All occurrences are removed, including
    overlapping ones within a document, and matches never cross document boundaries. ``n_bytes`` is
    the original size, ``removed_spans`` lists the maximal removed ranges, and ``n_removed`` is
    their total size. ``kept_bytes`` is binary because a removal may split a multi-byte character.
    ``batches`` sets the number of batches in which the corpus is added to a new index.

    Every row is returned. Null text is treated as empty, ids may be null or duplicated, and
    duplicate rows match each other. Empty input returns no rows. Other columns pass through unless
    an output column has the same name.
    """
    corpus = Corpus(documents)
    num_sections = max(
        corpus.spark.sparkContext.defaultParallelism, corpus.buckets(SECTION_BYTES)
    )
    index = SuffixIndex.create(
        corpus.spark, create_scratch_dir(corpus.spark), num_sections, match_bytes
    )
    for batch_df in _split_by_key_range(corpus.texts, batches):
        index.add(batch_df)
    annotated_df = with_spans(
        corpus.keyed, checkpoint_phase(find_repeated_byte_spans(index, corpus.texts))
    )
    result_schema = "bytes long, removed long, runs array<struct<start long, end long>>, kept binary"
    return corpus.result(
        with_arrow_result(
            annotated_df, _remove_byte_spans, ["text", "spans"], result_schema
        ),
        n_bytes="computed.bytes",
        n_removed="computed.removed",
        removed_spans="computed.runs",
        kept_bytes="computed.kept",
    )
