"""Cross-document deduplication of word sequences using super-k-mer partitioning.

Shuffling every 13-word window would send each word 13 times. Instead, consecutive windows that
share a minimiser are shuffled as one string, a super-k-mer, which sends each word about three
times. Identical windows have the same minimiser, so they land in the same bucket. Each bucket fits
in memory, where sorting the windows by their bytes identifies duplicates exactly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, when

from riskloom.llm.arrays import (
    to_struct_array,
    extract_slices,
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
from riskloom.llm.words import Words

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
BUCKET_BYTES = 8 << 20

# Text chunk size for the map-side combine of identical super-k-mers before the shuffle.
_COMBINE_CHUNK_BYTES = 4 << 20


def _word_hashes(texts: pa.Array) -> np.ndarray:
    return Words.verbatim(texts).hashes()


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(payloads: pa.ChunkedArray) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_buffer(), options=options) for payload in payloads
    )
    return pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()


def _has_earlier_copy(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flag items whose group contains a smaller key. Group ids are dense and start at 0 or 1."""
    min_keys = np.full(len(group_ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_keys, group_ids, keys)
    return keys > min_keys[group_ids]


def build_super_kmers(
    documents: pa.RecordBatch, minimisers: Minimisers, buckets: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the super-k-mers of a batch of documents and the bucket id of each.

    A super-k-mer that also occurs in an earlier document of the batch is a known duplicate. It is
    emitted with null ``words`` and bucketed by document key, so that frequently repeated passages
    do not cause bucket skew.
    """
    words = Words.verbatim(documents["text"])
    runs = minimisers.runs(words.hashes(), words.offsets)
    spaced_text, word_offsets = words.spaced()
    super_kmers = extract_slices(
        spaced_text, word_offsets[runs.start], word_offsets[runs.end]
    )
    keys = documents["key"].to_numpy()[runs.text]
    is_known_duplicate = _has_earlier_copy(
        super_kmers.dictionary_encode().indices.to_numpy(), keys
    )
    columns = {
        "key": keys,
        "start": (runs.start - words.offsets[runs.text]).astype(np.int32),
        "length": (runs.end - runs.start).astype(np.int32),
        "words": pc.if_else(is_known_duplicate, None, super_kmers),
    }
    doc_buckets = (mix64(keys.view(np.uint64)) % buckets).view(np.int64)
    return pa.record_batch(columns), np.where(
        is_known_duplicate, doc_buckets, runs.buckets(buckets)
    )


def _serialize_super_kmers(
    minimisers: Minimisers, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize super-k-mers into one compressed payload per document chunk and bucket."""
    for chunk in iter_text_chunks(batches, _COMBINE_CHUNK_BYTES):
        super_kmers, bucket_ids = build_super_kmers(chunk, minimisers, buckets)
        order = np.argsort(bucket_ids, kind="stable")
        super_kmers, bucket_ids = super_kmers.take(order), bucket_ids[order]
        starts = np.flatnonzero(run_start_mask(bucket_ids))
        sizes = np.diff(starts, append=len(super_kmers))
        payloads = [
            _serialize_batch(super_kmers.slice(start, size))
            for start, size in zip(starts, sizes, strict=True)
        ]
        yield pa.record_batch(
            {"bucket": bucket_ids[starts], "packet": pa.array(payloads, pa.binary())}
        )


def _find_repeats_in_bucket(super_kmers: pa.Table, window_size: int) -> pa.Table:
    keys, starts, lengths = (
        super_kmers[name].to_numpy() for name in ("key", "start", "length")
    )
    words = Words.verbatim(super_kmers["words"])
    row_indices, word_starts = sliding_windows(words.offsets, window_size)
    # Hashes only filter out unique windows; the remaining candidates are compared by their bytes.
    candidates = duplicate_indices(
        gram_hashes(words.hashes(), window_size)[word_starts]
    )
    row_indices = row_indices[candidates]
    word_starts = word_starts[candidates]
    window_texts = extract_slices(
        words.data, words.starts[word_starts], words.ends[word_starts + window_size - 1]
    )
    ranks = pc.rank(window_texts, tiebreaker="dense").to_numpy().view(np.int64)
    duplicate_starts = word_starts[_has_earlier_copy(ranks, keys[row_indices])]

    word_starts, word_ends = merge_spans(
        duplicate_starts, duplicate_starts + window_size
    )
    row_indices = np.searchsorted(words.offsets, word_starts, "right") - 1
    shift = starts[row_indices] - words.offsets[row_indices]
    is_known_duplicate = super_kmers["words"].is_null().to_numpy()
    return pa.table(
        {
            "key": np.append(keys[row_indices], keys[is_known_duplicate]),
            "start": np.append(word_starts + shift, starts[is_known_duplicate]),
            "end": np.append(
                word_ends + shift,
                starts[is_known_duplicate] + lengths[is_known_duplicate],
            ),
        }
    )


def find_repeated_word_spans(
    corpus: Corpus, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return the word spans (``key``, ``start``, ``end``) of windows seen in an earlier document."""
    ngram_size = min(MINIMISER_WORDS, window_size)
    minimisers = Minimisers(window_size, ngram_size).avoiding_common(
        corpus.texts, _word_hashes
    )
    windows_per_run = (window_size - ngram_size + 2) / 2
    shuffle_bytes = (
        corpus.weight * (windows_per_run + window_size - 1) / windows_per_run
    )
    buckets = max(
        corpus.spark.sparkContext.defaultParallelism,
        math.ceil(shuffle_bytes / bucket_bytes),
    )

    def search_bucket(payloads: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(
            _deserialize_batches(payloads["packet"]), window_size
        )

    serialize = partial(_serialize_super_kmers, minimisers, buckets)
    bucketed = sort_deterministically(corpus.texts).mapInArrow(
        serialize, "bucket bigint, packet binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        search_bucket, "key bigint, start bigint, end bigint"
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.verbatim(texts)
    word_starts, word_ends = flatten_spans(spans, words.offsets)
    text_indices = np.searchsorted(words.offsets, word_starts, "right") - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends],
        words.text_offsets[text_indices + 1],
    )
    deduplicated = remove_spans(
        words.data, words.text_offsets, words.starts[word_starts], byte_ends
    )
    n_removed = np.diff(
        lengths_to_offsets(word_ends - word_starts)[
            np.searchsorted(word_starts, words.offsets)
        ]
    )
    changed_texts = pc.if_else(n_removed > 0, deduplicated.view(pa.string()), None)
    return to_struct_array(
        changed=changed_texts, words=np.diff(words.offsets), removed=n_removed
    )


def remove_repeated_words(
    documents: DataFrame,
    window_size: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from each ``text`` every word window that also occurs in an earlier document.

    Text is split into words on ASCII whitespace, and words are compared verbatim. Windows are
    matched against the original input, and repeats within a single document are kept. Each word is
    removed together with its trailing whitespace; everything else is unchanged. ``n_words`` is the
    input word count and ``n_removed`` is the number of words removed.

    Every row is returned. A null text stays null and has no words, and a text shorter than a window
    is never modified. Null ids sort last, and among duplicate rows one keeps its words. Empty input
    returns no rows. Other columns pass through unless their name collides with a result column.
    """
    corpus = Corpus(documents)
    docs_with_spans = with_spans(
        corpus.keyed,
        checkpoint_phase(find_repeated_word_spans(corpus, window_size, bucket_bytes)),
    )
    result_schema = "changed string, words bigint, removed bigint"
    return corpus.result(
        with_arrow_result(
            docs_with_spans, _remove_word_spans, ["text", "spans"], result_schema
        ),
        text=coalesce("computed.changed", "text"),
        n_words="computed.words",
        n_removed="computed.removed",
    )


def drop_repeated_words(
    documents: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Apply ``remove_repeated_words`` and drop the documents whose words were all removed.

    The result has exactly the input columns. ``n_chars``, if present, is recomputed for modified
    texts.
    """
    corpus = Corpus(documents, using=("n_chars",))
    deduplicated = remove_repeated_words(corpus.rows, window_size).filter(
        "n_removed < n_words OR n_words = 0"
    )
    if "n_chars" in deduplicated.columns:
        text_length = length("text").cast(deduplicated.schema["n_chars"].dataType)
        updated_n_chars = when(col("n_removed") > 0, text_length).otherwise(
            col("n_chars")
        )
        deduplicated = deduplicated.withColumn("n_chars", updated_n_chars)
    return corpus.result(deduplicated)
