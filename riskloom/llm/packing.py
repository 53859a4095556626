"""Best-fit-decreasing packing of tokenized documents into fixed-length training sequences.

Documents are split only when they exceed the sequence length and are never truncated. Segments are
assigned, longest first, to the fullest sequence with enough free space (Ding et al., "Fewer
truncations improve language modeling", 2024). Documents are hashed into buckets that fit in memory,
and each bucket is packed independently.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_chunks,
)
from riskloom.llm.bpe import BpeTokenizer
from riskloom.llm.corpus import Corpus, releasing_shuffles, hash_bucket
from riskloom.llm.tokenization import ENCODE_CHUNK_BYTES

SEQUENCE_LENGTH = 2048
END_TOKEN = "<|endoftext|>"
BUCKET_BYTES = 4 << 20

SEQUENCE_SCHEMA = """bucket int, sequence int, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<bigint>, token_offsets array<bigint>"""


class FreeSpaceTree:
    """Segment tree that indexes open sequences by their free space.

    Leaf ``r`` stores ``r`` if some sequence has exactly that much free space, and 0 otherwise.
    Internal nodes store the maximum of their subtree, so a single descent finds the best fit.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def put(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` as (id, free space), or None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Assign segments to sequences by best fit, in input order, and return their sequence ids."""
    tree = FreeSpaceTree(capacity)
    num_sequences = 0
    assignments = []
    for length in lengths:
        sequence_id, free_space = tree.take(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence_id + 1)
        tree.put(sequence_id, free_space - length)
        assignments.append(sequence_id)
    return assignments


def to_matrix(column: pa.Array | pa.ChunkedArray, sequence_length: int) -> np.ndarray:
    """Convert a non-empty ``input_ids`` or ``position_ids`` column to one matrix row per sequence."""
    data, _ = flatten_bytes(column)
    itemsize = len(data) // (len(column) * sequence_length)
    return data.view(f"<u{itemsize}").reshape(len(column), sequence_length)


def _unsigned_dtype(num_values: int) -> str:
    return "<u2" if num_values <= 2**16 else "<u4"


def _encode_bucket(
    documents: pa.Table, tokenizer: BpeTokenizer, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens, doc_lengths = [], []
    for chunk in iter_text_chunks(documents.to_batches(), ENCODE_CHUNK_BYTES):
        ids, offsets = tokenizer.encode(chunk["text"])
        tokens.append(
            np.insert(ids, offsets[1:], eos_id).astype(_unsigned_dtype(tokenizer.size))
        )
        doc_lengths.append(np.diff(offsets) + 1)
    return np.concatenate(tokens), np.concatenate(doc_lengths)


def _pack_bucket(
    documents: pa.Table,
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.Table:
    segments_per_doc = -(-doc_lengths // capacity)
    doc_indices = parent_indices(segments_per_doc)
    token_offsets = concat_ranges(0, segments_per_doc) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - token_offsets, capacity)
    longest_first = np.argsort(-lengths, kind="stable")
    sequence_ids = np.array(pack_best_fit(lengths[longest_first].tolist(), capacity))
    packed_order = longest_first[np.argsort(sequence_ids, kind="stable")]
    doc_indices = doc_indices[packed_order]
    token_offsets = token_offsets[packed_order]
    lengths = lengths[packed_order]

    segments_per_seq = np.bincount(sequence_ids)
    segment_offsets = lengths_to_offsets(segments_per_seq)
    cu_lengths = lengths_to_offsets(lengths)
    n_tokens = np.diff(cu_lengths[segment_offsets])
    cu_seqlens = cu_lengths[concat_ranges(segment_offsets[:-1], segments_per_seq + 1)]
    cu_seqlens -= np.repeat(cu_lengths[segment_offsets[:-1]], segments_per_seq + 1)

    token_mask = (np.arange(capacity) < n_tokens[:, None]).ravel()
    positions = concat_ranges(0, lengths)
    input_ids = np.full(len(token_mask), pad_id, tokens.dtype)
    input_ids[token_mask] = tokens[
        np.repeat(lengths_to_offsets(doc_lengths)[doc_indices] + token_offsets, lengths)
        + positions
    ]
    position_ids = np.zeros(len(token_mask), _unsigned_dtype(capacity))
    position_ids[token_mask] = positions
    row_offsets = np.arange(len(n_tokens) + 1) * capacity
    return pa.table(
        {
            "bucket": pa.repeat(documents["bucket"][0], len(n_tokens)),
            "sequence": np.arange(len(n_tokens), dtype=np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": to_binary_array(input_ids, row_offsets),
            "position_ids": to_binary_array(position_ids, row_offsets),
            "cu_seqlens": to_list_array(
                cu_seqlens.astype(np.int32), lengths_to_offsets(segments_per_seq + 1)
            ),
            "doc_ids": to_list_array(
                documents["doc_id"].take(doc_indices).combine_chunks(), segment_offsets
            ),
            "token_offsets": to_list_array(token_offsets, segment_offsets),
        }
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    end_token: str = END_TOKEN,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Tokenize the documents, append ``end_token`` to each, and pack them into one row per sequence.

    ``bucket`` and ``sequence`` identify the row. ``input_ids`` holds ``n_tokens`` ids, padded with
    the end token. ``position_ids`` restarts at 0 for each segment and is 0 in the padding. Both are
    little-endian unsigned 16-bit integers, or 32-bit if needed; see ``to_matrix``. Segment ``i``
    spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and comes from document ``doc_ids[i]``,
    starting at token ``token_offsets[i]``.

    A null or empty text encodes to just the end token. Every row is packed, and null or duplicate
    ids are preserved. Segments of equal length are packed in document order, so the result is
    independent of the cluster. Other columns are ignored, and empty input returns no sequences.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    corpus = Corpus(documents)
    eos_id = tokenizer.special_ids[end_token]

    def encode_and_pack(bucket_docs: pa.Table) -> pa.Table:
        bucket_docs = bucket_docs.sort_by("key")
        tokens, doc_lengths = _encode_bucket(bucket_docs, tokenizer, eos_id)
        return _pack_bucket(bucket_docs, tokens, doc_lengths, sequence_length, eos_id)

    bucket = hash_bucket(corpus.buckets(bucket_bytes)).alias("bucket")
    bucketed = corpus.keyed.select(bucket, "key", "doc_id", "text")
    return bucketed.groupBy("bucket").applyInArrow(encode_and_pack, SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, output: str) -> DataFrame:
    """Write packed sequences as Parquet to the new directory ``output`` and read them back."""
    with releasing_shuffles(sequences.sparkSession):
        sequences.write.parquet(output, compression="zstd")
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(output)
