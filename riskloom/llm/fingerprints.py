"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Each k-mer is tagged with its occurrence number so that repeats are counted. For each of many random
permutations, the lowest-ranked k-mers are arranged in text order and hashed as a tuple. Two texts
match on a tuple only if they share those k-mers in the same order (Marçais et al.,
"Locality-sensitive hashing for the edit distance", 2019).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    length,
    lit,
    sequence,
    substring,
    when,
)

from riskloom.llm.arrays import (
    to_code_points,
    gram_hashes,
    iter_chunks,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    to_python_strings,
    run_start_mask,
)
from riskloom.llm.corpus import Corpus

TUPLE_BYTES = 4

_LOW_32_MASK = 2**32 - 1
_HIGH_32_MASK = _LOW_32_MASK << 32


@dataclass(frozen=True)
class OrderMinHash:
    """Signature scheme of ``tuples`` hashes, each over ``tuple_length`` k-mers of ``kmer`` code points."""

    kmer: int = 8
    tuple_length: int = 2
    tuples: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.kmer, self.tuple_length) < 1 or self.tuples not in [
            2**n for n in range(17)
        ]:
            raise ValueError(
                "lengths must be positive, and tuples a power of two up to 65,536"
            )

    def numbered_kmers(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the seeded hash and text position of each (k-mer, occurrence number) pair."""
        code_points = to_code_points(text) + 1 if text else np.zeros(1, np.uint32)
        kmers = gram_hashes(code_points, min(self.kmer, len(code_points)))
        index = np.arange(len(kmers), dtype=np.uint64)
        sorted_keys = np.sort(kmers & _HIGH_32_MASK | index)
        kmers = sorted_keys & _HIGH_32_MASK
        positions = sorted_keys & _LOW_32_MASK
        occurrence = index - np.maximum.accumulate(index * run_start_mask(kmers))
        return mix64(kmers + occurrence + hash_multipliers(1, self.seed)), positions

    def _smallest(self, hashes: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of the ``count`` lowest-ranked hashes for each permutation.

        There is one bucket per permutation. Each hash probes all buckets in its own sequence, one
        per round, and a bucket ranks hashes by round and then by value. The first few hundred
        probes therefore determine every bucket, regardless of text length.
        """
        num_rounds = (2 * count + 6) * self.tuples / len(hashes)
        while True:
            candidates = np.flatnonzero(
                hashes <= min(int(num_rounds * 2**64), 2**64 - 1)
            )
            candidates = candidates[np.argsort(hashes[candidates])]
            start = hashes[candidates].astype(np.uint16)
            stride = (hashes[candidates] >> 16).astype(np.uint16)
            round_idx = np.arange(
                min(math.ceil(num_rounds), self.tuples), dtype=np.uint16
            )[:, None]
            buckets = ((start + round_idx * (stride | 1)) & (self.tuples - 1)).ravel()
            bucket_sizes = np.bincount(buckets, minlength=self.tuples)
            if bucket_sizes.min() >= count:
                top_idx = lengths_to_offsets(bucket_sizes)[:-1, None] + np.arange(count)
                return candidates[
                    np.argsort(buckets, kind="stable")[top_idx] % len(candidates)
                ]
            num_rounds *= 2

    def signature(self, text: str) -> bytes:
        kmer_hashes, positions = self.numbered_kmers(text)
        selected = self._smallest(kmer_hashes, min(self.tuple_length, len(kmer_hashes)))
        in_text_order = np.take_along_axis(
            selected, np.argsort(positions[selected]), axis=1
        )
        tuple_hashes = np.arange(self.tuples, dtype=np.uint64)
        for element_hashes in kmer_hashes[in_text_order].T:
            tuple_hashes = mix64(tuple_hashes + element_hashes)
        return tuple_hashes.astype(f">u{TUPLE_BYTES}").tobytes()


def compute_fingerprint(text: Column, scheme: OrderMinHash = OrderMinHash()) -> Column:
    """Compute the binary fingerprint of a full text. Calls in one projection share one Arrow step.

    Null text is treated as empty, and text shorter than a k-mer is treated as a single k-mer.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        strings = (
            value
            for chunk in iter_chunks(texts, texts)
            for value in to_python_strings(chunk)
        )
        return pa.array(map(scheme.signature, strings), pa.binary())

    return arrow_udf(compute_signatures, "binary")(text)


def fingerprint(
    documents: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    The fingerprint depends only on the text (null is treated as empty), so duplicate rows and null
    ids need no special handling. Empty input returns no rows. Other columns pass through, and an
    existing ``fingerprint`` column is replaced.
    """
    corpus = Corpus(documents)
    return corpus.result(
        corpus.rows, fingerprint=compute_fingerprint(col("text"), scheme)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching tuples, or null if either fingerprint is null."""
    starts = sequence(lit(1), length(left), lit(TUPLE_BYTES))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, TUPLE_BYTES)
        == substring(right, pos, TUPLE_BYTES),
    )
    return when(right.isNotNull(), array_size(matches) / array_size(starts))
