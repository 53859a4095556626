"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    getbit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from riskloom.llm.arrays import to_list_array

# Bits allocated per inserted hash, with the total filter size capped at 64 MB.
_BITS_PER_HASH = 256
_MAX_BITS = 1 << 29

# A row prefilter is embedded in the query plan, which the driver copies for each stage and every
# task deserializes. It is therefore capped at 2 MB, regardless of the number of hashes.
_MAX_PREFILTER_BITS = 1 << 24

# Each 32-bit half of a hash selects one bit; these shifts move the halves into the high bits.
_HASH_SHIFTS = (0, 32)


class BloomFilter:
    """Bloom filter built from a single-column DataFrame of 64-bit hashes.

    Exceeding its capacity only increases the false positive rate.
    """

    def __init__(self, hashes_df: DataFrame, max_bits: int = _MAX_BITS):
        num_bits = min(_BITS_PER_HASH * max(hashes_df.count(), 1), max_bits)
        self._shift = 64 - (num_bits - 1).bit_length()
        nonzero_words = (
            hashes_df.select(explode(array(self._bits_of(hashes_df[0]))).alias("bit"))
            .groupBy(expr("shiftright(bit, 6) AS word"))
            .agg(expr("bit_or(shiftleft(1L, bit & 63)) AS bits"))
            .toArrow()
        )
        self._words = np.zeros(1 << (64 - self._shift - 6), np.int64)
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def _bits_of(self, hash_col: Column) -> list[Column]:
        halves = (shiftleft(hash_col, shift) for shift in _HASH_SHIFTS)
        return [shiftrightunsigned(half, self._shift).cast("int") for half in halves]

    def sift(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose ``hash_col`` may be in the filter, with no false negatives."""
        table = pa.table(
            {"words": to_list_array(self._words, np.array([0, len(self._words)]))}
        )
        words = df.sparkSession.createDataFrame(table).scalar()
        first_bit, second_bit = (
            getbit(get(words, shiftright(bit, 6)), bit % 64)
            for bit in self._bits_of(hash_col)
        )
        return df.filter(first_bit + second_bit == 2)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter. Runs inside a task."""
        indices = np.arange(len(hashes))
        for shift in _HASH_SHIFTS:
            bits = (hashes << shift >> self._shift).view(np.int64)
            matches = np.flatnonzero(
                self._words.take(bits >> 6) >> (bits & 63) & 1 == 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices


def filter_documents_by_id(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``.

    The semi join gives the exact result and never collects the ids to the driver. The Bloom
    prefilter only avoids shuffling the text of non-matching documents: it drops nearly all of
    them at a million ids, and fewer as the id list grows.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    candidates = BloomFilter(ids_df.select(id_hash), _MAX_PREFILTER_BITS).sift(
        documents, id_hash
    )
    return candidates.join(
        ids_df.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )
