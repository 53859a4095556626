"""Interpolated modified Kneser-Ney language model over UTF-8 bytes (Chen and Goodman, 1998).

A byte-level model needs no vocabulary or tokenization, so one model covers all languages. Each
n-gram is packed into an integer: a leading 1 bit followed by its bytes. The empty n-gram is thus 1,
and an n-gram's context is that integer shifted right by one byte. Two bytes that never occur in
UTF-8 mark the start and end of a text.

The model is a DataFrame that is never collected or broadcast. To score a corpus, each block of
documents emits its distinct n-grams and looks up their terms with a shuffle join on the n-gram.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, shiftright

from riskloom.llm.arrays import (
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from riskloom.llm.corpus import Corpus, hash_bucket, checkpoint_phase

ORDER = 5
TEXT_START, TEXT_END = b"\xfe", b"\xff"

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

BLOCK_BYTES = 16 << 20

# Score blocks in this many passes, so only one pass's shuffle data is on disk at a time.
SCORING_PASSES = 2


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << 8 * length) - 1 | 1 << 8 * length


def _highest_order_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker of ``texts``, and per-text offsets."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    delimited = pc.binary_join_element_wise(
        TEXT_START * (order - 1), texts, TEXT_END, b""
    )
    data, offsets = flatten_bytes(delimited)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    within_text = np.ones(len(data), bool)
    within_text[
        concat_ranges(offsets[1:] - order + 1, np.full(len(texts), order - 1))
    ] = False
    ngrams = (uint64_windows >> 8 * (8 - order) | 1 << 8 * order)[within_text]
    return ngrams.view(np.int64), lengths_to_offsets(np.diff(offsets) - order + 1)


def _count_ngrams(batches: Iterable[pa.RecordBatch], order: int) -> pa.Table:
    chunk_counts = []
    for chunk in iter_text_chunks(batches, BLOCK_BYTES // 8):
        ngrams, counts = np.unique(
            _highest_order_ngrams(chunk["text"], order)[0], return_counts=True
        )
        chunk_counts.append(pa.table({"gram": ngrams, "count": counts}))
    grouped = pa.concat_tables(chunk_counts).group_by("gram", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns(["gram", "count"])


def estimate_discounts(
    counts_of_counts: Mapping[int, int],
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    freqs = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(freqs[1:]):
        return FALLBACK_DISCOUNTS
    base_discount = freqs[1] / (freqs[1] + 2 * freqs[2])
    estimates = tuple(
        n - (n + 1) * base_discount * freqs[n + 1] / freqs[n] for n in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for lower orders.

    An n-gram's continuation count is the number of distinct bytes that precede it.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _count_ngrams([batch], order).to_batches()

    partial_counts = texts.mapInArrow(count_batches, "gram bigint, count bigint")
    raw_counts = checkpoint_phase(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    suffix_expr = (
        "gram & (shiftleft(1L, 8 * length) - 1) | shiftleft(1L, 8 * length) AS gram"
    )
    continuation_counts = (
        raw_counts.withColumn("length", explode(lit(list(range(2, order + 1)))))
        .selectExpr(suffix_expr, "length - 1 AS length")
        .distinct()
        .groupBy(expr(suffix_expr), "length")
        .count()
    )
    return raw_counts.withColumn("length", lit(order)).unionByName(
        checkpoint_phase(continuation_counts)
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """Byte-level n-gram language model stored as a DataFrame.

    ``terms`` holds each ``gram``'s discounted probability (``share``) and ``backoff`` weight.
    P(byte | context) = share(context, byte) + backoff(context) * P(byte | shorter context), ending in
    a uniform distribution over 256 bytes. Unseen n-grams have share 0; unseen contexts, backoff 1.
    """

    order: int
    terms: DataFrame

    @classmethod
    def train(cls, trusted: DataFrame, order: int = ORDER) -> "KneserNeyModel":
        """Train on every non-null ``text`` in ``trusted``. Empty input gives a uniform model."""
        if not 2 <= order <= 7:
            raise ValueError("the order must be from 2 to 7")
        counts = _adjusted_counts(Corpus(trusted).rows.select("text").dropna(), order)
        counts_of_counts = (
            counts.where("count <= 4")
            .groupBy("length", "count")
            .agg(F.count("*"))
            .collect()
        )
        discounts_by_length = [
            list(
                estimate_discounts(
                    {count: freq for n, count, freq in counts_of_counts if n == length}
                )
            )
            for length in range(order + 1)
        ]
        discount = lit(discounts_by_length)[col("length")][
            expr("int(least(count, 3)) - 1")
        ]
        # A context has at most 256 continuations, so window partitions stay small.
        context_window = Window.partitionBy("context")
        total = F.sum("count").over(context_window)
        smoothed = counts.withColumn("context", shiftright("gram", 8)).select(
            "gram",
            "context",
            ((col("count") - discount) / total).alias("share"),
            (F.sum(discount).over(context_window) / total).alias("backoff"),
        )
        unpivot_expr = "stack(2, gram, share, NULL, context, NULL, backoff) AS (gram, share, backoff)"
        terms = smoothed.selectExpr(unpivot_expr).groupBy("gram")
        terms = terms.agg(
            F.max("share").alias("share"), F.max("backoff").alias("backoff")
        )
        return cls(
            order, checkpoint_phase(terms.fillna({"share": 0.0, "backoff": 1.0}))
        )

    def perplexities(self, corpus: Corpus, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return the per-byte ``perplexity`` for each ``key``, counting the end marker as a byte."""
        order = self.order
        num_blocks = corpus.buckets(block_bytes)

        def build_lookup_keys(documents: pa.Table) -> pa.Table:
            ngrams = _required_ngrams(documents, order)
            return pa.table(
                {"asker": pa.repeat(documents["block"][0], len(ngrams)), "gram": ngrams}
            )

        def score(documents: pa.Table, terms: pa.Table) -> pa.Table:
            return _score_block(documents, terms, order)

        bucketed = corpus.texts.withColumn("block", hash_bucket(num_blocks))
        scores = []
        for block_ids in np.array_split(
            np.arange(num_blocks), min(SCORING_PASSES, num_blocks)
        ):
            pass_texts = bucketed.where(
                col("block").between(int(block_ids[0]), int(block_ids[-1]))
            )
            lookup_keys = pass_texts.groupBy("block").applyInArrow(
                build_lookup_keys, "asker int, gram bigint"
            )
            block_terms = lookup_keys.join(
                self.terms.hint("shuffle_hash"), "gram"
            ).groupBy("asker")
            cogrouped = pass_texts.groupBy("block").cogroup(block_terms)
            scores.append(
                checkpoint_phase(
                    cogrouped.applyInArrow(score, "key bigint, perplexity double")
                )
            )
        return reduce(DataFrame.unionByName, scores)


def _required_ngrams(documents: pa.Table, order: int) -> np.ndarray:
    """Return the distinct n-grams and contexts of every order in a block of documents."""
    highest_order = _count_ngrams(documents.to_batches(), order)["gram"].to_numpy()
    required = [highest_order]
    lower_order = np.append(highest_order, highest_order >> 8)
    for length in reversed(range(order)):
        lower_order = distinct(_ngram_suffixes(lower_order, length))
        required.append(lower_order)
    return np.concatenate(required)


def _score_block(documents: pa.Table, terms: pa.Table, order: int) -> pa.Table:
    ngram_index = pd.Index(terms["gram"].to_numpy())
    # get_indexer returns -1 for unseen n-grams, which selects these appended defaults.
    discounted_probs = np.append(terms["share"], 0.0)
    backoffs = np.append(terms["backoff"], 1.0)
    perplexities = []
    for chunk in iter_text_chunks(documents.to_batches(), BLOCK_BYTES // 8):
        ngrams, offsets = _highest_order_ngrams(chunk["text"], order)
        codes, ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        probs = np.full(len(ngrams), 1 / 256)
        for length in range(1, order + 1):
            suffixes = _ngram_suffixes(ngrams, length)
            probs *= backoffs[ngram_index.get_indexer(suffixes >> 8)]
            probs += discounted_probs[ngram_index.get_indexer(suffixes)]
        neg_log_likelihood = -np.add.reduceat(np.log(probs).take(codes), offsets[:-1])
        perplexities.append(np.exp(neg_log_likelihood / np.diff(offsets)))
    return pa.table(
        {"key": documents["key"], "perplexity": np.concatenate(perplexities)}
    )
