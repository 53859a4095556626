"""Encode documents to token ids and decode them, using the forced-boundary BPE in ``bpe``.

These transformations need no shuffle. Each row is processed independently and without truncation,
regardless of its id or length, so duplicate rows get identical results. A null text or id list is
treated as empty, and empty input returns no rows. Other columns pass through unless an output
column has the same name.
"""

import os
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from riskloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
)
from riskloom.llm.bpe import BpeTokenizer
from riskloom.llm.corpus import Corpus, with_arrow_result
from riskloom.sources.files import SharedPath

# Chunk size for encoding. Duplicate fragments within a chunk are encoded only once.
ENCODE_CHUNK_BYTES = 2 << 20


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> BpeTokenizer:
    """Load a tokenizer file from ``folder``, which defaults to the local path in TOKENIZER_DIR.

    Its lookup tables are serialised with the tasks; their size depends only on the vocabulary.
    """
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return BpeTokenizer(SharedPath(spark, folder).read_json(name))


def _encode_batch(tokenizer: BpeTokenizer, texts: pa.Array) -> pa.Array:
    return to_list_array(*tokenizer.encode(texts))


def _decode_batch(tokenizer: BpeTokenizer, ids: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    return tokenizer.decode(ids.flatten().fill_null(-1).to_numpy(), offsets)


def _round_trip_batch(tokenizer: BpeTokenizer, texts: pa.Array) -> pa.Array:
    ids, offsets = tokenizer.encode(texts)
    return to_struct_array(
        ids=to_list_array(ids, offsets),
        packed=to_binary_array(ids.astype("<u4"), offsets),
        decoded=tokenizer.decode(ids, offsets),
    )


def encode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize ``text``, adding the ``token_ids`` and ``n_tokens`` columns."""
    corpus = Corpus(documents)
    encode_fn = partial(_encode_batch, tokenizer)
    encoded_df = with_arrow_result(
        corpus.rows, encode_fn, ["text"], "array<int>", ENCODE_CHUNK_BYTES
    )
    return corpus.result(
        encoded_df, n_tokens=size("computed").cast("bigint"), token_ids="computed"
    )


def decode(sequences: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, skipping null and unknown ids."""
    corpus = Corpus(sequences, using=("token_ids",))
    decoded_df = with_arrow_result(
        corpus.rows, partial(_decode_batch, tokenizer), ["token_ids"], "string"
    )
    return corpus.result(decoded_df, decoded="computed")


def encode_and_decode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add the ``encode`` and ``decode`` columns in a single pass, to show what a model will see.

    ``token_bytes`` holds the same ids packed as little-endian unsigned 32-bit integers.
    """
    corpus = Corpus(documents)
    round_trip_fn = partial(_round_trip_batch, tokenizer)
    result_schema = "ids array<int>, packed binary, decoded string"
    return corpus.result(
        with_arrow_result(
            corpus.rows, round_trip_fn, ["text"], result_schema, ENCODE_CHUNK_BYTES
        ),
        n_tokens=size("computed.ids").cast("bigint"),
        token_ids="computed.ids",
        token_bytes="computed.packed",
        decoded="computed.decoded",
    )
