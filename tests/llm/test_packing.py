from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.packing import (
    END_TOKEN,
    to_matrix,
    pack_best_fit,
    pack_sequences,
    write_sequences,
)
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    text,
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16)), st.integers(16, 40))
def test_segment_tree_finds_best_fit(lengths, capacity):
    remaining_capacity = defaultdict(lambda: capacity)
    for length, sequence_id in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit = min(
            (space for space in remaining_capacity.values() if space >= length),
            default=capacity,
        )
        assert remaining_capacity[sequence_id] == best_fit
        remaining_capacity[sequence_id] -= length


def validate_and_count_segments(
    sequences: pa.Table, sequence_length: int, pad_token_id: int
) -> Counter:
    """Validate position IDs and padding, and count segments by (doc_id, token offset, tokens)."""
    segment_counts = Counter()
    columns = sequences["input_ids"], sequences["position_ids"]
    matrices = (to_matrix(column, sequence_length).tolist() for column in columns)
    for row, input_ids, position_ids in zip(
        sequences.to_pylist(), *matrices, strict=True
    ):
        num_tokens, boundaries = row["n_tokens"], list(pairwise(row["cu_seqlens"]))
        expected_positions = [
            position for start, end in boundaries for position in range(end - start)
        ]
        assert position_ids == expected_positions + [0] * (sequence_length - num_tokens)
        assert input_ids[num_tokens:] == [pad_token_id] * (sequence_length - num_tokens)
        tokens = (tuple(input_ids[start:end]) for start, end in boundaries)
        segment_counts.update(
            zip(row["doc_ids"], row["token_offsets"], tokens, strict=True)
        )
    return segment_counts


def count_expected_segments(tokenizer, doc_ids, texts, sequence_length: int) -> Counter:
    segment_counts = Counter()
    for doc_id, doc_text in zip(doc_ids, texts, strict=True):
        tokens = tokenizer.encode(pa.array([doc_text], pa.string()))[0].tolist()
        tokens.append(tokenizer.special_ids[END_TOKEN])
        starts = range(0, len(tokens), sequence_length)
        segment_counts.update(
            (doc_id, start, tuple(tokens[start : start + sequence_length]))
            for start in starts
        )
    return segment_counts


def test_written_sequences_preserve_all_tokens_with_little_padding(
    spark, output, lossless_tokenizer
):
    texts = [text(seed, seed % 45) for seed in range(400)]
    documents_df = documents(spark, texts)
    pad_token_id = lossless_tokenizer.special_ids[END_TOKEN]
    packed_df = pack_sequences(
        documents_df, lossless_tokenizer, 64, bucket_bytes=40_000
    )
    written_table = write_sequences(packed_df, output).toArrow()
    expected = count_expected_segments(lossless_tokenizer, range(400), texts, 64)
    assert validate_and_count_segments(written_table, 64, pad_token_id) == expected
    assert (
        np.mean(written_table["n_tokens"]) > 0.97 * 64
        and len(written_table["bucket"].unique()) > 1
    )
    repacked_df = pack_sequences(
        documents_df.repartition(3), lossless_tokenizer, 64, bucket_bytes=40_000
    )
    assert_same_rows(repacked_df, written_table.to_pylist())


def test_handles_edge_cases_and_empty_input(spark, output, lossless_tokenizer):
    packed_table = pack_sequences(
        make_edge_case_documents(spark, "sequence"), lossless_tokenizer
    ).toArrow()
    expected = count_expected_segments(
        lossless_tokenizer, EDGE_CASE_IDS, EDGE_CASE_TEXTS, 2048
    )
    assert (
        validate_and_count_segments(
            packed_table, 2048, lossless_tokenizer.special_ids[END_TOKEN]
        )
        == expected
    )
    empty_df = pack_sequences(documents(spark, []), lossless_tokenizer)
    assert write_sequences(empty_df, output).isEmpty()
