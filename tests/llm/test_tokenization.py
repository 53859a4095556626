import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.bpe import BpeTokenizer
from riskloom.llm.pretokenizer import split_pieces
from riskloom.llm.queries import LOSSLESS_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.tokenization import decode, encode, encode_and_decode
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    check_passthrough_and_collect,
)

# Synthetic fragments that exercise edge cases in the split patterns, normaliser and BPE merges.
TEXT_FRAGMENTS = [
    *"' s t re ll S a É é 1 23 ! İ Σ 😀 漢 </w> <|endoftext|> <|startoftext|> <|".split(),
    *(
        " ",
        "  ",
        "\n",
        "\xa0",
        "\x85",
        "\x1c",
        "\x00",
        "a" * 70,
        "-" * 90,
        "thethe" * 20,
    ),
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, LOSSLESS_TOKENIZER])
def pair(request) -> tuple[BpeTokenizer, Tokenizer]:
    config_json = get_tokenizer_path(request.param).read_text()
    return BpeTokenizer(json.loads(config_json)), Tokenizer.from_str(config_json)


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_tokenizers_package(pair, texts):
    tokenizer, reference_tokenizer = pair
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected_ids = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected_ids
    expected_texts = [
        reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert tokenizer.decode(ids, offsets).to_pylist() == expected_texts


def test_pieces_are_split_only_between_unmergeable_bytes(lossless_tokenizer):
    texts = ["together", "qéqéq"]
    assert len(split_pieces(texts, word_style=False)[1]) - 1 == 2
    assert not lossless_tokenizer.joinable[ord("q"), "é".encode()[0]]
    _, offsets = lossless_tokenizer.fragments(texts)
    assert np.diff(offsets).tolist() == [1, 5]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(get_tokenizer_path(LOSSLESS_TOKENIZER).read_text())
    with pytest.raises(ValueError, match="split patterns"):
        BpeTokenizer(config | {"normalizer": {"type": "NFKC"}})


def test_round_trips_edge_cases_and_empty_input(spark, lossless_tokenizer):
    docs_df = make_edge_case_documents(spark, "token_ids", "decoded")
    two_step_rows = check_passthrough_and_collect(
        decode(encode(docs_df, lossless_tokenizer), lossless_tokenizer)
    )
    fused_rows = check_passthrough_and_collect(
        encode_and_decode(docs_df, lossless_tokenizer)
    )
    assert [row["decoded"] for row in two_step_rows] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    for two_step_row, fused_row in zip(two_step_rows, fused_rows, strict=True):
        assert (
            np.frombuffer(fused_row.pop("token_bytes"), "<u4").tolist()
            == two_step_row["token_ids"]
        )
        assert two_step_row == fused_row and two_step_row["n_tokens"] == len(
            two_step_row["token_ids"]
        )
    assert encode_and_decode(documents(spark, []), lossless_tokenizer).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, lossless_tokenizer):
    tokens_df = spark.createDataFrame(
        [(None,), ([64, None, -3, 10**9, 65],)], "token_ids array<long>"
    )
    assert [row.decoded for row in decode(tokens_df, lossless_tokenizer).collect()] == [
        "",
        "ab",
    ]
