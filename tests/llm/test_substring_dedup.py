import random

import pyarrow as pa
import pytest

from riskloom.llm.minimisers import Minimisers
from riskloom.llm.substring_dedup import remove_repeated_words, build_super_kmers
from tests.llm.brute_force import remove_duplicate_windows, words_of
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    make_edge_case_documents,
    check_passthrough_and_collect,
    generate_words,
    text,
)


def make_text_with_duplicate_spans(seed: int) -> str:
    """Generate text from random words, repeated words and excerpts of three sources, with mixed whitespace."""
    rng, words = random.Random(seed), []
    for part in range(rng.randint(0, 5)):
        start = rng.randrange(50)
        words += generate_words(1000 * seed + part + 10, rng.randint(0, 20)) + [
            "ha"
        ] * rng.choice([0, 30])
        words += generate_words(rng.randrange(3), 80)[
            start : start + rng.choice([12, 13, 14, 30])
        ]
    return "".join(word + rng.choice([" ", " ", "\n", " \t", "\x0b"]) for word in words)


@pytest.mark.parametrize("window", [13, 2])
def test_deduplication_matches_brute_force(spark, window):
    texts = [make_text_with_duplicate_spans(seed % 110) for seed in range(150)] + [
        text(0, 80).upper()
    ]
    docs_df = documents(spark, texts).repartition(3)
    rows = collect_sorted_by_doc_id(
        remove_repeated_words(docs_df, window, bucket_bytes=10_000)
    )
    expected = remove_duplicate_windows(texts, window)
    assert [words_of(row["text"]) for row in rows] == expected
    assert [row["n_words"] for row in rows] == [
        len(words_of(doc_text)) for doc_text in texts
    ]
    assert [row["n_words"] - row["n_removed"] for row in rows] == list(
        map(len, expected)
    )


def test_removes_duplicates_only_from_later_documents_and_preserves_whitespace(spark):
    passage = text(1, 13)
    texts = [
        f"{passage}\n{passage}",
        f" one\ttwo\n\n{passage}\nthree  four\n",
        passage[:-1],
    ]
    rows = collect_sorted_by_doc_id(remove_repeated_words(documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        texts[0],
        " one\ttwo\n\nthree  four\n",
        texts[2],
    ]


def test_super_kmers_emit_each_word_about_three_times_and_omit_duplicate_text():
    batch = pa.record_batch({"key": range(50), "text": [text(1, 2000)] * 50})
    super_kmers, _ = build_super_kmers(batch, Minimisers(13, 3), buckets=64)
    emitted_word_count = sum(
        len(words.split()) for words in super_kmers["words"].drop_null().to_pylist()
    )
    assert 2.5 * 2000 < emitted_word_count < 3.5 * 2000


def test_handles_edge_cases_and_empty_input(spark):
    result_df = remove_repeated_words(
        make_edge_case_documents(spark, "n_words", "n_removed")
    )
    rows = check_passthrough_and_collect(result_df, "n_removed")
    assert [row["text"] for row in rows] == [*EDGE_CASE_TEXTS[:5], "", "é", ""]
    assert [row["n_words"] for row in rows] == [0, 0, 0, 60_000, 80, 80, 1, 80]
    assert remove_repeated_words(documents(spark, [])).isEmpty()
