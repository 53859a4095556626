from itertools import combinations

import pytest

from riskloom.llm.corpus import Corpus
from riskloom.llm.decontamination import (
    SpacedSeeds,
    flag_contamination,
    find_overlap_spans,
)
from tests.llm.brute_force import find_overlaps
from tests.llm.builders import (
    documents,
    replace_random_words,
    collect_sorted_by_doc_id,
    make_edge_case_documents,
    check_passthrough_and_collect,
    generate_words,
    text,
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids, seed=texts).withColumnRenamed(
        "doc_id", "item_id"
    )


def replace_words_at(words: list[str], positions) -> str:
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "most_contexts", [64, 1, 0], ids=["verified", "mixed", "exact seeds"]
)
def test_flags_match_brute_force(spark, most_contexts):
    items = [text(1, 13), text(2, 40), text(3, 8), text(4, 6), text(2, 20)]
    two_edit_variants = [
        replace_words_at(generate_words(1, 13), positions)
        for positions in combinations(range(13), 2)
    ]
    leaked_texts = [
        " ".join(
            generate_words(50 + seed, seed % 9)
            + replace_random_words(generate_words(2, 40), seed, seed % 14)
            + generate_words(9, 5)
        )
        for seed in range(60)
    ]
    edge_cases = [
        replace_words_at(generate_words(1, 13), (0, 1, 12)),
        "“" + "!, ".join(generate_words(1, 13)).upper() + "”",
        f"before {text(3, 8)} after",
        replace_words_at(generate_words(3, 8), (7,)),
        text(4, 6),
        " ".join(generate_words(1, 13)[:7]),
        " ".join(generate_words(1, 13)[7:]),
    ]
    texts = two_edit_variants + leaked_texts + edge_cases
    documents_df = documents(spark, texts)
    spaced_seeds = SpacedSeeds(most_contexts=most_contexts)
    rows = collect_sorted_by_doc_id(
        flag_contamination(documents_df, benchmark(spark, items), spaced_seeds)
    )
    assert all(row["contaminated"] for row in rows[: len(two_edit_variants)])
    assert [row["contaminated"] for row in rows[-7:]] == [False, True, True] + [
        False
    ] * 4
    for row, overlaps in zip(
        rows, (find_overlaps(doc_text, items) for doc_text in texts), strict=True
    ):
        assert row["first_item"] == min(overlaps, default=None)
        assert row["overlap_tokens"] == len(set().union(*overlaps.values()))


def test_shared_template_does_not_cause_join_explosion(spark):
    items = [f"{text(0, 12)} item{i} {text(i, 5)}" for i in range(1, 201)]
    templated_texts = [f"{text(0, 12)} page{i} {text(900 + i, 5)}" for i in range(50)]
    texts = [*templated_texts, f"{text(0, 8)} {text(999, 9)}", items[77]]
    documents_df = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    rows = collect_sorted_by_doc_id(flag_contamination(documents_df, benchmark_df))
    for row, overlaps in zip(
        rows, (find_overlaps(doc_text, items) for doc_text in texts), strict=True
    ):
        assert row["first_item"] == min(overlaps, default=None)
        assert row["overlap_tokens"] == len(set().union(*overlaps.values()))
    assert find_overlap_spans(
        Corpus(documents_df), benchmark_df, SpacedSeeds()
    ).count() < 5 * len(texts)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("1111111", "111010111"))


@pytest.mark.parametrize("most_contexts", [64, 0], ids=["verified", "exact seeds"])
def test_handles_edge_cases_and_empty_input(spark, most_contexts):
    spaced_seeds = SpacedSeeds(most_contexts=most_contexts)
    long_text_suffix = " ".join(generate_words(1, 60_000)[-13:])
    benchmark_df = benchmark(
        spark,
        [None, "", long_text_suffix, text(2, 30), text(2, 30)],
        [0, 1, None, 7, 7],
    )
    rows = check_passthrough_and_collect(
        flag_contamination(
            make_edge_case_documents(spark, "contaminated"), benchmark_df, spaced_seeds
        )
    )
    assert [row["overlap_tokens"] for row in rows] == [0, 0, 0, 13, 30, 30, 0, 30]
    assert [row["first_item"] for row in rows if row["contaminated"]] == [None, 7, 7, 7]
    assert flag_contamination(
        documents(spark, []), benchmark_df, spaced_seeds
    ).isEmpty()
    result_df = flag_contamination(
        documents(spark, [long_text_suffix]), benchmark(spark, []), spaced_seeds
    )
    assert not result_df.first().contaminated
