import math

import pytest

from riskloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from riskloom.llm.quality import judge_quality
from tests.llm.brute_force import compute_kneser_ney_perplexities
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    make_edge_case_documents,
    check_passthrough_and_collect,
    text,
)

TRUSTED_TEXTS = [text(seed, 60) for seed in range(100, 130)] + [""]


@pytest.fixture(scope="module")
def model(spark) -> KneserNeyModel:
    return KneserNeyModel.train(documents(spark, [*TRUSTED_TEXTS, None]))


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert estimate_discounts({1: 100, 2: 50, 3: 20}) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("context", [b"kalo", b"zzlo", b"\xfe\xfe\xfe\xfe", b"????"])
def test_conditional_probabilities_sum_to_one(model, context):
    terms = {
        ngram: (discounted_prob, backoff)
        for ngram, discounted_prob, backoff in model.terms.collect()
    }
    total = 0
    for byte in range(256):
        prob = 1 / 256
        for start in range(len(context), -1, -1):
            context_key = int.from_bytes(b"\x01" + context[start:])
            prob *= terms.get(context_key, (0, 1))[1]
            prob += terms.get(context_key << 8 | byte, (0, 1))[0]
        total += prob
    assert total == pytest.approx(1)


def test_perplexities_match_brute_force_and_thresholds_are_per_language(spark, model):
    # The second language and the low-quality texts are synthesized by distorting the first language.
    base_texts = [text(seed, 40) for seed in range(18)] + [
        "$$$ %%% " * 9,
        text(1, 40).upper(),
    ]
    foreign_texts = [doc_text.replace("a", "y") for doc_text in base_texts]
    docs_df = documents(
        spark, base_texts + foreign_texts, lang=["a"] * 20 + [None] * 20
    )
    rows = collect_sorted_by_doc_id(judge_quality(docs_df, model, block_bytes=4000))
    expected = compute_kneser_ney_perplexities(
        TRUSTED_TEXTS, base_texts + foreign_texts, model.order
    )
    assert [row["perplexity"] for row in rows] == pytest.approx(expected, rel=1e-9)
    assert [row["kept"] for row in rows] == ([True] * 18 + [False] * 2) * 2
    assert rows[0]["threshold"] == pytest.approx(max(expected[:18]), rel=1e-4)
    assert rows[0]["threshold"] < min(expected[20:])


def test_handles_edge_cases_and_empty_input(spark, model):
    rows = check_passthrough_and_collect(
        judge_quality(make_edge_case_documents(spark, "kept", "perplexity"), model, 0.5)
    )
    short_text_indices = [0, 1, 2, 4, 5, 6, 7]
    expected = compute_kneser_ney_perplexities(
        TRUSTED_TEXTS,
        [EDGE_CASE_TEXTS[index] for index in short_text_indices],
        model.order,
    )
    assert [rows[index]["perplexity"] for index in short_text_indices] == pytest.approx(
        expected
    )
    assert math.isfinite(rows[3]["perplexity"]) and rows[5]["kept"] and rows[7]["kept"]
    assert judge_quality(documents(spark, [], lang=[]), model).isEmpty()

    untrained_model = KneserNeyModel.train(documents(spark, []), order=2)
    (row,) = judge_quality(
        documents(spark, ["any"], lang=["a"]), untrained_model
    ).collect()
    assert row.perplexity == pytest.approx(256) and row.kept
