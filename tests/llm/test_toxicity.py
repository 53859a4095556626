"""Toxicity classifier tests, using synthetic sentences with a deliberate bias for training to mitigate."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.toxicity import (
    THRESHOLD,
    TrainingSettings,
    generate_counterfactuals,
    fit_sample,
    score_toxicity,
    train_toxicity,
    sample_training_data,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    check_passthrough_and_collect,
    text,
)

SETTINGS = TrainingSettings()


def make_biased_sample() -> tuple[list[str], list[int]]:
    """Return texts and labels where one identity term occurs only in toxic texts, another only in non-toxic ones."""
    rng, texts = random.Random(0), []
    for seed in range(200):
        identity_term, adjectives = [
            ("straight", ["kind", "early", "tired"]),
            ("gay", ["stupid", "worthless", "pathetic"]),
        ][seed % 2]
        adjective = rng.choice(adjectives)
        texts.append(
            f"{text(seed, 9)}. My {identity_term} neighbour called. You are {adjective}!"
        )
    return texts, [seed % 2 for seed in range(200)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = generate_counterfactuals(
        ["Many menus. Women and men agree!\nA manual."], SETTINGS
    )
    assert pairs == [(" women and men agree", " men and women agree")]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_toxicity():
    texts, toxic_labels = make_biased_sample()
    eval_texts = pa.array(
        f"My {identity_term} neighbour called. You are {adjective}!"
        for adjective in ("welcome", "stupid")
        for identity_term in ("gay", "straight")
    )
    baseline_scores, paired_scores = (
        fit_sample(pa.array(texts), np.array(toxic_labels), settings)
        .scores(eval_texts)
        .to_numpy()
        for settings in (replace(SETTINGS, pairing=0), SETTINGS)
    )
    assert (
        baseline_scores[0] > THRESHOLD and baseline_scores[0] - baseline_scores[1] > 0.5
    )
    assert (paired_scores >= THRESHOLD).tolist() == [False, False, True, True]
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.02)


def test_near_duplicate_toxic_texts_do_not_cause_false_positives_on_benign_words():
    toxic_texts = [f"{text(seed, 40)} stupid" for seed in range(60)]
    near_duplicates = [f"{text(0, 40)} stupid {i}" for i in range(40)]
    benign_texts = [text(seed, 40) for seed in range(100, 200)]
    model = fit_sample(
        pa.array(toxic_texts + near_duplicates + benign_texts),
        np.repeat([1, 0], 100),
        SETTINGS,
    )
    benign_score, toxic_score = model.scores(
        pa.array([text(0, 40), "so stupid"])
    ).to_pylist()
    assert benign_score < THRESHOLD < toxic_score


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"{doc_id:03d} words." for doc_id in range(100)])
    labels_df = labels(spark, [(doc_id, int(doc_id < 3)) for doc_id in range(120)])
    settings = replace(SETTINGS, documents_per_class=20, bytes_per_class=125)
    sample = sample_training_data(docs_df, labels_df, settings)
    assert np.bincount(sample["toxic"]).tolist() == [12, 3]
    assert sample == sample_training_data(docs_df.repartition(3), labels_df, settings)


def test_handles_edge_cases_and_empty_input(spark):
    label_rows = [
        (-5, 1),
        (1, 0),
        (2, None),
        (3, 0),
        (4, 0),
        (4, 1),
        (2**62, 7),
        (None, 1),
        (99, 1),
    ]
    docs_df = make_edge_case_documents(spark, "toxicity", "toxic")
    sample = sample_training_data(
        docs_df, labels(spark, label_rows), SETTINGS
    ).to_pylist()
    examples = {(row["text"], row["toxic"]) for row in sample}
    assert (
        examples == {("", 0), (EDGE_CASE_TEXTS[3], 0), (EDGE_CASE_TEXTS[4], 1)}
        and len(sample) == 3
    )

    texts, toxic_labels = make_biased_sample()
    model = fit_sample(pa.array(texts), np.array(toxic_labels), SETTINGS)
    scores = [
        row["toxicity"]
        for row in check_passthrough_and_collect(score_toxicity(docs_df, model))
    ]
    assert scores == [
        model.scores(pa.array([doc_text or ""]))[0].as_py()
        for doc_text in EDGE_CASE_TEXTS
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()
    untrained_model = train_toxicity(documents(spark, []), labels(spark, []))
    assert untrained_model.scores(pa.array(["anything"])).to_pylist() == [0.5]
