"""A toxicity classifier trained with counterfactual logit pairing to reduce identity term bias.

Abusive text often mentions an identity group, so a naive classifier learns to flag the term itself.
Here each labelled sentence with an identity term is paired with a copy that mentions another group,
and any score difference between the two is penalised (Garg et al., "Counterfactual fairness in text
classification through robustness", 2019). The model is a logistic regression over words, word stems
and bigrams.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from riskloom.llm.arrays import (
    distinct,
    gram_hashes,
    iter_chunks,
    parent_indices,
    to_python_strings,
)
from riskloom.llm.chosen_path import ChosenPath, GroupSearch
from riskloom.llm.corpus import Corpus, checkpoint_phase, with_arrow_result
from riskloom.llm.logistic import Examples, fit_logistic, sigmoid
from riskloom.llm.words import Words

THRESHOLD = 0.7

# Prefix lengths used as stems, so that the model generalises to other forms of a word.
STEM_BYTES = range(4, 9)

# Neutral identity terms. Each term is only swapped for another in the same tuple.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
    ("elderly", "teenage"),
)

# Log-count ratio thresholds for selecting a feature and for treating it as strongly toxic, and
# the maximum initial weight of a strongly toxic feature.
_MIN_LOG_RATIO = 0.4
_STRONG_LOG_RATIO = 1.5
_WARM_START_SCALE = 0.7

# Chunk size for feature extraction, and the number of hash partitions for counting features.
_CHUNK_BYTES = 128 << 10
_COUNT_PARTITIONS = 16

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and regularisation settings for training.

    The random sample has at most ``documents_per_class`` documents and ``bytes_per_class`` bytes of
    text per class, which bounds the data that is broadcast and collected. ``pairing`` is the sample
    weight of a counterfactual pair relative to a labelled document. ``l1`` and ``l2`` are the
    regularisation strengths.
    """

    documents_per_class: int = 20_000
    bytes_per_class: int = 4 << 20
    pairing: float = 10.0
    l1: float = 0.3
    l2: float = 1.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
    seed: int = 0


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, bigram and word stem."""
    words = Words.folded(texts)
    hashes = words.hashes()
    text_indices = parent_indices(np.diff(words.offsets))
    is_same_text = text_indices[:-1] == text_indices[1:]
    feature_groups = [
        (text_indices, hashes),
        (text_indices[1:][is_same_text], gram_hashes(hashes, 2)[is_same_text]),
    ]
    feature_groups += [
        (text_indices[word_indices], stems)
        for word_indices, stems in words.stems(STEM_BYTES)
    ]
    return tuple(map(np.concatenate, zip(*feature_groups, strict=True)))


def _sublinear_term_frequencies(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, column) entries, each with the value ``1 + log(count)``."""
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    values = 1 + np.log(counts, dtype=np.float32)
    return (packed_keys >> 32).astype(np.int32), packed_keys.astype(np.int32), values


def _sparse_feature_entries(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the feature matrix in COO format: text indices, ``features`` indices and values."""
    parts = [_sublinear_term_frequencies(*np.empty((2, 0), np.int64))]
    row_offset = 0
    feature_index = pd.Index(features)
    for chunk in iter_chunks(texts, texts, _CHUNK_BYTES):
        text_indices, hashes = _hash_features(chunk)
        columns = feature_index.get_indexer(hashes)
        known = np.flatnonzero(columns >= 0)
        parts.append(
            _sublinear_term_frequencies(
                text_indices[known] + row_offset, columns[known]
            )
        )
        row_offset += len(chunk)
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model over feature hashes. Its size is bounded by the training sample."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _sparse_feature_entries(texts, self.features)
        margins = self.bias + np.bincount(
            rows, self.weights[columns] * values, len(texts)
        )
        return pa.array(sigmoid(margins), pa.float64())


def generate_counterfactuals(
    texts: list[str], settings: TrainingSettings
) -> list[tuple[str, str]]:
    """Pair each sentence containing identity terms with a copy that has all of them swapped."""
    replacements = {
        term: [other for other in term_group if other != term]
        for term_group in settings.identity_terms
        for term in term_group
    }
    term_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, replacements)) or '(?!)'})\b"
    )
    rng = random.Random(settings.seed)
    return [
        (
            sentence,
            term_pattern.sub(
                lambda match: rng.choice(replacements[match[0]]), sentence
            ),
        )
        for text in texts
        for sentence in _SENTENCE_PATTERN.findall(text.lower())
        if term_pattern.search(sentence)
    ]


def _logit_pairing_examples(
    texts: pa.Array, features: np.ndarray, settings: TrainingSettings
) -> Examples:
    """Build one example per counterfactual pair from the difference of its two feature vectors.

    With a target of 0.5, the logistic loss is a smooth form of the absolute logit difference.
    """
    pairs = generate_counterfactuals(to_python_strings(texts), settings)
    sentences = pa.array([sentence for pair in pairs for sentence in pair], pa.string())
    rows, columns, values = _sparse_feature_entries(sentences, features)
    diffs = (
        pd.Series(np.where(rows % 2, -values, values))
        .groupby([rows // 2, columns])
        .sum()
    )
    nonzero_diffs = diffs[diffs != 0]
    return Examples(
        rows=nonzero_diffs.index.get_level_values(0).to_numpy(np.int32),
        features=nonzero_diffs.index.get_level_values(1).to_numpy(np.int32),
        values=nonzero_diffs.to_numpy(),
        targets=np.full(len(pairs), 0.5),
        importance=np.full(len(pairs), settings.pairing),
        biased=np.zeros(len(pairs), bool),
    )


def _distinct_feature_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield chunks of feature hashes, deduplicated within each text."""
    for chunk in iter_chunks(texts, texts, _CHUNK_BYTES):
        text_indices, hashes = _hash_features(chunk)
        codes, features = pd.factorize(hashes)
        yield features[distinct(text_indices << 32 | codes).astype(np.int32)]


def _document_frequencies(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return features found in at least two texts, with their clean and toxic document counts."""
    empty = np.empty(0, np.uint64)
    chunks_by_class = [
        [empty, *_distinct_feature_hashes(texts.filter(labels == label))]
        for label in (0, 1)
    ]
    results = []
    for partition in range(_COUNT_PARTITIONS):
        clean_hashes, toxic_hashes = (
            np.concatenate(
                [hashes[hashes % _COUNT_PARTITIONS == partition] for hashes in chunks]
            )
            for chunks in chunks_by_class
        )
        features, codes = np.unique(
            np.append(clean_hashes, toxic_hashes), return_inverse=True
        )
        codes_by_class = np.split(codes, [len(clean_hashes)])
        counts = [
            np.bincount(class_codes, minlength=len(features))
            for class_codes in codes_by_class
        ]
        results.append([column[sum(counts) > 1] for column in (features, *counts)])
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _select_features(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the discriminative features with their scales and initial weights.

    The scale is the absolute log-count ratio, so informative features are regularised less (Wang
    and Manning, 2012). Strongly toxic features that are significant after correcting for multiple
    comparisons also get a warm start. Otherwise an insult that only ever co-occurs with other
    insults would end up with zero weight.
    """
    features, clean_counts, toxic_counts = _document_frequencies(texts, labels)
    odds = (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    log_ratios = np.log((toxic_counts + 1) / (clean_counts * odds + 1))
    log_likelihood_ratios = sum(
        observed
        * np.log(np.maximum(observed, 1) / ((clean_counts + toxic_counts) * prior))
        for observed, prior in (
            (clean_counts, 1 / (1 + odds)),
            (toxic_counts, odds / (1 + odds)),
        )
    )
    confidence = np.interp(
        log_likelihood_ratios / np.log(len(features) + 2), (0.7, 1.0), (0, 1)
    )
    weights = _WARM_START_SCALE * confidence * (log_ratios > _STRONG_LOG_RATIO)
    is_selected = np.abs(log_ratios) >= _MIN_LOG_RATIO
    return (
        features[is_selected],
        np.abs(log_ratios[is_selected], dtype=np.float32),
        weights[is_selected],
    )


def _deduplicated_indices(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the indices of one text per near-duplicate cluster and label, plus all blank texts."""
    chosen_path = ChosenPath(percent=50, recall=0.9)
    shingle_sets = [
        shingles
        for chunk in iter_chunks(texts, texts)
        for shingles in chosen_path.shingle_sets(chunk)
    ]
    non_empty = np.flatnonzero(list(map(len, shingle_sets)))
    cluster_ids = np.arange(len(shingle_sets))
    if len(non_empty):
        search = GroupSearch(chosen_path, (shingle_sets[index] for index in non_empty))
        cluster_ids[non_empty] = non_empty[
            search.run([list(range(chosen_path.trees))] * len(non_empty))
        ]
    return np.unique(2 * cluster_ids + labels, return_index=True)[1]


def fit_sample(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    """Fit a model to labelled texts with balanced class weights.

    Exact and near duplicates are dropped first, as they would make every word of a repeated toxic
    text look toxic.
    """
    unique_indices = _deduplicated_indices(texts, labels)
    texts = texts.take(unique_indices)
    labels = labels[unique_indices]
    features, scales, weights = _select_features(texts, labels)
    sample_weights = len(labels) / (2 * np.bincount(labels, minlength=2)[labels])
    examples = Examples(
        *_sparse_feature_entries(texts, features),
        labels,
        sample_weights,
        np.ones(len(labels), bool),
    )
    examples = examples.plus(_logit_pairing_examples(texts, features, settings))

    base_margins = examples.margins(weights)
    updated_indices, deltas, bias = fit_logistic(
        examples.scaled(scales), base_margins, settings.l1, settings.l2
    )
    weights[updated_indices] += deltas * scales[updated_indices]
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Collect a bounded random sample of ``text`` and ``toxic``, reproducible on any cluster."""
    texts_df = Corpus(documents).rows.select("doc_id", "text")
    valid_labels_df = (
        Corpus(labels, using=("toxic",))
        .rows.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
    )

    def sample_per_class(df: DataFrame, *key_columns: str) -> DataFrame:
        df = df.withColumn("draw", xxhash64(lit(settings.seed), *key_columns))
        clean_df, toxic_df = (
            df.where(col("toxic") == label)
            .orderBy("draw")
            .limit(settings.documents_per_class)
            for label in (0, 1)
        )
        return clean_df.unionByName(toxic_df)

    labelled_df = checkpoint_phase(
        texts_df.dropna().join(
            broadcast(sample_per_class(valid_labels_df, "doc_id")), "doc_id"
        )
    )
    labelled_df = labelled_df.withColumn("row", xxhash64("doc_id", "text"))
    sizes_df = labelled_df.select("row", "toxic", octet_length("text")).distinct()
    remaining_bytes = [settings.bytes_per_class] * 2
    selected_hashes = []
    for row_hash, label, size, _ in sorted(
        sample_per_class(sizes_df, "row").collect(), key=lambda row: row["draw"]
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(f"{row_hash}L")
    sample_df = labelled_df.where(
        f"row IN ({', '.join(selected_hashes) or 'NULL'})"
    ).dropDuplicates(["row"])
    return sample_df.select("row", "text", "toxic").toArrow().sort_by("row")


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    Other labels, null ids and null texts are ignored. An id with both labels is treated as toxic,
    and duplicate rows count once. With no training data, the model scores every text 0.5.
    """
    sample = sample_training_data(documents, labels, settings)
    return fit_sample(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``is_toxic`` for scores of at least ``threshold``.

    No shuffle is needed. The score is computed from the full text alone, so duplicate rows and null
    ids need no special handling. Null or empty text is scored from the bias term only. Empty input
    returns no rows. Other columns pass through unless an output column has the same name.
    """
    corpus = Corpus(documents)
    scored_df = with_arrow_result(corpus.rows, model.scores, ["text"], "double")
    return corpus.result(
        scored_df, toxicity="computed", is_toxic=col("computed") >= threshold
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the documents flagged by ``score_toxicity``, preserving the input schema."""
    corpus = Corpus(documents)
    return corpus.result(
        score_toxicity(corpus.rows, model, threshold).where("NOT is_toxic")
    )
