import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm.arrays import mix64
from riskloom.llm.fingerprints import OrderMinHash, fingerprint, fingerprint_similarity
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_documents,
    check_passthrough_and_collect,
    generate_words,
    text,
)

HIGH_PRECISION_MINHASH = OrderMinHash(tuples=1024)


def compute_signature_agreement(
    left: str, right: str, minhash: OrderMinHash = HIGH_PRECISION_MINHASH
) -> float:
    signatures = [
        np.frombuffer(minhash.signature(doc_text), np.uint32)
        for doc_text in (left, right)
    ]
    return np.mean(signatures[0] == signatures[1])


@pytest.mark.parametrize(
    "sample", ["", "ab", "abababababab", text(1, 20), text(2, 400)]
)
def test_signature_matches_brute_force_kmer_ranking(sample):
    minhash = OrderMinHash(kmer=4, tuple_length=3, tuples=16)
    hashes, positions = (values.tolist() for values in minhash.numbered_kmers(sample))
    assert len(set(hashes)) == max(len(sample) - 3, 1)
    probe_sequences = {
        h: [(h + step * (h >> 16 | 1)) % 16 for step in range(16)] for h in hashes
    }
    expected = b""
    for permutation in range(16):
        smallest = sorted((probe_sequences[h].index(permutation), h) for h in hashes)[
            :3
        ]
        tuple_hash = np.array([permutation], np.uint64)
        for _, h in sorted(
            smallest, key=lambda entry: positions[hashes.index(entry[1])]
        ):
            tuple_hash = mix64(tuple_hash + h)
        expected += tuple_hash.astype(">u4").tobytes()
    assert minhash.signature(sample) == expected


def test_similarity_decreases_with_more_edits():
    words = generate_words(1, 400)
    similarities = [
        compute_signature_agreement(
            " ".join(words), " ".join(replace_random_words(words, 0, n))
        )
        for n in (0, 5, 30, 100)
    ]
    unrelated_similarity = compute_signature_agreement(text(1, 400), text(2, 400))
    assert (
        similarities[0]
        == 1
        > similarities[1]
        > similarities[2]
        > similarities[3]
        > unrelated_similarity
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition():
    first, second = text(1, 300), text(2, 300)
    unordered_minhash = OrderMinHash(tuple_length=1, tuples=1024)
    assert (
        compute_signature_agreement(first + second, second + first, unordered_minhash)
        > 0.97
    )
    assert compute_signature_agreement(first + second, second + first) == pytest.approx(
        0.5, abs=0.08
    )
    assert compute_signature_agreement(first, first * 2) == pytest.approx(
        0.25, abs=0.08
    )


def test_similarity_is_fraction_of_matching_tuples(spark):
    left, right = b"aaaabbbb", b"aaaxbbbb"
    pairs_df = spark.createDataFrame(
        [(left, left), (left, right), (left, None), (None, left)], ["a", "b"]
    )
    rows = pairs_df.select(fingerprint_similarity(col("a"), col("b"))).collect()
    assert [similarity for (similarity,) in rows] == [1.0, 0.5, None, None]


def test_handles_edge_cases_and_empty_input(spark):
    rows = check_passthrough_and_collect(
        fingerprint(make_edge_case_documents(spark, "fingerprint"))
    )
    fingerprints = [row["fingerprint"] for row in rows]
    assert fingerprints == [
        OrderMinHash().signature(doc_text or "") for doc_text in EDGE_CASE_TEXTS
    ]
    assert len(set(fingerprints)) == 5
    assert fingerprint(documents(spark, [])).isEmpty()
