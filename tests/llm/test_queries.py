"""Tests for the named queries, run against the provided datasets."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_repeated_byte_runs, without_runs
from tests.llm.builders import collect_sorted_by_doc_id


def read_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def join_labels(spark, result_df, data_dir: str):
    return result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_word_windows, queries.WORDS_WITHOUT_REPEATS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["repeated_word_windows", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(query(spark, medium_data), expected)


def test_shards_contain_every_document(spark, small_data):
    rows = collect_sorted_by_doc_id(queries.shuffled_shards(spark, small_data))
    encoded_texts = [text.encode() for text in read_texts(small_data)]
    expected = [
        (len(text_bytes) + 1, zlib.crc32(text_bytes)) for text_bytes in encoded_texts
    ]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected
    assert np.ptp(np.bincount([row["shard"] for row in rows], minlength=8)) <= 1


def test_contamination_flags_all_exact_matches_with_few_false_positives(
    spark, medium_data
):
    benchmark_items = pq.read_table(f"{medium_data}/benchmark.parquet")[
        "text"
    ].to_pylist()
    contains_item = np.array(
        [
            any(item in text for item in benchmark_items)
            for text in read_texts(medium_data)
        ]
    )
    rows = collect_sorted_by_doc_id(queries.benchmark_contamination(spark, medium_data))
    flagged = np.array([row["contaminated"] for row in rows])
    assert (
        contains_item.any()
        and flagged[contains_item].all()
        and flagged[~contains_item].mean() < 0.01
    )


def test_packed_sequences_are_nearly_full(spark, small_data):
    sequences = queries.packed_sequences(spark, small_data).toArrow()
    assert np.mean(sequences["n_tokens"]) > 0.97 * 2048
    packed_ids = sequences["doc_ids"].combine_chunks().flatten()
    assert len(packed_ids.unique()) == len(read_texts(small_data))


def test_repeated_byte_strings_match_brute_force(spark, small_data):
    texts = read_texts(small_data)
    runs = find_repeated_byte_runs(texts, 200)
    rows = collect_sorted_by_doc_id(queries.repeated_byte_strings(spark, small_data))
    assert [row["n_spans"] for row in rows] == list(map(len, runs))
    assert [row["kept_sha256"] for row in rows] == list(
        map(sha256, map(without_runs, texts, runs))
    )


def test_quality_filter_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, medium_data
):
    scored_pdf = join_labels(
        spark, queries.perplexity_quality(spark, medium_data), medium_data
    )
    keep_rate = scored_pdf.groupby("quality")["kept"].mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.5


def test_toxicity_classifier_separates_classes_on_held_out_data(spark, medium_data):
    scored_pdf = join_labels(
        spark, queries.toxicity_scores(spark, medium_data), medium_data
    )
    assert scored_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored_pdf["doc_id"]
    ]
    positive_rate = (
        scored_pdf[scored_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate[1] > 0.7 and positive_rate[0] < 0.03


def test_token_digests_match_tokenizers_package(spark, small_data):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.WORD_TOKENIZER}"
    )
    rows = collect_sorted_by_doc_id(queries.token_digests(spark, small_data))
    for row, text in zip(rows, read_texts(small_data), strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            sha256(np.array(ids, "<u4")),
        )
        assert row["decoded_sha256"] == sha256(tokenizer.decode(ids, False).encode())
