import tracemalloc

import numpy as np

from riskloom.llm.arrays import hash_multipliers
from riskloom.llm.bloom import BloomFilter, filter_documents_by_id
from tests.llm.builders import collect_sorted_by_doc_id, make_edge_case_documents


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = hash_multipliers(101_000)
    known_hashes_df = spark.createDataFrame(
        hashes[:1000].view(np.int64).tolist(), "bigint"
    )
    candidate_indices = BloomFilter(known_hashes_df).candidates(hashes).tolist()
    assert (
        candidate_indices[:1000] == list(range(1000)) and len(candidate_indices) < 1020
    )


def test_filter_by_id_returns_only_matching_documents(spark):
    ids_df = spark.createDataFrame([(4,), (4,), (-5,), (None,), (77,)], "doc_id int")
    rows = collect_sorted_by_doc_id(
        filter_documents_by_id(make_edge_case_documents(spark), ids_df)
    )
    assert [row["doc_id"] for row in rows] == [-5, 4, 4]


def test_filter_by_large_id_list_is_exact_with_bounded_memory(spark, capsys):
    documents_df = spark.range(1_200_000).toDF("doc_id")
    ids_df = spark.range(0, 1_200_000, 2).toDF("doc_id")
    tracemalloc.start()
    try:
        filtered_df = filter_documents_by_id(documents_df, ids_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 << 20
    filtered_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert filtered_df.selectExpr("count(*)", "max(doc_id % 2)").first() == (600_000, 0)
