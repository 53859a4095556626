from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from riskloom.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_index,
    write_shards,
)
from tests.llm.builders import (
    documents,
    collect_sorted_by_doc_id,
    make_edge_case_documents,
    check_passthrough_and_collect,
)


def get_shard_slots(rows: list[dict]) -> list[tuple[int, int]]:
    return [(row["shard"], row["slot"]) for row in rows]


def test_fisher_yates_matches_in_place_shuffle(spark):
    bucket_sizes = [1, 2, 3, 64, 700]
    steps = [
        (bucket, step)
        for bucket, size in enumerate(bucket_sizes)
        for step in range(size)
    ]
    keys_df = spark.createDataFrame(steps, "bucket int, step int").withColumn(
        "key", col("step")
    )
    expected = [list(range(size)) for size in bucket_sizes]
    swaps = keys_df.select("bucket", "step", swap_index(7)).collect()
    for bucket, step, swap_target in sorted(swaps):
        keys = expected[bucket]
        keys[step], keys[swap_target] = keys[swap_target], keys[step]
    shuffled = (
        fisher_yates(keys_df.drop("step"), 7).select("bucket", "place", "key").collect()
    )
    assert [key for _, _, key in sorted(shuffled)] == sum(expected, [])


def test_permutations_are_uniformly_distributed(spark):
    keys_df = spark.range(18_000).selectExpr("int(id DIV 3) AS bucket", "id AS key")
    positions = [row.place for row in fisher_yates(keys_df, 0).orderBy("key").collect()]
    permutation_counts = Counter(
        tuple(positions[start : start + 3]) for start in range(0, len(positions), 3)
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_shards_are_balanced_sorted_and_determined_by_seed(spark, output):
    docs_df = documents(spark, ["the same text"] * 203)
    written_rows = collect_sorted_by_doc_id(
        write_shards(docs_df, output, shards=4, bucket_bytes=1500)
    )
    for shard, size in enumerate([51, 51, 51, 50]):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(size))
    repartitioned_df = shuffle_into_shards(docs_df.repartition(3), 4, bucket_bytes=1500)
    reseeded_df = shuffle_into_shards(docs_df, 4, seed=1, bucket_bytes=1500)
    assert get_shard_slots(
        collect_sorted_by_doc_id(repartitioned_df)
    ) == get_shard_slots(written_rows)
    assert get_shard_slots(collect_sorted_by_doc_id(reseeded_df)) != get_shard_slots(
        written_rows
    )


def test_plan_shuffles_text_once_and_uses_no_python_udfs(spark, small_data, capsys):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    shuffle_into_shards(docs_df, 8).explain("formatted")
    plan = capsys.readouterr().out
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert sum("text#" in node for node in exchanges) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_edge_cases_and_empty_input(spark, output):
    rows = check_passthrough_and_collect(
        shuffle_into_shards(make_edge_case_documents(spark, "shard", "slot"), 3)
    )
    assert sorted(get_shard_slots(rows)) == [(n // 3, n % 3) for n in range(8)]
    assert write_shards(documents(spark, []), output, 3).isEmpty()
