import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import suffix_dedup
from riskloom.llm.arrays import flatten_bytes
from riskloom.llm.suffix_dedup import (
    remove_repeated_bytes,
    find_repeated_byte_spans,
    find_repeat_starts,
)
from riskloom.llm.suffix_index import SuffixIndex, merge_levels, merge_scan
from tests.llm.brute_force import find_repeated_byte_runs, without_runs
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    make_edge_case_documents,
    check_passthrough_and_collect,
    text,
)


def make_text_with_duplicate_spans(seed: int) -> str:
    """Generate text containing excerpts of about 200 bytes each from three shared sources."""
    rng, parts = random.Random(seed), []
    for part in range(rng.randint(0, 4)):
        start = rng.randrange(1500)
        parts.append(text(1000 * seed + part + 10, rng.randint(0, 30)))
        parts.append(text(rng.randrange(3), 300)[start : start + rng.randint(170, 260)])
    return "".join(parts)


def assert_matches_brute_force(
    rows: list[dict], texts: list[str | None], min_length: int
) -> None:
    expected = find_repeated_byte_runs(texts, min_length)
    assert [
        [tuple(span.values()) for span in row["removed_spans"]] for row in rows
    ] == expected
    assert [row["kept_bytes"] for row in rows] == list(
        map(without_runs, texts, expected)
    )
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["kept_bytes"]) for row in rows
    )


@pytest.mark.parametrize(("length", "batches"), [(200, 5), (21, 1)])
def test_deduplication_matches_brute_force(spark, length, batches):
    digits = "".join(random.Random(0).choices("0123456789", k=1000))
    periodic_texts = ["a" * 201, "b" * 200, "cde" * 68, "fg" * 40_000]
    boundary_texts = [
        digits[:200],
        digits[200:400],
        digits[:400],
        digits[400:599],
        digits[400:599],
    ]
    cross_document_texts = [digits[600:750], digits[750:900], digits[600:900]]
    texts = (
        [make_text_with_duplicate_spans(seed % 50) for seed in range(60)]
        + periodic_texts
        + boundary_texts
    )
    texts += cross_document_texts
    result_df = remove_repeated_bytes(documents(spark, texts), length, batches)
    assert_matches_brute_force(collect_sorted_by_doc_id(result_df), texts, length)


def test_hash_collisions_are_resolved_by_comparing_bytes(monkeypatch):
    monkeypatch.setattr(
        suffix_dedup, "gram_hashes", lambda data, _: np.zeros(len(data), np.uint64)
    )
    data, offsets = flatten_bytes(pa.array(["xabcy", "zabc", "bcz"]))
    assert find_repeat_starts(data, offsets, 3).tolist() == [1, 6]


def test_incremental_index_merges_levels_without_shuffle(spark, output, capsys):
    texts = [text(seed, 100) for seed in (1, 2, 3, 4, 2)]
    docs_df = documents(spark, texts).withColumnRenamed("doc_id", "key")
    SuffixIndex.create(spark, output, sections=2)
    level_counts = []
    for key in range(5):
        index = SuffixIndex(spark, output)
        index.add(docs_df.filter(f"key = {key}"))
        level_counts.append(len(index.levels()))
        assert index.matches().isEmpty() == (key < 4)
    assert level_counts == [1, 1, 2, 1, 2]
    assert {row.key for row in find_repeated_byte_spans(index, docs_df).collect()} == {
        1,
        4,
    }
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]

    for merge_fn in (merge_scan, merge_levels):
        merge_fn(*index.levels()).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_handles_edge_cases_and_empty_input(spark):
    result_df = remove_repeated_bytes(
        make_edge_case_documents(spark, "n_bytes", "kept_bytes"), batches=2
    )
    assert_matches_brute_force(
        check_passthrough_and_collect(result_df), EDGE_CASE_TEXTS, 200
    )
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()
