import random
from unittest.mock import Mock

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from riskloom.llm import chosen_path, near_dedup
from riskloom.llm.chosen_path import ChosenPath, GroupSearch
from riskloom.llm.near_dedup import find_near_duplicates
from tests.llm.brute_force import find_cluster_representatives, get_shingles
from tests.llm.builders import (
    documents,
    replace_random_words,
    collect_sorted_by_doc_id,
    make_edge_case_documents,
    check_passthrough_and_collect,
    generate_words,
)


def make_near_duplicate_clusters() -> list[str]:
    """Generate a dense cluster, a transitive chain, texts sharing a passage, and borderline pairs."""
    dense_cluster = [
        replace_random_words(generate_words(1, 150), seed, seed % 7)
        for seed in range(70)
    ]
    outliers = [
        replace_random_words(
            replace_random_words(generate_words(1, 150), 500, 6), seed, 1
        )
        for seed in (501, 502)
    ]
    chain = [generate_words(2, 400)[start : start + 100] for start in range(0, 120, 10)]
    shared_prefix = [
        generate_words(3, 60) + generate_words(100 + seed // 2, 40 + seed % 2)
        for seed in range(80)
    ]
    borderline = [
        generate_words(seed, size)
        for seed in range(4, 24)
        for size in (104, 78 + seed % 2)
    ]
    short = [
        ["One", "two"],
        ["one", "TWO"],
        ["two", "one"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 9,
    ]
    texts = [
        " ".join(words)
        for words in dense_cluster
        + outliers
        + chain
        + shared_prefix
        + borderline
        + short
    ]
    random.Random(0).shuffle(texts)
    return texts


def make_below_threshold_clusters(cluster_size: int) -> list[str]:
    """Generate two near-duplicate clusters whose mutual similarity is just below the threshold."""
    suffixes = generate_words(2, 20), generate_words(3, 20)
    return [
        " ".join([f"x{n}", *generate_words(1, 104), *suffixes[n % 2]])
        for n in range(2 * cluster_size)
    ]


@pytest.mark.parametrize(
    "settings",
    [ChosenPath(leaf_documents=4), ChosenPath(task_shingles=2000)],
    ids=["branching in a task", "branching on Spark"],
)
def test_clusters_match_brute_force(spark, settings):
    texts = make_near_duplicate_clusters()
    rows = collect_sorted_by_doc_id(
        find_near_duplicates(documents(spark, texts), settings)
    )
    assert [row["component_id"] for row in rows] == find_cluster_representatives(texts)
    assert [row["n_shingles"] for row in rows] == [
        len(get_shingles(text)) for text in texts
    ]
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_exhaustive_search_matches_brute_force():
    texts = make_near_duplicate_clusters()
    settings = ChosenPath()
    search = GroupSearch(settings, settings.shingle_sets(pa.array(texts)))
    assert search.run([None] * len(texts)) == find_cluster_representatives(texts)


@hypothesis.settings(max_examples=200, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(15, 30)), min_size=1)
)
def test_exhaustive_search_clusters_overlapping_excerpts_transitively(excerpts):
    texts = [
        " ".join(generate_words(0, 42)[start : start + size])
        for start, size in excerpts
    ]
    search = GroupSearch(ChosenPath(), ChosenPath().shingle_sets(pa.array(texts)))
    assert search.run([None] * len(texts)) == find_cluster_representatives(texts)


def test_single_task_resolves_below_threshold_clusters_in_few_passes(monkeypatch):
    monkeypatch.setattr(
        chosen_path, "intersections", Mock(wraps=chosen_path.intersections)
    )
    search = GroupSearch(
        ChosenPath(),
        ChosenPath().shingle_sets(pa.array(make_below_threshold_clusters(300))),
    )
    assert search.run([None] * 600) == [0, 1] * 300
    assert chosen_path.intersections.call_count <= 4


def test_clusters_exceeding_task_size_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup, "_search_groups", Mock(wraps=near_dedup._search_groups)
    )
    documents_df = documents(spark, make_below_threshold_clusters(300))
    settings = ChosenPath(task_shingles=2000)
    rows = collect_sorted_by_doc_id(find_near_duplicates(documents_df, settings))
    assert [row["component_id"] for row in rows] == [0, 1] * 300
    searched_row_count = sum(
        call.args[0].count() for call in near_dedup._search_groups.call_args_list
    )
    assert searched_row_count < 4 * len(rows)


def test_single_bridge_edge_merges_below_threshold_clusters(spark):
    # Each bridge text matches only its own cluster and the other bridge text.
    bridge_texts = [
        " ".join(
            generate_words(4, 30) + generate_words(1, 104) + generate_words(seed, 20)
        )
        for seed in (2, 3)
    ]
    texts = make_below_threshold_clusters(100) + bridge_texts
    assert len(set(find_cluster_representatives(texts[:-1]))) == 2
    result_df = find_near_duplicates(
        documents(spark, texts), ChosenPath(task_shingles=1000)
    )
    assert [row["component_id"] for row in collect_sorted_by_doc_id(result_df)] == [
        0
    ] * len(texts)


def test_trees_reach_target_recall_at_similarity_threshold():
    settings = ChosenPath(recall=0.9, leaf_documents=2)
    texts = [
        " ".join(generate_words(0, 50) + generate_words(n, size))
        for n in range(1, 201)
        for size in (54, 29)
    ]
    search = GroupSearch(settings, settings.shingle_sets(pa.array(texts)))
    labels = search.run([list(range(settings.trees))] * len(texts))
    assert settings.trees < ChosenPath().trees
    assert 200 <= len(set(labels)) <= 220


def test_handles_edge_cases_and_empty_input(spark):
    rows = check_passthrough_and_collect(
        find_near_duplicates(make_edge_case_documents(spark, "kept", "n_shingles")),
        "kept",
    )
    assert [row["component_id"] for row in rows] == [-5, 1, 2, 3, 4, 4, 2**62, 4]
    assert [row["kept"] for row in rows] == [True] * 4 + [False, True, True, False]
    assert [row["n_shingles"] for row in rows][:3] == [0, 0, 0]
    assert find_near_duplicates(documents(spark, [])).isEmpty()
