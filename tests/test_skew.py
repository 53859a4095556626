import random
from collections import Counter

import pytest

from riskloom.operators.components import connected_components
from riskloom.operators.skew import SHARD_COLUMN, OrderedShards, lookup
from tests.brute_force import find_connected_components
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows

STEPS_SCHEMA = {"key": "string", "time": "double", "id": "bigint", "value": "bigint"}


def steps(seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot"] * 5 + ["warm", "warm", "", f"k{row_id}"]),
            "time": rng.choice([-1.5, 0.0, 0.0, 0.0, 1e-300, rng.random()]),
            "id": row_id,
            "value": rng.choice([None, None, None, None, -3, 7]),
        }
        for row_id in range(400)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_look_back_matches_sequential_scan(spark, tiny_shards, keys):
    rows = steps(1)
    expected = []
    totals = Counter()
    last_values = {}
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        group_key = tuple(row[key] for key in keys)
        expected.append(
            row | {"total": totals[group_key], "last": last_values.get(group_key)}
        )
        if row["value"] is not None:
            totals[group_key] += row["value"]
            last_values[group_key] = row["value"]
    df = make_df(spark, STEPS_SCHEMA, rows)
    shards = OrderedShards.plan(df, keys, ["time", "id"])
    assert len(shards.cuts) > 10
    assert_same_rows(
        shards.look_back(df, {"total": "value"}, {"last": "value"}), expected
    )


def test_hot_key_with_identical_timestamps_is_sharded_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS time", "id"
    )
    sharded_df = OrderedShards.plan(df, ["key"], ["time", "id"]).assign(df)
    shard_counts = collect_rows(sharded_df.groupBy("key", SHARD_COLUMN).count())
    assert max(row["count"] for row in shard_counts) < 90_000 / 16
    assert {row["key"] for row in shard_counts if row[SHARD_COLUMN]} == {-1}


def test_salted_lookup_matches_left_join(spark, tiny_shards):
    df = make_df(spark, STEPS_SCHEMA, [*steps(2), {"key": None, "id": -1}])
    lookup_df = make_df(
        spark,
        {"key": "string", "size": "int"},
        [{"key": "hot", "size": 1}, {"key": ""}],
    )
    salted_df = lookup(df, lookup_df, "key", spread_by="id")
    assert "_salt" in salted_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(salted_df, df.join(lookup_df, "key", "left"))


def test_connected_components_handles_chains_stars_and_cycles(spark, tiny_shards):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(400)]
    star = [("hub", f"s{n}") for n in range(60)]
    edges = [*chain, *star, *star, ("x", "y"), ("y", "x"), ("", "é")]
    edge_rows = [{"a": a, "b": b} for a, b in [*edges, ("alone", "alone")]]
    edges_df = make_df(spark, dict.fromkeys("ab", "string"), edge_rows)
    components_df = connected_components(edges_df)
    components = {}
    for row in collect_rows(components_df):
        components.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
