import time
import uuid
from functools import partial

import pytest

from riskloom.operators.keys import build_key_filter
from riskloom.schemas import CASE_SCHEMA, DECISION_SCHEMA, RAW_MESSAGE_SCHEMA
from riskloom.session import (
    MAX_PUSHDOWN_KEYS,
    resolve_checkpoint_root,
    run_concurrently,
    materialize,
)
from riskloom.sources import database, tables
from riskloom.sources.dated_log import DatePartitionedLog, get_file_stats_by_date
from riskloom.sources.files import SharedPath
from riskloom.sources.tables import Table
from riskloom.streaming import kafka
from tests.builders import NOON, case, make_df, logged
from tests.comparison import assert_same_rows, column

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def pairs(spark, *rows: tuple):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [dict(zip(KEY_VALUE_SCHEMA, row, strict=True)) for row in rows],
    )


def get_input_folders(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path, stop_before):
    table = Table(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.append("one", pairs(spark, ("a", 1)))
    table.append("one", pairs(spark, ("a", 2)))
    stop_before("pairs")
    with pytest.raises(InterruptedError):
        table.append("two", pairs(spark, ("b", 3)))
    assert_same_rows(table.read(), pairs(spark, ("a", 1)))
    table.append("two", pairs(spark, ("b", 4)))
    assert column(spark.read.parquet(table.location), "value", by="commit") == [1, 4]


def test_random_ids_are_compressed_on_disk(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS key", "0 AS value")
    Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).append("ids", df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.7 * 32 * 20_000
    )


def test_concurrent_appends_are_all_visible(spark, tmp_path, monkeypatch):
    original_publish = SharedPath.publish_as

    def publish_with_delay(staged: SharedPath, target: SharedPath) -> None:
        time.sleep(1)
        original_publish(staged, target)

    monkeypatch.setattr(SharedPath, "publish_as", publish_with_delay)
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    run_concurrently(
        spark,
        *(partial(table.append, f"w{n}", pairs(spark, ("a", n))) for n in range(3)),
    )
    assert column(table.read(), "value", by="value") == [0, 1, 2]


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 2)
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    table.seed(pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert("one", pairs(spark, ("a", 5), ("c", 6)))
    table.upsert("two", pairs(spark, ("c", 7), ("c", 8)))
    table.upsert("three", pairs(spark, (None, 9)))
    table.upsert("one", pairs(spark, ("a", 0)))
    assert table.labels() == ["seed", "one", "two", "three"]
    assert len(get_input_folders(table.read())) == 3
    assert column(table.read(), "value", by="value") == [3, 5, 7, 8, 9]
    keys_df = pairs(spark, ("c", 0), ("z", 0)).select("key")
    assert column(table.read(matching=keys_df), "value", by="value") == [7, 8]


def test_small_appends_are_compacted_without_duplicates_for_external_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 2)
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, sort_by=["key"])
    for batch_id in [*range(8), 3]:
        table.append(
            f"batch-{batch_id}", pairs(spark, (f"it's \\ {batch_id}é", batch_id))
        )
    assert len(get_input_folders(table.read())) == 4
    assert column(table.read(), "value", by="value") == list(range(8))
    assert spark.read.parquet(table.location, recursiveFileLookup=True).count() == 8
    key_filter = build_key_filter(pairs(spark, ("it's \\ 5é", 0), (None, 0)), "key")
    assert column(table.read(key_filter), "value", by="value") == [5]


def test_key_filter_passes_all_rows_above_pushdown_limit(spark, tmp_path):
    def make_hashed_keys_df(count: int):
        return spark.range(count).selectExpr("md5(string(id)) AS key", "id AS value")

    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, sort_by=["key"])
    table.seed(make_hashed_keys_df(50_000))
    for num_keys, expected_count in (
        (0, 0),
        (MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS),
        (MAX_PUSHDOWN_KEYS + 1, 50_000),
    ):
        assert (
            table.read(build_key_filter(make_hashed_keys_df(num_keys), "key")).count()
            == expected_count
        )


def test_compaction_rewrites_only_changed_partitions_and_keeps_concurrent_appends(
    spark, tmp_path, monkeypatch
):
    log = DatePartitionedLog(spark, str(tmp_path), DECISION_SCHEMA, "created_at")
    original_publish = SharedPath.publish_as
    batches = [
        [logged(n), logged(n + 1, 86_400), logged(n + 2, created_at=None)]
        for n in (0, 3)
    ]
    for batch_id, rows in enumerate(batches):
        log.append(f"batch-{batch_id}", make_df(spark, DECISION_SCHEMA, rows))

    def interrupt_publish(_staged: SharedPath, _target: SharedPath) -> None:
        raise InterruptedError("stopped by the test")

    def append_then_publish(staged: SharedPath, target: SharedPath) -> None:
        monkeypatch.undo()
        log.append("meanwhile", make_df(spark, DECISION_SCHEMA, [logged(6)]))
        original_publish(staged, target)

    def check_ids_and_count_files() -> list[int]:
        ids = column(log.read(), "decision_id", by="decision_id")
        assert ids == list(range(len(ids)))
        return [
            row.files
            for row in get_file_stats_by_date(log.read()).orderBy("log_date").collect()
        ]

    monkeypatch.setattr(SharedPath, "publish_as", interrupt_publish)
    with pytest.raises(InterruptedError):
        log.compact()
    assert check_ids_and_count_files() == [2, 2, 2]
    monkeypatch.setattr(SharedPath, "publish_as", append_then_publish)
    log.compact()
    assert check_ids_and_count_files() == [1, 2, 1]

    files_before = set(log.read().inputFiles())
    log.append("batch-0", make_df(spark, DECISION_SCHEMA, batches[0]))
    log.compact()
    assert (
        check_ids_and_count_files() == [1, 1, 1]
        and len(files_before & set(log.read().inputFiles())) == 2
    )
    expected_df = make_df(spark, DECISION_SCHEMA, [*batches[0], *batches[1], logged(6)])
    assert_same_rows(log.read().drop("log_date"), expected_df)


def test_materialize_writes_to_shared_checkpoint_root(spark):
    materialized_df = materialize(pairs(spark, ("a", 1)))
    checkpoint_root = resolve_checkpoint_root(spark).removeprefix("file:")
    assert all(checkpoint_root in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 1


def test_kafka_record_conversion_round_trips(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    raw_records = [(0, 0, '{"é": 1}'.encode()), (1, 0, None), (0, 1, b"")]
    rows = [
        {"partition": p, "offset": o, "timestamp": NOON, "value": v}
        for p, o, v in raw_records
    ]
    records_df = make_df(spark, schema, rows)
    messages_df = kafka.from_kafka_records(records_df, RAW_MESSAGE_SCHEMA)
    assert column(messages_df, "payload", by="message_id") == ['{"é": 1}', None, ""]
    assert_same_rows(kafka.to_kafka_records(messages_df), records_df.select("value"))


def test_database_rows_are_converted_to_library_schemas(spark):
    decisions_df = make_df(spark, DECISION_SCHEMA, [logged(1)])
    assert_same_rows(
        database.to_decision_schema(
            decisions_df.withColumnRenamed("decision_id", "id")
        ),
        decisions_df,
    )
    source_schema = {**CASE_SCHEMA, "rules_triggered": "string"}
    cases_df = database.to_case_schema(
        make_df(spark, source_schema, [case("a", rules_triggered='["R"]')])
    )
    assert_same_rows(
        cases_df, make_df(spark, CASE_SCHEMA, [case("a", rules_triggered=["R"])])
    )


def test_uuid_range_predicates_match_each_id_exactly_once(spark):
    rows = [{"id": str(uuid.UUID(int=n))} for n in (0, 2**128 // 3, 2**127, 2**128 - 1)]
    df = make_df(spark, {"id": "string"}, rows)
    assert [
        df.filter(predicate).count()
        for predicate in database.build_uuid_range_predicates("id", 3)
    ] == [1, 2, 1]
