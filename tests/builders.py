"""Test data builders. All accounts, payments, notes and models are synthetic."""

import json
import os
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.model.bundle import ModelBundle, Node
from riskloom.schemas import FEATURES, Schema, to_ddl

NOON = datetime(2025, 3, 5, 12, tzinfo=UTC)
MADRID = {"latitude": 40.4, "longitude": -3.7}
PARIS = {"latitude": 48.85, "longitude": 2.35}


def timestamp_at(offset_seconds: float) -> datetime:
    return NOON + timedelta(seconds=offset_seconds)


def _to_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def append_parquet_file(directory: Path, schema: Schema, rows: list[dict]) -> str:
    """Write the rows to a new Parquet file in the directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(directory.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), directory / f"_{filename}")
    (directory / f"_{filename}").rename(directory / filename)
    return str(directory)


def backdate_files(directory: Path, seconds: float) -> None:
    """Move each file's modification time back by ``seconds`` to simulate earlier delivery."""
    for file in directory.iterdir():
        os.utime(file, (file.stat().st_mtime - seconds,) * 2)


def make_request(row_id: int, offset_seconds: float = 0, **overrides) -> dict:
    return {
        "request_id": row_id,
        "received_at": timestamp_at(offset_seconds),
        "transaction_id": f"t{row_id}",
        "account_id": "a",
        "amount": 100.0,
        "currency": "EUR",
        "merchant_id": "m",
        "merchant_mcc": "5411",
        "channel": "POS",
        "country_origin": "ES",
        "country_destination": "ES",
        "device_id": None,
        "device_age_days": 30.0,
        "new_merchant_flag": False,
        **MADRID,
        "timestamp": None,
    } | overrides


def make_account_state(account_id: str, **overrides) -> dict:
    state_columns = (
        "txn_velocity_1h",
        "last_lat",
        "last_lon",
        "last_txn_ts",
        "avg_amount_30d",
    )
    return {"account_id": account_id, **dict.fromkeys(state_columns), **overrides}


def make_message(
    row_id: int, payload: str | dict | None, offset_seconds: float = 0
) -> dict:
    serialized_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    timestamps = dict.fromkeys(
        ("received_at", "published_at"), timestamp_at(offset_seconds)
    )
    return {"message_id": row_id, "payload": serialized_payload, **timestamps}


def make_event(row_id: int, offset_seconds: float = 0, **overrides) -> dict:
    return {
        **make_request(row_id),
        "event_id": row_id,
        "scored_at": timestamp_at(offset_seconds),
        "score": 0.1,
        "raw_score": 0.1,
        "decision": "APPROVE",
        "risk_level": "LOW",
        "rules_triggered": [],
        "top_risk_factors": [],
        "processing_time_ms": 10.0,
        "model_version": "1.0.0",
    } | overrides


def logged(row_id: int, offset_seconds: float = 0, **overrides) -> dict:
    return {
        "decision_id": row_id,
        "transaction_id": f"t{row_id}",
        "account_id": "a",
        "amount": Decimal("100.00"),
        "score": Decimal("0.1000"),
        "decision": "APPROVE",
        "risk_level": "LOW",
        "created_at": timestamp_at(offset_seconds),
    } | overrides


def case(case_id: str, **overrides) -> dict:
    case_fields = {
        "case_id": case_id,
        "transaction_id": f"t-{case_id}",
        "decision": "REVIEW",
    }
    return logged(0) | case_fields | {"status": "OPEN", "updated_at": NOON} | overrides


def update(
    row_id: int, case_id: str, status: str | None, offset_seconds: float, notes=None
) -> dict:
    return {
        "update_id": row_id,
        "requested_at": timestamp_at(offset_seconds),
        "case_id": case_id,
        "status": status,
        "analyst_notes": notes,
    }


def make_edge_case_history(
    seed: int, num_requests: int = 300
) -> tuple[list[dict], list[dict]]:
    """Return out-of-order requests and stored account states.

    The requests include a skewed account key, tied timestamps and gaps of exactly one hour.
    """
    rng = random.Random(seed)
    offset_seconds = 0
    requests = []
    accounts = ["busy"] * 6 + ["Busy", "busy ", "", "é"]
    for request_id in rng.sample(range(num_requests), num_requests):
        offset_seconds += rng.choice(
            [0, 0, 0, 1, 30, 30, 60, 600] * 3 + [1800, 3600, 3601, 10 * 86_400]
        )
        requests.append(
            make_request(
                request_id,
                offset_seconds,
                account_id=rng.choice(accounts),
                amount=rng.choice(
                    [0.0, -25.5, 25.5, 0.1, 19.999, 600.0, 2500.0, 60_000.0]
                ),
                latitude=rng.choice([None, None, 0.0, 40.4, 48.85, 99.5]),
                longitude=rng.choice([None, 0.0, -3.7, 2.35]),
                new_merchant_flag=rng.random() < 0.3,
            )
        )
    states = [
        make_account_state(
            "busy",
            txn_velocity_1h=9,
            last_lat=1.0,
            last_lon=0.0,
            last_txn_ts=timestamp_at(-60),
        ),
        make_account_state(
            "Busy", txn_velocity_1h=4, last_lat=5.0, avg_amount_30d=-10.0
        ),
        make_account_state("", last_txn_ts=timestamp_at(99_999), avg_amount_30d=80.0),
        make_account_state(
            "dormant", txn_velocity_1h=2, last_lon=7.0, last_txn_ts=timestamp_at(-5)
        ),
    ]
    return sorted(requests, key=lambda row: row["request_id"]), states


def make_small_model(version: str = "1.0.0") -> ModelBundle:
    """Build a model with three hand-written trees on unscaled features."""

    def make_leaf(tree_id: int, node_id: int, value: float, cover: float) -> Node:
        return Node(tree_id, node_id, None, None, None, None, value, cover)

    nodes = (
        Node(0, 0, "amount", 1500.0, 1, 2, None, 100),
        make_leaf(0, 1, -0.5, 90),
        Node(0, 2, "new_merchant", 0.5, 3, 4, None, 10),
        make_leaf(0, 3, 2.0, 8),
        make_leaf(0, 4, 3.5, 2),
        Node(1, 0, "txn_velocity_1h", 7.5, 1, 2, None, 100),
        make_leaf(1, 1, -0.25, 90),
        make_leaf(1, 2, 3.0, 10),
        Node(2, 0, "country_risk", 1.5, 1, 2, None, 100),
        make_leaf(2, 1, -0.1, 95),
        make_leaf(2, 2, 2.5, 5),
    )
    identity_scaling = (0.0,) * len(FEATURES), (1.0,) * len(FEATURES)
    return ModelBundle(
        version, "boosted_trees", FEATURES, *identity_scaling, -3.0, nodes
    )
