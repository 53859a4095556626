"""Compliance and investigation views of the request history."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id, upper

from riskloom.operators.components import connected_components
from riskloom.operators.enrichment import with_account_attributes, with_risk_levels
from riskloom.operators.skew import lookup
from riskloom.policy import SANCTIONED_DESTINATION
from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.session import materialize

ENTITY_COLUMNS = {
    "account": "account_id",
    "merchant": "merchant_id",
    "device": "device_id",
}

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_SKETCH_MERGE_PARTITIONS = 64


def aggregate_exposure_by_risk(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate payment volume by KYC level, PEP status, risk levels and currency.

    Requests are pre-aggregated by account, so the profile join sees few rows per account.
    """
    dimensions = ["merchant_risk_level", "country_risk_level", "currency"]
    account_totals = (
        with_risk_levels(requests)
        .groupBy("account_id", *dimensions)
        .agg(
            count("*").alias("requests"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    return (
        with_account_attributes(account_totals, profiles)
        .groupBy("kyc_level", "is_pep", *dimensions)
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("accounts"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def aggregate_sanctioned_attempts(
    requests: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate payment attempts to sanctioned countries by account, country and currency."""
    attempts = (
        requests.filter(SANCTIONED_DESTINATION)
        .groupBy(
            "account_id", upper("country_destination").alias("country"), "currency"
        )
        .agg(
            count("*").alias("attempts"),
            count_distinct("transaction_id").alias("transaction_ids"),
            F.sum("amount").alias("total_amount"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    enriched = with_account_attributes(attempts, profiles)
    return enriched.select(*attempts.columns, "kyc_level", "is_pep")


def find_duplicate_transaction_ids(requests: DataFrame) -> DataFrame:
    """Find transaction ids sent more than once. ``variants`` is 1 if the duplicates are identical."""
    variants = requests.groupBy(*TRANSACTION_SCHEMA).agg(
        count("*").alias("requests"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        expr("min_by(request_id, struct(received_at, request_id)) AS first_request_id"),
    )
    sort_key = "struct(first_at, first_request_id)"
    transaction_stats = variants.groupBy("transaction_id").agg(
        F.sum("requests").alias("requests"),
        expr(f"min_by(first_request_id, {sort_key}) AS first_request_id"),
        expr(f"min_by(amount, {sort_key}) AS first_amount"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        count_distinct("account_id").alias("accounts"),
        count("*").alias("variants"),
    )
    return transaction_stats.filter("requests > 1")


def find_heavy_hitters(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find accounts, merchants and devices in over ``min_share`` of requests, with estimated counts.

    Every value above the threshold is returned, and none below half of it. Each task reduces its
    rows to frequent-item sketches, so only sketches are shuffled. The count error is less than
    ``min_share / 8`` of all requests.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(32 / min_share)
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in ENTITY_COLUMNS.items()
    )
    merged_sketch = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        requests.selectExpr(
            f"stack({len(ENTITY_COLUMNS)}, {stack_args}) AS (kind, entity_id)"
        )
        .groupBy("kind", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(
            count("*").alias("requests"),
            expr(f"approx_top_k_accumulate(entity_id, {max_items_tracked}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            F.sum("requests").alias("requests"),
            expr(f"approx_top_k_estimate({merged_sketch}, {top_k}) AS frequent"),
        )
        .selectExpr("requests", "kind", "inline(frequent) AS (entity_id, estimate)")
        .filter(f"entity_id IS NOT NULL AND estimate >= {0.75 * min_share} * requests")
        .drop("requests")
    )


def find_device_linked_groups(requests: DataFrame, cases: DataFrame) -> DataFrame:
    """Group accounts linked by shared devices and count each group's confirmed fraud cases.

    Each account is linked to the smallest account id on the same device. This yields the same
    connected components as linking all pairs, with only one edge per account and device.
    """
    account_devices = materialize(requests.select("account_id", "device_id").distinct())
    known_devices = account_devices.filter("device_id != ''")
    anchors = known_devices.groupBy("device_id").agg(
        F.min("account_id").alias("anchor")
    )
    edges = lookup(known_devices, anchors, "device_id", "account_id").select(
        "account_id", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "account_id")

    fraud_cases = cases.filter("status = 'CLOSED_FRAUD'").selectExpr(
        "account_id", "true AS is_fraud"
    )
    members = materialize(
        account_devices.selectExpr("account_id", "true AS has_requests")
        .unionByName(components, allowMissingColumns=True)
        .unionByName(fraud_cases, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            expr("coalesce(max(component), account_id) AS component"),
            count("is_fraud").alias("fraud_cases"),
            F.max("has_requests").alias("has_requests"),
        )
        .filter("has_requests")
    )
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("fraud_cases").alias("group_fraud_cases"),
    )
    return lookup(members, groups, "component", "account_id").select(
        "account_id", "group_id", "group_size", "group_fraud_cases"
    )
