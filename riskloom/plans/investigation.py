"""Queries for compliance reviews and fraud investigations."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import investigation
from riskloom.plans.intake import ENRICHED_REQUESTS_SQL
from riskloom.sources.inputs import load


def risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume by KYC level, PEP status, merchant and country risk and currency."""
    requests = load(spark, data_dir, "txn_requests")
    return investigation.aggregate_exposure_by_risk(
        requests, load(spark, data_dir, "account_profiles")
    )


RISK_EXPOSURE_SQL = f"""
SELECT kyc_level, is_pep, merchant_risk_level, country_risk_level, currency,
       count(*) AS requests, count(DISTINCT account_id) AS accounts,
       sum(amount) AS total_amount, max(amount) AS max_amount
FROM txn_requests JOIN ({ENRICHED_REQUESTS_SQL}) USING (request_id) GROUP BY ALL
"""


def sanctions_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempted payments to sanctioned countries by account, with KYC and PEP status."""
    requests = load(spark, data_dir, "txn_requests")
    return investigation.aggregate_sanctioned_attempts(
        requests, load(spark, data_dir, "account_profiles")
    )


SANCTIONED_ATTEMPTS_SQL = f"""
SELECT account_id, upper(country_destination) AS country, currency,
       count(*) AS attempts, count(DISTINCT transaction_id) AS transaction_ids,
       sum(amount) AS total_amount, min(received_at) AS first_at, max(received_at) AS last_at,
       kyc_level, is_pep
FROM txn_requests JOIN ({ENRICHED_REQUESTS_SQL}) USING (request_id)
WHERE country IN ('IR', 'KP', 'SY', 'CU', 'MM', 'BY') GROUP BY ALL
"""


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and count the distinct request variants for each."""
    return investigation.find_duplicate_transaction_ids(
        load(spark, data_dir, "txn_requests")
    )


REPEATED_TRANSACTIONS_SQL = """
WITH variants AS (
    SELECT transaction_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (request_id, received_at) FROM txn_requests) GROUP BY ALL)
SELECT transaction_id, count(*) AS requests,
       first(request_id ORDER BY received_at, request_id) AS first_request_id,
       first(amount ORDER BY received_at, request_id) AS first_amount,
       min(received_at) AS first_at, max(received_at) AS last_at,
       count(DISTINCT account_id) AS accounts, variants
FROM txn_requests JOIN variants USING (transaction_id)
GROUP BY ALL HAVING count(*) > 1
"""


def device_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared devices, with each group's confirmed fraud."""
    requests = load(spark, data_dir, "txn_requests")
    return investigation.find_device_linked_groups(
        requests, load(spark, data_dir, "fraud_cases")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, merchants and devices that appear in more than 0.2% of all requests."""
    return investigation.find_heavy_hitters(load(spark, data_dir, "txn_requests"))
