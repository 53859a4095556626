"""Queries that write, publish, read and summarize decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from riskloom.jobs.reporting import create_stats_view, update_daily_stats
from riskloom.jobs.scoring import log_decisions, publish_events
from riskloom.operators import log_reports, messages
from riskloom.operators.decision_log import with_nested_columns
from riskloom.session import create_scratch_dir
from riskloom.sources.inputs import repartition_small_input, load, resolve_table_path


def decision_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scored events to a copy of the decision log and return that log."""
    events_path = resolve_table_path(spark, data_dir, "scored_events")
    decisions_path = resolve_table_path(spark, data_dir, "fraud_decisions")
    decision_log = log_decisions(
        spark, events_path, create_scratch_dir(spark), decisions_path
    )
    return decision_log.decisions.read().selectExpr(
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "score",
        "decision",
        "risk_level",
        "processing_time_ms",
        "model_version",
        "created_at",
        "source_id IS NOT NULL AS is_new",
    )


REQUEST_FITS_LOG_SQL = """
    greatest(length(transaction_id), length(account_id), length(merchant_id)) <= 64
    AND greatest(length(currency), length(country_origin), length(country_destination)) <= 3
    AND length(channel) <= 20
    AND try_cast(amount::VARCHAR AS DECIMAL(15, 2)) IS NOT NULL
"""

APPENDED_LOG_SQL = f"""
SELECT transaction_id, account_id, amount, currency, score, decision, risk_level,
       processing_time_ms, model_version, created_at, false AS is_new
FROM fraud_decisions
UNION ALL
SELECT transaction_id, account_id, amount::VARCHAR::DECIMAL(15, 2), currency,
       score::VARCHAR::DECIMAL(5, 4), decision, risk_level,
       processing_time_ms::VARCHAR::DECIMAL(8, 3), model_version, scored_at, true
FROM scored_events ANTI JOIN fraud_decisions USING (transaction_id)
WHERE {REQUEST_FITS_LOG_SQL}
  AND greatest(length(decision), length(risk_level), length(model_version)) <= 20
  AND try_cast(score::VARCHAR AS DECIMAL(5, 4)) IS NOT NULL
  AND try_cast(coalesce(processing_time_ms, 0)::VARCHAR AS DECIMAL(8, 3)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at, event_id) = 1
"""


def publish_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scored events as JSON messages and return those messages."""
    topic = publish_events(
        spark,
        resolve_table_path(spark, data_dir, "scored_events"),
        create_scratch_dir(spark),
    )
    parsed_payload = from_json("payload", "transaction_id string")
    return topic.read().select(
        col("message_id").alias("event_id"),
        parsed_payload["transaction_id"].alias("transaction_id"),
        "payload",
    )


def decode_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode the scored topic into typed columns, keeping malformed messages."""
    return messages.decode_scored_messages(
        load(spark, data_dir, "scored_messages").distinct()
    )


# Parse JSON value {0} as a string, number, string list or factor list; NULL on a type mismatch.
JSON_STRING_SQL = "if(json_type({0}) = 'VARCHAR', json_extract_string({0}, '$'), NULL)"
JSON_NUMBER_SQL = "if(json_type({0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast({0} AS DOUBLE), NULL)"
JSON_STRINGS_SQL = """if(
    json_type({0}) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type({0}, '$[*]')),
    json_extract_string({0}, '$[*]'), NULL)"""
JSON_FACTORS_SQL = """if(
    json_type({0}) = 'ARRAY'
    AND len(json_type({0}, '$[*].factor')) = json_array_length({0})
    AND len(json_type({0}, '$[*].contribution')) = json_array_length({0})
    AND list_has_all(['VARCHAR'], json_type({0}, '$[*].factor'))
    AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type({0}, '$[*].contribution')),
    from_json({0}, '[{{"factor": "VARCHAR", "contribution": "DOUBLE"}}]'), NULL)"""

SCORED_BODIES_SQL = """
SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM scored_messages
"""

DECODED_MESSAGES_SQL = f"""
SELECT DISTINCT message_id, (json_type(body) = 'OBJECT') IS TRUE AS decodable,
    {JSON_STRING_SQL.format("body.transaction_id")} AS transaction_id,
    {JSON_STRING_SQL.format("body.account_id")} AS account_id,
    {JSON_NUMBER_SQL.format("body.amount")} AS amount,
    {JSON_STRING_SQL.format("body.currency")} AS currency,
    {JSON_STRING_SQL.format("body.channel")} AS channel,
    {JSON_STRING_SQL.format("body.merchant_id")} AS merchant_id,
    {JSON_STRING_SQL.format("body.country_origin")} AS country_origin,
    {JSON_STRING_SQL.format("body.country_destination")} AS country_destination,
    {JSON_NUMBER_SQL.format("body.score")} AS score,
    {JSON_STRING_SQL.format("body.decision")} AS decision,
    {JSON_STRING_SQL.format("body.risk_level")} AS risk_level,
    {JSON_STRINGS_SQL.format("body.rules_triggered")} AS rules_triggered,
    {JSON_FACTORS_SQL.format("body.top_risk_factors")} AS top_risk_factors,
    {JSON_NUMBER_SQL.format("body.processing_time_ms")} AS processing_time_ms,
    {JSON_STRING_SQL.format("body.model_version")} AS model_version,
    {JSON_STRING_SQL.format("body.timestamp")} AS "timestamp"
FROM ({SCORED_BODIES_SQL})
"""


def read_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored decision log, parsing its three JSON columns into nested types."""
    return with_nested_columns(
        repartition_small_input(load(spark, data_dir, "fraud_decisions"))
    ).select(
        "decision_id",
        "transaction_id",
        "amount",
        "score",
        "decision",
        "created_at",
        "rules_triggered",
        "top_risk_factors",
        "shap_values",
    )


NESTED_LOG_SQL = f"""
SELECT decision_id, transaction_id, amount, score, decision, created_at,
    {JSON_STRINGS_SQL.format("rules_triggered")} AS rules_triggered,
    {JSON_FACTORS_SQL.format("top_risk_factors")} AS top_risk_factors,
    if(json_type(shap_values) = 'OBJECT'
       AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(shap_values, '$.*')),
       list_sort(list_transform(
           map_entries(try_cast(shap_values::JSON AS MAP(VARCHAR, DOUBLE))),
           lambda entry: {{'factor': entry.key, 'contribution': entry.value}})),
       NULL) AS shap_values
FROM fraud_decisions
"""


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of the whole decision log, also offered as the view ``fraud_stats``."""
    return create_stats_view(load(spark, data_dir, "fraud_decisions"))


# Mean of the non-negative decimals {0}, rounded half up to {1} places using integer arithmetic.
ROUNDED_MEAN_SQL = """(
    (sum({0}) * 2 * (10 ** {1})::BIGINT * 100000)::HUGEINT + count({0}) * 100000)
    // (nullif(count({0}), 0) * 200000) / 10 ** {1}"""

BLOCK_RATE_SQL = ROUNDED_MEAN_SQL.format("100 * (decision = 'BLOCK')::INT", 2)

HEADLINE_FIGURES_SQL = f"""
    count(*) AS total_transactions,
    count(*) FILTER (decision = 'APPROVE') AS total_approved,
    count(*) FILTER (decision = 'REVIEW') AS total_review,
    count(*) FILTER (decision = 'BLOCK') AS total_blocked,
    ({ROUNDED_MEAN_SQL.format("score", 4)})::DECIMAL(5, 4) AS avg_score,
    ({ROUNDED_MEAN_SQL.format("processing_time_ms", 2)})::DECIMAL(8, 2) AS avg_processing_ms,
    ({BLOCK_RATE_SQL})::DECIMAL(5, 2) AS block_rate_pct
"""

FRAUD_STATS_SQL = f"""
SELECT {HEADLINE_FIGURES_SQL}, count(*) FILTER (age_us < 3600000000) AS txn_last_hour
FROM (SELECT *, max(epoch_us(created_at)) OVER () - epoch_us(created_at) AS age_us
      FROM fraud_decisions)
"""


def daily_fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of daily summary metrics per channel and return it."""
    decisions_path = resolve_table_path(spark, data_dir, "fraud_decisions")
    return update_daily_stats(spark, decisions_path, create_scratch_dir(spark)).read()


DAILY_FRAUD_STATS_SQL = f"""
SELECT make_timestamp(epoch_us(created_at))::DATE AS stat_date, channel, {HEADLINE_FIGURES_SQL}
FROM fraud_decisions GROUP BY stat_date, channel
"""


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the decision log for analysts: short ID, euro amount, score band, rules and age."""
    return log_reports.format_decision_report(load(spark, data_dir, "fraud_decisions"))


DECISION_REPORT_SQL = f"""
WITH aged AS (
    SELECT *, (max(epoch_us(created_at)) OVER () - epoch_us(created_at)) // 1000000 AS age,
           floor(abs(amount))::BIGINT AS euros
    FROM fraud_decisions)
SELECT decision_id, left(transaction_id, 8) AS short_id,
       '€' || if(amount < 0, '-', '')
           || if(euros >= 10000, replace(format('{{:,}}', euros), ',', '.'), euros::VARCHAR)
           || ',' || right(amount::VARCHAR, 2) AS amount_text,
       if(channel != '', channel, '?') AS channel_text,
       round(score * 100)::INT AS score_pct,
       CASE WHEN score >= 0.70 THEN 'red' WHEN score >= 0.35 THEN 'orange'
            ELSE 'green' END AS score_band,
       coalesce(nullif(array_to_string({JSON_STRINGS_SQL.format("rules_triggered")}, ', '), ''),
                '—') AS rules_text,
       CASE WHEN age < 60 THEN age || 's' WHEN age < 3600 THEN age // 60 || 'm'
            ELSE age // 3600 || 'h' END AS age_text
FROM aged
"""


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's features, thresholds and usage in the decision log."""
    bundles, decisions = (
        load(spark, data_dir, name) for name in ("model_bundles", "fraud_decisions")
    )
    return log_reports.summarize_model_usage(bundles, decisions)


MODEL_INFO_SQL = """
WITH used AS (
    SELECT model_version, count(*) AS decisions, min(created_at) AS first_used,
           max(created_at) AS last_used
    FROM fraud_decisions WHERE model_version IS NOT NULL GROUP BY model_version)
SELECT model_version, model_version = '1.0.0' AS is_current, model_type, features,
       list_unique(list_transform(nodes, lambda node: node.tree))::INT AS trees,
       0.35::DOUBLE AS review_from, 0.70::DOUBLE AS block_from,
       coalesce(decisions, 0) AS decisions, first_used, last_used
FROM model_bundles FULL JOIN used USING (model_version)
"""


def approx_score_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score and latency percentiles per model version, more finely than the histograms."""
    return log_reports.estimate_percentiles(load(spark, data_dir, "fraud_decisions"))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per decision, by day and over a trailing seven-day window."""
    return log_reports.estimate_distinct_accounts(
        load(spark, data_dir, "fraud_decisions")
    )
