"""Column names and Spark SQL types of the tables that the library reads and writes."""

from collections.abc import Mapping

Schema = Mapping[str, str]

FACTOR_LIST_TYPE = "array<struct<factor:string,contribution:double>>"

# Input features, in the order the model expects.
FEATURES = (
    "amount",
    "hour",
    "day_of_week",
    "is_weekend",
    "country_risk",
    "new_merchant",
    "txn_velocity_1h",
    "amount_zscore",
    "geo_distance_km",
    "device_age_days",
    "merchant_mcc_risk",
)

TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "account_id": "string",
    "amount": "double",
    "currency": "string",
    "merchant_id": "string",
    "merchant_mcc": "string",
    "channel": "string",
    "country_origin": "string",
    "country_destination": "string",
    "device_id": "string",
    "device_age_days": "double",
    "new_merchant_flag": "boolean",
    "latitude": "double",
    "longitude": "double",
    "timestamp": "string",
}

REQUEST_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp",
    **TRANSACTION_SCHEMA,
}

RAW_MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

PUBLISHED_MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "published_at": "timestamp",
    "payload": "string",
}

ACCOUNT_STATE_SCHEMA = {
    "account_id": "string",
    "txn_velocity_1h": "bigint",
    "last_lat": "double",
    "last_lon": "double",
    "last_txn_ts": "timestamp",
    "avg_amount_30d": "double",
}

ACCOUNT_PROFILE_SCHEMA = {
    "account_id": "string",
    "account_age_days": "int",
    "kyc_level": "string",
    "is_pep": "boolean",
}

# Scoring result fields for downstream consumers, shared by table rows and JSON messages.
SCORING_RESULT_SCHEMA = {
    "transaction_id": "string",
    "account_id": "string",
    "amount": "double",
    "currency": "string",
    "channel": "string",
    "merchant_id": "string",
    "country_origin": "string",
    "country_destination": "string",
    "score": "double",
    "decision": "string",
    "risk_level": "string",
    "rules_triggered": "array<string>",
    "top_risk_factors": FACTOR_LIST_TYPE,
    "processing_time_ms": "double",
    "model_version": "string",
}

SCORED_EVENT_SCHEMA = {
    "event_id": "bigint",
    "scored_at": "timestamp",
    **SCORING_RESULT_SCHEMA,
    "raw_score": "double",
}

DECISION_SCHEMA = {
    "decision_id": "bigint",
    "transaction_id": "string",
    "account_id": "string",
    "amount": "decimal(15,2)",
    "currency": "string",
    "channel": "string",
    "merchant_id": "string",
    "country_origin": "string",
    "country_destination": "string",
    "score": "decimal(5,4)",
    "decision": "string",
    "risk_level": "string",
    "rules_triggered": "string",
    "shap_values": "string",
    "top_risk_factors": "string",
    "processing_time_ms": "decimal(8,3)",
    "model_version": "string",
    "created_at": "timestamp",
}

CASE_SCHEMA = {
    "case_id": "string",
    "transaction_id": "string",
    "account_id": "string",
    "amount": "decimal(15,2)",
    "score": "decimal(5,4)",
    "decision": "string",
    "status": "string",
    "risk_level": "string",
    "rules_triggered": "array<string>",
    "analyst_notes": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}

# Maximum length, in characters, of string columns in the decision log and the case table.
MAX_TEXT_LENGTHS = {
    "transaction_id": 64,
    "account_id": 64,
    "currency": 3,
    "channel": 20,
    "merchant_id": 64,
    "country_origin": 3,
    "country_destination": 3,
    "decision": 20,
    "risk_level": 20,
    "model_version": 20,
}

CASE_UPDATE_SCHEMA = {
    "update_id": "bigint",
    "requested_at": "timestamp",
    "case_id": "string",
    "status": "string",
    "analyst_notes": "string",
}

CHARGEBACK_SCHEMA = {
    "notice_id": "bigint",
    "reported_at": "timestamp",
    "transaction_id": "string",
    "outcome": "string",
    "loss_eur": "decimal(15,2)",
}

TRAINING_ROW_SCHEMA = {
    "row_id": "bigint",
    **dict.fromkeys(FEATURES, "double"),
    "label": "int",
}

MODEL_BUNDLE_SCHEMA = {
    "model_version": "string",
    "model_type": "string",
    "features": "array<string>",
    "means": "array<double>",
    "scales": "array<double>",
    "base_margin": "double",
    "nodes": (
        "array<struct<tree:int,node:int,feature:string,threshold:double,"
        "left_node:int,right_node:int,leaf_value:double,cover:double>>"
    ),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
