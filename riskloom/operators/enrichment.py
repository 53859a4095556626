"""Enrich typed requests and raw messages with merchant, country and account risk attributes.

Enrichment is used for compliance and never affects a score; the model has its own risk codes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    current_timestamp,
    expr,
    isnull,
    lit,
    md5,
    struct,
    substr,
    substring,
    to_json,
    upper,
    when,
)

from riskloom.functions.clock import MESSAGE_JSON_OPTIONS
from riskloom.functions.json_values import (
    NOT_JSON,
    Member,
    drop_members,
    raw_members,
    read_members,
)
from riskloom.functions.lookups import classify_code
from riskloom.operators.skew import lookup
from riskloom.operators.validation import DEFAULTS
from riskloom.schemas import RAW_MESSAGE_SCHEMA

# Risk levels by merchant category code (default LOW) and by destination (default MEDIUM).
MERCHANT_RISK_LEVELS = {"HIGH": "7995 6051 5933 6012", "MEDIUM": "6011 7299 5999"}
COUNTRY_RISK_LEVELS = {
    "LOW": "ES FR DE GB IT PT NL BE US JP AU CA",
    "HIGH": "RU CN IR KP SY VE CU",
}

ACCOUNT_ATTRIBUTES = ("account_age_days", "kyc_level", "is_pep")
RISK_ATTRIBUTES = ("merchant_risk_level", "country_risk_level", *ACCOUNT_ATTRIBUTES)
ENRICHMENT_FIELDS = (*RISK_ATTRIBUTES, "enriched_at")


def build_risk_level_columns(mcc: Column, destination: Column) -> dict[str, Column]:
    """Build the merchant and destination country risk level columns."""
    return {
        "merchant_risk_level": classify_code(mcc, MERCHANT_RISK_LEVELS, "LOW"),
        "country_risk_level": classify_code(
            upper(destination), COUNTRY_RISK_LEVELS, "MEDIUM"
        ),
    }


def _hex_digest_mod(digest: Column, num_digits: int, modulus: int) -> Column:
    """Return the integer value of a digest's first ``num_digits`` hex digits, modulo ``modulus``.

    Digits are processed eight at a time because a full digest overflows every integer type.
    """
    remainder = lit(0).cast("bigint")
    for start in range(0, num_digits, 8):
        width = min(8, num_digits - start)
        chunk = conv(substring(digest, start + 1, width), 16, 10).cast("bigint")
        remainder = (remainder * 16**width + chunk) % modulus
    return remainder.cast("int")


def build_placeholder_attributes(account_id: Column) -> dict[str, Column]:
    """Derive placeholder compliance attributes from a hash of the account id.

    The values are synthetic and carry no information about the account holder.
    """
    digest = md5(account_id)
    kyc_bucket = _hex_digest_mod(md5(concat(account_id, lit("kyc"))), 4, 100)
    return {
        "account_age_days": _hex_digest_mod(digest, 6, 3000) + 30,
        "kyc_level": (
            when(kyc_bucket < 20, "BASIC")
            .when(kyc_bucket < 70, "STANDARD")
            .otherwise("ENHANCED")
        ),
        "is_pep": _hex_digest_mod(digest, 32, 100) < 2,
    }


def with_risk_levels(requests: DataFrame) -> DataFrame:
    """Add ``merchant_risk_level`` and ``country_risk_level`` to typed requests."""
    return requests.withColumns(
        build_risk_level_columns(col("merchant_mcc"), col("country_destination"))
    )


def with_account_attributes(
    df: DataFrame, profiles: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add ``has_profile`` and the account's profile attributes, falling back to placeholders.

    If ``df`` may be skewed by account, set ``spread_by`` to a column that distinguishes an
    account's rows.
    """
    flagged_profiles = profiles.withColumn("has_profile", lit(True))
    if spread_by:
        joined = lookup(df, flagged_profiles, "account_id", spread_by)
    else:
        joined = df.join(flagged_profiles, "account_id", "left")
    fallbacks = {
        **build_placeholder_attributes(col("account_id")),
        "has_profile": lit(False),
    }
    return joined.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def enrich_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the five risk attributes, ``has_profile`` and ``enriched_at`` to typed requests."""
    enriched = with_risk_levels(
        with_account_attributes(requests, profiles, "request_id")
    )
    return enriched.withColumn("enriched_at", current_timestamp())


def enrich_messages(messages: DataFrame) -> DataFrame:
    """Add the risk attributes to raw messages, with a ``reason`` for those that fail enrichment.

    Only the three JSON members needed for the lookups are checked, so a message that would fail
    validation can still be enriched.
    """
    account, mcc, destination = map(
        Member, ("account_id", "merchant_mcc", "country_destination")
    )

    def get_or_default(member: Member, default: str) -> Column:
        return expr(f"if({member.is_absent}, '{default}', {member.string})")

    reason = f"""CASE
        WHEN payload_fault IS NOT NULL THEN payload_fault
        WHEN NOT ({account.is_absent} OR {account.is_string}) THEN 'bad_account_id'
        WHEN NOT ({destination.is_absent} OR {destination.is_string}) THEN 'bad_country_destination'
        WHEN {mcc.is_nested} THEN 'bad_merchant_mcc' END"""
    has_no_collisions = " AND ".join(
        Member(name).is_absent for name in ENRICHMENT_FIELDS
    )
    parsed = read_members(
        messages, (account.name, mcc.name, destination.name, *ENRICHMENT_FIELDS)
    )
    return parsed.withColumns(
        {
            "reason": expr(reason),
            "replaces_members": ~expr(has_no_collisions),
            **build_risk_level_columns(
                get_or_default(mcc, DEFAULTS[mcc.name]),
                get_or_default(destination, DEFAULTS[destination.name]),
            ),
            **build_placeholder_attributes(get_or_default(account, "")),
            "enriched_at": current_timestamp(),
        }
    ).transform(drop_members)


def build_enriched_payloads(enriched: DataFrame) -> DataFrame:
    """Build the messages to publish by appending the enrichment fields to each original payload.

    Original JSON members are preserved verbatim unless their name collides with an enrichment
    field. Those are removed so consumers cannot mistake a sender-supplied risk level for ours.
    """
    quoted_names = ", ".join(f"'{name}'" for name in ENRICHMENT_FIELDS)
    retained_members = f"filter({raw_members('payload')}, member -> member.name NOT IN ({quoted_names}))"
    payload_prefix = expr(
        f"""if(replaces_members,
            '{{' || array_join(transform({retained_members}, member -> member.label || member.value), ','),
            left(payload, length(payload) - length(substring_index(payload, '}}', -1)) - 1))"""
    )
    separator = when(col("_unclosed").contains(":"), ",").otherwise("")
    payload_suffix = substr(
        to_json(struct(*ENRICHMENT_FIELDS), MESSAGE_JSON_OPTIONS), lit(2)
    )
    valid_messages = enriched.filter("reason IS NULL").withColumn(
        "_unclosed", payload_prefix
    )
    return valid_messages.select(
        "message_id",
        col("enriched_at").alias("published_at"),
        concat("_unclosed", separator, payload_suffix).alias("payload"),
    )


def get_failed_messages(enriched: DataFrame) -> DataFrame:
    """Return the original messages that failed enrichment, with the failure ``reason``."""
    return enriched.filter("reason IS NOT NULL").select(*RAW_MESSAGE_SCHEMA, "reason")


def build_outcome_aggregates() -> list[Column]:
    """Build aggregates that count ``enrich_messages`` rows in total and by outcome."""
    return [
        count("*").alias("messages"),
        count_if(isnull("reason")).alias("enriched"),
        count_if(col("reason") != NOT_JSON).alias("failed"),
        count_if(col("reason") == NOT_JSON).alias("undecodable"),
    ]
