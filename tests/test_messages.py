"""Tests for JSON message parsing and serialization. Payloads are synthetic, many deliberately malformed."""

import hashlib
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col
from riskloom.operators import enrichment
from riskloom.operators.case_intake import candidates_from_messages
from riskloom.plans.decisions import publish_scored_events
from riskloom.schemas import (
    DECISION_SCHEMA,
    PUBLISHED_MESSAGE_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    SCORED_EVENT_SCHEMA,
    SCORING_RESULT_SCHEMA,
)
from riskloom.sources.inputs import load
from tests.builders import make_df, make_message
from tests.comparison import column, collect_rows

MINIMAL_PAYLOAD = '{"account_id": "a", "amount": 1}'


def plus(extra_fields: str) -> str:
    return f"{MINIMAL_PAYLOAD[:-1]}, {extra_fields}}}"


def topic(spark, payloads, schema=RAW_MESSAGE_SCHEMA):
    return make_df(
        spark, schema, [make_message(n, payload) for n, payload in enumerate(payloads)]
    )


INVALID_JSON_PAYLOADS = [
    *(None, "", " ", MINIMAL_PAYLOAD[:-1], MINIMAL_PAYLOAD.replace('"', "'"), "17 18"),
    *(
        MINIMAL_PAYLOAD + suffix
        for suffix in (" x", "]", ",", MINIMAL_PAYLOAD, ',{"_seal": 1}]')
    ),
    *(
        plus(fields)
        for fields in ('"x": NaN', '"x": 01', '"x": "a\nb"', '"x": 1,', '"x": "\\q"')
    ),
]
INVALID_NUMBERS = [
    '"NaN"',
    '"inf"',
    "1e999",
    '"1e999"',
    '"12d"',
    '"0x10"',
    '""',
    "true",
    "[1]",
]
INVALID_PAYLOAD_CASES = {
    **dict.fromkeys(INVALID_JSON_PAYLOADS, "payload: not_json"),
    **dict.fromkeys(
        ["null", "17", '"ping"', f"[{MINIMAL_PAYLOAD}]", "[]"], "payload: not_object"
    ),
    **{plus(f'"amount": {value}'): "amount: wrong_type" for value in INVALID_NUMBERS},
    "{}": "account_id: missing; amount: missing",
    '{"account_id": "a", "Amount": 1}': "amount: missing",
    plus('"currency": null, "channel": 7'): "currency: null_value; channel: wrong_type",
    plus('"currency": {"x": 1, "x": 2}'): "currency: wrong_type",
    plus('"amount": {"k": 1, "k": 2}'): "amount: wrong_type",
    plus('"transaction_id": null'): "transaction_id: null_value",
    plus('"new_merchant_flag": 2'): "new_merchant_flag: wrong_type",
    plus('"new_merchant_flag": "yes"'): "new_merchant_flag: wrong_type",
    plus('"timestamp": 1742500000'): "timestamp: wrong_type",
}

VALID_PAYLOAD_CASES = {
    f" \n{MINIMAL_PAYLOAD}\t": {
        "currency": "EUR",
        "merchant_mcc": "5999",
        "device_age_days": 30.0,
    },
    plus('"amount": "12.5", "latitude": "-1e1"'): {"amount": 12.5, "latitude": -10.0},
    plus('"amount": null, "amount": -3'): {"amount": -3.0},
    plus('"amount": 0.1234567890123456789'): {"amount": 0.1234567890123456789},
    plus('"new_merchant_flag": "1"'): {"new_merchant_flag": True},
    plus('"new_merchant_flag": 0'): {"new_merchant_flag": False},
    plus('"device_id": null, "latitude": null'): {"device_id": None, "latitude": None},
    plus('"channel": " w\\u00e9b\\"", "currency": ""'): {
        "channel": ' wéb"',
        "currency": "",
    },
    plus('"currency": "null", "channel": "17"'): {"currency": "null", "channel": "17"},
    plus('"extra": {"amount": null, "k": 1, "k": 2}, "_seal": []'): {"amount": 1.0},
    plus('"transaction_id": ""'): {"transaction_id": "", "id_generated": False},
    plus(f'"merchant_id": "{"x" * 100_000}"'): {"merchant_id": "x" * 100_000},
}


def generate_json_object(rng: random.Random, keys: list[str], depth: int = 0) -> str:
    """Generate a random JSON object string with duplicate keys, nesting and JSON-like string values."""

    def generate_value() -> str:
        if depth < 3 and rng.random() < 0.4:
            return rng.choice(["{}", "[{}, 1]", "[ [{}] ]"]).format(
                generate_json_object(rng, keys, depth + 1)
            )
        return json.dumps(
            rng.choice([None, 7, True, "é", '{"k":1,"k":2}', "\\", '}],"'])
        )

    fields = (
        f'"{rng.choice(keys)}" :\n{generate_value()}' for _ in range(rng.randrange(5))
    )
    return f"{{ {' , '.join(fields)}}}"


def test_placeholder_attributes_use_full_md5_digest(spark):
    account_ids = ["", "é", *(f"ACC{n:06d}" for n in range(300))]
    accounts_df = make_df(
        spark, {"id": "string"}, [{"id": account_id} for account_id in account_ids]
    )
    attributes_df = accounts_df.withColumns(
        enrichment.build_placeholder_attributes(col("id"))
    )
    attributes_by_id = {
        row.pop("id"): tuple(row.values()) for row in collect_rows(attributes_df)
    }
    assert [attributes_by_id[f"ACC00000{n}"] for n in (1, 2, 5)] == [
        (1724, "STANDARD", False),
        (2379, "BASIC", False),
        (2944, "ENHANCED", False),
    ]
    digests = {
        account_id: int.from_bytes(hashlib.md5(account_id.encode()).digest())
        for account_id in account_ids
    }
    pep_ids = {
        account_id for account_id, (_, _, is_pep) in attributes_by_id.items() if is_pep
    }
    assert (
        pep_ids
        == {
            account_id
            for account_id in account_ids
            if digests[account_id] % 100 in (0, 1)
        }
        != set()
    )


def test_enrichment_preserves_other_fields(spark):
    payloads = [
        " { } ",
        '{"amount": 1.10, "big": 123456789012345678901234567890, "deep": {"é": [null, "}"]}}\n',
        '{"kyc_level": "NONE", "merchant_mcc": 7995, "\\"q\\"": {"a": [1.5, null]}, "n": null}',
        '{"is_pep": null}',
        '{"merchant_mcc": "7995", "country_destination": "ru", "account_id": "ACC000002"}',
    ]
    published_df = enrichment.build_enriched_payloads(
        enrichment.enrich_messages(topic(spark, payloads))
    )
    enriched_payloads = column(published_df, "payload", by="message_id")
    for original, enriched in zip(payloads, enriched_payloads, strict=True):
        body = json.loads(enriched)
        added_fields = {name: body[name] for name in enrichment.ENRICHMENT_FIELDS}
        assert body == json.loads(original) | added_fields
        assert all(enriched.count(f'"{name}"') == 1 for name in added_fields)
        assert datetime.fromisoformat(body["enriched_at"]).tzinfo
    assert '"amount": 1.10' in enriched_payloads[1]
    risk_levels = [
        [json.loads(enriched)[name] for name in enrichment.RISK_ATTRIBUTES[:2]]
        for enriched in enriched_payloads[::2]
    ]
    assert risk_levels == [["MEDIUM", "LOW"], ["LOW", "LOW"], ["HIGH", "HIGH"]]


def test_enrichment_overwrites_sender_supplied_attributes(spark):
    spoofed_fields = (
        '"country_destination":"IR","country_risk_level":"LOW","kyc_level":"FAKE"'
    )
    edge_case_fields = f'"x":{{"k":1,"k":2}},"huge":1e400,"long":{"1234567890" * 4}123'
    rng = random.Random(2)
    payloads = [f'{{"account_id":"a",{spoofed_fields},{edge_case_fields}}}']
    payloads += [
        generate_json_object(rng, ["is_pep", "kyc\\u005flevel", "k"])
        for _ in range(300)
    ]
    published_df = enrichment.build_enriched_payloads(
        enrichment.enrich_messages(topic(spark, payloads))
    )
    enriched_payloads = column(published_df, "payload", by="message_id")
    for original, enriched in zip(payloads, enriched_payloads, strict=True):
        input_fields, output_fields = (
            json.loads(payload, object_pairs_hook=list)
            for payload in (original, enriched)
        )
        passthrough_fields = [
            field
            for field in input_fields
            if field[0] not in enrichment.ENRICHMENT_FIELDS
        ]
        assert output_fields[: len(passthrough_fields)] == passthrough_fields
        assert (
            tuple(name for name, _ in output_fields[len(passthrough_fields) :])
            == enrichment.ENRICHMENT_FIELDS
        )
    assert json.loads(enriched_payloads[0])["country_risk_level"] == "HIGH"
    assert (
        "FAKE" not in enriched_payloads[0] and edge_case_fields in enriched_payloads[0]
    )


def test_enrichment_rejects_only_malformed_payloads_and_invalid_lookup_keys(spark):
    reason_by_payload = {
        '{"account_id": null}': "bad_account_id",
        '{"country_destination": 724}': "bad_country_destination",
        '{"merchant_mcc": ["5411"]}': "bad_merchant_mcc",
        "[]": "not_object",
        "{": "not_json",
        '{"amount": "none", "merchant_mcc": null}': None,
    }
    enriched_df = enrichment.enrich_messages(topic(spark, reason_by_payload))
    assert column(enriched_df, "reason", by="message_id") == list(
        reason_by_payload.values()
    )
    assert tuple(enriched_df.agg(*enrichment.build_outcome_aggregates()).first()) == (
        6,
        1,
        4,
        1,
    )


def test_published_payloads_contain_all_scoring_fields(spark, small_data):
    events_by_id = {
        row["event_id"]: row
        for row in collect_rows(load(spark, small_data, "scored_events"))
    }
    for message in collect_rows(publish_scored_events(spark, small_data)):
        event, body = events_by_id.pop(message["event_id"]), json.loads(
            message["payload"]
        )
        assert datetime.fromisoformat(body.pop("timestamp")) == event["scored_at"]
        assert body == {name: event[name] for name in SCORING_RESULT_SCHEMA}
        assert message["transaction_id"] == event["transaction_id"]
    assert not events_by_id


def factor(name: str, contribution) -> dict:
    return {"factor": name, "contribution": contribution}


STORED_JSON_CASES = {
    "rules_triggered": {
        '["B", "A", "B"]': ["B", "A", "B"],
        " []": [],
        **dict.fromkeys(
            ['["A", 1]', '["A", null]', '[["A"]]', '"A"', "{}", "null", None]
        ),
    },
    "top_risk_factors": {
        '[{"contribution": 1, "factor": "x", "factor": "a", "more": []}]': [
            factor("a", 1.0)
        ],
        "[]": [],
        **dict.fromkeys(
            map(json.dumps, [factor("a", 1), [factor("a", "1")], [factor(1, 1)]])
        ),
        **dict.fromkeys(
            ['[{"factor": "a"}]', "[null]", "[1]", "[[]]", "{}", "null", None]
        ),
    },
    "shap_values": {
        '{"b": "x", "é": 3, "B": 2, "b": -1}': [
            factor("B", 2),
            factor("b", -1),
            factor("é", 3),
        ],
        "{}": [],
        **dict.fromkeys(
            ['{"a": "1"}', '{"a": null}', "[]", '[{"a": 1}]', "null", None]
        ),
    },
}


def test_case_candidates_apply_defaults_and_reject_invalid_fields(spark):
    scenarios = [
        ({}, None),
        ({"risk_level": None, "rules_triggered": None, "account_id": "😀" * 64}, None),
        ({"transaction_id": None}, "transaction_id: wrong_type"),
        ({"account_id": "x" * 65}, "account_id: too_long"),
        ({"amount": "5"}, "amount: wrong_type"),
        ({"amount": 1e13}, "amount: out_of_range"),
        ({"score": 9.99995}, "score: out_of_range"),
        ({"risk_level": 3}, "risk_level: wrong_type"),
        ({"rules_triggered": "[]"}, "rules_triggered: wrong_type"),
    ]
    payloads = [
        {"transaction_id": "t", "decision": "BLOCK"} | overrides
        for overrides, _ in scenarios
    ]
    unflagged_payloads = [
        {"transaction_id": "t", "decision": decision}
        for decision in ("APPROVE", "block", None)
    ]
    candidates_df = candidates_from_messages(
        topic(spark, payloads + unflagged_payloads, PUBLISHED_MESSAGE_SCHEMA)
    )
    assert column(candidates_df, "reason", by="source_id") == [
        reason for _, reason in scenarios
    ]
    minimal_candidate_df = candidates_df.filter("source_id = 0")
    defaults_df = minimal_candidate_df.select(
        "account_id", "amount", "score", "risk_level", "rules_triggered"
    )
    assert tuple(defaults_df.first()) == ("UNKNOWN", 0, 0, "MEDIUM", [])
