import json

import pytest

from riskloom.operators.features import amount_zscore
from riskloom.operators.signals import with_time_features
from riskloom.policy import Policy, Rule
from riskloom.schemas import ACCOUNT_STATE_SCHEMA, REQUEST_SCHEMA
from tests.builders import MADRID, PARIS, make_df, make_request
from tests.comparison import column

NULL_LOCATION = {"latitude": None, "longitude": None}
TRAVEL = "P1_IMPOSSIBLE_TRAVEL"
NIGHT = "P2_NIGHT_TRANSACTION"
ROUND = "P3_ROUND_AMOUNT"
NEW_MERCHANT = "P2_NEW_MERCHANT_HIGH_AMOUNT"
RISKY_MCC = "P2_HIGH_RISK_MCC"
HIGH_RISK_PURCHASE = {
    "amount": 2500.0,
    "new_merchant_flag": True,
    "merchant_mcc": "7995",
}

# Each entry is (one account's requests, expected rule score, expected rules) for the last request.
SCENARIOS = {
    "nothing fires": ([{}], 0.0, []),
    "sanctions hide the rest": (
        [{"country_destination": "ir", "amount": 60_000.0}],
        1.0,
        ["P0_SANCTIONED_COUNTRY"],
    ),
    "padded or origin country": (
        [{"country_destination": " IR", "country_origin": "IR"}],
        0.0,
        [],
    ),
    "over the limit": ([{"amount": 50_000.01}], 0.97, ["P0_AMOUNT_LIMIT"]),
    "on the limit": ([{"amount": 50_000.0}], 0.05, [ROUND]),
    "eleventh of a run": ([{"seconds": 3540 * n} for n in range(11)], 0.0, []),
    "twelfth of a run": (
        [{"seconds": 3540 * n} for n in range(12)],
        0.4,
        ["P1_HIGH_VELOCITY"],
    ),
    "far after 119 minutes": ([{}, {"seconds": 7140, **PARIS}], 0.5, [TRAVEL]),
    "far after 120 minutes": ([{}, {"seconds": 7200, **PARIS}], 0.0, []),
    "old position and new time": (
        [{}, {"seconds": 18_000, **NULL_LOCATION}, {"seconds": 18_600, **PARIS}],
        0.5,
        [TRAVEL],
    ),
    "own latitude of 0": (
        [{}, {"seconds": 60, "latitude": 0.0, "longitude": 30.0}],
        0.0,
        [],
    ),
    "last longitude of 0": (
        [{"latitude": 51.5, "longitude": 0.0}, {"seconds": 60, **MADRID}],
        0.5,
        [TRAVEL],
    ),
    "new merchant at 2000": (
        [{"new_merchant_flag": True, "amount": 2000.0}],
        0.05,
        [ROUND],
    ),
    "new merchant above": (
        [{"new_merchant_flag": True, "amount": 2000.01}],
        0.25,
        [NEW_MERCHANT],
    ),
    "risky category at 500": (
        [{"merchant_mcc": "5912", "amount": 500.0}],
        0.05,
        [ROUND],
    ),
    "risky category above": (
        [{"merchant_mcc": "5912", "amount": 500.01}],
        0.2,
        [RISKY_MCC],
    ),
    "before the night": ([{"amount": 600.0, "timestamp": "2025-01-01T00:59"}], 0.0, []),
    "night starts": (
        [{"amount": 600.0, "timestamp": "2025-01-01T01:00"}],
        0.15,
        [NIGHT],
    ),
    "night ends": ([{"amount": 600.0, "timestamp": "2025-01-01T05:59"}], 0.15, [NIGHT]),
    "after the night": ([{"amount": 600.0, "timestamp": "2025-01-01T06:00"}], 0.0, []),
    "exact sum": (
        [{}, {**PARIS, **HIGH_RISK_PURCHASE}],
        0.95,
        [TRAVEL, NEW_MERCHANT, RISKY_MCC],
    ),
    "capped sum": (
        [
            {},
            {
                **PARIS,
                **HIGH_RISK_PURCHASE,
                "amount": 5000.0,
                "timestamp": "2025-01-01 03:00",
            },
        ],
        1.0,
        [TRAVEL, NEW_MERCHANT, RISKY_MCC, NIGHT, ROUND],
    ),
}


def test_time_features_use_local_time_or_fall_back_when_invalid(spark):
    valid_timestamps = {
        "2024-01-06T03:00:00+09:00": (3, 5, 1),
        "2024-02-29": (0, 3, 0),
        "2024-01-07 23:59:59.123456789Z": (23, 6, 1),
        "2024-01-08T04:30-05:00": (4, 0, 0),
    }
    invalid_timestamps = [
        None,
        "",
        "now",
        "2024",
        "2023-02-29",
        "0000-01-01",
        "2024-01-06T24:00",
    ]
    invalid_timestamps += [
        " 2024-01-06",
        "2024-01-06\n",
        "2024-01-06T03",
        "2024-01-06T03:00:60",
    ]
    expected = [(*features, False) for features in valid_timestamps.values()] + [
        (12, 2, 0, True)
    ] * len(invalid_timestamps)
    requests = [
        make_request(n, timestamp=timestamp)
        for n, timestamp in enumerate([*valid_timestamps, *invalid_timestamps])
    ]
    features_df = with_time_features(make_df(spark, REQUEST_SCHEMA, requests)).orderBy(
        "request_id"
    )
    rows = features_df.select(
        "hour", "day_of_week", "is_weekend", "used_fallback"
    ).collect()
    assert [tuple(row) for row in rows] == expected


def test_amount_zscore(spark):
    pairs = [
        (100.0, 160.0),
        (2.0, 5.0),
        (100.0, 1e3),
        (None, 9.0),
        (0.0, 9.0),
        (-4.0, -90.0),
    ]
    rows = [
        {"id": n, "avg_amount_30d": avg, "amount": amount}
        for n, (avg, amount) in enumerate(pairs)
    ]
    amounts_df = make_df(spark, dict.fromkeys(rows[0], "double"), rows)
    assert column(amounts_df.withColumn("z", amount_zscore()), "z", by="id") == [
        2,
        3,
        10,
        0,
        0,
        -5,
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Rule("no blanks", "true", 1),
        lambda: Rule("HEAVY", "true", 101),
        lambda: Policy(rules=()),
        lambda: Policy(review_from=0.8),
    ],
)
def test_rejects_invalid_rules_and_policies(build):
    with pytest.raises(ValueError):
        build()
