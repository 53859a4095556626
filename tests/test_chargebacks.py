"""Tests for chargeback outcomes, rule backtests and merchant analysis, using synthetic notices."""

from decimal import Decimal
from functools import partial

from riskloom.jobs.chargebacks import backtest_outcomes
from riskloom.operators.chargebacks import (
    find_common_points_of_purchase,
    dispute_outcomes,
)
from riskloom.schemas import CHARGEBACK_SCHEMA, REQUEST_SCHEMA
from riskloom.streaming.chargebacks import stream_chargebacks
from tests.builders import timestamp_at, append_parquet_file, make_df, make_request
from tests.comparison import column

DAY = 86_400


def make_chargeback(
    notice_id: int, transaction_id: str, outcome: str | None, day: float = 30, loss=None
):
    values = (
        notice_id,
        timestamp_at(day * DAY),
        transaction_id,
        outcome,
        loss and Decimal(loss),
    )
    return dict(zip(CHARGEBACK_SCHEMA, values, strict=True))


def test_joins_out_of_order_notices_and_requests_across_restarts(
    spark, tmp_path, output, interrupt
):
    notices_dir = tmp_path / "notices"
    requests_dir = tmp_path / "requests"
    run = partial(
        stream_chargebacks, spark, str(notices_dir), str(requests_dir), output
    )
    first_batch = [
        make_chargeback(1, "t1", "NOT_FRAUD", 9),
        make_chargeback(2, "t2", "FRAUD", 1),
        make_chargeback(3, "t1", "fraud"),
    ]
    append_parquet_file(notices_dir, CHARGEBACK_SCHEMA, first_batch)
    append_parquet_file(
        requests_dir, REQUEST_SCHEMA, [make_request(1), make_request(3)]
    )
    assert column(run().outcomes.read(), "request_id", by="transaction_id") == [1, None]

    second_batch = [
        make_chargeback(4, "t1", "FRAUD", 2, "5"),
        make_chargeback(5, "t3", "PENDING"),
        make_chargeback(6, "T3", "FRAUD"),
    ]
    append_parquet_file(notices_dir, CHARGEBACK_SCHEMA, first_batch + second_batch)
    append_parquet_file(
        requests_dir,
        REQUEST_SCHEMA,
        [make_request(2, 1.5 * DAY), make_request(4, -DAY, transaction_id="t1")],
    )
    interrupt("dispute_outcomes", run)
    tracker = run()
    columns = (
        "outcome",
        "loss_eur",
        "notices",
        "overturned",
        "request_id",
        "days_to_notice",
    )
    outcomes_df = tracker.outcomes.read().orderBy("transaction_id").select(*columns)
    assert [tuple(row) for row in outcomes_df.collect()] == [
        ("FRAUD", None, 1, False, None, None),
        ("NOT_FRAUD", None, 2, True, 4, 3.0),
        ("FRAUD", None, 1, False, 2, -0.5),
        ("PENDING", None, 1, False, 3, 30.0),
    ]
    assert column(tracker.invalid.read(), "reason", by="notice_id") == [
        "unknown_outcome"
    ]


def test_backtest_uses_earliest_request_per_payment(spark, tmp_path, output, models):
    large_requests = [
        make_request(request_id, amount=60_000.0) for request_id in (1, 2, 3)
    ]
    rows = [
        *large_requests,
        make_request(4),
        make_request(5, 9, transaction_id="t4", amount=60_000.0),
        make_request(6),
    ]
    outcomes = [("t1", "FRAUD", "100"), ("t2", "PENDING", "1"), ("t4", "FRAUD", "-2.5")]
    outcomes += [("t6", "NOT_FRAUD", "9"), ("unknown", "FRAUD", "7")]
    notices = [
        make_chargeback(n, transaction_id, outcome, loss=loss)
        for n, (transaction_id, outcome, loss) in enumerate(outcomes)
    ]
    input_paths = append_parquet_file(
        tmp_path / "in", REQUEST_SCHEMA, rows
    ), append_parquet_file(tmp_path / "n", CHARGEBACK_SCHEMA, notices)
    backtest = backtest_outcomes(spark, *input_paths, models, output)
    results = {row[0]: row[1:] for row in backtest.detector_results.collect()}
    assert (
        results["amount_limit"]
        == results["blocked"]
        == (1, 1, 1, 1, 100, -2.5, 0.5, 0.5)
    )
    assert (
        results["round_amount"] == (0, 2, 0, 2, 0, 97.5, None, 0.0)
        and len(results) == 10
    )
    assert (
        tuple(backtest.unmatched_fraud.first()) == (1, 7)
        and backtest.payments.count() == 5
    )


def test_common_points_of_purchase_use_14_day_lookback_from_first_fraud(spark):
    purchases = [
        ("a", "too early", -14 * DAY - 1),
        ("a", "leak", -14 * DAY),
        ("a", "leak", -5),
        ("b", "leak", -5),
        ("a", "cashing", 0),
        ("a", "cashing", 60),
    ]
    rows = [
        make_request(request_id, seconds, account_id=account, merchant_id=merchant)
        for request_id, (account, merchant, seconds) in enumerate(purchases)
    ]
    requests_df = make_df(spark, REQUEST_SCHEMA, rows)
    chargebacks_df = make_df(
        spark,
        CHARGEBACK_SCHEMA,
        [make_chargeback(n, f"t{n}", "FRAUD", loss="10") for n in (4, 5)],
    )
    merchants_df = find_common_points_of_purchase(
        requests_df, dispute_outcomes(chargebacks_df, requests_df)
    )
    assert sorted(map(tuple, merchants_df.collect())) == [
        ("cashing", 1, 0, 0, 0.0, 0.0),
        ("leak", 2, 1, 20, 0.5, 2.0),
        ("too early", 1, 0, 0, 0.0, 0.0),
    ]
