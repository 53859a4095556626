import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from riskloom.functions.histograms import SCORE_HISTOGRAM
from riskloom.jobs.reporting import create_stats_view
from riskloom.operators import case_review, dashboard, log_reports, window_metrics
from riskloom.operators.investigation import (
    ENTITY_COLUMNS,
    find_device_linked_groups,
    find_heavy_hitters,
)
from riskloom.plans import decisions, investigation
from riskloom.schemas import (
    CASE_SCHEMA,
    DECISION_SCHEMA,
    REQUEST_SCHEMA,
    SCORED_EVENT_SCHEMA,
)
from riskloom.sources.inputs import load
from tests.brute_force import find_connected_components
from tests.builders import timestamp_at, case, make_event, make_df, logged, make_request
from tests.comparison import assert_same_rows, column, collect_rows


def test_summaries_handle_empty_input(spark):
    log_df, events_df, cases_df = (
        make_df(spark, schema, [])
        for schema in (DECISION_SCHEMA, SCORED_EVENT_SCHEMA, CASE_SCHEMA)
    )
    assert tuple(log_reports.compute_summary_stats(log_df).first()) == (
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        0,
    )
    assert tuple(case_review.summarize_cases(cases_df).first()) == (*[0] * 7, None)
    assert tuple(dashboard.summarize_recent_events(events_df).first()) == (0,) * 9
    histogram_df = dashboard.build_cumulative_histogram(events_df, SCORE_HISTOGRAM)
    assert column(histogram_df, "cumulative_count", by="bucket_no") == [0] * 12
    assert dashboard.replay_decision_chart(events_df).isEmpty()
    assert find_heavy_hitters(make_df(spark, REQUEST_SCHEMA, [])).isEmpty()


def test_means_avoid_double_rounding(spark):
    # The mean is 0.0000499975; rounding it to eight decimal places first would yield 0.0001.
    scores_df = spark.range(20_001).selectExpr(
        "CAST(if(id = 0, 1, 0) AS decimal(5, 4)) AS score"
    )
    cases_df = scores_df.withColumns({"status": lit("OPEN"), "decision": lit("BLOCK")})
    assert case_review.summarize_cases(cases_df).first()["avg_score"] == 0
    tie_df = make_df(
        spark,
        CASE_SCHEMA,
        [case("a", score=Decimal("-0.0001")), case("b", score=Decimal(0))],
    )
    assert case_review.summarize_cases(tie_df).first()["avg_score"] == Decimal(
        "-0.0001"
    )


def test_stats_view_last_hour_count_excludes_lower_bound(spark):
    rows = [logged(1, -3600), logged(2, -3599), logged(3), logged(4, created_at=None)]
    create_stats_view(make_df(spark, DECISION_SCHEMA, rows), "stats")
    assert tuple(
        spark.sql("SELECT total_transactions, txn_last_hour FROM stats").first()
    ) == (4, 2)


def test_decision_report_formatting(spark):
    scenarios = [
        ("1234.50", "0.3499", 59.9, ("€1234,50", 35, "green", "59s")),
        ("-12345.00", "0.3500", 60, ("€-12.345,00", 35, "orange", "1m")),
        ("-0.05", "0.6950", 3599, ("€-0,05", 70, "orange", "59m")),
        (
            "9999999999999.99",
            "0.7000",
            1_080_000,
            ("€9.999.999.999.999,99", 70, "red", "300h"),
        ),
    ]
    rows = [
        logged(n, -age, amount=Decimal(amount), score=Decimal(score))
        for n, (amount, score, age, _) in enumerate(scenarios)
    ]
    report_df = log_reports.format_decision_report(
        make_df(spark, DECISION_SCHEMA, rows), as_of=lit(timestamp_at(0))
    )
    sorted_df = report_df.orderBy("decision_id")
    formatted_df = sorted_df.select(
        "amount_text", "score_pct", "score_band", "age_text"
    )
    assert [tuple(row) for row in formatted_df.collect()] == [
        scenario[-1] for scenario in scenarios
    ]


def test_bucket_quantiles_and_bands(spark):
    rows = [
        make_event(n, raw_score=score, processing_time_ms=600.0)
        for n, score in enumerate((0.05, 0.1, 0.15, 0.95))
    ]
    events_df = make_df(spark, SCORED_EVENT_SCHEMA, rows)
    windows = collect_rows(window_metrics.SCORE_QUANTILES.over(events_df))
    assert sorted(row["window_end"] for row in windows) == [
        timestamp_at(15 * n) for n in range(1, 21)
    ]
    assert (windows[0]["p50"], windows[0]["p90"]) == pytest.approx((0.1, 0.96))
    metrics = window_metrics.DASHBOARD_METRIC.over(events_df).first()
    assert (metrics.latency_p50_ms, metrics.p50_band, metrics.block_rate_band) == (
        500,
        "red",
        "green",
    )
    null_latency_df = make_df(
        spark, SCORED_EVENT_SCHEMA, [make_event(1, processing_time_ms=None)]
    )
    assert (
        window_metrics.DASHBOARD_METRIC.over(null_latency_df).first().p99_band is None
    )


def test_decision_chart_matches_simulated_polling_with_buffer_overflow(
    spark, tiny_shards
):
    rng = random.Random(0)
    decision_names = ("approve", "review", "block")
    seconds = [rng.choice([20, 20.5, rng.randrange(200)]) for _ in range(150)]
    decision_values = [name.upper() for name in (*decision_names, "odd")]
    rows = [
        make_event(n, s, decision=rng.choice(decision_values))
        for n, s in enumerate(seconds)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row["scored_at"], row["event_id"]))
    poll_times, expected, previous_counts = (
        sorted({-(-s // 2) * 2 for s in seconds}),
        [],
        Counter(),
    )
    for poll_time in poll_times:
        seen_decisions = [
            row["decision"].lower()
            for row in sorted_rows
            if row["scored_at"] <= timestamp_at(poll_time)
        ]
        counts = Counter(seen_decisions[-10:])
        expected.append(
            {
                "poll_at": timestamp_at(poll_time),
                **{name: counts[name] for name in decision_names},
                **{
                    f"{name}_delta": counts[name] - previous_counts[name]
                    for name in decision_names
                },
                "on_chart": poll_times[-1] - poll_time < 120,
            }
        )
        previous_counts = counts
    chart_df = dashboard.replay_decision_chart(
        make_df(spark, SCORED_EVENT_SCHEMA, rows), buffer=10
    )
    assert_same_rows(chart_df, expected)


def test_mean_latency_includes_extreme_values(spark):
    rows = [
        make_event(1, processing_time_ms=1e21),
        make_event(2),
        make_event(3, processing_time_ms=None),
    ]
    summary_df = dashboard.summarize_recent_events(
        make_df(spark, SCORED_EVENT_SCHEMA, rows)
    )
    assert summary_df.first().avg_latency_ms == 5e20


def test_feed_poll_excludes_seen_transactions(spark):
    events_df = make_df(
        spark, SCORED_EVENT_SCHEMA, [make_event(n, n) for n in range(9)]
    )
    seen_df = events_df.filter("event_id = 7").select("transaction_id")
    unseen_df = dashboard.get_unseen_decisions(events_df, seen_df)
    assert column(unseen_df, "event_id", by="feed_position") == [8, 6, 5, 4, 3]


def test_approx_percentiles_are_within_rank_error(spark, medium_data):
    values_by_group = defaultdict(list)
    for row in collect_rows(load(spark, medium_data, "fraud_decisions")):
        for measure in ("score", "processing_time_ms"):
            if row[measure] is not None:
                values_by_group[row["model_version"] or "unknown", measure].append(
                    float(row[measure])
                )
    estimates = collect_rows(
        decisions.approx_score_latency_percentiles(spark, medium_data)
    )
    assert len(estimates) == 4 * len(values_by_group)
    for row in estimates:
        sorted_values = sorted(values_by_group[row["model_version"], row["measure"]])
        quantile = row["percentile"] / 100
        assert row["samples"] == len(sorted_values)
        assert (
            bisect_left(sorted_values, row["estimate"])
            <= (quantile + 0.002) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, row["estimate"])
            >= (quantile - 0.002) * len(sorted_values) - 1
        )


def test_approx_distinct_accounts_are_within_tolerance_and_include_empty_id(
    spark, medium_data
):
    edge_cases_df = make_df(
        spark, DECISION_SCHEMA, [logged(1, account_id=""), logged(2, created_at=None)]
    )
    assert column(
        log_reports.estimate_distinct_accounts(edge_cases_df), "accounts", by="decision"
    ) == [1]
    accounts_by_group = defaultdict(set)
    for row in collect_rows(
        load(spark, medium_data, "fraud_decisions").dropna(subset="created_at")
    ):
        accounts_by_group[row["created_at"].date(), row["decision"]].add(
            row["account_id"]
        )
    estimates = collect_rows(decisions.approx_distinct_accounts(spark, medium_data))
    assert len(estimates) == len(accounts_by_group)
    for row in estimates:
        daily_accounts = [
            accounts_by_group[row["stat_date"] - timedelta(days_ago), row["decision"]]
            for days_ago in range(7)
        ]
        assert row["accounts"] == pytest.approx(len(daily_accounts[0]), rel=0.05, abs=2)
        assert row["accounts_7d"] == pytest.approx(
            len(set().union(*daily_accounts)), rel=0.05, abs=2
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 300_000
    requests_df = spark.range(num_rows).selectExpr(
        "string(if(id % 3 = 0, -1, id)) AS account_id",
        "if(id % 400 = 0, '', string(if(id % 1100 = 1, -1, id))) AS merchant_id",
        "if(id % 2 = 0, NULL, string(id)) AS device_id",
    )
    estimates = {
        (row.kind, row.entity_id): row.estimate
        for row in find_heavy_hitters(requests_df).collect()
    }
    assert estimates == pytest.approx(
        {("account", "-1"): num_rows / 3, ("merchant", ""): 750}, abs=300
    )


def test_heavy_hitters_in_request_history(spark, medium_data):
    rows = collect_rows(load(spark, medium_data, "txn_requests"))
    exact_counts = Counter(
        (kind, row[name]) for row in rows for kind, name in ENTITY_COLUMNS.items()
    )
    heavy_hitters = investigation.approx_heavy_hitters(spark, medium_data).collect()
    estimates = {(row.kind, row.entity_id): row.estimate for row in heavy_hitters}
    error_bound = len(rows) / 1000
    assert all(
        key in estimates
        for key, n in exact_counts.items()
        if n > 2 * error_bound and key[1] is not None
    )
    assert all(
        exact_counts[key] >= error_bound >= abs(exact_counts[key] - n)
        for key, n in estimates.items()
    )


def test_null_and_empty_device_ids_do_not_link_accounts(spark):
    account_devices = [
        ("b", "1"),
        ("B", "1"),
        ("B", "2"),
        ("c", "2"),
        ("d", ""),
        ("e", ""),
        ("f", None),
    ]
    requests = [
        make_request(n, account_id=a, device_id=device)
        for n, (a, device) in enumerate(account_devices)
    ]
    cases = [case(a, account_id=a, status="CLOSED_FRAUD") for a in "bcz"]
    cases.append(case("d", account_id="d"))
    groups_df = find_device_linked_groups(
        make_df(spark, REQUEST_SCHEMA, requests), make_df(spark, CASE_SCHEMA, cases)
    )
    expected = [(a, "B", 3, 2) for a in "Bbc"] + [(a, a, 1, 0) for a in "def"]
    assert sorted(map(tuple, groups_df.collect())) == expected


def test_linked_accounts_match_brute_force_connected_components(spark, medium_data):
    account_devices = set(
        load(spark, medium_data, "txn_requests")
        .select("account_id", "device_id")
        .collect()
    )
    edges = [
        (account, (device,) if device else account)
        for account, device in account_devices
    ]
    confirmed_fraud_df = load(spark, medium_data, "fraud_cases").filter(
        "status = 'CLOSED_FRAUD'"
    )
    fraud_counts = Counter(
        row["account_id"] for row in collect_rows(confirmed_fraud_df)
    )
    expected = []
    for component in find_connected_components(edges):
        accounts = [vertex for vertex in component if isinstance(vertex, str)]
        group_stats = (
            min(accounts),
            len(accounts),
            sum(fraud_counts[account] for account in accounts),
        )
        expected += [(account, *group_stats) for account in accounts]
    groups_df = investigation.device_linked_accounts(spark, medium_data)
    assert sorted(map(tuple, groups_df.collect())) == sorted(expected)
