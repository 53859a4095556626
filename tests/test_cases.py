import random
from datetime import date

import pytest

from riskloom.operators import case_review, case_updates
from riskloom.schemas import CASE_UPDATE_SCHEMA, CASE_SCHEMA
from tests.builders import NOON, timestamp_at, case, make_df, update
from tests.comparison import assert_same_rows, column, collect_rows

DAY = 86_400


def test_status_is_validated_before_case_id(spark):
    updates = [
        update(1, "A", "OPEN", 0),
        update(1, "A", "OPEN", 0),
        update(2, "a ", "OPEN", 0),
        update(3, "nobody", "open", 0),
        update(4, "a", None, 0),
    ]
    cases_df = make_df(spark, CASE_SCHEMA, [case("a")])
    classified_df = case_updates.classify_updates(
        make_df(spark, CASE_UPDATE_SCHEMA, updates), cases_df
    )
    expected = ["accepted", "unknown_case", "invalid_status", "invalid_status"]
    assert column(classified_df, "outcome", by="update_id") == expected


def test_empty_note_overwrites_but_null_note_does_not(spark):
    cases_df = make_df(
        spark, CASE_SCHEMA, [case(case_id, analyst_notes="stored") for case_id in "abc"]
    )
    updates = [
        update(1, "a", "CLOSED_FRAUD", 20),
        update(2, "a", "INVESTIGATING", 10, "older"),
        update(3, "b", "CLOSED_FRAUD", 10, "first"),
        update(4, "b", "OPEN", 10, ""),
        update(5, "c", "DONE", 10, "refused"),
    ]
    merged_df = case_updates.apply_updates(
        cases_df, make_df(spark, CASE_UPDATE_SCHEMA, updates)
    )
    rows = collect_rows(
        merged_df.orderBy("case_id").select("status", "analyst_notes", "updated_at")
    )
    assert [tuple(row.values()) for row in rows] == [
        ("CLOSED_FRAUD", "older", timestamp_at(20)),
        ("OPEN", "", timestamp_at(10)),
        ("OPEN", "stored", NOON),
    ]


def test_apply_updates_is_order_independent_and_idempotent(spark):
    rng = random.Random(1)
    cases_df = make_df(
        spark,
        CASE_SCHEMA,
        [case(case_id, updated_at=timestamp_at(99)) for case_id in "abcdef"],
    )
    statuses = case_updates.STATUSES
    notes = [None, None, "", "x", "y"]
    updates = [
        update(n, rng.choice("abcdef"), rng.choice(statuses), n % 4, rng.choice(notes))
        for n in rng.sample(range(24), 24)
    ]
    incremental_df = cases_df
    for batch in (updates[:8], updates[16:], updates[4:20]):
        incremental_df = case_updates.apply_updates(
            incremental_df, make_df(spark, CASE_UPDATE_SCHEMA, batch)
        )
    single_batch_df = case_updates.apply_updates(
        cases_df, make_df(spark, CASE_UPDATE_SCHEMA, updates)
    )
    assert_same_rows(incremental_df, single_batch_df)


def test_status_history_handles_skewed_updates(spark, tiny_shards):
    rng = random.Random(0)
    cases = [
        case("busy", status=None, updated_at=None),
        case("quiet"),
        case("few", status="odd"),
    ]
    case_ids = ["busy"] * 5 + ["BUSY", "few", "unknown"]
    statuses = [*case_updates.STATUSES, "OPEN", None]
    updates = [
        update(n, rng.choice(case_ids), rng.choice(statuses), rng.randrange(-20, 20))
        for n in range(200)
    ]
    expected = []
    for case_row in cases:
        periods = [(case_row["status"], case_row["updated_at"])]
        for row in sorted(
            updates, key=lambda row: (row["requested_at"], row["update_id"])
        ):
            matches_case = row["case_id"].lower() == case_row["case_id"]
            if matches_case and row["status"] not in (None, periods[-1][0]):
                periods.append((row["status"], row["requested_at"]))
        for period_num, (status, start) in enumerate(periods, 1):
            end = periods[period_num][1] if period_num < len(periods) else None
            was_closed = (
                period_num > 1
                and periods[period_num - 2][0] in case_updates.CLOSED_STATUSES
            )
            reopened = was_closed and status in case_updates.ACTIVE_STATUSES
            expected.append(
                (case_row["case_id"], period_num, status, start, end, reopened)
            )
    redelivered_df = make_df(spark, CASE_UPDATE_SCHEMA, updates + updates[::3])
    history_df = case_updates.build_status_history(
        make_df(spark, CASE_SCHEMA, cases), redelivered_df
    )
    assert sorted(tuple(row.values()) for row in collect_rows(history_df)) == sorted(
        expected
    )


def test_backlog_fills_date_gaps_and_is_empty_without_accepted_updates(spark):
    cases_df = make_df(spark, CASE_SCHEMA, [case("a"), case("b", status=None)])
    updates = [
        update(1, "a", "INVESTIGATING", 0),
        update(2, "b", "INVESTIGATING", 2 * DAY),
    ]
    rejected_updates = [update(3, "nobody", "OPEN", 9 * DAY)]
    backlog_df = case_updates.compute_daily_backlog(
        cases_df, make_df(spark, CASE_UPDATE_SCHEMA, updates + rejected_updates)
    )
    counts = {(row.stat_date, row.status): row.cases for row in backlog_df.collect()}
    assert len(counts) == 12 and sum(counts.values()) == 4
    assert [counts[date(2025, 3, day), "INVESTIGATING"] for day in (5, 6, 7)] == [
        1,
        1,
        2,
    ]
    assert case_updates.compute_daily_backlog(
        cases_df, make_df(spark, CASE_UPDATE_SCHEMA, rejected_updates)
    ).isEmpty()


def test_pagination_has_no_overlaps_or_gaps(spark):
    created_at_by_id = {
        "d": None,
        "c": timestamp_at(5),
        "a": NOON,
        "b": NOON,
        "e": timestamp_at(-5),
    }
    cases_df = make_df(
        spark,
        CASE_SCHEMA,
        [
            case(case_id, created_at=created_at_by_id[case_id])
            for case_id in sorted(created_at_by_id)
        ],
    )
    pages = [
        case_review.paginate_cases(cases_df, "OPEN", "", 2, offset)
        for offset in (0, 2, 4, 6)
    ]
    actual = [
        (row.list_position, row.case_id) for page in pages for row in page.collect()
    ]
    assert actual == list(enumerate(created_at_by_id, 1))


@pytest.mark.parametrize("page", [{"limit": 0}, {"limit": 101}, {"offset": -1}])
def test_rejects_invalid_pagination_params(spark, page):
    with pytest.raises(ValueError):
        case_review.paginate_cases(make_df(spark, CASE_SCHEMA, []), **page)


def test_filters_are_optional_and_match_exactly(spark):
    cases_df = make_df(
        spark,
        CASE_SCHEMA,
        [case("a"), case("b", status="open"), case("c", risk_level=None)],
    )
    assert case_review.filter_cases(cases_df, "", None).count() == 3
    assert column(
        case_review.filter_cases(cases_df, "OPEN", "LOW"), "case_id", by="case_id"
    ) == ["a"]
    assert case_review.find_case(cases_df, "B").count() == 1
    assert case_review.find_case(cases_df, "z").isEmpty()
