"""Trailing 1-hour and 30-day aggregates per request.

A sliding range frame re-aggregates the whole frame for every row and needs all of an account's
rows in one task. Instead, each request emits a positive delta at its own timestamp and a negative
delta one window later. The trailing aggregate is then a running sum, which is linear in the row
count and can be sharded.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit, unix_micros

from riskloom.functions.clock import DAY_US, HOUR_US
from riskloom.operators.skew import OrderedShards
from riskloom.schemas import ACCOUNT_STATE_SCHEMA

AVERAGE_WINDOW_US = 30 * DAY_US

# Extreme amounts are scaled down before summing to prevent overflow.
_IS_EXTREME_AMOUNT = "amount >= 1e18 OR amount <= -1e18"
_EXTREME_SCALE_FACTOR = "pow(2, 64)"

_DELTA_ORDER = ("_at", "_phase", "request_id")


def _compute_trailing_sums(
    requests: DataFrame,
    window_us: int,
    sum_exprs: Mapping[str, str],
    sees_same_instant: bool,
) -> DataFrame:
    """Sum each expression per ``request_id`` over the account's requests in the preceding window.

    If ``sees_same_instant`` is true, requests with the same timestamp and a lower ID are included.
    """

    def build_delta_sql(offset_us: int, phase: int, sign: str | None) -> str:
        delta_fields = ", ".join(
            f"{sign + name if sign else 'NULL'} AS {name}" for name in sum_exprs
        )
        return f"struct(_received_us + {offset_us}L AS _at, {phase} AS _phase, {delta_fields})"

    # At each timestamp, totals are read in phase 0, before the phase 1 deltas are applied.
    entry_deltas = (
        [build_delta_sql(0, 0, "+")]
        if sees_same_instant
        else [build_delta_sql(0, 0, None), build_delta_sql(0, 1, "+")]
    )
    expiry_delta = build_delta_sql(window_us, 1, "-")
    passthrough_cols = ("account_id", "request_id", "amount")
    deltas = requests.selectExpr(
        *passthrough_cols,
        "unix_micros(received_at) AS _received_us",
        *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
    ).selectExpr(
        *passthrough_cols, f"inline(array({', '.join(entry_deltas)}, {expiry_delta}))"
    )
    shards = OrderedShards.plan(deltas, ["account_id"], _DELTA_ORDER)
    totals = shards.look_back(deltas, sums={name: name for name in sum_exprs})
    return totals.filter("_phase = 0").select("request_id", "amount", *sum_exprs)


def compute_trailing_hour_counts(requests: DataFrame) -> DataFrame:
    """Compute ``hour_count`` per ``request_id``: the account's prior requests in the last hour."""
    return _compute_trailing_sums(
        requests, HOUR_US, {"hour_count": "1"}, sees_same_instant=True
    )


def _compute_extreme_amount_sums(
    requests: DataFrame, extreme_requests: DataFrame
) -> DataFrame:
    """Compute the scaled trailing 30-day sum of extreme amounts per request of affected accounts.

    Time is bucketed into 30-day blocks. Each request's window is a prefix sum of its own block
    plus a suffix sum of the previous block, so no subtraction is needed.
    """

    def expand_scan_directions(
        df: DataFrame, lookback_us: int, phases: tuple, value_sql: str
    ) -> DataFrame:
        stack_args = f"1, _us, {phases[0]}, -1, _us - {lookback_us}, {phases[1]}"
        timestamped = df.selectExpr("*", "unix_micros(received_at) AS _us")
        return timestamped.selectExpr(
            "*", f"stack(2, {stack_args}) AS (_way, _time, _phase)"
        ).selectExpr(
            "account_id",
            "request_id",
            f"_time - pmod(_time, {AVERAGE_WINDOW_US}) AS _block",
            "_way",
            "_way * _time AS _at",
            "_phase",
            f"{value_sql} AS _extreme",
        )

    # The window excludes amounts at the request's own timestamp but includes those exactly 30 days old.
    affected_requests = requests.join(extreme_requests, "account_id", "left_semi")
    probe_rows = expand_scan_directions(
        affected_requests, AVERAGE_WINDOW_US, (0, 1), "double(NULL)"
    )
    amount_rows = expand_scan_directions(
        extreme_requests, 0, (1, 0), f"amount / {_EXTREME_SCALE_FACTOR}"
    )
    deltas = probe_rows.withColumn("_reads", lit(True)).unionByName(amount_rows, True)
    shards = OrderedShards.plan(deltas, ["account_id", "_block", "_way"], _DELTA_ORDER)
    totals = shards.look_back(deltas, sums={"_extreme": "_extreme"}).filter("_reads")
    return totals.groupBy("request_id").agg(F.sum("_extreme").alias("_extreme"))


def compute_trailing_averages(requests: DataFrame) -> DataFrame:
    """Compute the account's trailing 30-day request count and mean amount per ``request_id``.

    Amounts are summed as decimals so that expired amounts leave no rounding error. Residuals
    beyond eight decimal places are summed separately, as are the rare amounts too large for the
    decimal type.
    """
    decimal_sql = f"CAST(if({_IS_EXTREME_AMOUNT}, 0, amount) AS decimal(26, 8))"
    residual_sql = f"if({_IS_EXTREME_AMOUNT}, 0, amount - double({decimal_sql}))"
    sum_exprs = {
        "history_count": "1",
        "_fixed": decimal_sql,
        "_rest": residual_sql,
        "_rests": f"int({residual_sql} != 0)",
    }
    totals = _compute_trailing_sums(
        requests, AVERAGE_WINDOW_US, sum_exprs, sees_same_instant=False
    )
    mean_sql = "try_divide(double(_fixed) + if(_rests > 0, _rest, 0), history_count)"
    if not (extreme_requests := requests.filter(_IS_EXTREME_AMOUNT)).isEmpty():
        totals = totals.join(
            _compute_extreme_amount_sums(requests, extreme_requests),
            "request_id",
            "left",
        )
        mean_sql += f" + coalesce(try_divide(_extreme, history_count), 0) * {_EXTREME_SCALE_FACTOR}"
    return totals.selectExpr(
        "request_id", "amount", "history_count", f"{mean_sql} AS avg_amount_30d"
    )


def refresh_averages(states: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the state table with averages recomputed over the 30 days up to the latest request.

    Accounts with no requests in that window keep their average, and new accounts are inserted.
    ``recent_requests``, ``previous_average`` and ``is_new`` describe what changed.
    """
    window_start_us = (
        requests.selectExpr("max(unix_micros(received_at))").scalar()
        - AVERAGE_WINDOW_US
    )
    recent_stats = (
        requests.filter(unix_micros("received_at") >= window_start_us)
        .groupBy("account_id")
        .agg(
            count("*").alias("recent_requests"), avg("amount").alias("_recent_average")
        )
    )
    stored_states = states.selectExpr(*ACCOUNT_STATE_SCHEMA, "true AS _stored")
    merged = stored_states.join(recent_stats, "account_id", "full")
    return merged.withColumns(
        {
            "recent_requests": coalesce("recent_requests", lit(0)),
            "previous_average": col("avg_amount_30d"),
            "avg_amount_30d": coalesce("_recent_average", "avg_amount_30d"),
            "is_new": isnull("_stored"),
        }
    ).select(*ACCOUNT_STATE_SCHEMA, "recent_requests", "previous_average", "is_new")
