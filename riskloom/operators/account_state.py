"""Per-account state: request count of the current activity run, last position and last timestamp.

This module operates on *segments*: spans of an account's history with no idle gap, described by
their first and last timestamp, request count and last position. A single request, an account's
requests in one clock hour, and its stored state are all segments. The same window logic therefore
handles both individual requests and hourly pre-aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, isnotnull, lag, lit, unix_micros

from riskloom.functions.clock import HOUR_US, MINUTE_US, floor_to
from riskloom.operators.keys import deduplicate_by_key
from riskloom.operators.skew import SHARD_COLUMN, OrderedShards
from riskloom.schemas import ACCOUNT_STATE_SCHEMA, to_ddl

# A run ends when the account has been idle for longer than this.
IDLE_TIMEOUT_US = HOUR_US

# Point-in-time snapshot of an account's state table row, just before one of its requests.
STATE_BEFORE_SCHEMA = f"struct<{to_ddl(dict(list(ACCOUNT_STATE_SCHEMA.items())[1:]))}>"

_REQUEST_ORDER = ("_first_us", "request_id")


def _request_segments(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "*",
        "unix_micros(received_at) AS _first_us",
        "unix_micros(received_at) AS _last_us",
        "1L AS _requests",
        "if(latitude != 0 AND longitude IS NOT NULL, struct(latitude lat, longitude lon), NULL)"
        " AS _position",
    )


def _stored_segments(states: DataFrame) -> DataFrame:
    # _first_us is null after the union, so these rows sort before every request of their account.
    return states.selectExpr(
        "account_id",
        "unix_micros(last_txn_ts) AS _last_us",
        "coalesce(txn_velocity_1h, 0) AS _requests",
        "struct(last_lat lat, last_lon lon) AS _position",
        "avg_amount_30d",
    )


def _hourly_segments(segments: DataFrame, *group_cols: str) -> DataFrame:
    hour = floor_to(col("_first_us"), IDLE_TIMEOUT_US).alias("_hour")
    sort_key = f"if(_position IS NOT NULL, struct({', '.join(_REQUEST_ORDER)}), NULL)"
    hourly = segments.groupBy(*group_cols, hour).agg(
        expr("min(_first_us) AS _first_us"),
        expr("max(_last_us) AS _last_us"),
        expr("count(*) AS _requests"),
        expr(f"max_by(_position, {sort_key}) AS _position"),
    )
    return hourly.drop("_hour")


def _with_state_before(
    segments: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the velocity, last timestamp, position and stored average as of each segment's start.

    ``_previous_run`` is the latest run's request count, and is the velocity if that run continues.
    """
    window_spec = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"
    )
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    continues_run = f"_first_us - _previous_us <= {IDLE_TIMEOUT_US}"
    previous_run = f"coalesce(_seen - last(if({continues_run}, NULL, _seen), true) {over_preceding}, 0)"
    with_previous = segments.selectExpr(
        "*",
        f"lag(_last_us) OVER ({window_spec}) AS _previous_us",
        f"coalesce(sum(_requests) {over_preceding}, 0) AS _seen",
        f"last(_position, true) {over_preceding} AS _previous_position",
        f"first(avg_amount_30d) {over_cumulative} AS _average",
    ).selectExpr("*", f"{previous_run} AS _previous_run")
    return with_previous.selectExpr(
        "*", f"if({continues_run}, _previous_run, 0) AS velocity"
    )


def _shard_initial_segments(
    skewed_segments: DataFrame, stored_segments: DataFrame
) -> DataFrame:
    """Return a segment summarising all prior history for each shard after an account's first."""
    hourly = _hourly_segments(skewed_segments, "account_id", SHARD_COLUMN).unionByName(
        stored_segments, True
    )
    order_cols = (SHARD_COLUMN, "_first_us")
    previous_shard = lag(SHARD_COLUMN, default=0).over(
        Window.partitionBy("account_id").orderBy(*order_cols)
    )
    return (
        _with_state_before(hourly, ["account_id"], order_cols)
        .withColumn("_opens_shard", col(SHARD_COLUMN) != previous_shard)
        .filter("_opens_shard")
        .selectExpr(
            "account_id",
            SHARD_COLUMN,
            "_previous_us AS _last_us",
            "_previous_run AS _requests",
            "_previous_position AS _position",
            "_average AS avg_amount_30d",
        )
    )


def attach_account_state(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Enrich each request with its account's state as of just before the request.

    The new columns are ``velocity`` (earlier requests in the current run), ``previous_at``,
    ``minutes_since_last``, ``last_lat``, ``last_lon``, the stored ``avg_amount_30d`` and the full
    ``state_before`` struct. An account's requests are applied on top of its stored state in
    (``received_at``, ``request_id``) order.

    Requests are shuffled once and never joined. Skewed accounts are split into shards, each
    initialised with a summary of the preceding hours.
    """
    segments = _request_segments(requests)
    shards = OrderedShards.plan(segments, ["account_id"], _REQUEST_ORDER)
    segments = shards.assign(segments)
    initial_segments = _stored_segments(states).withColumn(SHARD_COLUMN, lit(0))
    if shards.cuts:
        is_skewed = shards.is_cut()
        shard_summaries = _shard_initial_segments(
            segments.filter(is_skewed), initial_segments.filter(is_skewed)
        )
        initial_segments = initial_segments.unionByName(shard_summaries)
    history = segments.unionByName(initial_segments, allowMissingColumns=True)
    has_position = (
        "_previous_position.lat IS NOT NULL AND _previous_position.lon IS NOT NULL"
    )
    return (
        _with_state_before(history, ["account_id", SHARD_COLUMN], _REQUEST_ORDER)
        .filter("request_id IS NOT NULL")
        .selectExpr(
            *(f"`{name}`" for name in requests.columns),
            "velocity",
            "timestamp_micros(_previous_us) AS previous_at",
            f"(_first_us - _previous_us) / {MINUTE_US} AS minutes_since_last",
            f"if({has_position}, _previous_position.lat, NULL) AS last_lat",
            f"if({has_position}, _previous_position.lon, NULL) AS last_lon",
            "_average AS avg_amount_30d",
            f"""CAST(struct(
                _previous_run, _previous_position.lat, _previous_position.lon,
                timestamp_micros(_previous_us), _average) AS {STATE_BEFORE_SCHEMA}) AS state_before""",
        )
    )


def get_latest_states(requests_with_state: DataFrame) -> DataFrame:
    """Return each account's state after its latest request, derived from its ``state_before``."""
    newest_first = [desc("received_at"), desc("request_id")]
    latest = _request_segments(
        deduplicate_by_key(requests_with_state, "account_id", newest_first)
    )
    continues_run = (
        f"_first_us - unix_micros(state_before.last_txn_ts) <= {IDLE_TIMEOUT_US}"
    )
    return latest.selectExpr(
        "account_id",
        f"if({continues_run}, state_before.txn_velocity_1h, 0) + 1 AS txn_velocity_1h",
        "coalesce(_position.lat, state_before.last_lat) AS last_lat",
        "coalesce(_position.lon, state_before.last_lon) AS last_lon",
        "received_at AS last_txn_ts",
        "state_before.avg_amount_30d",
    )


def advance_account_states(
    states: DataFrame, requests: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Apply ``requests`` to the state table, setting ``change`` to inserted, updated or kept.

    With ``as_of``, the velocity of accounts that are idle by then is reset to 0. Scoring doesn't
    depend on that, as it checks the idle time itself. Requests are pre-aggregated by hour before
    the shuffle, so the work per account is bounded by the time span.
    """
    hourly = _hourly_segments(_request_segments(requests), "account_id")
    history = hourly.unionByName(_stored_segments(states), allowMissingColumns=True)
    over_account = "OVER (PARTITION BY account_id ORDER BY _first_us)"
    last_segments = (
        _with_state_before(history, ["account_id"], ["_first_us"])
        .selectExpr(
            "*",
            f"lead(_first_us) {over_account} IS NULL AS _is_last",
            f"first(_first_us) {over_account} IS NULL AS _was_stored",
        )
        .filter("_is_last")
    )
    is_active = isnotnull("_last_us")
    if as_of is not None:
        is_active &= unix_micros(as_of) - col("_last_us") <= IDLE_TIMEOUT_US
    return last_segments.withColumn("_is_active", is_active).selectExpr(
        "account_id",
        "if(_is_active, velocity + _requests, 0) AS txn_velocity_1h",
        "coalesce(_position, _previous_position).lat AS last_lat",
        "coalesce(_position, _previous_position).lon AS last_lon",
        "timestamp_micros(_last_us) AS last_txn_ts",
        "_average AS avg_amount_30d",
        "if(_first_us IS NULL, 'kept', if(_was_stored, 'updated', 'inserted')) AS change",
    )
