"""Validate and apply analyst case updates, and derive the case status history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    lower,
    sequence,
    when,
)

from riskloom.functions.clock import utc_date
from riskloom.operators.skew import OrderedShards, lookup
from riskloom.schemas import CASE_UPDATE_SCHEMA
from riskloom.session import materialize

ACTIVE_STATUSES = ("OPEN", "INVESTIGATING")
CLOSED_STATUSES = ("CLOSED_FRAUD", "CLOSED_FALSE_POSITIVE")
STATUSES = (*ACTIVE_STATUSES, *CLOSED_STATUSES)

ACCEPTED = "accepted"

# Identifies the update that last set a case's status or notes; null until an update sets them.
UPDATE_VERSION_SCHEMA = dict.fromkeys(
    ("status_from", "notes_from"), "struct<requested_at: timestamp, update_id: bigint>"
)

_UPDATE_ORDER = "struct(requested_at, update_id)"

_STORED, _UPDATE, _END = range(3)
_TIMELINE_ORDER = ("_part", "_at", "update_id")


def classify_updates(updates: DataFrame, cases: DataFrame) -> DataFrame:
    """Deduplicate redelivered updates and add a validation ``outcome`` to each.

    In order of precedence, the outcome is ``invalid_status``, ``unknown_case`` or ``accepted``.
    Case ids are lowercased before matching, and all status transitions are allowed.
    """
    keyed_updates = updates.select(
        *CASE_UPDATE_SCHEMA, lower("case_id").alias("_case_key")
    )
    case_keys = cases.selectExpr("case_id AS _case_key", "true AS _is_stored")
    outcome = (
        when(col("status").isin(*STATUSES) & col("_is_stored"), ACCEPTED)
        .when(col("status").isin(*STATUSES), "unknown_case")
        .otherwise("invalid_status")
    )
    joined = lookup(
        keyed_updates.distinct(),
        case_keys,
        "_case_key",
        "update_id",
        key_source=keyed_updates,
    )
    return joined.select(*CASE_UPDATE_SCHEMA, outcome.alias("outcome"))


def _filter_valid_status(updates: DataFrame) -> DataFrame:
    return updates.filter(col("status").isin(*STATUSES)).withColumn(
        "case_id", lower("case_id")
    )


def with_null_update_versions(cases: DataFrame) -> DataFrame:
    """Add null ``UPDATE_VERSION_SCHEMA`` columns to cases that have never been updated."""
    return cases.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in UPDATE_VERSION_SCHEMA.items()}
    )


def apply_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply valid updates to the case table in (``requested_at``, ``update_id``) order.

    Each case takes its latest status and latest non-null note. The result includes the
    ``UPDATE_VERSION_SCHEMA`` columns, which make further updates idempotent and independent of
    arrival order. Updates are aggregated to one row per case before the join.
    """
    if not UPDATE_VERSION_SCHEMA.keys() <= set(cases.columns):
        cases = with_null_update_versions(cases)
    notes_order = f"if(analyst_notes IS NOT NULL, {_UPDATE_ORDER}, NULL)"
    latest_updates = (
        _filter_valid_status(updates)
        .groupBy("case_id")
        .agg(
            expr(f"max({_UPDATE_ORDER}) AS _status_from"),
            expr(f"max_by(status, {_UPDATE_ORDER}) AS _status"),
            expr(f"max({notes_order}) AS _notes_from"),
            expr(f"max_by(analyst_notes, {notes_order}) AS _notes"),
        )
    )

    def pick_latest(version: str, incoming: str, existing: str) -> Column:
        return expr(
            f"if(_{version} IS NULL OR _{version} <= {version}, {existing}, {incoming})"
        )

    merged = cases.join(latest_updates, "case_id", "left").withColumns(
        {
            "status": pick_latest("status_from", "_status", "status"),
            "updated_at": pick_latest(
                "status_from", "_status_from.requested_at", "updated_at"
            ),
            "analyst_notes": pick_latest("notes_from", "_notes", "analyst_notes"),
            **{
                version: greatest(version, f"_{version}")
                for version in UPDATE_VERSION_SCHEMA
            },
        }
    )
    return merged.select(*cases.columns)


def count_updates_by_status(updates: DataFrame, cases: DataFrame) -> DataFrame:
    """Count accepted ``updates`` and affected ``cases`` per target status."""
    return (
        _filter_valid_status(updates)
        .groupBy("case_id", "status")
        .agg(count_distinct("update_id").alias("updates"))
        .join(cases, "case_id", "left_semi")
        .groupBy("status")
        .agg(F.sum("updates").alias("updates"), count("*").alias("cases"))
    )


def _build_case_timelines(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Union each case's stored row, updates and end sentinel, sortable by ``_TIMELINE_ORDER``."""
    default_sort_keys = ("0L AS _at", "0L AS update_id")
    stored_rows = cases.selectExpr(
        "case_id",
        f"{_STORED} AS _part",
        *default_sort_keys,
        "status",
        "updated_at AS _since",
    )
    update_rows = _filter_valid_status(updates).selectExpr(
        "case_id",
        f"{_UPDATE}",
        "unix_micros(requested_at)",
        "update_id",
        "status",
        "requested_at",
    )
    end_rows = cases.selectExpr(
        "case_id", f"{_END}", *default_sort_keys, "NULL", "NULL"
    )
    return stored_rows.union(update_rows.distinct()).union(end_rows)


def build_status_history(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per period that a case spent in a status, flagging reopened cases.

    Each status change or end sentinel closes the previous period. Only preceding rows are needed,
    so a case with a very large number of updates can be sharded.
    """
    timelines = materialize(_build_case_timelines(cases, updates))
    shards = OrderedShards.plan(timelines, ["case_id"], _TIMELINE_ORDER)
    with_previous = shards.look_back(
        timelines,
        sums={"_stored": f"int(_part = {_STORED})"},
        latest={"_previous": "status"},
    )
    transitions = with_previous.filter(
        f"_part != {_UPDATE} OR (_stored > 0 AND NOT status <=> _previous)"
    )
    is_reopened = col("status").isin(*ACTIVE_STATUSES) & col("_previous").isin(
        *CLOSED_STATUSES
    )
    periods = shards.look_back(
        transitions.withColumn("_reopens", coalesce(is_reopened, lit(False))),
        sums={"period_no": "1"},
        latest={"_period": "struct(status, _since, _reopens)"},
    )
    return periods.filter(f"_part != {_STORED}").selectExpr(
        "case_id",
        "int(period_no) AS period_no",
        "_period.status AS status",
        "_period._since AS valid_from",
        "_since AS valid_to",
        "_period._reopens AS reopened",
    )


def compute_daily_backlog(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Count cases per status at the end of each UTC date from the first update to the last.

    Each case is reduced to date intervals with a single status. Identical intervals are aggregated
    before being exploded into dates, which avoids producing a row per case per date.
    """
    end_of_day_statuses = materialize(
        _filter_valid_status(updates)
        .groupBy("case_id", utc_date("requested_at").alias("first_date"))
        .agg(expr(f"max_by(status, {_UPDATE_ORDER}) AS status"))
        .join(cases.select("case_id", "created_at"), "case_id")
    )
    date_range = end_of_day_statuses.selectExpr(
        "min(first_date) AS first_date", "max(first_date) AS last_date"
    )
    first_date, last_date = (lit(date).cast("date") for date in date_range.first())
    next_change = lead("first_date").over(
        Window.partitionBy("case_id").orderBy("first_date")
    )
    intervals = (
        end_of_day_statuses.unionByName(
            cases.select("case_id", "status", "created_at"), True
        )
        .withColumn("last_date", coalesce(date_sub(next_change, 1), last_date))
        .groupBy(
            "status",
            coalesce("first_date", first_date).alias("first_date"),
            "last_date",
        )
        .agg(count("*").alias("cases"), F.min("created_at").alias("created_at"))
    )
    zero_counts = date_range.withColumns(
        {"status": explode(lit(list(STATUSES))), "cases": lit(0)}
    )
    return (
        intervals.unionByName(zero_counts, allowMissingColumns=True)
        .filter(col("status").isin(*STATUSES) & expr("first_date <= last_date"))
        .withColumn("stat_date", explode(sequence("first_date", "last_date")))
        .groupBy("stat_date", "status")
        .agg(
            F.sum("cases").alias("cases"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )
