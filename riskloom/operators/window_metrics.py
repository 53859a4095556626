"""Sliding-window metrics over scored events.

Every metric is derived from additive counters. Events are pre-aggregated into 15-second panes,
and only the panes are exploded into the windows that cover them. Because counters are additive, a
stream can update the same metrics incrementally by merging each batch into the affected windows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    unix_micros,
)

from riskloom.functions.clock import SECOND_US, floor_to
from riskloom.functions.display import severity_band
from riskloom.functions.histograms import (
    DELAY_HISTOGRAM,
    LATENCY_HISTOGRAM,
    SCORE_HISTOGRAM,
)
from riskloom.operators.skew import OrderedShards
from riskloom.policy import BLOCK, REVIEW
from riskloom.schemas import Schema

PANE_SECONDS = 15


@dataclass(frozen=True)
class WindowMetric:
    """A sliding-window metric, defined by its window sizes, counters and derived columns.

    ``counters`` and ``last_pane_counters`` map column names to SQL predicates on an event. The
    latter count only the window's last pane, so they can be summed across successive windows.
    ``latencies`` maps column names to the aggregate (sum, min or max) applied to event latency.
    """

    window_seconds: tuple[int, ...]
    counters: Mapping[str, str]
    figures: Callable[[], dict[str, Column]]
    figure_types: Schema
    labels: tuple[str, ...] = ()
    where: str = "true"
    last_pane_counters: Mapping[str, str] = field(default_factory=dict)
    latencies: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> list[str]:
        return ["window_seconds", "window_end", *self.labels]

    @property
    def counts(self) -> list[str]:
        return [*self.counters, *self.last_pane_counters]

    @property
    def schema(self) -> Schema:
        return {
            "window_seconds": "int",
            "window_end": "timestamp",
            **dict.fromkeys(self.labels, "string"),
            **dict.fromkeys(self.counts, "bigint"),
            **dict.fromkeys(self.latencies, "double"),
            **self.figure_types,
        }

    def count_windows(self, events: DataFrame) -> DataFrame:
        """Compute the counters for every non-empty window. Window ends are exclusive.

        Each event counts once, unless ``events`` has a ``weight`` column to use instead.
        """
        pane_us = PANE_SECONDS * SECOND_US
        conditions = {**self.counters, **self.last_pane_counters}
        weight = "weight" if "weight" in events.columns else "1"
        agg_exprs = [
            f"sum(if({condition}, {weight}, 0)) AS {name}"
            for name, condition in conditions.items()
        ]
        agg_exprs += [
            f"{agg_func}(processing_time_ms) AS {name}"
            for name, agg_func in self.latencies.items()
        ]
        panes = (
            events.filter(self.where)
            .groupBy(
                floor_to(unix_micros("scored_at"), pane_us).alias("pane_us"),
                *self.labels,
            )
            .agg(*map(expr, agg_exprs))
        )
        window_panes = (
            panes.withColumn("window_seconds", explode(lit(list(self.window_seconds))))
            .selectExpr(
                "*",
                f"explode(sequence(1L, window_seconds div {PANE_SECONDS})) AS ahead",
            )
            .selectExpr(
                "window_seconds",
                f"timestamp_micros(pane_us + ahead * {pane_us}) AS window_end",
                *self.labels,
                *self.counters,
                *(
                    f"if(ahead = 1, {name}, 0) AS {name}"
                    for name in self.last_pane_counters
                ),
                *self.latencies,
            )
        )
        return self.add_up(window_panes)

    def add_up(self, partial_counts: DataFrame) -> DataFrame:
        """Merge partial aggregates that belong to the same window."""
        agg_funcs = {**dict.fromkeys(self.counts, "sum"), **self.latencies}
        aggregates = (
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in agg_funcs.items()
        )
        return partial_counts.groupBy(*self.key).agg(*aggregates)

    def over(self, events: DataFrame) -> DataFrame:
        """Compute the metric over a full table of events."""
        return self.count_windows(events).withColumns(self.figures())


_SCORING_COUNTERS = {"scorings": "true"}
_BLOCKED_COUNTERS = {"blocked": f"decision = '{BLOCK}'"}


def _build_block_rate_columns() -> dict[str, Column]:
    return {"block_rate_pct": expr("100 * blocked / scorings")}


DECISION_RATE = WindowMetric(
    window_seconds=(60,),
    labels=("decision",),
    counters=_SCORING_COUNTERS,
    figures=lambda: {"per_second": expr("scorings / window_seconds")},
    figure_types={"per_second": "double"},
)

BLOCK_RATE = WindowMetric(
    window_seconds=(300,),
    counters=_SCORING_COUNTERS | _BLOCKED_COUNTERS,
    figures=_build_block_rate_columns,
    figure_types={"block_rate_pct": "double"},
)

_SCORE_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}
SCORE_QUANTILES = WindowMetric(
    window_seconds=(300,),
    counters=_SCORING_COUNTERS | SCORE_HISTOGRAM.counters,
    figures=lambda: SCORE_HISTOGRAM.quantiles(_SCORE_PERCENTILES),
    figure_types=dict.fromkeys(_SCORE_PERCENTILES, "double"),
)

_LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
LATENCY_QUANTILES = WindowMetric(
    window_seconds=(60, 300),
    where="processing_time_ms IS NOT NULL",
    counters={"samples": "true"} | LATENCY_HISTOGRAM.counters,
    figures=lambda: LATENCY_HISTOGRAM.quantiles(_LATENCY_PERCENTILES),
    figure_types=dict.fromkeys(_LATENCY_PERCENTILES, "double"),
)


def _build_delay_columns() -> dict[str, Column]:
    """Build throughput and delay quantiles, clamped to the observed range as buckets are wide."""
    quantiles = DELAY_HISTOGRAM.quantiles(_LATENCY_PERCENTILES)
    return {
        "per_second": expr("samples / window_seconds"),
        **{
            name: least(greatest(estimate, "min_ms"), "max_ms")
            for name, estimate in quantiles.items()
        },
    }


SCORING_DELAY = WindowMetric(
    window_seconds=LATENCY_QUANTILES.window_seconds,
    where=LATENCY_QUANTILES.where,
    counters={"samples": "true"} | DELAY_HISTOGRAM.counters,
    latencies={"min_ms": "min", "max_ms": "max"},
    figures=_build_delay_columns,
    figure_types=dict.fromkeys(("per_second", *_LATENCY_PERCENTILES), "double"),
)

# Dashboard severity bands: band column -> (metric column, yellow threshold, red threshold).
DASHBOARD_THRESHOLDS = {
    "block_rate_band": ("block_rate_pct", 5, 15),
    "p50_band": ("latency_p50_ms", 30, 50),
    "p99_band": ("latency_p99_ms", 40, 80),
}
DASHBOARD_TOTALS = {
    "total_scored": "pane_scorings",
    "total_blocked": "pane_blocked",
    "total_review": "pane_reviewed",
}


def _build_dashboard_columns() -> dict[str, Column]:
    latency_quantiles = LATENCY_HISTOGRAM.quantiles(
        {"latency_p50_ms": 50, "latency_p99_ms": 99}
    )
    metrics = _build_block_rate_columns() | latency_quantiles
    bands = {
        name: severity_band(
            F.round(metrics[metric_name], 6), yellow_threshold, red_threshold
        )
        for name, (
            metric_name,
            yellow_threshold,
            red_threshold,
        ) in DASHBOARD_THRESHOLDS.items()
    }
    mean_latency = try_divide("latency_sum_ms", LATENCY_HISTOGRAM.total)
    return {**metrics, **bands, "latency_mean_ms": mean_latency}


DASHBOARD_METRIC = WindowMetric(
    window_seconds=(300,),
    counters=_SCORING_COUNTERS | _BLOCKED_COUNTERS | LATENCY_HISTOGRAM.counters,
    last_pane_counters={
        "pane_scorings": "true",
        "pane_blocked": f"decision = '{BLOCK}'",
        "pane_reviewed": f"decision = '{REVIEW}'",
    },
    latencies={"latency_sum_ms": "sum", "latency_max_ms": "max"},
    figures=_build_dashboard_columns,
    figure_types={
        **{
            metric_name: "double" for metric_name, _, _ in DASHBOARD_THRESHOLDS.values()
        },
        **dict.fromkeys(DASHBOARD_THRESHOLDS, "string"),
        "latency_mean_ms": "double",
    },
)


def with_running_totals(
    windows: DataFrame, initial_totals: Mapping[str, int] | None = None
) -> DataFrame:
    """Add the ``DASHBOARD_TOTALS`` columns: cumulative event counts up to each window's end.

    ``initial_totals`` holds the totals before the first window. ``windows`` is scanned more than
    once, so it should be cached or materialized.
    """
    initial_totals = initial_totals or {}
    timestamped = windows.withColumn("_end_us", unix_micros("window_end"))
    preceding_totals = OrderedShards.plan(timestamped, [], ["_end_us"]).look_back(
        timestamped, sums=DASHBOARD_TOTALS
    )
    running_totals = {
        total_col: col(total_col) + col(pane_col) + initial_totals.get(total_col, 0)
        for total_col, pane_col in DASHBOARD_TOTALS.items()
    }
    return preceding_totals.withColumns(running_totals).drop("_end_us")
