"""Lateness metrics for requests delivered out of event-time order."""

from pyspark.sql import DataFrame

from riskloom.functions.clock import SECOND_US
from riskloom.functions.histograms import Histogram
from riskloom.operators.dashboard import build_cumulative_histogram
from riskloom.operators.skew import OrderedShards

# Delay thresholds in seconds, from zero to one week. Later requests trigger more rescoring.
_DELAY_HISTOGRAM = Histogram(
    "late_seconds", (0, 1, 10, 60, 600, 3_600, 21_600, 86_400, 604_800)
)


def count_late_requests_by_delay(requests: DataFrame) -> DataFrame:
    """Count the requests whose lateness exceeds each delay threshold.

    Lateness is how far a request's event time lags the maximum event time delivered before it.
    """
    event_times = requests.selectExpr("request_id", "unix_micros(received_at) AS at_us")
    shards = OrderedShards.plan(event_times, [], ["request_id"])
    lateness = shards.look_back(event_times, highest={"newest_us": "at_us"}).selectExpr(
        f"greatest(newest_us - at_us, 0) / {SECOND_US} AS {_DELAY_HISTOGRAM.column}"
    )
    return (
        build_cumulative_histogram(lateness, _DELAY_HISTOGRAM)
        .filter("upper_bound IS NOT NULL")
        .selectExpr(
            "int(upper_bound) AS max_delay_seconds",
            "total_count - cumulative_count AS late_requests",
            "try_divide(100 * (total_count - cumulative_count), total_count) AS late_pct",
        )
    )
