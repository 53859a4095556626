"""Fixed-bucket histograms whose counts are additive across partitions, batches and windows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Histogram:
    """Cumulative histogram of ``column``: one bucket per inclusive upper bound, plus +Inf."""

    column: str
    bounds: tuple[float, ...]

    @property
    def counters(self) -> dict[str, str]:
        """Map each bucket's column name to the SQL predicate for the events it counts."""
        conditions = [f"{self.column} <= {bound}D" for bound in self.bounds]
        conditions.append(f"{self.column} IS NOT NULL")
        return {
            f"bucket_{index}": condition for index, condition in enumerate(conditions)
        }

    @property
    def total(self) -> str:
        """Column name of the +Inf bucket, which counts all non-null values."""
        return f"bucket_{len(self.bounds)}"

    def quantile(self, percentile: int) -> Column:
        """Estimate a percentile by linear interpolation within its bucket; null if there is no data.

        The first bucket starts at 0, and the +Inf bucket returns the highest finite bound. Ranks
        are compared as integers, so a rank on a bucket's boundary stays in that bucket.
        """
        rank = f"{percentile} * {self.total}"
        branches = [f"WHEN {self.total} = 0 THEN NULL"]
        lower, prev_count = 0, "0"
        for upper, bucket in zip(self.bounds, self.counters, strict=False):
            fraction = (
                f"({rank} - 100 * {prev_count}) / (100 * ({bucket} - {prev_count}))"
            )
            value = f"{lower}D + ({upper}D - {lower}D) * ({fraction})"
            branches.append(f"WHEN 100 * {bucket} >= {rank} THEN {value}")
            lower, prev_count = upper, bucket
        return expr(f"CASE {' '.join(branches)} ELSE {lower}D END")

    def quantiles(self, percentiles: Mapping[str, int]) -> dict[str, Column]:
        """Return percentile expressions keyed by output column name."""
        return {
            name: self.quantile(percentile) for name, percentile in percentiles.items()
        }


# Bucket bounds for the monitoring dashboard: scores in steps of 0.1, and latency in milliseconds.
SCORE_HISTOGRAM = Histogram("raw_score", tuple(step / 10 for step in range(11)))
LATENCY_HISTOGRAM = Histogram(
    "processing_time_ms", (5, 10, 20, 30, 50, 75, 100, 200, 500)
)

# Backlog delay is unbounded, so these buckets double from 16 milliseconds to over 30 years.
DELAY_HISTOGRAM = Histogram(
    LATENCY_HISTOGRAM.column, tuple(2**power for power in range(4, 41))
)
