"""Training data preparation: cleaning, shuffling, splitting, scaling and class weighting."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright, when, xxhash64

from riskloom.operators.skew import OrderedShards
from riskloom.schemas import FEATURES

LEGITIMATE, FRAUD = LABELS = (0, 1)
SEED = 42
TEST_FRACTION = Fraction(1, 5)

# Number of hash bits resolved by each pass of the radix selection for the test split.
_BITS_PER_PASS = 12


def _unusable_reason() -> Column:
    has_null = " OR ".join(f"{name} IS NULL" for name in FEATURES)
    return expr(f"""CASE WHEN label IS NULL OR label NOT IN {LABELS} THEN 'bad_label'
                 WHEN {has_null} THEN 'null_feature' END""")


def usable_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and no null features."""
    return df.filter(
        " AND ".join((f"label IN {LABELS}", *(f"{f} IS NOT NULL" for f in FEATURES)))
    )


def unusable_rows(df: DataFrame) -> DataFrame:
    """Return the rows with an invalid label or a null feature, with a ``reason`` column."""
    return df.withColumn("reason", _unusable_reason()).filter("reason IS NOT NULL")


def _draw(seed: int) -> Column:
    # xxhash64 is a bijection on a single bigint, so distinct row ids never collide.
    return xxhash64(lit(seed), "row_id")


def with_shuffle_position(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_position``: 1 to n, in a random order that depends only on seed and row ids."""
    hashed_df = df.withColumn("_draw", _draw(seed))
    numbered_df = OrderedShards.plan(hashed_df, [], ["_draw"]).look_back(
        hashed_df, sums={"_before": "1"}
    )
    return numbered_df.select(
        *df.columns, (col("_before") + 1).alias("shuffle_position")
    )


def _find_test_cutoffs(hashed_df: DataFrame, test_fraction: Fraction) -> dict[int, int]:
    """Find the inclusive hash cutoff that selects exactly each label's quota of test rows.

    Uses radix selection: count the hashes by prefix, descend into the bucket where the quota is
    reached, and repeat. Each pass collects at most 4,096 counts per label, and a trillion rows
    take four passes. Only the counts are shuffled, never the rows.
    """
    cutoffs = {}
    remaining = None
    search_filter = lit(True)
    shift = 64
    while remaining is None or remaining:
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets_df = (
            hashed_df.filter(search_filter)
            .groupBy("label", shiftright("_draw", shift))
            .count()
        )
        bucket_counts = sorted(buckets_df.collect())
        if remaining is None:
            class_counts = {
                label: sum(
                    n for bucket_label, _, n in bucket_counts if bucket_label == label
                )
                for label in LABELS
            }
            remaining = {
                label: int(size * test_fraction + Fraction(1, 2))
                for label, size in class_counts.items()
            }
        next_remaining, search_filter = {}, lit(False)
        for label, prefix, count in bucket_counts:
            if count <= remaining[label]:
                cutoffs[label] = ((prefix + 1) << shift) - 1
            elif remaining[label] > 0:
                if shift == 0:
                    raise ValueError("row_id must be unique")
                next_remaining[label] = remaining[label]
                search_filter |= (col("label") == label) & (
                    shiftright("_draw", shift) == prefix
                )
            remaining[label] -= count
        remaining = next_remaining
    return cutoffs


def stratified_split(
    usable_df: DataFrame, seed: int = SEED, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add ``subset``: "test" for exactly ``test_fraction`` of each label's rows, else "train".

    The split depends only on the seed and the row ids, not on row order or file layout.
    """
    hashed_df = usable_df.withColumn("_draw", _draw(seed))
    is_test = lit(False)
    for label, cutoff in _find_test_cutoffs(hashed_df, test_fraction).items():
        is_test |= (col("label") == label) & (col("_draw") <= cutoff)
    return hashed_df.withColumn(
        "subset", when(is_test, "test").otherwise("train")
    ).drop("_draw")


def class_weights(
    usable_df: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Compute class weights that give fraud and legitimate training rows equal total weight."""
    test_count_expr = f"({2 * test_fraction.numerator} * count + {test_fraction.denominator}) div {2 * test_fraction.denominator}"
    counts_df = usable_df.groupBy("label").count()
    counts_df = counts_df.selectExpr(
        "label", "count AS usable_rows", f"count - {test_count_expr} AS train_rows"
    )
    legitimate_count = counts_df.selectExpr(
        f"sum(if(label = {LEGITIMATE}, train_rows, 0))"
    ).scalar()
    weight = when(
        col("label") == FRAUD, legitimate_count / col("train_rows")
    ).otherwise(1.0)
    return counts_df.withColumn("weight", weight).selectExpr(
        "*", "weight * train_rows AS total_weight"
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's mean and population stddev, in feature order.

    A stddev of 0 is replaced with 1.
    """

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scaler":
        """Compute unweighted means and stddevs of the training rows in a single pass."""
        means, scales = train_df.selectExpr(
            f"array({', '.join(f'avg({name})' for name in FEATURES)})",
            f"array({', '.join(f'stddev_pop({name})' for name in FEATURES)})",
        ).first()
        return cls(
            tuple(mean or 0.0 for mean in means),
            tuple(scale or 1.0 for scale in scales),
        )

    def columns(self) -> dict[str, Column]:
        """Return the scaled feature columns, keyed by name."""
        feature_stats = zip(FEATURES, self.means, self.scales, strict=True)
        return {name: (col(name) - mean) / scale for name, mean, scale in feature_stats}
