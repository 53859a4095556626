"""Model inference on a struct column of features, matched by name.

Only the features are sent to Python workers, as Arrow batches; other columns stay in the JVM.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    col,
    desc,
    exp,
    get,
    lit,
    struct,
    when,
)

from riskloom.model import tree_tables
from riskloom.model.bundle import ModelBundle
from riskloom.model.tree_tables import (
    TreeTables,
    matrix_to_list_array,
    compute_leaf_bounds,
)
from riskloom.operators.ranking import get_top_rows
from riskloom.schemas import FEATURES

# Serialize tree_tables with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_tables)

TOP_FACTORS = 3

_EXPLANATION_SCHEMA = (
    "struct<margin: double, contributions: array<double>,"
    " strongest: array<int>, strongest_values: array<double>>"
)

# Rows scored per chunk; small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_ROWS = 4096


@lru_cache(maxsize=4)
def _get_tree_tables(model: ModelBundle, explaining: bool) -> TreeTables:
    """Build and cache the model's lookup tables.

    Spark broadcasts them with the tasks. Their size depends only on the model.
    """
    return TreeTables(
        compute_leaf_bounds(model.nodes, model.features),
        len(model.features),
        explaining,
    )


def _apply_model_udf(
    model: ModelBundle,
    features: Column,
    result_type: str,
    compute: Callable[[TreeTables, np.ndarray], pa.Array],
    only_if: Column | None = None,
) -> Column:
    tables = _get_tree_tables(model, result_type == _EXPLANATION_SCHEMA)
    num_features = len(model.features)
    means = np.array(model.means)
    scales = np.array(model.scales)

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_ROWS):
                chunk = batch.slice(start, _CHUNK_ROWS)
                rows = (
                    chunk.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, num_features)
                )
                result = compute(tables, (rows - means) / scales)
                if chunk.null_count:
                    null_mask = chunk.is_null().to_numpy(zero_copy_only=False)
                    result = result.take(
                        pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
                    )
                yield result

    feature_array = array(*(features[name] for name in model.features)).cast(
        "array<double>"
    )
    if only_if is not None:
        feature_array = when(only_if, feature_array)
    return arrow_udf(apply_model, result_type)(feature_array)


def _staged_margin_function(
    model: ModelBundle,
) -> Callable[[TreeTables, np.ndarray], np.ndarray]:
    """Return a function computing cumulative margins, indexed by trees used (from 0) and row."""
    base_margin = model.base_margin

    def compute_margins(tables: TreeTables, rows: np.ndarray) -> np.ndarray:
        margins = np.vstack([np.full(len(rows), base_margin), tables.leaf_values(rows)])
        for previous, current in zip(margins, margins[1:], strict=False):
            current += previous
        return margins

    return compute_margins


def margin(model: ModelBundle, features: Column) -> Column:
    """Return the predicted log-odds of fraud."""
    compute_margins = _staged_margin_function(model)
    return _apply_model_udf(
        model, features, "double", lambda *args: pa.array(compute_margins(*args)[-1])
    )


def staged_margins(model: ModelBundle, features: Column) -> Column:
    """Return an array of the cumulative margin after each tree."""
    compute_margins = _staged_margin_function(model)

    def compute(tables: TreeTables, rows: np.ndarray) -> pa.Array:
        return matrix_to_list_array(compute_margins(tables, rows)[1:].T)

    return _apply_model_udf(model, features, "array<double>", compute)


def probability(log_odds: Column) -> Column:
    """Convert a margin to a fraud probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def explain_prediction(
    model: ModelBundle,
    features: Column,
    only_if: Column | None = None,
    places: int | None = None,
) -> Column:
    """Return a struct explaining the prediction. Rows failing ``only_if`` are skipped and get null.

    ``contributions`` holds the exact Shapley values in log-odds, in the model's feature order,
    rounded to ``places`` decimals if given. Together with ``base_value`` they sum to ``margin``.
    ``strongest`` holds the indices of the largest contributions by magnitude, and
    ``strongest_values`` holds their values rounded to four decimals.
    """
    base_margin = model.base_margin

    def round_half_up(values: np.ndarray, places: int | None) -> np.ndarray:
        if places is None:
            return values
        return (
            np.sign(values) * np.floor(np.abs(values) * 10**places + 0.5) / 10**places
            + 0.0
        )

    def compute(tables: TreeTables, rows: np.ndarray) -> pa.Array:
        margins, contributions = tables.explain(rows, base_margin)
        top_indices = np.argsort(-np.abs(contributions), axis=1, kind="stable")[
            :, :TOP_FACTORS
        ]
        top_values = np.take_along_axis(contributions, top_indices, axis=1)
        fields = {
            "margin": pa.array(margins),
            "contributions": matrix_to_list_array(round_half_up(contributions, places)),
            "strongest": matrix_to_list_array(top_indices.astype(np.int32)),
            "strongest_values": matrix_to_list_array(round_half_up(top_values, 4)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    return _apply_model_udf(model, features, _EXPLANATION_SCHEMA, compute, only_if)


def base_value(model: ModelBundle) -> float:
    """Return the SHAP base value: the expected margin when no feature is known."""
    trees = compute_leaf_bounds(model.nodes, model.features)
    return model.base_margin + sum(
        float(t["value"] @ t["share"].prod(axis=1)) for t in trees
    )


def contributions_by_feature(model: ModelBundle, explanation: Column) -> Column:
    """Return the Shapley values from ``explain_prediction`` as a struct with a field per feature.

    Features that are not in the model get 0.
    """
    contributions = explanation["contributions"]
    by_feature = {
        name: get(contributions, index) for index, name in enumerate(model.features)
    }
    fields = (by_feature.get(name, lit(0.0)).alias(name) for name in FEATURES)
    return when(explanation.isNotNull(), struct(*fields))


def top_factors(model: ModelBundle, explanation: Column) -> Column:
    """Return the top features from ``explain_prediction`` with their signed contributions.

    Contributions are rounded to four decimals.
    """
    feature_names = lit(list(model.features))

    def build_factor(rank: int) -> Column:
        name = get(feature_names, get(explanation["strongest"], rank))
        contribution = get(explanation["strongest_values"], rank)
        return struct(name.alias("factor"), contribution.alias("contribution"))

    factors = array(*map(build_factor, range(min(TOP_FACTORS, len(model.features)))))
    return when(explanation.isNotNull(), factors)


def rank_features(df: DataFrame, model: ModelBundle) -> DataFrame:
    """Rank features by mean absolute contribution, and count how often each is a top factor."""
    feature_structs = ", ".join(
        f"""struct({index} AS place,
                   avg(abs(explained.contributions[{index}])) AS mean_abs,
                   count_if(explained.strongest[0] = {index}) AS times_first,
                   count_if(array_contains(explained.strongest, {index})) AS times_top_three)"""
        for index in range(len(model.features))
    )
    explanations_df = df.select(
        explain_prediction(model, col("features")).alias("explained")
    )
    importance_df = explanations_df.selectExpr(f"inline(array({feature_structs}))")
    order_by = [desc("mean_abs"), asc("place")]
    return get_top_rows(
        importance_df, order_by, len(model.features), "importance_rank"
    ).select(
        lit(list(model.features))[col("place")].alias("feature"),
        "importance_rank",
        F.round("mean_abs", 6).alias("mean_abs_contribution"),
        "times_first",
        "times_top_three",
    )
