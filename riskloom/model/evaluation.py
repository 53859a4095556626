"""Model evaluation metrics and feature drift between training and serving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline_outer,
    lit,
    posexplode,
    struct,
)

from riskloom.model.bundle import ModelBundle
from riskloom.model.inference import margin, probability, staged_margins
from riskloom.operators.skew import OrderedShards
from riskloom.schemas import FEATURES
from riskloom.session import materialize

REPORT_SCHEMA = {
    "line": "string",
    "precision": "double",
    "recall": "double",
    "f1": "double",
    "support": "bigint",
    "accuracy": "double",
}


def with_predictions(df: DataFrame, model: ModelBundle) -> DataFrame:
    """Score the feature columns, adding the fraud ``probability`` and a 0/1 ``prediction``."""
    scored_df = df.withColumn(
        "probability", probability(margin(model, struct(*FEATURES)))
    )
    return scored_df.selectExpr("*", "int(probability > 0.5) AS prediction")


def margins_by_model(df: DataFrame, models: Sequence[ModelBundle]) -> DataFrame:
    """Compute each labelled row's ``margin`` for every ``model_version`` in a single pass."""

    def build_margin_struct(model: ModelBundle) -> Column:
        version = lit(model.version).alias("model_version")
        return struct(version, margin(model, struct(*FEATURES)).alias("margin"))

    margins_df = df.withColumn("margins", array(*map(build_margin_struct, models)))
    return margins_df.select("row_id", "label", inline_outer("margins"))


def area_under_roc(
    df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``auc`` per group: the fraction of (fraud, legitimate) pairs ranked correctly.

    Ties count as half, and a group missing either class gets null. To avoid a cross join, rows are
    counted per distinct score, and a sharded cumulative sum gives the legitimate rows below each.
    """
    score_counts_df = materialize(
        df.groupBy(*group_cols, score_col).agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
    )
    cumulative_df = OrderedShards.plan(
        score_counts_df, group_cols, [score_col]
    ).look_back(score_counts_df, sums={"below": "negatives"})
    concordant_pairs = "sum(positives * (below + negatives / 2))"
    return cumulative_df.groupBy(*group_cols).agg(
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
        expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def _auc_per_group(margins_df: DataFrame, group_col: str, groups: list) -> DataFrame:
    """Compute ``area_under_roc`` with a row for each of ``groups``, even without labelled rows."""
    placeholder_df = margins_df.sparkSession.range(1).select(
        explode(lit(groups)).alias(group_col), lit(0.0).alias("margin")
    )
    return area_under_roc(
        margins_df.unionByName(placeholder_df, True), "margin", [group_col]
    )


def auc_by_model(df: DataFrame, models: Sequence[ModelBundle]) -> DataFrame:
    """Compute each model's AUC on the labelled rows."""
    versions = [model.version for model in models]
    return _auc_per_group(margins_by_model(df, models), "model_version", versions)


def auc_by_tree_count(df: DataFrame, model: ModelBundle) -> DataFrame:
    """Compute the model's AUC on the labelled rows for each value of ``trees_used``."""
    staged_cols = posexplode(staged_margins(model, struct(*FEATURES))).alias(
        "index", "margin"
    )
    margins_df = df.select("label", staged_cols).withColumn(
        "trees_used", col("index") + 1
    )
    tree_counts = list(range(1, len({node.tree for node in model.nodes}) + 1))
    return _auc_per_group(margins_df, "trees_used", tree_counts).select(
        "trees_used", "auc"
    )


def class_report(predictions_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted means, and accuracy.

    Division by zero returns 0.
    """

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0)"

    def build_class_metrics(label: int) -> dict[str, str]:
        true_positives = f"count_if(label = {label} AND prediction = {label})"
        predicted = f"count_if(prediction = {label})"
        actual = f"count_if(label = {label})"
        return {
            "precision": safe_divide(true_positives, predicted),
            "recall": safe_divide(true_positives, actual),
            "f1": safe_divide(f"2 * {true_positives}", f"{predicted} + {actual}"),
            "support": actual,
        }

    legit = build_class_metrics(0)
    fraud = build_class_metrics(1)

    def average_metrics(legit_weight: str, fraud_weight: str) -> dict[str, str]:
        total_weight = f"{legit_weight} + {fraud_weight}"
        return {
            name: safe_divide(
                f"{legit_weight} * {legit[name]} + {fraud_weight} * {fraud[name]}",
                total_weight,
            )
            for name in legit
        } | {"support": "count(*)"}

    report_rows = {
        "Legit": legit,
        "Fraud": fraud,
        "macro avg": average_metrics("1", "1"),
        "weighted avg": average_metrics(legit["support"], fraud["support"]),
    }
    accuracy = safe_divide("count_if(label = prediction)", "count(*)")
    stack_args = ", ".join(
        f"'{name}', {', '.join(metrics.values())}, {accuracy}"
        for name, metrics in report_rows.items()
    )
    return predictions_df.selectExpr(f"stack({len(report_rows)}, {stack_args})").toDF(
        *REPORT_SCHEMA
    )


def sweep_thresholds(
    predictions_df: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each (inclusive) threshold."""

    def build_confusion_struct(threshold_pct: int) -> str:
        flagged = f"probability >= {threshold_pct} / 100"
        return f"""struct({threshold_pct} AS threshold_pct,
            count_if({flagged} AND label = 1) AS true_positives,
            count_if({flagged} AND label = 0) AS false_positives,
            count_if(label = 1) - count_if({flagged} AND label = 1) AS false_negatives,
            count_if(label = 0) - count_if({flagged} AND label = 0) AS true_negatives)"""

    return predictions_df.selectExpr(
        f"inline(array({', '.join(map(build_confusion_struct, threshold_pcts))}))"
    ).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
    )


def calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare predicted and observed fraud rates in each non-empty 10% probability bucket."""
    bucket = expr("least(int(floor(probability * 10)), 9) * 10 AS probability_from_pct")
    return predictions_df.groupBy(bucket).agg(
        count("*").alias("labelled_rows"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("fraud_rate"),
    )


def feature_drift(training_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Compute each feature's training and serving mean and stddev, and the maximum CDF gap.

    The gap is the exact Kolmogorov-Smirnov statistic of the values rounded to six decimal places.
    Both inputs are scanned once and aggregated to counts and moments per distinct value.
    """
    sides = {"train": training_df, "serve": serving_df}
    stack_args = ", ".join(f"'{name}', {name}" for name in FEATURES)
    unpivot_expr = f"stack({len(FEATURES)}, {stack_args}) AS (feature, value)"
    train_long_df, serve_long_df = (
        df.selectExpr(f"'{side}' AS side", unpivot_expr) for side, df in sides.items()
    )
    rounded_value = expr("if(value = rint(value), value, round(value, 6)) AS level")
    value_stats_df = materialize(
        train_long_df.unionByName(serve_long_df)
        .groupBy("feature", rounded_value)
        .agg(
            *(
                expr(f"{moment}(if(side = '{side}', value, NULL)) AS {side}_{moment}")
                for side in sides
                for moment in ("count", "avg", "var_pop")
            )
        )
    )
    feature_names_df = value_stats_df.sparkSession.range(1).select(
        explode(lit(list(FEATURES))).alias("feature")
    )
    totals_df = (
        value_stats_df.unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(expr(f"nullif(sum({side}_count), 0) AS {side}_rows") for side in sides),
            *(expr(f"sum({side}_count * {side}_avg) AS {side}_sum") for side in sides),
        )
        .withColumns(
            {f"{side}_mean": expr(f"{side}_sum / {side}_rows") for side in sides}
        )
    )
    cumulative_df = OrderedShards.plan(
        value_stats_df, ["feature"], ["level"]
    ).look_back(
        value_stats_df, sums={f"{side}_below": f"{side}_count" for side in sides}
    )
    train_cdf, serve_cdf = (
        f"({side}_below + {side}_count) / {side}_rows" for side in sides
    )
    stddev_cols = (
        expr(
            f"""sqrt(sum({side}_count * ({side}_var_pop + pow({side}_avg - {side}_mean, 2))
                         / {side}_rows)) AS {side}_stddev"""
        )
        for side in sides
    )
    # The totals have one row per feature, so they are safe to broadcast.
    distribution_stats_df = (
        cumulative_df.join(broadcast(totals_df), "feature")
        .groupBy("feature")
        .agg(*stddev_cols, expr(f"max(abs({train_cdf} - {serve_cdf})) AS max_cdf_gap"))
    )
    return totals_df.join(distribution_stats_df, "feature", "left").select(
        "feature",
        "train_mean",
        "train_stddev",
        "serve_mean",
        "serve_stddev",
        "max_cdf_gap",
    )
