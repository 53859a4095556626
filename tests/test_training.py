import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col

from riskloom.jobs.training import train
from riskloom.model import evaluation, preparation, training
from riskloom.model.bundle import load_model
from riskloom.plans import models
from riskloom.schemas import FEATURES, TRAINING_ROW_SCHEMA
from riskloom.sources.inputs import load
from tests.brute_force import compute_pairwise_auc
from tests.builders import append_parquet_file, make_df
from tests.comparison import assert_same_rows, column, collect_rows, run_duckdb_query

FEW_TREES_SETTINGS = training.BoostingSettings(trees=6)


def labelled_rows(num_rows: int) -> list[dict]:
    rng = random.Random(num_rows)
    rows = [
        {
            "row_id": n * 7 - 50,
            **{name: float(rng.randrange(5)) for name in FEATURES},
            "hour": 3.0,
        }
        for n in range(num_rows)
    ]
    return [
        row | {"label": int(row["amount"] + row["country_risk"] > 5)} for row in rows
    ]


def test_usable_rows_excludes_null_features_and_invalid_labels(spark):
    valid_row, *other_rows = labelled_rows(4)
    overrides = [{"label": None}, {"label": -1}, {"hour": None}]
    df = make_df(
        spark,
        TRAINING_ROW_SCHEMA,
        [valid_row, *map(dict.__or__, other_rows, overrides)],
    )
    assert collect_rows(preparation.usable_rows(df)) == [valid_row]
    reasons = column(preparation.unusable_rows(df), "reason", by="row_id")
    assert reasons == ["bad_label", "bad_label", "null_feature"]


@pytest.mark.parametrize("sizes", [(0, 0), (2, 3), (13, 0), (200_003, 17)])
def test_stratified_split_is_exact_and_independent_of_partitioning(spark, sizes):
    df = spark.range(sum(sizes)).selectExpr(
        "id AS row_id", f"int(id >= {sizes[0]}) AS label"
    )
    test_rows, repartitioned_test_rows = (
        collect_rows(preparation.stratified_split(input_df).filter("subset = 'test'"))
        for input_df in (df, df.repartition(3))
    )
    label_counts = Counter(row["label"] for row in test_rows)
    assert (label_counts[0], label_counts[1]) == tuple(
        round(size / 5) for size in sizes
    )
    assert {row["row_id"] for row in test_rows} == {
        row["row_id"] for row in repartitioned_test_rows
    }


def test_stratified_split_is_not_biased_by_row_id(spark, medium_data):
    subsets = column(models.stratified_split(spark, medium_data), "subset", by="row_id")
    assert (
        0.43 < subsets[: len(subsets) // 2].count("test") / subsets.count("test") < 0.57
    )


def test_shuffle_is_reproducible_random_permutation(spark, medium_data):
    shuffled_df = models.training_set(spark, medium_data)
    rows = collect_rows(shuffled_df)
    positions = [row["shuffle_position"] for row in rows]
    assert sorted(positions) == list(range(1, len(rows) + 1))
    for name in ("row_id", "label"):
        assert abs(np.corrcoef(positions, [row[name] for row in rows])[0, 1]) < 0.06
    expected_rows = run_duckdb_query(models.USABLE_ROWS_SQL, medium_data)
    assert_same_rows(shuffled_df.drop("shuffle_position"), expected_rows)
    repartitioned_df = preparation.usable_rows(
        load(spark, medium_data, "training_rows")
    ).repartition(5)
    assert_same_rows(
        preparation.with_shuffle_position(repartitioned_df).select(
            *shuffled_df.columns
        ),
        rows,
    )


def test_features_are_standardized_with_training_set_statistics(spark, medium_data):
    raw_rows_by_id = {
        row["row_id"]: row
        for row in run_duckdb_query(models.USABLE_ROWS_SQL, medium_data)
    }
    rows = collect_rows(models.standardize_features(spark, medium_data))
    raw_values = np.array(
        [[raw_rows_by_id[row["row_id"]][name] for name in FEATURES] for row in rows]
    )
    train_values = raw_values[[row["subset"] == "train" for row in rows]]
    scaled_values = np.array([[row[f"z_{name}"] for name in FEATURES] for row in rows])
    assert len(rows) == len(raw_rows_by_id)
    assert np.allclose(
        scaled_values,
        (raw_values - train_values.mean(axis=0)) / train_values.std(axis=0),
    )


def test_bundle_predictions_match_mllib(spark):
    df = make_df(spark, TRAINING_ROW_SCHEMA, labelled_rows(600))
    scaler = preparation.Scaler.fit(df)
    assert scaler.scales[FEATURES.index("hour")] == 1
    classifier = training.fit_classifier(df, scaler, FEW_TREES_SETTINGS)
    midpoints_df = df.withColumns({name: col(name) + 0.5 for name in FEATURES})
    feature_vector = array_to_vector(array(*scaler.columns().values()))
    mllib_predictions_df = classifier.transform(
        df.union(midpoints_df).withColumn("features", feature_vector)
    )
    expected_df = mllib_predictions_df.select(
        *FEATURES, vector_to_array("probability")[1].alias("expected")
    )
    model = training.to_bundle(spark, classifier, scaler, "test")
    for row in collect_rows(evaluation.with_predictions(expected_df, model)):
        assert row["probability"] == pytest.approx(row["expected"], abs=1e-12)


def test_fit_is_independent_of_core_count(spark, monkeypatch):
    df = make_df(spark, TRAINING_ROW_SCHEMA, labelled_rows(300))
    fitted_models = []
    monkeypatch.setattr(training, "TASK_COST_IN_ROWS", 20)
    for num_cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        fitted_models.append(
            training.fit_model(df, "test", training.BoostingSettings(trees=2, depth=2))
        )
    assert [node.cover for node in fitted_models[0].nodes] == pytest.approx(
        [n.cover for n in fitted_models[1].nodes]
    )


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    rows = [*labelled_rows(400), {"row_id": -999}]
    source_path = append_parquet_file(tmp_path / "rows", TRAINING_ROW_SCHEMA, rows)
    run = train(spark, source_path, str(tmp_path / "a"), "1", FEW_TREES_SETTINGS)
    held_out_ids = {row["row_id"] for row in collect_rows(run.predictions.read())}
    (summary,) = collect_rows(run.summary.read())
    assert (summary["test_rows"], summary["unusable_rows"]) == (len(held_out_ids), 1)
    assert run.report.read().count() == 4

    altered_rows = [
        row | {"amount": 1e9} if row["row_id"] in held_out_ids else row for row in rows
    ]
    source_path = append_parquet_file(
        tmp_path / "altered", TRAINING_ROW_SCHEMA, altered_rows[::-1]
    )
    rerun = train(spark, source_path, str(tmp_path / "b"), "1", FEW_TREES_SETTINGS)
    first_model, second_model = (
        load_model(spark, training_run.registry, "1") for training_run in (run, rerun)
    )
    assert first_model.means == pytest.approx(second_model.means)
    assert [node.leaf_value for node in first_model.nodes] == [
        node.leaf_value for node in second_model.nodes
    ]


def test_default_model_meets_auc_threshold_on_held_out_rows(spark, medium_data):
    rows = collect_rows(models.train_fraud_model(spark, medium_data))
    (test_auc,) = {row["test_auc"] for row in rows}
    assert test_auc == pytest.approx(compute_pairwise_auc(rows, "probability"))
    assert test_auc >= 0.9
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in rows)
    held_out_df = models.stratified_split(spark, medium_data).filter("subset = 'test'")
    assert sorted(row["row_id"] for row in rows) == column(
        held_out_df, "row_id", by="row_id"
    )


def test_retrained_model_explanations_match_scores(spark, small_data):
    rows = collect_rows(models.retrain_and_score(spark, small_data, FEW_TREES_SETTINGS))
    assert len(rows) == load(spark, small_data, "txn_requests").count()
    for row in rows:
        assert row["model_used"] == (row["rule_score"] < 0.95)
        if row["model_used"]:
            log_odds = math.log(row["probability"] / (1 - row["probability"]))
            blended_score = min(row["probability"] + 0.4 * row["rule_score"], 1)
            assert row["explained_margin"] == pytest.approx(log_odds, abs=1e-9)
            assert (
                row["score"] == round(blended_score, 4)
                and row["top_factor"] in FEATURES
            )
        else:
            assert row["explained_margin"] is None and row["top_factor"].startswith("P")


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark, tiny_shards):
    rng = random.Random(0)
    rows = [
        {
            "group": "mixed",
            "label": rng.randrange(2),
            "x": rng.choice([0.0, rng.random()]),
        }
        for _ in range(300)
    ]
    schema = {"group": "string", "label": "int", "x": "double"}
    df = make_df(spark, schema, [*rows, {"group": "one label", "label": 1, "x": 0.0}])
    auc_values = column(
        evaluation.area_under_roc(df, "x", ["group"]), "auc", by="group"
    )
    assert auc_values == [pytest.approx(compute_pairwise_auc(rows, "x")), None]


def test_class_report_has_zero_fraud_metrics_when_no_fraud_is_predicted(spark):
    rows = [{"label": label, "prediction": 0} for label in (0, 0, 0, 1)]
    report_df = evaluation.class_report(
        make_df(spark, dict.fromkeys(rows[0], "int"), rows)
    )
    metrics_by_line = {row["line"]: tuple(row)[1:] for row in report_df.collect()}
    assert metrics_by_line["Fraud"] == (0, 0, 0, 1, 0.75)
    assert metrics_by_line["weighted avg"] == pytest.approx(
        (9 / 16, 3 / 4, 9 / 14, 4, 0.75)
    )
