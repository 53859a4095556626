"""Test what-if analyses and model reports against small, hand-computed examples."""

import math
from dataclasses import replace

import pytest

from riskloom.model import evaluation
from riskloom.schemas import ACCOUNT_STATE_SCHEMA, FEATURES, REQUEST_SCHEMA
from tests.builders import make_df


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_threshold_sweep_and_calibration_match_hand_computed_values(spark):
    rows = [(0.02, 0), (0.08, 1), (0.5, 0), (0.9, 1), (1.0, 1)]
    predictions_df = spark.createDataFrame(rows, "probability double, label int")
    assert tuples(evaluation.sweep_thresholds(predictions_df, [5, 50, 95])) == [
        (5, 3, 1, 0, 1, 3 / 4, 1.0),
        (50, 2, 1, 1, 1, 2 / 3, 2 / 3),
        (95, 1, 0, 2, 2, 1.0, 1 / 3),
    ]
    expected = [(0, 2, 0.05, 0.5), (50, 1, 0.5, 0.0), (90, 2, 0.95, 1.0)]
    assert tuples(evaluation.calibration(predictions_df)) == expected


def test_feature_drift_detects_feature_served_as_zero(spark):
    def make_features_df(distances: list[float]):
        rows = [
            dict.fromkeys(FEATURES, 1.0) | {"geo_distance_km": distance}
            for distance in distances
        ]
        return make_df(spark, dict.fromkeys(FEATURES, "double"), rows)

    drift_df = evaluation.feature_drift(
        make_features_df([0.0, 4.0, 4.0, 8.0]), make_features_df([0.0, 0.0])
    )
    stats_by_feature = {row[0]: row[1:] for row in drift_df.collect()}
    assert stats_by_feature.pop("geo_distance_km") == pytest.approx(
        (4, math.sqrt(8), 0, 0, 0.75)
    )
    assert set(stats_by_feature.values()) == {(1, 0, 1, 0, 0)}
