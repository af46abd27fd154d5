"""Test feature values, point-in-time correctness, null handling and train/test splits."""

import numpy as np
import pytest

from frostline.config import FEATURES, SplitCutoffs
from frostline.models.predictors import build_feature_matrix
from frostline.operators.features import (
    build_feature_rows,
    filter_holdout_rows,
    build_features_for_target,
    filter_training_rows,
    with_split,
)
from frostline.sources.dataset import read_table
from tests import brute_force
from tests.building import (
    FIFTEEN_VALUES,
    START,
    STEP,
    at,
    observations,
    make_series,
    collect_tuples,
)

TARGET_TIME = at("2025-01-02 21:00")
EXPECTED_TIME_FEATURES = [
    -0.707106781187,
    0.707106781187,
    0.034398060614,
    0.999408211606,
]
EXPECTED_TIME_FEATURES += [4.0, 4.5, 5.0, 7.5, 5.75, 1.224744871392, -0.5]


def test_training_and_serving_features_match_expected_values(spark):
    history_df = observations(spark, make_series([*FIFTEEN_VALUES, 99.0, -99.0]))
    serving_row = (
        build_features_for_target(history_df, TARGET_TIME).select(*FEATURES).first()
    )
    training_row = collect_tuples(build_feature_rows(history_df), "ts", *FEATURES)[-2]
    assert list(serving_row) == pytest.approx(EXPECTED_TIME_FEATURES, abs=1e-10)
    assert training_row == (TARGET_TIME, *serving_row)


@pytest.mark.parametrize(
    "target",
    ["2025-01-02 21:00", "2024-12-31 23:59:59", "2024-03-31 02:30", "1969-12-31 22:30"],
)
def test_forecast_feature_matrix_matches_reference(target):
    actual = build_feature_matrix(
        np.array([target], "datetime64[us]"), np.array([FIFTEEN_VALUES[-8:]])
    )
    assert actual[0] == pytest.approx(
        brute_force.compute_features(at(target), FIFTEEN_VALUES), abs=1e-12
    )


def test_features_do_not_leak_current_or_future_values(spark):
    modified_values = [*FIFTEEN_VALUES[:11], 40.0, *FIFTEEN_VALUES[12:]]
    before, after = (
        collect_tuples(
            build_feature_rows(observations(spark, make_series(values))),
            "ts",
            *FEATURES
        )
        for values in (FIFTEEN_VALUES, modified_values)
    )
    assert [old == new for old, new in zip(before, after, strict=True)] == [
        True
    ] * 4 + [False] * 3


def test_null_value_drops_current_and_next_eight_rows(spark):
    features_df = build_feature_rows(
        observations(spark, make_series([1.0] * 9 + [None] + [1.0] * 9))
    )
    assert collect_tuples(features_df, "ts") == [
        (START + 8 * STEP,),
        (START + 18 * STEP,),
    ]


def test_train_test_split_respects_cutoffs(spark):
    cutoffs = SplitCutoffs(START + 9 * STEP, START + 12 * STEP)
    features_df = build_feature_rows(observations(spark, make_series(FIFTEEN_VALUES)))
    split_df = with_split(features_df, cutoffs)
    assert [split for _, split in collect_tuples(split_df, "ts", "split")] == [
        "train"
    ] * 2 + ["unused"] * 3 + ["test"] * 2
    assert collect_tuples(
        filter_training_rows(features_df, cutoffs), "ts"
    ) == collect_tuples(split_df.filter("split = 'train'"), "ts")
    assert collect_tuples(
        filter_holdout_rows(features_df, cutoffs), "ts"
    ) == collect_tuples(split_df.filter("split = 'test'"), "ts")


def test_overlapping_cutoffs_raise_value_error():
    with pytest.raises(ValueError, match="before testing"):
        SplitCutoffs(START, START)
