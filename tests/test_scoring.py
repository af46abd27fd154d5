"""Tests for loading saved models and for one-step-ahead scoring against a row-by-row reference."""

import statistics

import numpy as np
import pytest

from frostline.config import FEATURES
from frostline.errors import MissingModelError
from frostline.models import saved
from frostline.models.saved import Model, load_serving_model
from frostline.models.trees import Node
from frostline.operators.features import build_feature_rows
from frostline.sources.dataset import read_table
from tests import brute_force


def test_value_equal_to_threshold_takes_low_branch():
    tree = (
        Node(4, 1.0, 2, 1),
        Node(leaf=20.0),
        Node(4, 5.0, 3, 4),
        Node(leaf=10.0),
        Node(leaf=-99.0),
    )
    inputs = np.zeros((4, len(FEATURES)))
    inputs[:, 4] = [-1e300, 1.0, np.nextafter(1.0, 2), 1e300]
    assert Model("stump", 0.5, trees=(tree,)).predict(inputs).tolist() == [
        10.5,
        10.5,
        20.5,
        20.5,
    ]


def test_predictions_match_reference_with_many_trees_and_rows(odd_data):
    record = brute_force.read_serving_model(odd_data)
    inputs = np.random.default_rng(0).uniform(-1, 5, (1100, len(FEATURES)))
    trees_only_record = {**record, "base": 0.0, "weights": [0.0] * len(FEATURES)}
    large_model = Model.from_record(
        {**trees_only_record, "trees": record["trees"] * 40}
    )
    expected = [
        40 * brute_force.predict(trees_only_record, row) for row in inputs.tolist()
    ]
    assert large_model.predict(inputs) == pytest.approx(expected)


def test_load_serving_model_prefers_primary_then_fallback(spark, small_data):
    models_df = read_table(spark, small_data, "saved_models")
    records = brute_force.read_models(small_data)
    assert load_serving_model(models_df).model_id == records["primary"]["model_id"]
    assert (
        load_serving_model(models_df.filter("slot != 'primary'")).model_id
        == records["fallback"]["model_id"]
    )
    with pytest.raises(MissingModelError, match="training job"):
        load_serving_model(models_df.filter("slot NOT IN ('primary', 'fallback')"))


def test_oversized_model_is_rejected(spark, odd_data, monkeypatch):
    monkeypatch.setattr(saved, "MAX_NODES", 10)
    with pytest.raises(Exception, match="more than 10 nodes"):
        load_serving_model(read_table(spark, odd_data, "saved_models"))
