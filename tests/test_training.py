"""Tests for trained models: holdout performance, reproducibility, and related jobs."""

from datetime import datetime

import numpy as np
import pytest
from frostline.jobs.registry import (
    Run,
    save_model_by_id,
    load_model_by_id,
    promote_to_primary,
    record_runs,
    register_versions,
    roll_back,
)
from frostline.models.saved import Model, load_serving_model, load_slots
from frostline.operators.features import build_feature_rows
from frostline.plans.features_sql import PREPARE_TRAINING_SET
from frostline.plans.workspace import new_store
from frostline.session import materialize
from frostline.sources.dataset import read_table
from tests import brute_force
from tests.brute_force import mae
from tests.building import collect_tuples


def fit_ridge_regression(rows, l2_penalty=0.0):
    regularization_matrix = np.sqrt(l2_penalty) * np.eye(11)[1:]
    design_matrix = np.vstack(
        [[[1.0, *row.inputs[:-1]] for row in rows], regularization_matrix]
    )
    weights = np.linalg.lstsq(
        design_matrix, [row.actual for row in rows] + [0.0] * len(regularization_matrix)
    )[0]
    return lambda row: float(weights @ [1.0, *row.inputs[:-1]])


def compute_residuals(model, rows):
    return [row.actual - brute_force.predict(model, row.inputs) for row in rows]


def baseline_mae(rows):
    return mae(row.actual - row.inputs[4] for row in rows)


def get_model_ids_by_slot(store):
    return {
        slot: model.model_id
        for slot, model in load_slots(store.saved_models.read()).items()
    }


@pytest.fixture(scope="module")
def features(spark, odd_data):
    return materialize(build_feature_rows(read_table(spark, odd_data, "observations")))


@pytest.fixture(scope="module")
def stores(spark, small_data, medium_data):
    data_dirs = {"tune": medium_data, "inputs": small_data}
    return {
        name: new_store(spark, data_dir, "observations")
        for name, data_dir in data_dirs.items()
    }


def test_rollback_restores_previous_model(store):
    first_model = Model("trees_v3.1", 1.0)
    second_model = Model("other", 2.0)
    for model in (first_model, second_model, first_model, first_model):
        promote_to_primary(store, model)
    assert get_model_ids_by_slot(store) == {
        "primary": "trees_v3.1",
        "fallback": "other",
    }
    assert (
        roll_back(store)
        == second_model
        == load_serving_model(store.saved_models.read())
    )
    save_model_by_id(store, first_model)
    assert load_model_by_id(store, "trees_v3.1") == first_model


def test_registry_preserves_existing_versions_and_increments_for_new_run(
    spark, odd_data
):
    store = new_store(spark, odd_data, "training_runs")
    initial_versions = collect_tuples(register_versions(store))
    assert collect_tuples(register_versions(store)) == initial_versions

    record_runs(
        store,
        [
            Run(
                "long_ago",
                datetime(2020, 1, 1),
                {},
                {"mae": 0.5},
                model_name="temp_new",
            )
        ],
        "late",
    )
    (new_version,) = set(collect_tuples(register_versions(store))) - set(
        initial_versions
    )
    assert new_version[1:4] == (
        "temp_new",
        1 + max(row[2] for row in initial_versions if row[1] == "temp_new"),
        True,
    )
