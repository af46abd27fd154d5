"""Tests for the time-based train/test split when Spark cannot auto-broadcast the small side of the join."""

import pytest

from frostline.config import HISTORY_ROWS, STEP, SplitCutoffs
from frostline.operators.features import build_feature_rows, with_split
from frostline.streaming.runner import unless_set
from tests.building import (
    START,
    make_daily_cycle,
    observations,
    make_series,
    collect_tuples,
)

FIRST = START + HISTORY_ROWS * STEP
CUTOFFS = SplitCutoffs(train_end=FIRST, test_start=FIRST + 2 * STEP)
SPLITS = ("train", "unused", "unused", "test", "test")
EXPECTED_ROWS = [
    (series_id, FIRST + step * STEP, split)
    for series_id in (1, 2)
    for step, split in enumerate(SPLITS)
]


@pytest.fixture
def features(spark):
    series = (
        make_series(
            make_daily_cycle(HISTORY_ROWS + len(SPLITS), seed=series_id), series_id
        )
        for series_id in (1, 2)
    )
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield build_feature_rows(observations(spark, *series))


def test_split_is_assigned_without_shuffle(features, capsys):
    split_df = with_split(features, CUTOFFS)
    split_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert split_df.columns == [*features.columns, "split"]
    assert collect_tuples(split_df, "series_id", "ts", "split") == EXPECTED_ROWS


def test_split_is_unchanged_above_broadcast_limit(features, monkeypatch):
    monkeypatch.setattr("frostline.operators.joins.BROADCAST_VALUES", 0)
    split_df = with_split(features, CUTOFFS)
    assert split_df.columns == [*features.columns, "split"]
    assert collect_tuples(split_df, "series_id", "ts", "split") == EXPECTED_ROWS
