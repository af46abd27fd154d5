"""Test the nightly gauge log that feeds the model dashboard."""

from datetime import timedelta

import pytest
from frostline.plans.accuracy import monitoring_to_dashboard
from frostline.plans.accuracy_sql import NIGHTLY_GAUGE_LOG
from tests.building import at, observations, collect_tuples
from tests.comparing import assert_same_rows, run_sql

DAY = timedelta(days=1)


def assert_ids_increasing(log_df):
    rows = collect_tuples(log_df, "series_id", "metric", "ts", "update_id")
    assert len({row[3] for row in rows}) == len(rows)
    assert rows == sorted(rows, key=lambda row: (*row[:2], row[3]))


def test_nightly_gauge_log_matches_reference_sql(spark, data_dir):
    log_df = monitoring_to_dashboard(spark, data_dir)
    assert_same_rows(log_df.drop("update_id"), run_sql(NIGHTLY_GAUGE_LOG, data_dir))
    assert_ids_increasing(log_df)


def test_empty_input_returns_empty_gauge_log(spark, empty_data):
    assert monitoring_to_dashboard(spark, empty_data).isEmpty()
