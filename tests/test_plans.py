"""Tests for the physical plan properties that queries need in order to scale."""

import re
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from frostline.operators import lookups
from frostline.operators.features import build_feature_rows, with_split
from frostline.operators.sequences import by_series_time, with_lags
from frostline.plans.catalog import named_queries
from frostline.session import materialize, new_folder, get_shared_folder
from frostline.sources.dataset import read_table
from tests.building import observations, collect_tuples

QUERIES = named_queries()


def get_executed_plan(df, capsys):
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan as text."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "answer_monitoring_calls",
        "compare_logged_models",
        "gauge_history",
        "prediction_intervals",
        "skill_vs_persistence",
        "accuracy_band_episodes",
    ],
)
def test_only_equi_joins_and_no_single_partition(spark, small_data, capsys, name):
    plan = get_executed_plan(QUERIES[name](spark, small_data), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


@pytest.mark.parametrize("name", ["build_features", "observation_gaps"])
def test_block_wise_windows_scan_the_store_once(spark, small_data, capsys, name):
    assert (
        get_executed_plan(QUERIES[name](spark, small_data), capsys).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(("name", "n_scans"), [("forecast_vs_actual", 2)])
def test_timestamp_filters_are_pushed_down(spark, small_data, capsys, name, n_scans):
    plan = get_executed_plan(QUERIES[name](spark, small_data), capsys)
    assert (
        len(
            re.findall(
                r"PushedFilters: \[[^\]]*GreaterThanOrEqual\((?:target_)?ts", plan
            )
        )
        == n_scans
    )


def test_accuracy_report_prunes_unused_log_columns(spark, small_data, capsys):
    plan = get_executed_plan(QUERIES["accuracy_report"](spark, small_data), capsys)
    assert not re.search("model_id|issued_at|SortAggregate", plan)


@pytest.mark.parametrize(
    "name", ["recent_history", "next_step_features", "largest_misses"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, capsys, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES[name](spark, small_data), capsys),
    )


def test_lags_on_single_long_series_avoid_partition_skew(spark):
    df = spark.range(1_500_000).selectExpr(
        "1L AS series_id",
        "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 2 MINUTE AS ts",
        "rand(1) AS temperature",
    )
    lagged_df = with_lags(df, by_series_time(), {"previous": ("temperature", 8)})
    partition_counts = [
        n
        for _, n in lagged_df.groupBy(F.spark_partition_id())
        .agg(F.count("previous"))
        .collect()
    ]
    assert sum(partition_counts) == 1_500_000 - 8
    assert max(partition_counts) < 0.4 * sum(partition_counts)


def test_split_does_not_recompute_features(spark, small_data, capsys):
    features_df = build_feature_rows(read_table(spark, small_data, "observations"))
    assert get_executed_plan(features_df, capsys).count(" Window [") <= 3
    assert not re.search(
        "Window|FileScan", get_executed_plan(with_split(features_df), capsys)
    )


def test_model_comparison_uses_no_python_udfs(spark, small_data, capsys):
    plan = get_executed_plan(
        QUERIES["compare_logged_models"](spark, small_data), capsys
    )
    assert not re.search("Pandas|Arrow|Python", plan)


def test_wildcard_lookups_on_single_series_avoid_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    log_df = session.range(800).selectExpr(
        "id AS forecast_id",
        "1L AS series_id",
        "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 DAY AS target_ts",
    )
    daily_df = materialize(
        lookups._aggregate_targets_by_day(log_df.withColumn("predicted", F.lit(1.0)))
    )
    prefix_expr = (
        "'%' || translate(lpad(bin(id), 11, '0'), '01', '_%') || '-' AS prefix"
    )
    lookups_df = lookups._with_prefix_unit(
        session.range(2000).selectExpr("1L AS series_id", prefix_expr)
    )
    matches_df = lookups._match_targets_by_prefix(
        lookups_df, daily_df.withColumn("unit", F.lit("")), daily_df
    )
    partition_counts = [
        n for _, n in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) < 0.4 * sum(partition_counts)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_folder(spark, "trial").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
