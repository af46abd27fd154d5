"""Queries that evaluate the accuracy of issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from frostline.jobs.monitoring import Schedule, measure_accuracy, monitor_on_schedule
from frostline.operators import accuracy
from frostline.operators.forecast_log import compute_monthly_coverage
from frostline.operators.forecasting import last_value_accuracy
from frostline.operators.head_to_head import compare_models
from frostline.operators.lookups import answer_periods
from frostline.operators.readings import as_series, resample
from frostline.plans.workspace import new_store
from frostline.sources.dataset import read_table, table_path


def _read_observations_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "observations"), read_table(
        spark, data_dir, "forecast_log"
    )


def _load_latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.match_latest_forecasts(*_read_observations_and_log(spark, data_dir))


def monitor_accuracy(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-02-22",
    end: str = "2025-02-25",
) -> DataFrame:
    """Run the monitoring job for a period and return each series' accuracy gauges. A date-only `end` is exclusive."""
    store = new_store(spark, data_dir, "observations", "forecast_log")
    return measure_accuracy(
        store, (start, end), read_table(spark, data_dir, "gauge_updates")
    )


def monitoring_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "trees_v3",
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Run nightly monitoring and return the gauge log that feeds the model dashboard, with each update's band."""
    return monitor_on_schedule(
        new_store(spark, data_dir, "observations", "forecast_log"), model_id, schedule
    )


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-02-01",
    end: str = "2025-02-25",
) -> DataFrame:
    """Return a period's observations with their latest forecasts and residuals. A date-only `end` is exclusive."""
    return accuracy.compute_residuals(
        accuracy.match_forecasts_in_period(
            *_read_observations_and_log(spark, data_dir), start, end
        )
    )


def answer_monitoring_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response to each logged accuracy request, using its series and period."""
    return answer_periods(
        read_table(spark, data_dir, "api_requests"),
        *_read_observations_and_log(spark, data_dir)
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per series and month, including unmatched timestamps that the accuracy metrics exclude."""
    observations, forecast_log = _read_observations_and_log(spark, data_dir)
    return compute_monthly_coverage(forecast_log, observations)


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of each series' latest forecasts, with the dashboard's threshold bands."""
    return accuracy.compute_series_accuracy(_load_latest_matches(spark, data_dir))


def accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of issued forecasts per model and horizon step."""
    return accuracy.compute_step_accuracy(*_read_observations_and_log(spark, data_dir))


def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged models pairwise on their common forecast targets."""
    return compare_models(*_read_observations_and_log(spark, data_dir))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily and trailing seven-day error to detect model drift."""
    return accuracy.compute_trailing_accuracy(_load_latest_matches(spark, data_dir))


def bias_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias per series and hour of day."""
    return accuracy.compute_hourly_bias(_load_latest_matches(spark, data_dir))


def skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' forecast skill against a persistence (last known temperature) baseline."""
    return accuracy.compute_persistence_skill(
        *_read_observations_and_log(spark, data_dir)
    )


def largest_misses(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the `count` largest errors among each series' latest forecasts, for inspection."""
    return accuracy.get_largest_errors(_load_latest_matches(spark, data_dir), count)


def accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up site accuracy to 5-degree grid cells, latitude belts and an overall total."""
    return accuracy.compute_regional_accuracy(
        _load_latest_matches(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals for pending forecasts from historical errors at the same step."""
    return accuracy.compute_prediction_intervals(
        *_read_observations_and_log(spark, data_dir)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error quantiles over the full forecast log, per model and lead time in days."""
    return accuracy.compute_lead_error_quantiles(
        *_read_observations_and_log(spark, data_dir)
    )


def baseline_on_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    series: str = "event_type",
    time: str = "ts",
    value: str = "value",
) -> DataFrame:
    """Treat three columns of any table as a time series, resample it, and evaluate a last-value baseline."""
    series_df = as_series(
        spark.read.parquet(table_path(data_dir, table)), series, time, value
    )
    return last_value_accuracy(
        resample(series_df, ["series_id"], "value"), "value"
    ).withColumnRenamed("series_id", series)
