"""Queries that run each streaming job until it has processed all available input in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from frostline.plans.workspace import new_store
from frostline.sources.dataset import stream_table
from frostline.streaming import forecasting, ingest, monitoring


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream downloads into the observations table. The first write wins, and new keys are never dropped as late."""
    store = new_store(spark, data_dir, "observations")
    ingest.ingest_backlog(store, stream_table(spark, data_dir, "feed_payloads"))
    return store.observations.read()


def stream_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update 3-hour means from the readings stream, including late-arriving readings."""
    store = new_store(spark, data_dir)
    ingest.start_resampling(
        store, stream_table(spark, data_dir, "hourly_readings")
    ).awaitTermination()
    return store.reading_means.read()


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional 3-hour means, closing each bucket after a grace period and counting late readings."""
    store = new_store(spark, data_dir)
    ingest.start_closing_buckets(
        store, stream_table(spark, data_dir, "hourly_readings")
    ).awaitTermination()
    return ingest.bucket_report(store)


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features for each observation as it arrives."""
    store = new_store(spark, data_dir)
    forecasting.start_features(
        store, stream_table(spark, data_dir, "observations")
    ).awaitTermination()
    return store.live_features.read()


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each series' 72-hour forecast as its observations arrive, and return the current forecasts."""
    store = new_store(spark, data_dir, "saved_models")
    forecasting.start_forecasting(
        store, stream_table(spark, data_dir, "observations")
    ).awaitTermination()
    return forecasting.current_forecasts(store)


def stream_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the forecast log into a serving table with the latest forecast per series and target timestamp."""
    store = new_store(spark, data_dir)
    forecasting.start_serving(
        store, stream_table(spark, data_dir, "forecast_log")
    ).awaitTermination()
    return store.served_forecasts.read()


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' accuracy gauges as actual temperatures arrive."""
    store = new_store(spark, data_dir, "forecast_log")
    monitoring.start_accuracy(
        store, stream_table(spark, data_dir, "observations")
    ).awaitTermination()
    return store.live_accuracy.read()


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rates and latency quantiles over one-minute sliding windows as requests arrive."""
    store = new_store(spark, data_dir)
    monitoring.start_request_panel(
        store, stream_table(spark, data_dir, "api_requests")
    ).awaitTermination()
    return store.request_panel.read()


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a series' MAE or RMSE gauge changes threshold band."""
    store = new_store(spark, data_dir)
    monitoring.start_band_alerts(
        store, stream_table(spark, data_dir, "gauge_updates")
    ).awaitTermination()
    return store.band_alerts.read()
