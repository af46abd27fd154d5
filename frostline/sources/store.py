"""Catalog of the tables maintained by the jobs, stored under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from frostline.sources import schemas
from frostline.sources.table import Table, UpsertTable

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_SERIES_TIME_KEY = ("series_id", "ts")


class Store:
    """Catalog of the tables under `root`. Construction performs no I/O, and missing tables read as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

        self.observations = self.monthly_table(
            "observations", schemas.STORED_OBSERVATIONS, "ts", *_SERIES_TIME_KEY
        )
        self.downloads = self.table("downloads", schemas.DOWNLOADS)
        self.rejected_downloads = self.table(
            "rejected_downloads", schemas.REJECTED_DOWNLOADS, key=["fetch_id"]
        )
        self.feed_totals = self.table("feed_totals", schemas.FEED_TOTALS)
        self.provider_files = self.table("provider_files", schemas.PROVIDER_FILES)
        self.response_means = self.table("response_means", schemas.RESPONSE_MEANS)
        self.rejected_lines = self.table("rejected_lines", schemas.EXPORT_LINES)
        self.archive_history = self.upsert_table(
            "archive_history", schemas.ARCHIVE_HISTORY, *_SERIES_TIME_KEY
        )
        self.first_readings = self.monthly_table(
            "first_readings", schemas.FIRST_READINGS, "ts", *_SERIES_TIME_KEY
        )
        self.offered_readings = self.monthly_table(
            "offered_readings", schemas.READING_IDS, "ts", "reading_id", "ts"
        )
        self.seen_readings = self.monthly_table(
            "seen_readings", schemas.READING_IDS, "ts", "reading_id", "ts"
        )
        self.reading_means = self.upsert_table(
            "reading_means", schemas.READING_MEANS, "series_id", "feed", "ts"
        )
        self.open_means = self.table("open_means", schemas.PROVISIONAL_MEANS)
        self.closed_means = self.table("closed_means", schemas.PROVISIONAL_MEANS)
        self.late_readings = self.table("late_readings", schemas.HOURLY_READINGS)
        self.ordered_series = self.table("ordered_series", schemas.ORDERED_SERIES)

        self.features = self.upsert_table(
            "features", schemas.FEATURE_CHANGES, *_SERIES_TIME_KEY
        )
        self.live_features = self.table("live_features", schemas.FEATURE_ROWS)
        self.late_observations = self.table("late_observations", schemas.OBSERVATIONS)
        self.feature_tails = self.upsert_table(
            "feature_tails", schemas.SERIES_TAILS, "series_id"
        )
        self.training_set = self.table(
            "training_set", schemas.TRAINING_SET, partition_by=["split"]
        )
        self.training_counts = self.table("training_counts", schemas.TRAINING_COUNTS)
        self.training_runs = self.table(
            "training_runs", schemas.TRAINING_RUNS, key=["run_id"]
        )
        self.registry = self.table("registry", schemas.REGISTRY)
        self.fitted_models = self.table("fitted_models", schemas.MODEL)
        self.saved_models = self.table(
            "saved_models", schemas.SAVED_MODELS, key=["slot"]
        )
        self.series_models = self.table("series_models", schemas.SERIES_MODELS)
        self.unfitted_series = self.table("unfitted_series", schemas.UNFITTED_SERIES)

        self.forecast_log = self.monthly_table(
            "forecast_log", schemas.FORECAST_LOG, "target_ts", "forecast_id"
        )
        self.skipped_series = self.table("skipped_series", schemas.SKIPPED_SERIES)
        self.skipped_days = self.table("skipped_days", schemas.SKIPPED_DAYS)
        self.published_forecasts = self.json_table(
            "published_forecasts", schemas.PUBLISHED_FORECASTS
        )
        self.served_forecasts = self.upsert_table(
            "served_forecasts", schemas.SERVED_FORECASTS, "series_id", "target_ts"
        )
        self.current_forecasts = self.upsert_table(
            "current_forecasts", schemas.CURRENT_FORECASTS, "series_id"
        )

        self.diagnostics = self.table("diagnostics", schemas.DIAGNOSTICS)
        self.diagnostics_skipped = self.table(
            "diagnostics_skipped", schemas.SERIES_REASONS
        )
        self.arima_skipped = self.table("arima_skipped", schemas.SERIES_REASONS)
        self.comparison_skipped = self.table(
            "comparison_skipped", schemas.SERIES_REASONS
        )
        self.shadow_scores = self.table("shadow_scores", schemas.SHADOW_SCORES)
        self.shadow_skipped = self.table("shadow_skipped", schemas.BATCH_REASONS)

        self.matches = self.json_table("matches", schemas.MATCHES)
        self.gauges = self.table("gauges", schemas.GAUGES)
        self.gauge_log = self.monthly_table(
            "gauge_log", schemas.GAUGE_UPDATES, "ts", "series_id", "metric", "ts"
        )
        self.gauge_episodes = self.table("gauge_episodes", schemas.BAND_EPISODES)
        self.gauge_alerts = self.table("gauge_alerts", schemas.BAND_ALERTS)
        self.gauge_status = self.table("gauge_status", schemas.GAUGE_STATUS)
        self.error_sums = self.upsert_table(
            "error_sums", schemas.ERROR_SUMS, "series_id"
        )
        self.live_accuracy = self.upsert_table(
            "live_accuracy", schemas.LIVE_ACCURACY, "series_id"
        )
        self.gauge_states = self.upsert_table(
            "gauge_states", schemas.GAUGE_STATES, "series_id", "metric"
        )
        self.band_alerts = self.table("band_alerts", schemas.BAND_ALERTS)
        self.request_panel = self.upsert_table(
            "request_panel", schemas.REQUEST_PANEL, "endpoint", "window_end"
        )
        self.logged_requests = self.table("logged_requests", schemas.LOGGED_REQUESTS)
        self.other_log_lines = self.table(
            "other_log_lines", schemas.SERVICE_LOG, key=["line_id"]
        )
        self.log_counts = self.table("log_counts", schemas.LOG_COUNTS)
        self.requests = self.monthly_table(
            "requests", schemas.REQUESTS, "ts", "request_id", "ts"
        )
        self.request_totals = self.table("request_totals", schemas.REQUEST_TOTALS)
        self.latency_histograms = self.table(
            "latency_histograms", schemas.LATENCY_HISTOGRAMS
        )

    def tables(self) -> dict[str, Table]:
        """Return the store's predefined tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def read_observations(self) -> DataFrame:
        """Read the stored observations without the `fetch_id` lineage column."""
        return self.observations.read().drop("fetch_id")

    def table(self, name: str, ddl: str, **table_kwargs) -> Table:
        """Open the table `name` under the root directory."""
        return Table(self.spark, f"{self.root}/{name}", ddl, **table_kwargs)

    def monthly_table(self, name: str, ddl: str, ts_col: str, *key_cols: str) -> Table:
        """Open a table partitioned by the month of `ts_col` and sorted by `series_id` (if present) and `ts_col`."""
        return self.table(
            name,
            ddl,
            key=key_cols,
            month_of=ts_col,
            sort_by=["series_id", ts_col] if "series_id" in ddl else [ts_col],
        )

    def json_table(self, name: str, ddl: str) -> Table:
        """Open a JSON table that writes null fields explicitly."""
        return self.table(name, ddl, file_format="json", options=JSON_OPTIONS)

    def upsert_table(self, name: str, ddl: str, *key_cols: str) -> UpsertTable:
        """Open a table that exposes the latest row for each key."""
        return UpsertTable(self.spark, f"{self.root}/{name}", ddl, key_cols)
