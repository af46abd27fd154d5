"""Explicit table schemas. Schema inference is never used, so empty tables can be read like any other."""

from frostline.config import FEATURES

# Input tables from upstream systems.
SITES = "series_id bigint, site_name string, latitude double, longitude double, elevation_m double"
ARCHIVE_FILES = "file_id bigint, series_id bigint, file_name string, content string"
FEED_PAYLOADS = "fetch_id bigint, series_id bigint, feed string, run_at timestamp_ntz, http_status int, body string"
HOURLY_READINGS = (
    "reading_id bigint, series_id bigint, feed string, ts timestamp_ntz, temperature double, "
    "received_at timestamp_ntz"
)
OBSERVATIONS = "series_id bigint, ts timestamp_ntz, temperature double"
FORECAST_LOG = (
    "forecast_id bigint, series_id bigint, issued_at timestamp_ntz, target_ts timestamp_ntz, "
    "predicted double, model_id string"
)
MODEL = (
    "model_id string, base double, weights array<double>, "
    "trees array<array<struct<feature: int, threshold: double, low: int, high: int, leaf: double>>>"
)
SAVED_MODELS = f"slot string, {MODEL}"
TRAINING_RUNS = (
    "run_id string, run_name string, model_name string, version int, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, params array<struct<name: string, value: string>>, "
    "metrics array<struct<name: string, value: double, logged_at: timestamp_ntz>>"
)
REQUESTS = "request_id bigint, ts timestamp_ntz, method string, endpoint string, status int, latency_s double, model_id string"
API_REQUESTS = f"{REQUESTS}, series_id bigint, date_prefix string, start_date string, end_date string"
SERVICE_LOG = "line_id bigint, instance_id bigint, line string"
COUNTER_SCRAPES = (
    "instance_id bigint, endpoint string, scraped_at timestamp_ntz, requests_total bigint, "
    "errors_total bigint, latency_sum_s double, latency_buckets array<bigint>"
)
GAUGE_UPDATES = "update_id bigint, series_id bigint, metric string, label string, ts timestamp_ntz, value double"

INPUT_TABLES = {
    "sites": SITES,
    "archive_files": ARCHIVE_FILES,
    "feed_payloads": FEED_PAYLOADS,
    "hourly_readings": HOURLY_READINGS,
    "observations": OBSERVATIONS,
    "forecast_log": FORECAST_LOG,
    "saved_models": SAVED_MODELS,
    "training_runs": TRAINING_RUNS,
    "api_requests": API_REQUESTS,
    "service_log": SERVICE_LOG,
    "counter_scrapes": COUNTER_SCRAPES,
    "gauge_updates": GAUGE_UPDATES,
}

# Tables written by ingestion.
STORED_OBSERVATIONS = f"{OBSERVATIONS}, fetch_id bigint"
DOWNLOADS = "fetch_id bigint, series_id bigint, feed string, outcome string, offered bigint, inserted bigint"
REJECTED_DOWNLOADS = f"{FEED_PAYLOADS}, outcome string, reason string"
FEED_TOTALS = "feed string, n_downloads bigint, n_rejected bigint, offered bigint, inserted bigint"
EXPORT_LINES = "file_id bigint, line_no int, series_id bigint, line string"
ARCHIVE_HISTORY = f"{OBSERVATIONS}, n_values bigint"
PROVIDER_FILES = (
    "file_id bigint, path string, kind string, series_id bigint, reason string"
)
RESPONSE_MEANS = f"{STORED_OBSERVATIONS}, n_values bigint"
READING_IDS = "series_id bigint, ts timestamp_ntz, reading_id bigint"
FIRST_READINGS = f"{READING_IDS}, feed string, temperature double"
READING_MEANS = "series_id bigint, feed string, ts timestamp_ntz, temperature double, n_readings bigint"
PROVISIONAL_MEANS = f"{OBSERVATIONS}, n_on_time bigint"
ORDERED_SERIES = "series_id bigint, position bigint, time_text string, day_text string, temperature double"

# Tables written by feature engineering and training.
_FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)
FEATURE_ROWS = f"{OBSERVATIONS}, {_FEATURE_FIELDS}"
FEATURE_CHANGES = f"series_id bigint, ts timestamp_ntz, action string, temperature double, {_FEATURE_FIELDS}"
TRAINING_SET = f"series_id bigint, ts timestamp_ntz, split string, temperature double, {_FEATURE_FIELDS}"
TRAINING_COUNTS = "counted_by string, name string, n_rows bigint"
SERIES_MODELS = f"series_id bigint, {MODEL}"
UNFITTED_SERIES = "series_id bigint, n_train bigint, n_test bigint"
REGISTRY = (
    "run_id string, model_name string, version int, is_new boolean, features_count string, "
    "mae double, rmse double, mape double"
)

# Tables written by forecasting.
SKIPPED_SERIES = "series_id bigint, issued_at timestamp_ntz, reason string"
SKIPPED_DAYS = "series_id bigint, missed_day date"
PUBLISHED_FORECASTS = (
    "series_id bigint, target_ts timestamp_ntz, predicted double, model_id string"
)
SERVED_FORECASTS = (
    "series_id bigint, target_ts timestamp_ntz, forecast_id bigint, predicted double, model_id string, "
    "n_versions bigint"
)
SERIES_TAILS = (
    "series_id bigint, newest array<struct<ts: timestamp_ntz, temperature: double>>"
)
CURRENT_FORECASTS = f"{SERIES_TAILS}, forecast array<double>"

# Tables written by studies.
SERIES_REASONS = "series_id bigint, reason string"
DIAGNOSTICS = "series_id bigint, n_values bigint, acf array<double>, pacf array<double>, adf_stat double, stationary boolean"
_BATCH_KEY_FIELDS = "series_id bigint, issued_at timestamp_ntz, model_id string"
SHADOW_SCORES = f"{_BATCH_KEY_FIELDS}, origin_ts timestamp_ntz, n_points bigint, logged_mae double, shadow_mae double"
BATCH_REASONS = f"{_BATCH_KEY_FIELDS}, reason string"

# Tables written by monitoring.
MATCHES = "series_id bigint, ts timestamp_ntz, actual double, predicted double"
GAUGES = "series_id bigint, metric string, value double, refreshed boolean"
GAUGE_STATUS = "series_id bigint, metric string, label string, ts timestamp_ntz, value double, band string"
LIVE_ACCURACY = (
    "series_id bigint, n_points bigint, last_ts timestamp_ntz, mae double, rmse double"
)
ERROR_SUMS = "series_id bigint, last_ts timestamp_ntz, n_points bigint, n_errors bigint, abs_sum double, square_sum double"
BAND_EPISODES = (
    "series_id bigint, metric string, episode_no int, band string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_updates bigint, peak double"
)
GAUGE_STATES = (
    "update_id bigint, series_id bigint, metric string, ts timestamp_ntz, value double"
)
BAND_ALERTS = f"{GAUGE_STATES}, previous_band string, band string"
REQUEST_PANEL = (
    "endpoint string, window_end timestamp_ntz, request_rate double, error_rate double, "
    "p50 double, p95 double, p99 double"
)
LOGGED_REQUESTS = (
    "line_id bigint, instance_id bigint, ts timestamp_ntz, level string, method string, endpoint string, "
    "status int, latency_ms double, model_id string"
)
LOG_COUNTS = "n_requests bigint, n_other_lines bigint"
REQUEST_TOTALS = (
    "endpoint string, minute_start timestamp_ntz, n_requests bigint, n_errors bigint, requests_total bigint, "
    "errors_total bigint"
)
LATENCY_HISTOGRAMS = "endpoint string, bucket_no int, upper_bound double, n_at_most bigint, n_requests bigint, latency_sum_s double"
