"""DuckDB reference SQL for the final output of the streaming queries, computed in batch over the full tables."""

from frostline.plans.ingest_sql import RESAMPLE_MEAN
from frostline.plans.shared_sql import (
    ROUNDED_MAE_AND_RMSE,
    FEATURE_COLUMNS,
    MATCHES_CTE,
    READINGS_CTE,
    VALID_GAUGE_UPDATES_CTE,
    band_sql,
    bucket,
    build_feature_ctes,
    build_merged_store_ctes,
)
from frostline.plans.telemetry_sql import REQUEST_DASHBOARD

STREAM_INGEST = f"WITH {build_merged_store_ctes('fetch_id')} SELECT * FROM store"

STREAM_RESAMPLE = RESAMPLE_MEAN

STREAM_CLOSED_BUCKETS = f"""
    WITH {READINGS_CTE},
    placed AS (
        SELECT series_id, {bucket("ts")} AS bucket, temperature, received_at > bucket + INTERVAL 5 HOUR AS late
        FROM readings WHERE feed = 'recent'
    )
    SELECT series_id, bucket AS ts, avg(temperature) FILTER (NOT late) AS temperature,
        count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late
    FROM placed GROUP BY 1, 2
"""

STREAM_FEATURES = f"WITH {build_feature_ctes('observations')} SELECT series_id, ts, temperature, {FEATURE_COLUMNS} FROM features"

STREAM_LATEST_FORECASTS = """
    SELECT series_id, target_ts, forecast_id, predicted, model_id,
        count(*) OVER (PARTITION BY series_id, target_ts) AS n_versions
    FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY series_id, target_ts ORDER BY forecast_id DESC) = 1
"""

STREAM_ACCURACY = f"""
    WITH {MATCHES_CTE}
    SELECT series_id, count(*) AS n_points, max(ts) AS last_ts, {ROUNDED_MAE_AND_RMSE} FROM matches GROUP BY 1
"""

STREAM_REQUEST_METRICS = REQUEST_DASHBOARD

STREAM_BAND_ALERTS = f"""
    WITH {VALID_GAUGE_UPDATES_CTE},
    accepted AS (
        SELECT *, CASE WHEN metric = 'model_mae' THEN {band_sql("value", 1, 2)} ELSE {band_sql("value", 1.5, 2.5)} END AS band
        FROM settings WHERE metric IN ('model_mae', 'model_rmse')
        QUALIFY ts = max(ts) OVER (PARTITION BY series_id, metric ORDER BY update_id)
    )
    SELECT update_id, series_id, metric, ts, value,
        lag(band, 1, 'green') OVER (PARTITION BY series_id, metric ORDER BY update_id) AS previous_band, band
    FROM accepted QUALIFY band != previous_band
"""
