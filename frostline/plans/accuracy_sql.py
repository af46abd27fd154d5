"""DuckDB reference SQL for the accuracy queries."""

from frostline.plans.shared_sql import (
    ROUNDED_MAE_AND_RMSE,
    MAE_AND_RMSE,
    MATCHES_CTE,
    VALID_GAUGE_UPDATES_CTE,
    band_sql,
    bucket,
    text,
)

_STEPPED_CTE = """
    stepped AS (
        SELECT *, min(target_ts) OVER (PARTITION BY series_id, issued_at, model_id) AS first_target,
            (1 + (epoch_us(target_ts) - epoch_us(first_target)) // 10800000000)::INTEGER AS step
        FROM forecast_log
    ),
    scored AS (
        SELECT s.*, temperature AS actual, temperature - predicted AS error
        FROM stepped s JOIN observations o ON s.series_id = o.series_id AND ts = target_ts
        WHERE temperature - predicted IS NOT NULL
    )"""

MONITOR_ACCURACY = f"""
    WITH {MATCHES_CTE}, {VALID_GAUGE_UPDATES_CTE},
    report AS (
        SELECT series_id, count(*) AS n_points, {ROUNDED_MAE_AND_RMSE}
        FROM matches WHERE ts >= '2025-02-22' AND ts < '2025-02-25' GROUP BY 1
    ),
    fresh AS (
        SELECT series_id, 'model_mae' AS metric, mae AS value FROM report WHERE mae IS NOT NULL
        UNION ALL SELECT series_id, 'model_rmse', rmse FROM report WHERE rmse IS NOT NULL
        UNION ALL SELECT series_id, 'model_prediction_count', n_points FROM report
    ),
    earlier AS (
        SELECT series_id, metric, value FROM settings
        WHERE metric IN ('model_mae', 'model_rmse', 'model_prediction_count')
        QUALIFY row_number() OVER (PARTITION BY series_id, metric ORDER BY ts DESC, update_id DESC) = 1
    )
    SELECT *, true AS refreshed FROM fresh
    UNION ALL SELECT *, false FROM earlier ANTI JOIN fresh USING (series_id, metric)
"""

FORECAST_VS_ACTUAL = f"""
    WITH {MATCHES_CTE}
    SELECT series_id, ts, actual, predicted, error, abs(error) AS abs_error, error * error AS squared_error
    FROM matches WHERE {text("ts")} BETWEEN '2025-02-01' AND '2025-02-25'
"""

ANSWER_MONITORING_CALLS = f"""
    WITH {MATCHES_CTE}, texts AS (SELECT *, {text("ts")} AS time_text FROM matches),
    calls AS (
        SELECT * FROM api_requests
        WHERE endpoint = '/monitoring/data' AND series_id IS NOT NULL
            AND start_date IS NOT NULL AND end_date IS NOT NULL
    )
    SELECT request_id, count(time_text) AS n_points, {ROUNDED_MAE_AND_RMSE}
    FROM calls c LEFT JOIN texts t ON c.series_id = t.series_id AND time_text BETWEEN start_date AND end_date
    GROUP BY 1
"""

FORECAST_COVERAGE = """
    WITH observed AS (SELECT series_id, ts, true AS seen FROM observations),
    targeted AS (SELECT DISTINCT series_id, target_ts AS ts, true AS told FROM forecast_log)
    SELECT series_id, date_trunc('month', ts)::DATE AS month_start, count(*) FILTER (seen AND told) AS n_matched,
        count(*) FILTER (told IS NULL) AS n_only_observed, count(*) FILTER (seen IS NULL) AS n_only_forecast
    FROM observed FULL JOIN targeted USING (series_id, ts) GROUP BY 1, 2
"""

ACCURACY_REPORT = f"""
    WITH {MATCHES_CTE}, report AS (SELECT series_id, count(*) AS n_points, {ROUNDED_MAE_AND_RMSE} FROM matches GROUP BY 1)
    SELECT *, {band_sql("mae", 1, 2)} AS mae_band, {band_sql("rmse", 1.5, 2.5)} AS rmse_band FROM report
"""

ACCURACY_BY_STEP = f"""
    WITH {_STEPPED_CTE}
    SELECT model_id, step, count(*) AS n_points, avg(error) AS bias, {MAE_AND_RMSE} FROM scored GROUP BY 1, 2
"""

COMPARE_LOGGED_MODELS = """
    WITH latest AS (
        SELECT * FROM forecast_log WHERE model_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, target_ts, model_id ORDER BY forecast_id DESC) = 1
    ),
    misses AS (
        SELECT o.series_id, ts, model_id, abs(temperature - predicted) AS miss
        FROM latest l JOIN observations o ON l.series_id = o.series_id AND ts = target_ts WHERE miss IS NOT NULL
    )
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_common, avg(a.miss) AS mae_a,
        avg(b.miss) AS mae_b, count(*) FILTER (a.miss < b.miss) AS wins_a, count(*) FILTER (b.miss < a.miss) AS wins_b
    FROM misses a JOIN misses b USING (series_id, ts) WHERE a.model_id < b.model_id GROUP BY 1, 2
"""

ROLLING_ACCURACY = f"""
    WITH {MATCHES_CTE}, pairs AS (SELECT series_id, ts::DATE AS day, error FROM matches WHERE error IS NOT NULL)
    SELECT d.series_id, d.day, count(*) FILTER (p.day = d.day) AS n_day,
        avg(abs(error)) FILTER (p.day = d.day) AS mae_day, count(*) AS n_week, avg(abs(error)) AS mae_week,
        sqrt(avg(error * error)) AS rmse_week
    FROM (SELECT DISTINCT series_id, day FROM pairs) d
    JOIN pairs p ON p.series_id = d.series_id AND p.day BETWEEN d.day - 6 AND d.day
    GROUP BY 1, 2
"""

BIAS_BY_HOUR = f"""
    WITH {MATCHES_CTE}
    SELECT series_id, hour(ts)::INTEGER AS hour_of_day, count(*) AS n_points, avg(error) AS bias,
        stddev_samp(error) AS error_std, avg(abs(error)) AS mae
    FROM matches WHERE error IS NOT NULL GROUP BY 1, 2
"""

SKILL_VS_PERSISTENCE = f"""
    WITH {_STEPPED_CTE}
    SELECT s.series_id, count(*) AS n_points, avg(abs(error)) AS mae, avg(abs(actual - temperature)) AS baseline_mae,
        1 - mae / nullif(baseline_mae, 0) AS skill
    FROM scored s ASOF JOIN (SELECT * FROM observations WHERE temperature IS NOT NULL) o
        ON s.series_id = o.series_id AND first_target > ts
    GROUP BY 1
"""

LARGEST_MISSES = f"""
    WITH {MATCHES_CTE}
    SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY abs(error) DESC, ts))::INTEGER AS place,
        ts, actual, predicted, model_id, abs(error) AS abs_error
    FROM matches WHERE error IS NOT NULL QUALIFY place <= 10
"""

ACCURACY_BY_REGION = f"""
    WITH {MATCHES_CTE},
    placed AS (
        SELECT series_id, error, (floor(latitude / 5) * 5)::INTEGER AS lat_cell,
            (floor(longitude / 5) * 5)::INTEGER AS lon_cell
        FROM matches JOIN sites USING (series_id) WHERE error IS NOT NULL
    )
    SELECT CASE WHEN lat_cell IS NULL THEN 'all' WHEN lon_cell IS NULL THEN 'belt' ELSE 'cell' END AS level,
        lat_cell, lon_cell, count(DISTINCT series_id) AS n_series, count(*) AS n_points, {MAE_AND_RMSE}
    FROM placed GROUP BY ROLLUP (lat_cell, lon_cell) HAVING count(*) > 0
"""

PREDICTION_INTERVALS = f"""
    WITH {_STEPPED_CTE},
    margins AS (
        SELECT step, quantile_cont(error, 0.05) AS low, quantile_cont(error, 0.95) AS high FROM scored GROUP BY 1
    ),
    latest AS (
        SELECT * FROM stepped
        QUALIFY row_number() OVER (PARTITION BY series_id, target_ts ORDER BY forecast_id DESC) = 1
    )
    SELECT series_id, target_ts, step, predicted, predicted + low AS lower_bound, predicted + high AS upper_bound
    FROM latest l LEFT JOIN margins USING (step)
    WHERE predicted IS NOT NULL
        AND NOT EXISTS (FROM observations o WHERE o.series_id = l.series_id AND ts >= target_ts)
"""

BASELINE_ON_ANY_TABLE = f"""
    WITH means AS (
        SELECT event_type, {bucket("ts")} AS ts, avg(value) AS value FROM events
        WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY 1, 2
    ),
    issued AS (SELECT event_type, ts AS origin, value, unnest(range(1, 25)) AS step FROM means),
    latest AS (
        SELECT event_type, origin + step * INTERVAL 3 HOUR AS ts, arg_max(value, origin) AS predicted
        FROM issued GROUP BY 1, 2
    )
    SELECT event_type, count(*) AS n_points, {MAE_AND_RMSE}
    FROM (SELECT event_type, value - predicted AS error FROM means JOIN latest USING (event_type, ts)) GROUP BY 1
"""

# The gauge log, excluding the generated ids because their values are arbitrary.
NIGHTLY_GAUGE_LOG = f"""
    WITH {MATCHES_CTE},
    placed AS (
        SELECT series_id, error, ts::DATE::TIMESTAMP + unnest([1, 2, 3]) * INTERVAL 1 DAY AS run_at FROM matches
    ),
    runs AS (SELECT series_id, run_at AS ts, count(*)::DOUBLE AS n_points, {ROUNDED_MAE_AND_RMSE} FROM placed GROUP BY 1, 2),
    updates AS (
        SELECT series_id, 'model_info' AS metric, min(issued_at) AS ts, 'trees_v3' AS label, 1::DOUBLE AS value,
            'green' AS band
        FROM forecast_log GROUP BY 1
        UNION ALL SELECT series_id, 'model_prediction_count', ts, NULL, n_points, NULL FROM runs
        UNION ALL SELECT series_id, 'model_mae', ts, NULL, mae, {band_sql("mae", 1, 2)} FROM runs
        UNION ALL SELECT series_id, 'model_rmse', ts, NULL, rmse, {band_sql("rmse", 1.5, 2.5)} FROM runs
    )
    SELECT *, lag(band) OVER gauge AS previous_band, lead(ts) OVER gauge IS NULL AS is_current
    FROM updates WHERE value IS NOT NULL WINDOW gauge AS (PARTITION BY series_id, metric ORDER BY ts)
"""
