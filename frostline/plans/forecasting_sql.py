"""DuckDB reference SQL for the forecast log queries."""

from frostline.plans.shared_sql import LATEST_FORECASTS_CTE, text

PUBLISH_LATEST_FORECASTS = f"WITH {LATEST_FORECASTS_CTE} SELECT series_id, target_ts, predicted, model_id FROM latest"

FORECASTS_FOR_DATE = (
    f"{PUBLISH_LATEST_FORECASTS} WHERE {text('target_ts')} LIKE '2025-02-26%'"
)

ANSWER_FORECAST_LOOKUPS = f"""
    WITH {LATEST_FORECASTS_CTE}, targets AS (SELECT *, {text("target_ts")} AS target_text FROM latest)
    SELECT request_id, count(target_ts) AS n_forecasts, min(target_ts) AS first_target,
        max(target_ts) AS last_target, avg(predicted) AS mean_predicted
    FROM (SELECT * FROM api_requests WHERE endpoint = '/predictions' AND series_id IS NOT NULL) r
    LEFT JOIN targets t ON r.series_id = t.series_id AND target_text LIKE coalesce(date_prefix, '') || '%'
    GROUP BY 1
"""

DAY_AHEAD_FORECASTS = """
    WITH early AS (
        SELECT * FROM forecast_log WHERE issued_at + INTERVAL 24 HOUR <= target_ts
        QUALIFY row_number() OVER (PARTITION BY series_id, target_ts ORDER BY forecast_id DESC) = 1
    )
    SELECT e.series_id, target_ts, forecast_id, issued_at, predicted, temperature AS actual
    FROM early e LEFT JOIN observations o ON e.series_id = o.series_id AND ts = target_ts
"""

FORECAST_REVISIONS = """
    WITH versions AS (
        SELECT *, abs(predicted - lag(predicted) OVER (PARTITION BY series_id, target_ts ORDER BY forecast_id)) AS jump
        FROM forecast_log WHERE predicted IS NOT NULL
    )
    SELECT series_id, target_ts, count(*) AS n_versions, arg_min(predicted, forecast_id) AS first_predicted,
        arg_max(predicted, forecast_id) AS last_predicted, max(predicted) - min(predicted) AS spread,
        max(jump) AS largest_jump
    FROM versions GROUP BY 1, 2 HAVING count(*) >= 2
"""

AUDIT_FORECAST_BATCHES = """
    SELECT series_id, issued_at, model_id, count(*) AS n_rows, count(DISTINCT target_ts) AS n_targets,
        count(*) - count(predicted) AS n_null, min(target_ts) AS first_target, max(target_ts) AS last_target,
        count(*) FILTER (target_ts <= issued_at) AS n_past,
        n_null = 0 AND list(target_ts ORDER BY target_ts)
            = generate_series(first_target, first_target + INTERVAL 69 HOUR, INTERVAL 3 HOUR) AS complete
    FROM forecast_log GROUP BY 1, 2, 3
"""
