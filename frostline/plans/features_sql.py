"""DuckDB reference SQL for the feature queries."""

from frostline.plans.shared_sql import (
    HISTORY_CTE,
    FEATURE_COLUMNS,
    calendar_features_sql,
    build_feature_ctes,
    tail_features_sql,
    build_merged_store_ctes,
)

CALENDAR_FEATURES = (
    f"SELECT series_id, ts, {calendar_features_sql('ts')} FROM observations"
)

LAG_ROLLING_FEATURES = f"""
    WITH {build_feature_ctes("observations")}
    SELECT series_id, ts, temperature, lag_1, lag_2, lag_3, lag_8, roll_mean_8, roll_std_8, trend FROM lagged
"""

BUILD_FEATURES = f"""
    WITH {build_feature_ctes("observations")}
    SELECT series_id, ts, temperature AS label, [{FEATURE_COLUMNS}] AS features FROM features
"""

NEXT_STEP_FEATURES = f"""
    WITH tails AS (
        SELECT series_id, TIMESTAMP '2025-02-26 12:00:00' AS target_ts, max(ts) AS last_ts,
            list(temperature ORDER BY ts DESC)[1:8] AS tail
        FROM observations WHERE ts < '2025-02-26 12:00:00' GROUP BY 1
    )
    SELECT series_id, target_ts, last_ts, {tail_features_sql("target_ts")} FROM tails WHERE list_count(tail) = 8
"""

PREPARE_TRAINING_SET = f"""
    WITH {HISTORY_CTE}, {build_feature_ctes("history")}
    SELECT series_id, ts, split, temperature, {FEATURE_COLUMNS} FROM features
"""

CHRONOLOGICAL_SPLIT = f"""
    WITH {build_feature_ctes("observations")}
    SELECT series_id, split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM features GROUP BY 1, 2
"""

INCREMENTAL_FEATURES = f"""
    WITH {build_merged_store_ctes("run_at, feed, fetch_id")},
    flagged AS (
        SELECT *, count(fetch_id) OVER (PARTITION BY series_id ORDER BY ts ROWS 8 PRECEDING) > 0 AS touched FROM store
    ),
    {build_feature_ctes("flagged")}, {build_feature_ctes("observations", "old_")}
    SELECT series_id, ts, coalesce(action, 'insert') AS action, temperature, {FEATURE_COLUMNS}
    FROM features LEFT JOIN (SELECT series_id, ts, 'update' AS action FROM old_features) USING (series_id, ts)
    WHERE touched
"""
