"""DuckDB reference SQL for the ingest queries."""

from frostline.plans.shared_sql import (
    ARCHIVE_CTE,
    DOWNLOADS_CTE,
    READINGS_CTE,
    bucket,
    build_merged_store_ctes,
)

INIT_STORE = """
    SELECT 'observations' AS table_name, count(*) AS n_rows, count(DISTINCT series_id) AS n_series,
        count(*) - count(temperature) AS n_null_values, min(ts) AS first_ts, max(ts) AS last_ts
    FROM observations
    UNION ALL
    SELECT 'forecast_log', count(*), count(DISTINCT series_id), count(*) - count(predicted),
        min(target_ts), max(target_ts)
    FROM forecast_log
"""

INGEST_FEEDS = (
    f"WITH {build_merged_store_ctes('run_at, feed, fetch_id')} SELECT * FROM store"
)

INGEST_REPORT = f"""
    WITH {build_merged_store_ctes("run_at, feed, fetch_id")}
    SELECT fetch_id, series_id, feed, outcome,
        (SELECT count(*) FROM offers o WHERE o.fetch_id = d.fetch_id) AS offered,
        (SELECT count(*) FROM inserted i WHERE i.fetch_id = d.fetch_id) AS inserted
    FROM downloads d
"""

READ_HOURLY_JSON = f"WITH {DOWNLOADS_CTE} SELECT * EXCLUDE (run_at) FROM hours"

LOAD_ARCHIVE = f"WITH {ARCHIVE_CTE} SELECT * FROM archive"

READ_HOURLY_CSV = f"""
    WITH {ARCHIVE_CTE}
    SELECT file_id, line_no, series_id,
        CASE WHEN ts IS NULL THEN 'malformed' WHEN temperature IS NULL THEN 'missing' ELSE 'ok' END AS status,
        ts, temperature
    FROM lines
"""

FEED_WINDOWS = """
    SELECT DISTINCT reading_id, series_id, feed, ts,
        CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature
    FROM hourly_readings
    WHERE feed = 'archive' AND ts::DATE BETWEEN '2025-01-16' AND '2025-02-20'
        OR feed = 'recent' AND ts::DATE BETWEEN '2025-02-18' AND '2025-02-25'
"""

RESAMPLE_MEAN = f"""
    WITH {READINGS_CTE}
    SELECT series_id, feed, {bucket("ts")} AS ts, avg(temperature) AS temperature, count(*) AS n_readings
    FROM readings GROUP BY 1, 2, 3
"""

INSERT_FIRST_ARRIVALS = f"""
    WITH {READINGS_CTE}
    SELECT series_id, ts, reading_id, feed, temperature, count(*) OVER (PARTITION BY series_id, ts) - 1 AS n_ignored
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at, feed, reading_id) = 1
"""
