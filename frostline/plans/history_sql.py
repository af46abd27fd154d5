"""DuckDB reference SQL for the history queries."""

from frostline.plans.shared_sql import ARCHIVE_CTE, HISTORY_CTE, text

EXTEND_HISTORY = f"WITH {HISTORY_CTE} SELECT * FROM history"

COVERAGE_SUMMARY = f"""
    WITH {HISTORY_CTE}
    SELECT series_id, coalesce(source, 'all') AS source, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
    FROM history GROUP BY CUBE (series_id, history.source) HAVING count(*) > 0
"""

PROVISIONAL_VS_SETTLED = f"""
    WITH {ARCHIVE_CTE},
    pairs AS (
        SELECT series_id, o.temperature - a.temperature AS difference
        FROM observations o JOIN archive a USING (series_id, ts) WHERE o.temperature IS NOT NULL
    )
    SELECT series_id, count(*) AS n_pairs, avg(difference) AS mean_difference,
        avg(abs(difference)) AS mean_abs_difference, max(abs(difference)) AS max_abs_difference
    FROM pairs GROUP BY 1
"""

EXPORT_ORDERED_SERIES = f"""
    SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS position,
        {text("ts")} AS time_text, strftime(ts, '%Y-%m-%d') AS day_text, temperature
    FROM observations
"""

RECENT_HISTORY = """
    WITH taken AS (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 15)
    SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY ts))::INTEGER AS position, ts, temperature
    FROM taken
"""

FORECAST_READINESS = """
    WITH aged AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS age FROM observations),
    series AS (
        SELECT series_id, count(*) AS n, max(ts) AS last_ts, min(ts) FILTER (age <= 8) AS tail_start,
            bool_or(age <= 8 AND temperature IS NULL) AS null_in_tail
        FROM aged GROUP BY 1
    )
    SELECT series_id, latitude IS NOT NULL AS known, coalesce(n, 0) AS n_rows, last_ts, CASE
        WHEN n IS NULL THEN 'empty' WHEN n < 8 THEN 'short' WHEN null_in_tail THEN 'null_in_tail'
        WHEN last_ts < '2025-02-25' THEN 'stale' WHEN last_ts > tail_start + INTERVAL 21 HOUR THEN 'gap_in_tail'
        ELSE 'ready' END AS status
    FROM sites FULL JOIN series USING (series_id)
"""

OBSERVATION_GAPS = """
    WITH pairs AS (
        SELECT series_id, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS before_ts, ts AS after_ts
        FROM observations WHERE temperature IS NOT NULL
    )
    SELECT *, ceil((epoch(after_ts) - epoch(before_ts)) / 10800)::BIGINT - 1 AS n_missing
    FROM pairs WHERE after_ts > before_ts + INTERVAL 3 HOUR
"""
