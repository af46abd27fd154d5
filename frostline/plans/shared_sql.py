"""Shared CTEs and expressions for the named queries' DuckDB reference SQL.

They are written for clarity, with whole-series windows and plain joins, and share no code with the library.
"""

FEATURE_COLUMNS = "hour_sin, hour_cos, year_sin, year_cos, lag_1, lag_2, lag_3, lag_8, roll_mean_8, roll_std_8, trend"
TRAIN_END = "TIMESTAMP '2023-12-31 23:00:00'"
TEST_START = "TIMESTAMP '2024-12-31 23:00:00'"
LATENCY_BOUNDS = (
    "[.005, .01, .025, .05, .075, .1, .25, .5, .75, 1, 2.5, 5, 7.5, 10]::DOUBLE[]"
)


def bucket(ts: str) -> str:
    """Return SQL that floors `ts` to the start of its 3-hour bucket."""
    return f"time_bucket(INTERVAL 3 HOUR, {ts})"


def text(ts: str) -> str:
    """Return SQL that formats `ts` as a `yyyy-MM-dd HH:mm:ss` string."""
    return f"strftime({ts}, '%Y-%m-%d %H:%M:%S')"


def band_sql(value: str, yellow_threshold: float, red_threshold: float) -> str:
    """Return SQL that classifies an error gauge value as green, yellow or red."""
    return f"""CASE WHEN {value} >= {red_threshold} THEN 'red' WHEN {value} >= {yellow_threshold} THEN 'yellow'
        WHEN {value} < {yellow_threshold} THEN 'green' END"""


def calendar_features_sql(ts: str) -> str:
    """Return SQL for the four cyclical calendar features."""
    return f"""
        sin(2 * pi() * hour({ts}) / 24) AS hour_sin, cos(2 * pi() * hour({ts}) / 24) AS hour_cos,
        sin(2 * pi() * dayofyear({ts}) / 365.25) AS year_sin, cos(2 * pi() * dayofyear({ts}) / 365.25) AS year_cos"""


def tail_features_sql(ts: str) -> str:
    """Return SQL for all eleven features from `ts` and `tail`, a list of eight temperatures ordered newest first."""
    return f"""{calendar_features_sql(ts)},
        tail[1] AS lag_1, tail[2] AS lag_2, tail[3] AS lag_3, tail[8] AS lag_8,
        list_avg(tail) AS roll_mean_8, list_stddev_samp(tail) AS roll_std_8, tail[1] - tail[2] AS trend"""


def histogram_quantiles_sql() -> str:
    """Return SQL that interpolates `p50`, `p95` and `p99` from `counts`, a list of 15 cumulative bucket counts."""

    def quantile_sql(q: float) -> str:
        rank = f"{q}::DOUBLE * counts[15]"
        index = f"list_position([n >= {rank} FOR n IN counts], true)"
        lower = f"coalesce(({LATENCY_BOUNDS})[{index} - 1], 0)"
        prev_count = f"coalesce(counts[{index} - 1], 0)"
        interpolated = f"{lower} + (({LATENCY_BOUNDS})[{index}] - {lower}) * ({rank} - {prev_count}) / (counts[{index}] - {prev_count})"
        return f"CASE WHEN {index} = 15 THEN 10 ELSE {interpolated} END"

    return f"{quantile_sql(0.5)} AS p50, {quantile_sql(0.95)} AS p95, {quantile_sql(0.99)} AS p99"


def build_feature_ctes(source_table: str, prefix: str = "") -> str:
    """Build the CTEs `lagged` (all source rows with features) and `features` (complete rows with a split label)."""
    return f"""
    {prefix}lagged AS (
        SELECT *, {calendar_features_sql("ts")},
            lag(temperature, 1) OVER series AS lag_1, lag(temperature, 2) OVER series AS lag_2,
            lag(temperature, 3) OVER series AS lag_3, lag(temperature, 8) OVER series AS lag_8,
            CASE WHEN count(temperature) OVER eight = 8 THEN avg(temperature) OVER eight END AS roll_mean_8,
            CASE WHEN count(temperature) OVER eight = 8 THEN stddev_samp(temperature) OVER eight END AS roll_std_8,
            lag_1 - lag_2 AS trend
        FROM {source_table}
        WINDOW series AS (PARTITION BY series_id ORDER BY ts),
            eight AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    ),
    {prefix}features AS (
        SELECT *, CASE
            WHEN ts <= {TRAIN_END} THEN 'train'
            WHEN lag(ts) OVER (PARTITION BY series_id ORDER BY ts) >= {TEST_START} THEN 'test'
            ELSE 'unused' END AS split
        FROM {prefix}lagged WHERE temperature IS NOT NULL AND roll_mean_8 IS NOT NULL
    )"""


_VALID_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d"

ARCHIVE_CTE = rf"""
    raw_lines AS (
        SELECT file_id, series_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM archive_files)
    ),
    lines AS (
        SELECT file_id, line_no, series_id,
            CASE WHEN regexp_full_match(line, '{_VALID_MINUTE_PATTERN},(-?\d+(\.\d+)?|NaN)?')
                THEN try_strptime(line[1:16], '%Y-%m-%dT%H:%M') END AS ts,
            CASE WHEN ts IS NOT NULL AND line[18:] != 'NaN' THEN try_cast(line[18:] AS DOUBLE) END AS temperature
        FROM raw_lines WHERE line_no > 4 AND line != ''
    ),
    archive AS (
        SELECT series_id, {bucket("ts")} AS ts, avg(temperature) AS temperature, count(*) AS n_values
        FROM lines WHERE temperature IS NOT NULL GROUP BY 1, 2
    )"""

HISTORY_CTE = f"""{ARCHIVE_CTE},
    history AS (
        SELECT series_id, ts, temperature, 'archive' AS source FROM archive
        UNION ALL
        SELECT series_id, ts, temperature, 'store'
        FROM observations LEFT JOIN (SELECT series_id, max(ts) AS last_ts FROM archive GROUP BY 1) USING (series_id)
        WHERE last_ts IS NULL OR ts > last_ts
    )"""

DOWNLOADS_CTE = f"""
    bodies AS (
        SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{{}}' END::JSON AS doc
        FROM (SELECT DISTINCT * FROM feed_payloads)
    ),
    arrays AS (
        SELECT fetch_id, series_id, feed, run_at, http_status,
            json_type(doc, '$.hourly.time') = 'ARRAY'
                AND json_type(doc, '$.hourly.temperature_2m') = 'ARRAY' AS both_there,
            [CASE WHEN regexp_full_match(t, '{_VALID_MINUTE_PATTERN}') THEN try_strptime(t, '%Y-%m-%dT%H:%M') END
                FOR t IN json_extract_string(doc, '$.hourly.time[*]')] AS times,
            json_type(doc, '$.hourly.temperature_2m[*]') AS kinds,
            json_extract_string(doc, '$.hourly.temperature_2m[*]') AS numbers
        FROM bodies
    ),
    downloads AS (
        SELECT *, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN both_there AND len(times) = len(kinds) AND list_count(times) = len(times)
                AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], kinds) THEN 'ok'
            ELSE 'malformed' END AS outcome
        FROM arrays
    ),
    hours AS (
        SELECT fetch_id, (generate_subscripts(times, 1) - 1)::INTEGER AS position, series_id, feed, run_at,
            unnest(times) AS ts, try_cast(unnest(numbers) AS DOUBLE) AS temperature
        FROM downloads WHERE outcome = 'ok'
    ),
    offers AS (
        SELECT fetch_id, series_id, feed, run_at, {bucket("ts")} AS ts, avg(temperature) AS temperature
        FROM hours WHERE temperature IS NOT NULL GROUP BY 1, 2, 3, 4, 5
    )"""


def build_merged_store_ctes(order_by: str) -> str:
    """Build the CTEs `inserted` (the top-ranked candidate per new key) and `store` (observations plus those rows)."""
    return f"""{DOWNLOADS_CTE},
    inserted AS (
        SELECT series_id, ts, temperature, fetch_id FROM offers ANTI JOIN observations USING (series_id, ts)
        QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY {order_by}) = 1
    ),
    store AS (SELECT *, NULL::BIGINT AS fetch_id FROM observations UNION ALL SELECT * FROM inserted)"""


READINGS_CTE = """
    readings AS (SELECT DISTINCT * FROM hourly_readings WHERE ts IS NOT NULL AND NOT isnan(temperature))"""

LATEST_FORECASTS_CTE = """
    latest AS (
        SELECT * FROM forecast_log
        QUALIFY row_number() OVER (PARTITION BY series_id, target_ts ORDER BY forecast_id DESC) = 1
    )"""

MATCHES_CTE = f"""{LATEST_FORECASTS_CTE},
    matches AS (
        SELECT o.series_id, ts, temperature AS actual, predicted, model_id, temperature - predicted AS error
        FROM observations o JOIN latest l ON o.series_id = l.series_id AND ts = target_ts
    )"""

MAE_AND_RMSE = "avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"
ROUNDED_MAE_AND_RMSE = "round_even(avg(abs(error)), 4) AS mae, round_even(sqrt(avg(error * error)), 4) AS rmse"

VALID_GAUGE_UPDATES_CTE = (
    "settings AS (SELECT * FROM gauge_updates WHERE NOT isnan(value))"
)
