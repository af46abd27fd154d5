"""DuckDB reference SQL for the telemetry queries."""

from frostline.plans.shared_sql import (
    LATENCY_BOUNDS,
    VALID_GAUGE_UPDATES_CTE,
    band_sql,
    histogram_quantiles_sql,
)

_SAMPLES_CTE = "samples AS (SELECT DISTINCT * FROM counter_scrapes)"
_COUNTER_WINDOW = "counter AS (PARTITION BY instance_id, endpoint ORDER BY scraped_at)"
_CUMULATIVE_BUCKET_COUNTS = f"[len([l FOR l IN latencies IF l <= bound]) FOR bound IN {LATENCY_BOUNDS}] || [len(latencies)]"


def _build_rate_query(counter_col: str, rate_col: str) -> str:
    return f"""
    WITH {_SAMPLES_CTE},
    placed AS (
        SELECT instance_id, endpoint, epoch_us(scraped_at) AS at_us, {counter_col} AS total,
            ((at_us + 4999999) // 5000000 + unnest(range(12))) * 5000000 AS tick_us
        FROM samples WHERE {counter_col} IS NOT NULL
    ),
    rises AS (
        SELECT *, total - lag(total) OVER (PARTITION BY instance_id, endpoint, tick_us ORDER BY at_us) AS rise
        FROM placed
    ),
    windows AS (
        SELECT instance_id, endpoint, tick_us, count(*) AS n_samples,
            sum(CASE WHEN rise < 0 THEN total ELSE rise END)::BIGINT AS increase, arg_min(total, at_us) AS first_total,
            (max(at_us) - min(at_us)) / 1e6 AS span, span / (n_samples - 1) AS spacing,
            (min(at_us) - tick_us + 60000000) / 1e6 AS to_start, (tick_us - max(at_us)) / 1e6 AS to_end
        FROM rises GROUP BY 1, 2, 3 HAVING count(*) >= 2
    ),
    edges AS (
        SELECT *, CASE WHEN to_start >= 1.1 * spacing THEN spacing / 2 ELSE to_start END AS free_head,
            CASE WHEN increase > 0 THEN least(free_head, span * first_total / increase) ELSE free_head END AS head,
            CASE WHEN to_end >= 1.1 * spacing THEN spacing / 2 ELSE to_end END AS tail
        FROM windows
    )
    SELECT instance_id, endpoint, make_timestamp(tick_us) AS tick, n_samples, increase,
        increase * (span + head + tail) / span / 60 AS {rate_col}
    FROM edges
    """


def _build_panel_query(requests_relation: str) -> str:
    return f"""
    WITH placed AS (
        SELECT *, time_bucket(INTERVAL 5 SECOND, ts) + unnest(range(1, 13)) * INTERVAL 5 SECOND AS window_end
        FROM {requests_relation}
    ),
    windows AS (
        SELECT endpoint, window_end, count(*) / 60 AS request_rate, count(*) FILTER (status >= 400) / 60 AS error_rate,
            list(latency_s) AS latencies
        FROM placed GROUP BY 1, 2
    )
    SELECT endpoint, window_end, request_rate, error_rate, {histogram_quantiles_sql()}
    FROM (SELECT *, {_CUMULATIVE_BUCKET_COUNTS} AS counts FROM windows)
    """


REQUEST_DASHBOARD = _build_panel_query("api_requests")

CLASSIFY_REQUESTS = """
    SELECT request_id, round_even(latency_s * 1000, 2) AS latency_ms,
        CASE WHEN status >= 400 THEN 'WARNING' ELSE 'INFO' END AS level,
        printf('[%s] %s | status=%d | latency=%.2fms | model=%s', method, endpoint, status, latency_ms,
            coalesce(model_id, 'unknown')) AS message
    FROM api_requests
"""

REQUEST_COUNTERS = """
    WITH minutes AS (
        SELECT endpoint, date_trunc('minute', ts) AS minute_start, count(*) AS n_requests,
            count(*) FILTER (status >= 400) AS n_errors
        FROM api_requests GROUP BY 1, 2
    )
    SELECT *, (sum(n_requests) OVER so_far)::BIGINT AS requests_total,
        (sum(n_errors) OVER so_far)::BIGINT AS errors_total
    FROM minutes WINDOW so_far AS (PARTITION BY endpoint ORDER BY minute_start)
"""

LATENCY_HISTOGRAM = f"""
    WITH placed AS (SELECT endpoint, latency_s, unnest(range(1, 16))::INTEGER AS bucket_no FROM api_requests),
    bounded AS (SELECT *, ({LATENCY_BOUNDS})[bucket_no] AS upper_bound FROM placed)
    SELECT endpoint, bucket_no, upper_bound,
        count(*) FILTER (upper_bound IS NULL OR latency_s <= upper_bound) AS n_at_most,
        count(*) AS n_requests, sum(latency_s) AS latency_sum_s
    FROM bounded GROUP BY 1, 2, 3
"""

PARSE_SERVICE_LOG = r"""
    WITH fields AS (
        SELECT line_id, instance_id, unnest(regexp_extract(
            line,
            '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:[0-5]\d,\d{3}) \| ([A-Z]+) * \| [^ ]+ \| '
                || '\[([A-Z]+)\] (.+) \| status=(\d{3}) \| latency=(\d+\.\d\d)ms \| model=([^ ]+)$',
            ['logged_at', 'level', 'method', 'endpoint', 'status', 'latency', 'model_id']
        ))
        FROM service_log
    )
    SELECT line_id, instance_id, try_strptime(logged_at, '%Y-%m-%d %H:%M:%S,%g') AS ts, level, method, endpoint,
        try_cast(status AS INTEGER) AS status, try_cast(latency AS DOUBLE) AS latency_ms, model_id
    FROM fields WHERE ts IS NOT NULL
"""

SERVICE_LOG_TO_DASHBOARD = _build_panel_query(
    f"(SELECT *, latency_ms / 1000 AS latency_s FROM ({PARSE_SERVICE_LOG}))"
)

SCRAPED_REQUEST_RATES = _build_rate_query("requests_total", "request_rate")

SCRAPED_ERROR_RATES = _build_rate_query("errors_total", "error_rate")

SCRAPED_LATENCY_QUANTILES = f"""
    WITH {_SAMPLES_CTE},
    paired AS (SELECT *, lag(latency_buckets) OVER counter AS earlier FROM samples WINDOW {_COUNTER_WINDOW}),
    buckets AS (
        SELECT instance_id, endpoint, scraped_at, unnest(range(15)) AS place, unnest(latency_buckets) AS n,
            unnest(earlier) AS n_before
        FROM paired WHERE earlier IS NOT NULL
    ),
    gains AS (
        SELECT *, CASE WHEN bool_or(n < n_before) OVER (PARTITION BY instance_id, endpoint, scraped_at)
            THEN n ELSE n - n_before END AS gain
        FROM buckets
    ),
    sums AS (
        SELECT endpoint, date_trunc('minute', scraped_at) AS minute_start, place, sum(gain)::BIGINT AS total
        FROM gains GROUP BY 1, 2, 3
    )
    SELECT endpoint, minute_start, counts[15] AS n_requests, {histogram_quantiles_sql()}
    FROM (SELECT endpoint, minute_start, list(total ORDER BY place) AS counts FROM sums GROUP BY 1, 2)
    WHERE counts[15] > 0
"""

COUNTER_TOTALS_ACROSS_RESTARTS = f"""
    WITH {_SAMPLES_CTE},
    marked AS (
        SELECT *, coalesce(lead(requests_total) OVER counter < requests_total, true) AS ends_stretch
        FROM samples WINDOW {_COUNTER_WINDOW}
    )
    SELECT instance_id, endpoint, count(*) AS n_samples, count(*) FILTER (ends_stretch) - 1 AS n_resets,
        (sum(requests_total) FILTER (ends_stretch))::BIGINT AS n_requests,
        (sum(coalesce(errors_total, 0)) FILTER (ends_stretch))::BIGINT AS n_errors,
        sum(latency_sum_s) FILTER (ends_stretch) / nullif(n_requests, 0) AS mean_latency_s
    FROM marked GROUP BY 1, 2
"""

ACCURACY_DASHBOARD = f"""
    WITH {VALID_GAUGE_UPDATES_CTE}, labelled AS (SELECT * REPLACE (coalesce(label, '') AS label) FROM settings)
    SELECT series_id, metric, label, ts, value, CASE metric
        WHEN 'model_mae' THEN {band_sql("value", 1, 2)}
        WHEN 'model_rmse' THEN {band_sql("value", 1.5, 2.5)}
        WHEN 'model_info' THEN CASE WHEN value >= 1 THEN 'green' ELSE 'red' END END AS band
    FROM labelled
    QUALIFY row_number() OVER (PARTITION BY series_id, metric, label ORDER BY ts DESC, update_id DESC) = 1
"""

GAUGE_HISTORY = f"""
    WITH {VALID_GAUGE_UPDATES_CTE},
    last_per_time AS (
        SELECT * FROM settings
        QUALIFY row_number() OVER (PARTITION BY series_id, metric, ts ORDER BY update_id DESC) = 1
    ),
    ticks AS (
        SELECT series_id, TIMESTAMP '2025-02-25 23:00:00' + unnest(range(1441)) * INTERVAL 5 SECOND AS tick
        FROM (SELECT DISTINCT series_id FROM settings)
    )
    SELECT t.series_id, tick, m.value AS mae, r.value AS rmse
    FROM ticks t
    ASOF LEFT JOIN (FROM last_per_time WHERE metric = 'model_mae') m ON t.series_id = m.series_id AND tick >= m.ts
    ASOF LEFT JOIN (FROM last_per_time WHERE metric = 'model_rmse') r ON t.series_id = r.series_id AND tick >= r.ts
    WHERE coalesce(m.value, r.value) IS NOT NULL
"""

ACCURACY_BAND_EPISODES = f"""
    WITH {VALID_GAUGE_UPDATES_CTE},
    banded AS (SELECT *, {band_sql("value", 1, 2)} AS band FROM settings WHERE metric = 'model_mae'),
    marked AS (
        SELECT *, band IS DISTINCT FROM lag(band) OVER (PARTITION BY series_id ORDER BY ts, update_id) AS opens
        FROM banded
    ),
    numbered AS (
        SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY series_id ORDER BY ts, update_id))::INTEGER AS episode_no
        FROM marked
    )
    SELECT series_id, episode_no, band, min(ts) AS started_at,
        lead(min(ts)) OVER (PARTITION BY series_id ORDER BY episode_no) AS ended_at,
        count(*) AS n_updates, max(value) AS peak
    FROM numbered GROUP BY 1, 2, 3
"""
