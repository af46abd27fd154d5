"""Generate a full set of input tables with frequent ties, nulls, gaps, unaligned timestamps and malformed text.

All data is synthetic, including the deliberately corrupted files, response bodies and log lines.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from frostline.config import LATENCY_BUCKET_BOUNDS
from frostline.sources.schemas import INPUT_TABLES
from tests.building import STEP, body, make_daily_cycle

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)
NAN = float("nan")
END = datetime(2025, 2, 25, 21)
TRAFFIC_START = datetime(2025, 2, 25, 23)
EVENTS = "event_id bigint, ts timestamp_ntz, event_type string, value double"
SCHEMAS = {**INPUT_TABLES, "events": EVENTS}


def to_arrow_schema(ddl):
    """Convert a Spark DDL string to an Arrow schema."""
    for spark_syntax, duckdb_syntax in [
        ("timestamp_ntz", "timestamp"),
        (":", ""),
        ("struct<", "struct("),
    ]:
        ddl = ddl.replace(spark_syntax, duckdb_syntax)
    ddl = (
        ddl.replace(">>>", ")[][]")
        .replace(">>", ")[]")
        .replace(">", "[]")
        .replace("array<", "")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({ddl})")
        return pa.table(connection.sql("FROM shape")).schema


def _format_minute(ts):
    return f"{ts:%Y-%m-%dT%H:%M}"


def _maybe_replace(rng, value, *replacements, share=0.1):
    return rng.choice(replacements) if rng.random() < share else value


def _generate_sites(rng):
    locations = [
        (-0.1, -0.1),
        (0.0, 5.0),
        (4.99, 9.9),
        (-45.0, 179.9),
        (48.6, 7.7),
        (49.0, -7.7),
    ]
    return [
        (series_id, "Twin ", *coords, None)
        for series_id, coords in zip([1, 2, 3, 4, 5, 99], locations, strict=True)
    ]


def _generate_observations(rng):
    def make_segment(series_id, end_ts, count, replacement_rate=0.0):
        values = make_daily_cycle(count, seed=series_id + end_ts.year, level=series_id)
        return [
            (
                series_id,
                end_ts - lag * STEP,
                _maybe_replace(rng, value, None, 0.0, share=replacement_rate),
            )
            for lag, value in zip(range(count - 1, -1, -1), values, strict=True)
        ]

    rows = make_segment(1, datetime(2024, 1, 6, 21), 640) + make_segment(
        1, END, 480, 0.02
    )
    rows += (
        make_segment(2, datetime(2023, 7, 1, 21), 160)
        + make_segment(2, datetime(2024, 4, 3, 21), 64)
        + make_segment(2, END, 200)
    )
    rows += [row for row in make_segment(3, END, 160, 0.05) if rng.random() < 0.7]
    rows += make_segment(4, END, 7) + make_segment(5, datetime(2025, 2, 10, 21), 8)
    rows += make_segment(6, END - STEP, 24) + [(6, END, None)]
    rows += [(7, END - timedelta(days=47 * lag), float(lag)) for lag in range(16)]
    rows += [(-8, END - lag * STEP, 3.3) for lag in range(20)]
    unaligned_times = {END - rng.randrange(10 * 86400) * SECOND for _ in range(60)} | {
        datetime(2024, 3, 31, 2, 30)
    }
    unaligned_times |= {
        datetime(2024, 12, 31, 23),
        datetime(2023, 12, 31, 23),
        datetime(2025, 2, 26, 12),
    }
    unaligned_times |= {datetime(1970, 1, 2) - lag * STEP for lag in range(16)}
    return rows + [(9, ts, rng.uniform(-5, 5)) for ts in sorted(unaligned_times)]


def _generate_forecast_log(rng):
    rows = []
    for _ in range(150):
        series_id = rng.choice([1, 1, 1, 2, 3, 4, 6, -8, 9, 77])
        first_target = END - rng.randrange(-4, 220) * STEP
        issued_at = first_target - _maybe_replace(
            rng, 3 * HOUR, -5 * HOUR, 24 * HOUR, 30 * HOUR + SECOND, share=0.3
        )
        model_id = rng.choice(["trees", "trees", "TREES", "linéaire", "", None])
        targets = [
            first_target + step * STEP
            for step in range(_maybe_replace(rng, 24, 1, 23, 30, share=0.2))
        ]
        targets[-1 if len(targets) < 3 else 2] += (
            _maybe_replace(rng, 0, 1, -10800) * SECOND
        )
        for _ in range(_maybe_replace(rng, 1, 2)):
            rows += [
                (
                    series_id,
                    issued_at,
                    target,
                    _maybe_replace(rng, rng.gauss(3, 2), None, 3.3, 1e4, share=0.04),
                    model_id,
                )
                for target in targets
            ]
    ids = accumulate(_maybe_replace(rng, 1, 5000, 3_000_000, share=0.05) for _ in rows)
    return [
        (forecast_id - 4000, *row) for forecast_id, row in zip(ids, rows, strict=True)
    ]


def _generate_archive_files(rng):
    malformed = [
        "",
        "2025-02-30T00:00,1.0",
        "2025-01-01T24:00,1",
        "time,temperature_2m (°C)",
        " ",
        "2025-01-01T0",
    ]
    edge_values = [
        "",
        "NaN",
        "nan",
        "7",
        "-0.0",
        "1e3",
        " 1.5",
        "1.5 ",
        "1,2",
        "warm",
        "1.5\r\r",
        "٣",
    ]
    rows = [
        (1, 4, "empty.csv", ""),
        (2, 5, "bare.csv", "a\nb\n\ntime,temperature_2m (°C)"),
    ]
    starts = {
        1: datetime(2023, 10, 10),
        2: datetime(2025, 1, 28),
        3: datetime(2025, 2, 10),
        50: datetime(2024, 3, 25),
    }
    for file_id, series_id in enumerate([1, 2, 2, 3, 50], start=3):
        lines = [
            "﻿latitude,longitude",
            "2025-01-01T00:00,99",
            "",
            "time,temperature_2m (°C)",
        ]
        cycle = make_daily_cycle(80, seed=file_id)
        for hour in range(240):
            value = _maybe_replace(rng, f"{cycle[hour // 3]:.1f}", *edge_values)
            lines += [
                _maybe_replace(
                    rng,
                    f"{_format_minute(starts[series_id] + hour * HOUR)},{value}",
                    *malformed,
                    share=0.05,
                )
            ]
        newline = ["\n", "\r\n"][file_id % 2]
        rows.append(
            (
                file_id,
                series_id,
                "hourly.csv",
                newline.join(lines + lines[9:12]) + ["", newline, "\r"][file_id % 3],
            )
        )
    return rows


def _generate_feed_payloads(rng):
    rows = []
    for fetch_id in range(60):
        start_ts = END + rng.randrange(-60, 20) * HOUR
        times = [
            _format_minute(start_ts + rng.randrange(30) * HOUR)
            for _ in range(rng.choice([0, 5, 40]))
        ]
        values = [
            _maybe_replace(rng, round(rng.gauss(3, 1), 1), None, 2) for _ in times
        ]
        valid_payload = body(times, values)
        edge_cases = [
            None,
            "",
            "[]",
            "{}",
            valid_payload[:-1],
            valid_payload + "}",
            valid_payload + valid_payload,
            f"[{valid_payload}]",
            valid_payload.replace('"', "'"),
            body(times, [*values, 1.0]),
            body([*times, "2025-02-30T00:00"], [*values, 1.0]),
            body([*times, "2025-02-20 00:00"], [*values, 1.0]),
            body([*times, None], [*values, 1.0]),
            body([*times, _format_minute(END)], [*values, "1.5"]),
            body([*times, _format_minute(END)], [*values, True]),
            json.dumps(
                {"x": [1], "hourly": {"temperature_2m": values, "time": times}},
                indent=2,
            ),
        ]
        payload = (
            edge_cases[fetch_id // 3]
            if fetch_id % 3 == 0 and fetch_id // 3 < len(edge_cases)
            else valid_payload
        )
        run_at = datetime(2025, 2, 26) + rng.randrange(3) * HOUR
        status = _maybe_replace(rng, 200, None, 500)
        row = (
            fetch_id,
            rng.choice([1, 3, 4, 6, 60]),
            rng.choice(["archive", "recent"]),
            run_at,
            status,
            payload,
        )
        rows += [row] * _maybe_replace(rng, 1, 3)
    return rows


def _generate_hourly_readings(rng):
    days = [
        datetime(2025, 1, 16),
        datetime(2025, 2, 18),
        datetime(2025, 2, 21),
        datetime(2025, 2, 26),
    ]
    rows = []
    for reading_id in range(700):
        ts = rng.choice([*days, datetime(2025, 3, 30)]) + rng.randrange(-4, 5) * HOUR
        received_at = (
            ts
            + rng.choice([-1, 0, 3, 4, 5, 120]) * HOUR
            + rng.choice([0, 0, 1]) * SECOND
        )
        feed = _maybe_replace(rng, rng.choice(["archive", "recent"]), "Recent", "")
        value = _maybe_replace(rng, rng.gauss(0, 3), None, NAN)
        row = (
            reading_id,
            rng.choice([1, 1, 2]),
            feed,
            _maybe_replace(rng, ts, None, ts - SECOND / 1e6),
            value,
            received_at,
        )
        rows += [row] * _maybe_replace(rng, 1, 2, 5)
    return rows


def _generate_saved_models(rng):
    def generate_tree(n_splits):
        nodes = [None]
        for _ in range(n_splits):
            leaf_index = rng.choice(
                [index for index, node in enumerate(nodes) if node is None]
            )
            feature = rng.randrange(11)
            nodes[leaf_index] = (
                feature,
                rng.uniform(-1, 1 if feature < 4 else 5),
                len(nodes) + 1,
                len(nodes),
                None,
            )
            nodes += [None, None]
        return [node or (None, None, None, None, rng.gauss(0, 0.3)) for node in nodes]

    weights = [0.3, -1.2, 0.1, 0.0, 0.6, -0.1, 0.0, 0.3, 0.1, 0.05, 0.2]
    return [
        (
            "fallback",
            "mixed",
            0.2,
            weights,
            [generate_tree(n_splits) for n_splits in (0, 1, 31, 32, 70, 12)],
        ),
        ("Primary", "constant", 10.0, [0.0] * 11, []),
    ]


def _generate_training_runs(rng):
    rows = []
    for run_index in range(90):
        started_at = datetime(2025, 1, 1) + rng.randrange(5) * 20 * HOUR
        param_names = rng.sample(
            ["learning_rate", "features_count", "Zeta", "émile"], rng.randrange(5)
        )
        params = [(name, rng.choice(["0.05", "0.050"])) for name in param_names]
        metrics = [
            (
                rng.choice(["MAE", "MAE", "RMSE", "MAPE", "mae"]),
                rng.choice([0.5, 0.75, 1e14, NAN]),
                started_at + delay,
            )
            for delay in rng.choices([SECOND, HOUR], k=rng.randrange(6))
        ]
        model_name = rng.choice(
            ["temp_pooled", "temp_pooled", "Temp_Pooled", "temp_new"]
        )
        version = (
            None
            if model_name == "temp_new"
            else rng.choice([None, None, 1, 2, 7, 25_000, 90_000])
        )
        status = _maybe_replace(rng, "FINISHED", "FAILED", "finished", share=0.3)
        run_id = f"{rng.getrandbits(32):08x}"
        rows.append(
            (
                run_id,
                f"run_{run_index}",
                model_name,
                version,
                status,
                started_at,
                None,
                params,
                metrics,
            )
        )
    return rows


def _generate_api_requests(rng):
    prefixes = [
        None,
        "",
        "2",
        "2025-02",
        "2025-02-2",
        "2025-02-24 0",
        "2025-02-24 03:00:00",
        "2025-02-24 03:00:000",
    ]
    prefixes += [
        "%",
        "%12:00",
        "2025-02-_5",
        "2025-02-24 _3",
        "____-01",
        "%%_%:01",
        "2025\\-02",
        "\\",
        " 2025",
        "20.5",
    ]
    bounds = [
        None,
        "",
        "2025",
        "2025-02",
        "2025-02-1",
        "2025-02-20",
        "2025-02-20 03:00:00",
        "2025-02-22T06:00",
    ]
    bounds += [
        "2025-02-24 12",
        "2025-02-24 12:00:00 ",
        "2025-01-31",
        "2025-02-30",
        "3",
        "last week",
        "予報",
    ]
    endpoints = (
        ["/predictions"] * 4
        + ["/monitoring/data"] * 4
        + ["/Predictions", "/health ", "/a | b", "", "/予報"]
    )
    return [
        (
            request_id,
            TRAFFIC_START
            + rng.randrange(3500, 3950) * SECOND
            - rng.choice([0, 1]) * SECOND / 1e6,
            rng.choice(["GET", "post"]),
            rng.choice(endpoints),
            rng.choice([200, 200, 399, 400, 503]),
            _maybe_replace(
                rng,
                rng.randrange(2**19) / 2**20,
                0.0,
                1234.5,
                0.015625,
                *LATENCY_BUCKET_BOUNDS,
                share=0.3,
            ),
            rng.choice(["trees", "100%s", None]),
            rng.choice([1, 1, 1, 3, 9, 77, 1000, None]),
            rng.choice(prefixes),
            rng.choice(bounds),
            rng.choice(bounds),
        )
        for request_id in range(900)
    ]


def _generate_service_log(rng):
    rows = []
    for line_id in range(200):
        logged_at = _maybe_replace(
            rng,
            "2024-03-31 02:30:00,007",
            "2025-02-30 00:00:00,000",
            "2025-02-01 24:00:00,000",
        )
        level = _maybe_replace(rng, "INFO    ", "CRITICAL", "info    ")
        logger_name = _maybe_replace(rng, "api", "|", "a b", "")
        endpoint = rng.choice(
            [
                "/health",
                " /x ",
                "/$1\\",
                "/a | status=200 | latency=1.00ms | model=m",
                "/予 報",
                "",
            ]
        )
        status = _maybe_replace(rng, "200", "20", "007")
        latency = _maybe_replace(rng, "3.10", "3.1", "12000.00")
        model = _maybe_replace(rng, "trees", "", "a b", "|")
        line = f"{logged_at} | {level} | {logger_name} | [GET] {endpoint} | status={status} | latency={latency}ms | model={model}"
        rows.append(
            (
                line_id,
                line_id % 3,
                _maybe_replace(
                    rng, line, "", line[:70], "Traceback (most recent call last):"
                ),
            )
        )
    return rows


def _generate_counter_scrapes(rng):
    rows = []
    for instance, endpoint, n_samples in [
        (1, "/a", 400),
        (1, "/A", 60),
        (2, "/a", 90),
        (3, "/a", 1),
    ]:
        ts, counts, errors, latency_sum = TRAFFIC_START, [0] * 15, None, 0.0
        for _ in range(n_samples):
            ts += _maybe_replace(rng, 5, 4.9731, 5.0269, 60, 1500, share=0.15) * SECOND
            if rng.random() < 0.07:
                counts, errors, latency_sum = [0] * 15, None, 0.0
            for bucket in rng.choices(range(15), k=rng.choice([0, 0, 1, 9])):
                counts = [
                    count + (index >= bucket) for index, count in enumerate(counts)
                ]
                errors = _maybe_replace(rng, errors, (errors or 0) + 1)
                latency_sum = latency_sum + bucket / 8
            rows += [
                (instance, endpoint, ts, counts[-1], errors, latency_sum, counts)
            ] * _maybe_replace(rng, 1, 2)
    return rows


def _generate_gauge_updates(rng):
    rows, update_id = [], 0
    for index in range(700):
        update_id += _maybe_replace(rng, 1, 2_000_000)
        ts = (
            TRAFFIC_START
            + (index // 6 * 65 - 100 - _maybe_replace(rng, 0, 0.000001, 700)) * SECOND
        )
        metric = rng.choice(
            ["model_mae"] * 4
            + ["model_rmse", "model_info", "model_prediction_count", "MODEL_MAE"]
        )
        value = _maybe_replace(
            rng,
            [0.5, 1.2, 2.2][index // 90 % 3],
            1.0,
            1.5,
            2.0,
            2.5,
            None,
            NAN,
            share=0.3,
        )
        rows.append(
            (
                update_id,
                rng.choice([1, 1, 1, 2, 88]),
                metric,
                rng.choice([None, "", "trees"]),
                ts,
                value,
            )
        )
    return rows


def _generate_events(rng):
    return [
        (
            index // 2,
            _maybe_replace(
                rng, datetime(2024, 1, 1) + rng.randrange(3000) * HOUR, None
            ),
            rng.choice(["click", "Click", None]),
            _maybe_replace(rng, rng.uniform(0, 50), None, NAN, float("inf")),
        )
        for index in range(400)
    ]


_TABLE_GENERATORS = {
    "sites": _generate_sites,
    "observations": _generate_observations,
    "forecast_log": _generate_forecast_log,
    "archive_files": _generate_archive_files,
    "feed_payloads": _generate_feed_payloads,
    "hourly_readings": _generate_hourly_readings,
    "saved_models": _generate_saved_models,
    "training_runs": _generate_training_runs,
    "api_requests": _generate_api_requests,
    "service_log": _generate_service_log,
    "counter_scrapes": _generate_counter_scrapes,
    "gauge_updates": _generate_gauge_updates,
    "events": _generate_events,
}


def _write(output_dir, table_name, rows):
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{output_dir}/{table_name}.parquet"
    )


def write_edge_case_tables(output_dir, seed=7):
    """Write all tables to `output_dir` in random row order and return the directory path."""
    for table_name, generate_rows in _TABLE_GENERATORS.items():
        rng = random.Random(f"{seed} {table_name}")
        rows = generate_rows(rng)
        _write(output_dir, table_name, rng.sample(rows, len(rows)))
    return str(output_dir)


def write_empty_tables(output_dir):
    """Write all tables to `output_dir`, empty except for `saved_models`, and return the directory path."""
    for table_name in _TABLE_GENERATORS:
        _write(
            output_dir,
            table_name,
            (
                _generate_saved_models(random.Random(0))
                if table_name == "saved_models"
                else []
            ),
        )
    return str(output_dir)
