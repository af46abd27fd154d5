"""Tests for writing landing zone files and loading CSV exports and JSON responses. Malformed input is synthetic."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from frostline.jobs.archive import load_exports, load_provider_files
from frostline.plans.ingest import ingest_provider_files
from frostline.plans.shared_sql import ARCHIVE_CTE, DOWNLOADS_CTE, bucket
from frostline.sources import schemas
from frostline.sources.landing import write_text_files
from tests.building import (
    START,
    STEP,
    make_df,
    stopping_before_write_to,
    collect_tuples,
)
from tests.comparing import assert_same_rows, run_sql

HOURS = [f"2025-01-01T0{hour}:00" for hour in range(4)]

MEANS_BY_COORDINATES_SQL = f"""
    WITH {ARCHIVE_CTE}, {DOWNLOADS_CTE},
    places AS (SELECT latitude, longitude, min(series_id) AS site FROM sites GROUP BY 1, 2),
    exports AS (
        SELECT file_id, string_split(string_split(content, chr(10))[2], ',') AS fields,
            try_cast(fields[1] AS DOUBLE) AS latitude, try_cast(fields[2] AS DOUBLE) AS longitude
        FROM archive_files
    ),
    responses AS (
        SELECT fetch_id, try_cast((doc -> 'latitude')::TEXT AS DOUBLE) AS latitude,
            try_cast((doc -> 'longitude')::TEXT AS DOUBLE) AS longitude
        FROM bodies
    ),
    offered AS (
        SELECT site, fetch_id, {bucket("ts")} AS ts, avg(temperature) AS temperature, count(*) AS n_values
        FROM hours JOIN responses USING (fetch_id) JOIN places USING (latitude, longitude)
        WHERE temperature IS NOT NULL GROUP BY 1, 2, 3
    )
    SELECT site AS series_id, 'archive' AS source, {bucket("ts")} AS ts, avg(temperature) AS temperature,
        count(*) AS n_values
    FROM lines JOIN exports USING (file_id) JOIN places USING (latitude, longitude)
    WHERE temperature IS NOT NULL GROUP BY 1, 3
    UNION ALL
    SELECT site, 'store', ts, arg_min(temperature, fetch_id), arg_min(n_values, fetch_id) FROM offered GROUP BY 1, 3
"""


def make_csv_export(*lines, place="10.50,20.5,100"):
    return "\r\n".join(
        ["latitude,longitude,elevation", place, "", "time,temperature_2m (°C)", *lines]
    ).encode()


def make_json_response(*values, latitude=10.5):
    hourly = {"time": HOURS[: len(values)], "temperature_2m": values}
    return json.dumps(
        {"longitude": 20.5, "hourly": hourly, "latitude": latitude}
    ).encode()


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing zone").mkdir()
    return tmp_path / "landing zone"


def test_write_text_files_preserves_exact_bytes(spark, folder):
    texts = {
        "a.csv": "\n".join(
            [" padded ", '"', "a\rb", "ends\r\r", "\\", "1\x005", "﻿", "\t\r"]
        ),
        "é.json": "",
    }
    for _ in range(2):
        write_text_files(
            make_df(spark, "name string, content string", list(texts.items())),
            str(folder),
        )
    assert {file.name: file.read_bytes().decode() for file in folder.iterdir()} == texts


def test_load_exports_is_idempotent_and_quarantines_corrupt_lines(store, folder):
    corrupt_lines = ['"cut\\', f"{HOURS[0]},1\x005", f"{HOURS[0]},1\x00\x00"]
    lines = [
        f"{HOURS[0]},1.0",
        f"{HOURS[1]},",
        f"{HOURS[2]},3.0",
        *corrupt_lines,
        "",
        f"{HOURS[3]},5",
    ]
    (folder / "12_7.csv").write_bytes(make_csv_export(*lines))
    for _ in range(2):
        assert collect_tuples(load_exports(store, str(folder))) == [
            (12, START, 2.0, 2),
            (12, START + STEP, 5.0, 1),
        ]
        assert collect_tuples(store.rejected_lines.read()) == [
            (7, line_no, 12, line) for line_no, line in enumerate(corrupt_lines, 8)
        ]

    (folder / "12_8.csv").write_bytes(make_csv_export(f"{HOURS[1]},8"))
    assert collect_tuples(load_exports(store, str(folder))) == [
        (12, START, 4.0, 3),
        (12, START + STEP, 5.0, 1),
    ]
    assert (
        store.archive_history.read_commits(store.archive_history.commits()[-1:]).count()
        == 1
    )


def test_invalid_export_filename_raises(store, folder):
    (folder / "somewhere.csv").write_bytes(make_csv_export())
    with pytest.raises(StreamingQueryException, match="not named .* somewhere.csv"):
        load_exports(store, str(folder))


def test_provider_files_match_sites_across_restarts_and_incremental_loads(
    spark, store, folder
):
    sites_df = make_df(
        spark,
        schemas.SITES,
        [(series_id, None, 10.5, 20.5, None) for series_id in (4, 3)],
    )
    files = {
        "town.csv": (make_csv_export(f"{HOURS[0]},1", "cut"), None),
        "far.csv": (
            make_csv_export(f"{HOURS[0]},9", place="1,2"),
            "no site at these coordinates",
        ),
        "fetch-10.json": (make_json_response(7, 7, 7, 6), None),
        "fetch-9.json": (make_json_response(1, None, 2), None),
        "8.json": (
            make_json_response(5)[:-1],
            "broken JSON or a value of the wrong type",
        ),
        "7.json": (make_json_response(5, latitude="10.5"), "no coordinates"),
        "latest.json": (make_json_response(5), "no download number in the name"),
        "notes.txt": (b"hello", "neither CSV nor JSON"),
    }
    for name, (content, _) in files.items():
        (folder / name).write_bytes(content)
    with stopping_before_write_to(store.observations), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        load_provider_files(store, str(folder), sites_df)

    (folder / "later").mkdir()
    (folder / "later" / "town.csv").write_bytes(make_csv_export(f"{HOURS[2]},4"))
    (folder / "later" / "1.json").write_bytes(make_json_response(0))
    expected_store_rows = [
        (3, "store", START, 1.5, 2),
        (3, "store", START + STEP, 6.0, 1),
    ]
    assert collect_tuples(load_provider_files(store, str(folder), sites_df)) == [
        (3, "archive", START, 2.5, 2),
        *expected_store_rows,
    ]
    assert collect_tuples(store.observations.read(), "temperature", "fetch_id") == [
        (1.5, 9),
        (6.0, 10),
    ]
    reasons = {
        Path(path).name: reason
        for path, reason in collect_tuples(
            store.provider_files.read(), "path", "reason"
        )
    }
    assert reasons == {"1.json": None} | {
        name: reason for name, (_, reason) in files.items()
    }
    assert collect_tuples(
        store.rejected_lines.read().join(store.provider_files.read(), "file_id"), "line"
    ) == [("cut",)]


def test_ingest_provider_files_returns_means_per_site(spark, small_data):
    expected = run_sql(MEANS_BY_COORDINATES_SQL, small_data)
    assert set(expected["source"].to_pylist()) == {"archive", "store"}
    assert_same_rows(ingest_provider_files(spark, small_data), expected)


def test_ingest_provider_files_handles_empty_input(spark, empty_data):
    assert ingest_provider_files(spark, empty_data).isEmpty()


def test_small_files_are_packed_into_few_tasks(spark, store, tmp_path):
    max_tasks = 32 + 2 * spark.sparkContext.defaultParallelism
    n_files = 40 * max_tasks
    folder = tmp_path / "many"
    folder.mkdir()
    for file_id in range(n_files):
        (folder / f"1_{file_id}.csv").write_bytes(make_csv_export(f"{HOURS[0]},2.0"))
    original_await = StreamingQuery.awaitTermination
    with patch.object(
        StreamingQuery, "awaitTermination", autospec=True, side_effect=original_await
    ) as mock_await:
        history_df = load_exports(store, str(folder))

    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        tracker.getJobIdsForGroup(mock_await.call_args.args[0].runId),
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= max_tasks
    assert collect_tuples(history_df) == [(1, START, 2.0, n_files)]
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
