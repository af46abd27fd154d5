"""Test CLI workflows end to end, from an empty store to published forecasts."""

import re
import shlex
from datetime import date
from pathlib import Path

import pytest

from frostline.cli import build_parser, main
from frostline.plans import accuracy_sql, streams_sql, telemetry_sql
from frostline.sources import schemas
from frostline.sources.dataset import table_path
from tests import brute_force
from tests.building import at, make_df, collect_tuples
from tests.comparing import assert_same_rows, run_sql

SMALL_MODEL_ARGS = ("--trees", "3", "--learning-rate", "0.3", "--max-depth", "3")
IMPORTED_TABLES = ("observations", "saved_models", "training_runs")


@pytest.fixture
def run(spark, store):
    """Return a function that runs a CLI command against the test store."""
    return lambda *args: main([*args, "--store", store.root], spark)


def test_all_readme_commands_parse():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    commands = re.findall(r"^python -m frostline (.+)", readme, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command, comments=True))


def test_jobs_consume_upstream_tables(run, store, small_data, capsys):
    run("init", "--observations", table_path(small_data, "observations"))
    run("train", "--at", "2025-02-26", *SMALL_MODEL_ARGS)
    run("forecast", "--at", "2025-02-26T06:00", "--horizon", "5")
    run("ingest", "--landing", table_path(small_data, "feed_payloads"))
    run("publish")
    run("register")
    run("monitor", "--period", "2025-02-01", "2025-03-01")

    batches = set(collect_tuples(store.forecast_log.read(), "issued_at", "model_id"))
    assert batches == {(at("2025-02-26 06"), "fit_20250226_000000")}
    assert set(
        collect_tuples(
            store.published_forecasts.read().groupBy("series_id").count(), "count"
        )
    ) == {(5,)}
    assert collect_tuples(store.registry.read(), "version", "features_count") == [
        (1, "11")
    ]
    assert "model_mae" in capsys.readouterr().out


def test_cycle_and_ad_hoc_jobs_write_expected_tables(run, store, small_data):
    observations_path, log_path, landing_path, requests_path = (
        table_path(small_data, name)
        for name in ("observations", "forecast_log", "feed_payloads", "api_requests")
    )
    run("init", "--observations", observations_path, "--forecast-log", log_path)
    run(
        "cycle",
        "--landing",
        landing_path,
        "--at",
        "2025-03-01",
        "--horizon",
        "2",
        *SMALL_MODEL_ARGS,
    )
    run("backfill", "--horizon", "2")
    run("challenge", "--at", "2025-03-02", *SMALL_MODEL_ARGS)
    run("features")
    run("panel", "--requests", requests_path)

    batches = (
        store.forecast_log.read()
        .filter("model_id = 'fit_20250301_000000'")
        .groupBy("series_id", "issued_at")
    )
    assert set(
        collect_tuples(batches.count().selectExpr("hour(issued_at)", "count"))
    ) == {(0, 2), (23, 2)}
    assert store.training_runs.read().count() == 2
    assert not store.features.read().isEmpty()
    assert_same_rows(
        store.request_panel.read(), run_sql(telemetry_sql.REQUEST_DASHBOARD, small_data)
    )


def test_imported_model_serves_without_training(
    spark, run, store, small_data, tmp_path
):
    for _ in range(2):
        run(
            "init",
            *(
                f"--{name.replace('_', '-')}={table_path(small_data, name)}"
                for name in IMPORTED_TABLES
            ),
        )
    run("forecast", "--at", "2025-02-26T06:00")
    run("lookup", "2025-02-27 12", "--output", f"{tmp_path}/noon")

    for name in IMPORTED_TABLES:
        assert store.tables()[name].read().count() == len(
            brute_force.read_rows(small_data, name)
        )
    actual = set(
        collect_tuples(spark.read.parquet(f"{tmp_path}/noon"), "target_ts", "model_id")
    )
    assert actual == {
        (at("2025-02-27 12"), brute_force.read_serving_model(small_data)["model_id"])
    }


def test_load_dashboard_diagnose_shadow_and_rollback_commands(
    spark, run, store, small_data, tmp_path, capsys
):
    table_names = ("observations", "forecast_log", "saved_models")
    run(
        "init",
        *(
            f"--{name.replace('_', '-')}={table_path(small_data, name)}"
            for name in table_names
        ),
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "1_1.csv").write_text(
        "a\nb\n\ntime\n2025-01-01T00:00,4", encoding="utf-8"
    )
    run("load-archive", "--folder", f"{tmp_path}/files")
    run(
        "load-files",
        "--folder",
        f"{tmp_path}/files",
        "--sites",
        table_path(small_data, "sites"),
    )
    run(
        "dashboard",
        "--model-id",
        "m",
        "--runs",
        "2025-02-20",
        "2025-02-20",
        "--hours",
        "24",
    )
    run("load-log", "--lines", table_path(small_data, "service_log"))
    run("diagnose")
    run("shadow", "builtins:len", "--horizon", "2")
    run("rollback")

    assert (
        capsys.readouterr().out.splitlines()[-1]
        == brute_force.read_models(small_data)["fallback"]["model_id"]
    )
    assert collect_tuples(store.archive_history.read(), "temperature") == [(4.0,)]
    assert collect_tuples(store.provider_files.read(), "reason") == [
        ("no coordinates",)
    ]
    assert set(
        collect_tuples(store.gauge_log.read().filter("label IS NULL"), "ts")
    ) == {(at("2025-02-20"),)}
    assert not any(
        table.read().isEmpty()
        for table in (store.request_panel, store.diagnostics, store.shadow_scores)
    )


def test_compaction_preserves_rows_and_prints_obsolete_directories(
    spark, run, store, capsys
):
    commits = [
        store.skipped_days.append(
            make_df(spark, schemas.SKIPPED_DAYS, [(n, date(2025, 1, n))])
        )
        for n in (1, 2)
    ]
    run("compact", "skipped_days")
    assert capsys.readouterr().out.splitlines() == [
        f"{store.skipped_days.path}/{commit.folder}" for commit in commits
    ]
    run("show", "skipped_days")
    assert capsys.readouterr().out.count("2025-01-0") == 2


def test_stream_processes_available_data_and_terminates(run, store, small_data):
    run("stream", "serve", "--source", table_path(small_data, "forecast_log"))
    assert_same_rows(
        store.served_forecasts.read(),
        run_sql(streams_sql.STREAM_LATEST_FORECASTS, small_data),
    )


def test_query_writes_output_and_fails_if_path_exists(spark, small_data, tmp_path):
    args = [
        "query",
        "accuracy_report",
        "--data",
        small_data,
        "--output",
        f"{tmp_path}/report",
    ]
    main(args, spark)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        run_sql(accuracy_sql.ACCURACY_REPORT, small_data),
    )
    with pytest.raises(Exception, match="already exists"):
        main(args, spark)
