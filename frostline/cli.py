"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import argparse
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from frostline.config import DEFAULT_CUTOFFS, HORIZON, SplitCutoffs
from frostline.functions.periods import months_between
from frostline.jobs import (
    archive,
    cycle,
    features,
    forecasting,
    ingest,
    monitoring,
    registry,
    studies,
    training,
)
from frostline.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from frostline.operators.forecast_log import get_forecasts_by_time_prefix
from frostline.plans.catalog import named_queries
from frostline.session import build_session
from frostline.sources.dataset import read_input, stream_input
from frostline.sources.store import Store
from frostline.sources.table import Table
from frostline.streaming.forecasting import (
    start_features,
    start_forecasting,
    start_serving,
)
from frostline.streaming.ingest import (
    start_closing_buckets,
    start_ingest,
    start_resampling,
)
from frostline.streaming.monitoring import (
    start_accuracy,
    start_band_alerts,
    start_request_panel,
)

Job = Callable[[Store, Namespace], DataFrame | None]

# Maps each stream name to its start function and the input table that defines its source schema.
STREAMS = {
    "ingest": (start_ingest, "feed_payloads"),
    "resample": (start_resampling, "hourly_readings"),
    "close-buckets": (start_closing_buckets, "hourly_readings"),
    "features": (start_features, "observations"),
    "forecast": (start_forecasting, "observations"),
    "serve": (start_serving, "forecast_log"),
    "accuracy": (start_accuracy, "observations"),
    "request-panel": (start_request_panel, "api_requests"),
    "band-alerts": (start_band_alerts, "gauge_updates"),
}


def _build_option_parser(*flags: str, **kwargs: Any) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


_STORE_OPTION = _build_option_parser(
    "--store", required=True, help="root folder of the store"
)
_OUTPUT_OPTION = _build_option_parser(
    "--output",
    help="new folder for the result as Parquet; by default its first rows are shown",
)
_LANDING_OPTION = _build_option_parser(
    "--landing", required=True, help="Parquet table of downloads"
)
_RUN_AT_OPTION = _build_option_parser(
    "--at",
    type=datetime.fromisoformat,
    required=True,
    help="the run's time; the same one restarts it",
)
_HORIZON_OPTION = _build_option_parser(
    "--horizon", type=int, default=HORIZON, help="number of 3-hour steps"
)
_TRAINING_OPTIONS = (
    _RUN_AT_OPTION,
    _build_option_parser(
        "--train-end", type=datetime.fromisoformat, default=DEFAULT_CUTOFFS.train_end
    ),
    _build_option_parser(
        "--test-start", type=datetime.fromisoformat, default=DEFAULT_CUTOFFS.test_start
    ),
    _build_option_parser("--trees", type=int, default=DEFAULT_BOOSTING.n_trees),
    _build_option_parser(
        "--learning-rate", type=float, default=DEFAULT_BOOSTING.learning_rate
    ),
    _build_option_parser("--max-depth", type=int, default=DEFAULT_BOOSTING.max_depth),
    _build_option_parser("--seed", type=int, default=DEFAULT_BOOSTING.seed),
)

_JOBS: dict[str, tuple[Job, Sequence[argparse.ArgumentParser]]] = {}


def _register_job(name: str, *options: argparse.ArgumentParser) -> Callable[[Job], Job]:
    """Register the decorated job as the subcommand `name`. The job's docstring is used as the help text."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


def _get_training_kwargs(args: Namespace) -> dict[str, Any]:
    settings = BoostingSettings(
        args.trees, args.learning_rate, args.max_depth, args.seed
    )
    return {
        "cutoffs": SplitCutoffs(args.train_end, args.test_start),
        "settings": settings,
        "run_at": args.at,
    }


def _get_table(store: Store, name: str) -> Table:
    tables = store.tables()
    if name not in tables:
        raise SystemExit(
            f"there is no table {name!r}; choose one of: {', '.join(tables)}"
        )
    return tables[name]


@_register_job(
    "init",
    _build_option_parser(
        "--observations", help="Parquet table of existing observations"
    ),
    _build_option_parser("--forecast-log", help="Parquet table of existing forecasts"),
    _build_option_parser(
        "--saved-models", help="Parquet table of models fitted elsewhere"
    ),
    _build_option_parser(
        "--training-runs", help="Parquet table of earlier training runs"
    ),
)
def _init(store: Store, args: Namespace) -> DataFrame:
    """Create the store, and load existing rows into it."""
    registry.import_models_and_runs(store, args.saved_models, args.training_runs)
    return ingest.initialise(store, args.observations, args.forecast_log)


@_register_job(
    "load-archive",
    _build_option_parser(
        "--folder",
        required=True,
        help="folder of files named <series_id>_<file_id>.csv",
    ),
)
def _load_archive(store: Store, args: Namespace) -> DataFrame:
    """Add new CSV exports to the archive history."""
    return archive.load_exports(store, args.folder)


@_register_job(
    "load-files",
    _build_option_parser(
        "--folder",
        required=True,
        help="folder of the provider's CSV exports and <number>.json responses",
    ),
    _build_option_parser("--sites", required=True, help="Parquet table of sites"),
)
def _load_files(store: Store, args: Namespace) -> DataFrame:
    """Load the provider's own files, finding their sites by coordinates."""
    return archive.load_provider_files(
        store, args.folder, read_input(store.spark, args.sites, "sites")
    )


@_register_job("ingest", _LANDING_OPTION)
def _ingest(store: Store, args: Namespace) -> DataFrame:
    """Merge landed downloads into the store."""
    return ingest.ingest_downloads(store, args.landing)


@_register_job("features")
def _features(store: Store, args: Namespace) -> DataFrame:
    """Bring the feature table up to date."""
    return features.refresh_features(store)


@_register_job("train", *_TRAINING_OPTIONS)
def _train(store: Store, args: Namespace) -> DataFrame:
    """Fit, evaluate, register and serve a model."""
    return training.train_model(store, **_get_training_kwargs(args))


@_register_job("challenge", *_TRAINING_OPTIONS)
def _challenge(store: Store, args: Namespace) -> DataFrame:
    """Retrain, and serve the new model only if it is better."""
    return training.challenge_champion(store, **_get_training_kwargs(args))


@_register_job("rollback")
def _rollback(store: Store, args: Namespace) -> None:
    """Serve the fallback model again."""
    print(registry.roll_back(store).model_id)


@_register_job("diagnose")
def _diagnose(store: Store, args: Namespace) -> DataFrame:
    """Test every series for autocorrelation and a unit root."""
    return studies.diagnose_series(store)


@_register_job(
    "shadow",
    _build_option_parser("predictor", help="importable predictor, as module:name"),
    _HORIZON_OPTION,
)
def _shadow(store: Store, args: Namespace) -> DataFrame:
    """Try your own predictor on every logged batch."""
    return studies.run_shadow_test(
        store, pkgutil.resolve_name(args.predictor), args.horizon
    )


@_register_job("register")
def _register(store: Store, args: Namespace) -> DataFrame:
    """Give finished training runs their versions."""
    return registry.register_versions(store)


@_register_job("forecast", _RUN_AT_OPTION, _HORIZON_OPTION)
def _forecast(store: Store, args: Namespace) -> DataFrame:
    """Forecast every series, and append the batch to the log."""
    return forecasting.issue_forecasts(store, args.at, args.horizon)


@_register_job("backfill", _HORIZON_OPTION)
def _backfill(store: Store, args: Namespace) -> DataFrame:
    """Make up the forecasts of missed days."""
    return forecasting.backfill(store, args.horizon)


@_register_job("publish")
def _publish(store: Store, args: Namespace) -> DataFrame:
    """Export the latest forecasts as JSON."""
    return forecasting.publish_latest(store)


@_register_job(
    "lookup",
    _build_option_parser(
        "prefix",
        nargs="?",
        help="start of the target time, such as 2025-02 or '2025-02-26 12'",
    ),
)
def _lookup(store: Store, args: Namespace) -> DataFrame:
    """Look up the latest forecasts for a year, month, day or hour."""
    months = months_between(args.prefix, args.prefix) if args.prefix else None
    return get_forecasts_by_time_prefix(store.forecast_log.read(months), args.prefix)


@_register_job(
    "monitor",
    _build_option_parser(
        "--period", nargs=2, metavar=("START", "END"), help="dates or full times"
    ),
)
def _monitor(store: Store, args: Namespace) -> DataFrame:
    """Compare forecasts with observations, and refresh the accuracy gauges."""
    return monitoring.measure_accuracy(store, args.period)


@_register_job(
    "dashboard",
    _build_option_parser("--model-id", required=True, help="id of the active model"),
    _build_option_parser(
        "--active-since",
        type=datetime.fromisoformat,
        help="when it took over; by default, with the first batch",
    ),
    _build_option_parser(
        "--runs",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="nightly runs to make",
    ),
    _build_option_parser(
        "--hours",
        type=int,
        default=72,
        help="length of the period that a run looks back on",
    ),
)
def _dashboard(store: Store, args: Namespace) -> DataFrame:
    """Log the gauges of nightly monitoring runs, and write the model dashboard from that log."""
    schedule = monitoring.Schedule(
        args.runs and tuple(args.runs), timedelta(hours=args.hours)
    )
    return monitoring.monitor_on_schedule(
        store, args.model_id, schedule, args.active_since
    )


@_register_job(
    "load-log",
    _build_option_parser(
        "--lines", required=True, help="Parquet table of the service's raw log lines"
    ),
)
def _load_log(store: Store, args: Namespace) -> DataFrame:
    """Recover requests from log lines, and write the service dashboard from them."""
    return monitoring.dashboard_from_log(
        store, read_input(store.spark, args.lines, "service_log")
    )


@_register_job("cycle", _LANDING_OPTION, _HORIZON_OPTION, *_TRAINING_OPTIONS)
def _run_cycle(store: Store, args: Namespace) -> DataFrame:
    """Ingest, retrain, forecast and measure accuracy."""
    return cycle.run_cycle(
        store, args.landing, horizon=args.horizon, **_get_training_kwargs(args)
    )


@_register_job(
    "panel",
    _build_option_parser(
        "--requests", required=True, help="Parquet table of request records"
    ),
)
def _write_service_panel(store: Store, args: Namespace) -> DataFrame:
    """Write the service dashboard's rates and latency quantiles."""
    return monitoring.write_request_panel(
        store, read_input(store.spark, args.requests, "api_requests")
    )


@_register_job(
    "stream",
    _build_option_parser("name", choices=STREAMS),
    _build_option_parser(
        "--source", required=True, help="folder in which Parquet files land"
    ),
    _build_option_parser(
        "--every",
        type=float,
        help="seconds between batches; by default, catch up and stop",
    ),
    _build_option_parser("--files-per-batch", type=int),
)
def _stream(store: Store, args: Namespace) -> None:
    """Run a streaming job."""
    start_query, table_name = STREAMS[args.name]
    stream_df = stream_input(store.spark, args.source, table_name, args.files_per_batch)
    start_query(
        store, stream_df, every=timedelta(seconds=args.every) if args.every else None
    ).awaitTermination()


@_register_job("show", _build_option_parser("table"))
def _show(store: Store, args: Namespace) -> DataFrame:
    """Read a table of the store."""
    return _get_table(store, args.table).read()


@_register_job("compact", _build_option_parser("table"))
def _compact(store: Store, args: Namespace) -> None:
    """Rewrite a table in one piece, and list the folders that it no longer needs."""
    table = _get_table(store, args.table)
    table.compact()
    print(*table.superseded(), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and named queries."""
    parser = argparse.ArgumentParser(
        prog="frostline", description="Forecast temperatures and watch the results."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _JOBS.items():
        subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            parents=[*options, _STORE_OPTION, _OUTPUT_OPTION],
        )

    queries = named_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query on a folder of input tables.",
        parents=[_OUTPUT_OPTION],
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help=", ".join(queries)
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    return parser


def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.command == "query":
        return named_queries()[args.name](spark, args.data)
    job, _ = _JOBS[args.command]
    return job(Store(spark, args.store), args)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show or write its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("frostline").setLevel(logging.INFO)

    result = _run(spark or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
