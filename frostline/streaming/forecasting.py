"""Streaming jobs that update model features and forecasts.

Each series' tail (its last eight values) is stored in a table rather than in per-key state. Micro-batches are
combined with the tails and run through the batch operators, so even a heavily skewed series is split across tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from frostline.config import HORIZON
from frostline.models.saved import load_serving_model
from frostline.operators.features import build_feature_rows
from frostline.operators.forecast_log import get_latest_forecasts
from frostline.operators.forecasting import as_origins, forecast_steps, with_forecast
from frostline.operators.history import TAIL_ERROR_REASON, collect_series_tails
from frostline.operators.joins import lookup_join
from frostline.sources.store import Store
from frostline.sources.table import Table
from frostline.streaming.runner import start_stream, start_upserts


def _read_batch_tails(batch_df: DataFrame, tails_table: Table) -> DataFrame:
    return tails_table.read().join(
        batch_df.select("series_id").distinct(), "series_id", "left_semi"
    )


def _union_with_stored_tails(batch_df: DataFrame, tails_table: Table) -> DataFrame:
    """Union the batch's observations, flagged as `arrived`, with the stored tails of the same series."""
    incoming_df = batch_df.selectExpr(
        "series_id", "ts", "temperature", "true AS arrived"
    )
    return (
        _read_batch_tails(batch_df, tails_table)
        .selectExpr("series_id", "inline(newest)", "false AS arrived")
        .unionByName(incoming_df)
    )


def start_features(
    store: Store, observations: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append a feature row to `live_features` for each observation that arrives in event-time order.

    Rows at or before their series' last processed timestamp would change features already emitted, so they are
    routed to `late_observations`. Use `jobs.features.refresh_features` to backfill historical gaps.
    """

    def route_late_rows(batch_df: DataFrame, commit_name: str) -> DataFrame:
        last_ts_df = _read_batch_tails(batch_df, store.feature_tails).selectExpr(
            "series_id", "element_at(newest, -1).ts AS last_ts"
        )
        joined_df = lookup_join(batch_df, last_ts_df, ["series_id"], "ts", "left")
        store.late_observations.append(joined_df.filter("ts <= last_ts"), commit_name)
        return joined_df.filter("last_ts IS NULL OR ts > last_ts")

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        if store.feature_tails.find(commit_name):
            return
        in_order_df = (
            route_late_rows(batch_df, commit_name)
            if store.feature_tails.commits()
            else batch_df
        )
        combined_df = _union_with_stored_tails(in_order_df, store.feature_tails)
        store.live_features.append(
            build_feature_rows(combined_df).filter("arrived"), commit_name
        )
        # Commit the tails last so a replayed batch either sees the pre-batch state or is a no-op.
        store.feature_tails.upsert(collect_series_tails(combined_df), commit_name)

    return start_stream(store, "features", observations, process_batch, every)


def start_forecasting(
    store: Store,
    observations: DataFrame,
    horizon: int = HORIZON,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Recompute a series' forecast with the current serving model whenever it receives observations.

    Observations may arrive out of order. The forecast is cleared if any of the series' last eight values is missing.
    """

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        model = load_serving_model(store.saved_models.read())
        tails_df = collect_series_tails(
            _union_with_stored_tails(batch_df, store.current_forecasts)
        )
        forecasts_df = with_forecast(
            as_origins(tails_df), [model], tails_df.columns, horizon
        )
        invalid_tails_df = tails_df.filter(f"{TAIL_ERROR_REASON} IS NOT NULL")
        store.current_forecasts.upsert(
            forecasts_df.unionByName(invalid_tails_df, allowMissingColumns=True),
            commit_name,
        )

    return start_stream(store, "forecast", observations, process_batch, every)


def current_forecasts(store: Store) -> DataFrame:
    """Return the forecasts maintained by `start_forecasting`, with one row per series and step."""
    forecasts_df = store.current_forecasts.read()
    return forecast_steps(
        forecasts_df.selectExpr(
            "series_id", "element_at(newest, -1).ts AS last_ts", "forecast"
        )
    )


def start_serving(
    store: Store, log: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the most recently written forecast per target into `served_forecasts`, regardless of arrival order."""
    latest_df = get_latest_forecasts(log.drop("issued_at"))
    return start_upserts(
        store, "serve", latest_df, store.served_forecasts.upsert, every
    )
