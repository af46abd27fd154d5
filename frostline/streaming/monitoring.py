"""Streaming jobs that update dashboard metrics and raise alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.measures import round_gauge_value
from frostline.functions.timestamps import month_start, timestamp_literal
from frostline.operators.accuracy import match_latest_forecasts
from frostline.operators.forecast_log import TARGET_KEYS
from frostline.operators.gauges import (
    GAUGE,
    band_changes,
    banded_updates,
    last_settings,
)
from frostline.operators.requests import (
    DEFAULT_PANEL,
    Panel,
    compute_panel_metrics,
    request_panes,
)
from frostline.session import materialize
from frostline.sources.store import Store
from frostline.streaming.runner import start_stream, start_upserts

_WINDOW_KEYS = ["endpoint", "window_end"]


def start_accuracy(
    store: Store, observations: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Update each series' MAE and RMSE in `live_accuracy` as observations arrive, in any order.

    Observations are compared with a forecast log snapshot taken at stream start, pruned to each batch's months
    and series. `error_sums` stores running totals per series, and only the published metrics are rounded.
    """
    snapshot_commits = store.forecast_log.commits()
    sum_cols = ("n_points", "n_errors", "abs_sum", "square_sum")

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        batch_df = materialize(batch_df)
        min_series_id, max_series_id, months = batch_df.agg(
            F.min("series_id"), F.max("series_id"), F.collect_set(month_start("ts"))
        ).first()
        pruned_log_df = store.forecast_log.read_commits(
            snapshot_commits, months
        ).filter(F.col("series_id").between(min_series_id, max_series_id))
        forecasts_df = pruned_log_df.join(
            batch_df.withColumnRenamed("ts", "target_ts"), TARGET_KEYS, "left_semi"
        )
        batch_errors_df = match_latest_forecasts(batch_df, forecasts_df).selectExpr(
            "series_id",
            "ts",
            "1L",
            "bigint(error IS NOT NULL)",
            "abs(error)",
            "error * error",
        )
        previous_sums_df = store.error_sums.read().join(
            batch_df.select("series_id").distinct(), "series_id", "left_semi"
        )
        agg_exprs = [
            F.max("last_ts").alias("last_ts"),
            *(F.sum(column).alias(column) for column in sum_cols),
        ]
        commit = store.error_sums.upsert(
            previous_sums_df.union(batch_errors_df)
            .groupBy("series_id")
            .agg(*agg_exprs),
            commit_name,
        )
        gauge_exprs = {
            "mae": round_gauge_value(F.try_divide("abs_sum", "n_errors")),
            "rmse": round_gauge_value(F.sqrt(F.try_divide("square_sum", "n_errors"))),
        }
        store.live_accuracy.upsert(
            store.error_sums.read_commits([commit]).withColumns(gauge_exprs),
            commit_name,
        )

    return start_stream(store, "accuracy", observations, process_batch, every)


def start_request_panel(
    store: Store,
    requests: DataFrame,
    panel: Panel = DEFAULT_PANEL,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Update the windowed metrics in `request_panel`. Late requests are always counted.

    State is aggregated by pane, so each request updates a single state row. Only windows containing a changed
    pane are then recomputed from the pane table.
    """
    panes_df = request_panes(requests, panel)
    pane_table = store.upsert_table(
        "request_panes", panes_df.schema.toNullable().toDDL(), "endpoint", "pane_start"
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        changed_panes_df = pane_table.read_commits([pane_table.upsert(batch_df)])
        min_pane_start, max_pane_start = changed_panes_df.agg(
            F.min("pane_start"), F.max("pane_start")
        ).first()
        if min_pane_start is None:
            return
        start = timestamp_literal(min_pane_start)
        end = timestamp_literal(max_pane_start + panel.window)
        panes_in_range_df = pane_table.read().filter(
            F.col("pane_start").between(start - F.lit(panel.window), end)
        )
        endpoint_panes_df = panes_in_range_df.join(
            changed_panes_df.select("endpoint").distinct(), "endpoint", "left_semi"
        )
        store.request_panel.upsert(
            compute_panel_metrics(endpoint_panes_df, panel).join(
                compute_panel_metrics(changed_panes_df, panel),
                _WINDOW_KEYS,
                "left_semi",
            )
        )

    return start_upserts(store, "request-panel", panes_df, upsert_batch, every)


def start_band_alerts(
    store: Store, updates: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append a row to `band_alerts` whenever an MAE or RMSE gauge changes band. Expects updates in ID order.

    Each gauge's last accepted update is stored in `gauge_states` and prepended to the next micro-batch.
    """

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        previous_states_df = store.gauge_states.read().join(
            batch_df.select(*GAUGE).distinct(), GAUGE, "left_semi"
        )
        combined_df = previous_states_df.withColumn(
            "arrived", F.lit(False)
        ).unionByName(batch_df.withColumn("arrived", F.lit(True)))
        store.band_alerts.append(
            band_changes(combined_df).filter("arrived"), commit_name
        )
        # Commit the gauge states last so a replayed batch sees the pre-batch state.
        store.gauge_states.upsert(last_settings(combined_df, GAUGE), commit_name)

    return start_stream(
        store, "band-alerts", banded_updates(updates), process_batch, every
    )
