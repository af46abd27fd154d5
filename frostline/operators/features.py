"""Feature engineering on observations, and time-based train/test splits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.config import DEFAULT_CUTOFFS, FEATURES, HISTORY_ROWS, SplitCutoffs
from frostline.functions.inputs import (
    LAG_COLUMNS,
    build_calendar_features,
    build_rolling_features,
)
from frostline.functions.timestamps import timestamp_literal
from frostline.operators.history import (
    TAIL_ERROR_REASON,
    get_latest_rows,
    collect_series_tails,
)
from frostline.operators.joins import lookup_join
from frostline.operators.sequences import by_series_time, with_lags
from frostline.session import materialize

_TEMPERATURE_LAGS = {
    name: ("temperature", offset) for offset, name in enumerate(LAG_COLUMNS, start=1)
}
_IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in ("temperature", *LAG_COLUMNS)
)


def with_calendar_features(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the four calendar features derived from `ts_col`."""
    return df.withColumns(build_calendar_features(ts_col))


def with_history_features(observations: DataFrame) -> DataFrame:
    """Add lag, rolling and trend features. Lags are row-based rather than time-based, so they can span gaps."""
    return with_lags(observations, by_series_time(), _TEMPERATURE_LAGS).withColumns(
        build_rolling_features()
    )


def build_feature_rows(observations: DataFrame) -> DataFrame:
    """Build the eleven features for observations whose temperature and eight lags are all non-null."""
    return with_calendar_features(
        with_history_features(observations).filter(_IS_COMPLETE)
    ).selectExpr(*observations.columns, *FEATURES)


def assemble_feature_vectors(features: DataFrame) -> DataFrame:
    """Convert feature rows to a `label` and a `features` array in the order the model expects."""
    return features.selectExpr(
        "series_id",
        "ts",
        "temperature AS label",
        f"array({', '.join(FEATURES)}) AS features",
    )


def build_features_for_target(
    observations: DataFrame, target_ts: datetime
) -> DataFrame:
    """Build the features at `target_ts` for every series with enough non-null recent history."""
    tails = collect_series_tails(
        observations.filter(F.col("ts") < timestamp_literal(target_ts))
    ).filter(f"{TAIL_ERROR_REASON} IS NULL")
    lag_exprs = [
        f"element_at(newest, -{offset}).temperature AS {name}"
        for name, (_, offset) in _TEMPERATURE_LAGS.items()
    ]
    features = tails.selectExpr(
        "series_id", "element_at(newest, -1).ts AS last_ts", *lag_exprs
    )
    features = features.withColumns(
        {"target_ts": timestamp_literal(target_ts), **build_rolling_features()}
    )
    return with_calendar_features(features, "target_ts").selectExpr(
        "series_id", "target_ts", "last_ts", *FEATURES
    )


def build_incremental_features(
    observations: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Build the feature rows affected by adding `inserted` to `observations`: each new row and the eight after it.

    Each series is sorted only from eight rows before its earliest new row onwards.
    """
    columns = ["series_id", "ts", "temperature"]
    first_inserted = inserted.groupBy("series_id").agg(F.min("ts").alias("first_new"))
    affected_history = lookup_join(observations, first_inserted, ["series_id"], "ts")
    context_rows = affected_history.filter("ts > first_new").union(
        get_latest_rows(affected_history.filter("ts < first_new"))
    )
    combined_rows = context_rows.selectExpr(*columns, "false AS new_0").union(
        inserted.selectExpr(*columns, "true AS new_0")
    )

    is_new_lags = {
        f"new_{offset}": ("new_0", offset) for offset in range(1, HISTORY_ROWS + 1)
    }
    changed_rows = (
        with_lags(combined_rows, by_series_time(), _TEMPERATURE_LAGS | is_new_lags)
        .filter(_IS_COMPLETE)
        .filter(" OR ".join(["new_0", *is_new_lags]))
    )
    return with_calendar_features(
        changed_rows.withColumns(build_rolling_features())
    ).selectExpr(*columns, *FEATURES)


def _get_first_timestamps_from(features: DataFrame, start: datetime) -> DataFrame:
    return (
        features.filter(F.col("ts") >= timestamp_literal(start))
        .groupBy("series_id")
        .agg(F.min("ts").alias("ts"))
    )


def with_split(
    features: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Add `split`: `train`, `test`, or `unused` for rows between the cutoffs and each series' first test-period row.

    The features are materialized to avoid recomputation. Only test-period rows are joined to their series' first
    timestamp, and that lookup is broadcast to avoid a shuffle unless there are millions of series.
    """
    features = materialize(features)
    in_test_period = F.col("ts") >= timestamp_literal(cutoffs.test_start)
    pre_test_split = F.when(
        F.col("ts") <= timestamp_literal(cutoffs.train_end), "train"
    ).otherwise("unused")
    first_timestamps = _get_first_timestamps_from(
        features, cutoffs.test_start
    ).withColumn("_opener", F.lit(1))
    flagged_rows = lookup_join(
        features.filter(in_test_period),
        first_timestamps,
        ["series_id", "ts"],
        "ts",
        "left",
    )
    test_period_rows = flagged_rows.withColumn(
        "split", F.expr("IF(_opener IS NULL, 'test', 'unused')")
    ).drop("_opener")
    return test_period_rows.unionByName(
        features.filter(~in_test_period).withColumn("split", pre_test_split)
    )


def filter_training_rows(
    features: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return the rows that `with_split` assigns to `train`."""
    return features.filter(F.col("ts") <= timestamp_literal(cutoffs.train_end))


def filter_holdout_rows(
    features: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return the rows that `with_split` assigns to `test`, without shuffling earlier rows."""
    test_period_rows = features.filter(
        F.col("ts") >= timestamp_literal(cutoffs.test_start)
    )
    return test_period_rows.join(
        _get_first_timestamps_from(features, cutoffs.test_start),
        ["series_id", "ts"],
        "left_anti",
    )


def build_training_features(
    observations: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Build the training features. They never depend on later rows, so the cutoff is pushed down to the scan."""
    return build_feature_rows(filter_training_rows(observations, cutoffs))


def build_holdout_features(
    observations: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Build the holdout features, keeping only eight lookback rows per series from before the test period."""
    in_test_period = F.col("ts") >= timestamp_literal(cutoffs.test_start)
    input_rows = observations.filter(in_test_period).union(
        get_latest_rows(observations.filter(~in_test_period))
    )
    return filter_holdout_rows(build_feature_rows(input_rows), cutoffs)


def compute_split_sizes(features: DataFrame) -> DataFrame:
    """Compute the row count and time range per series and split."""
    return features.groupBy("series_id", "split").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def summarise_feature_distributions(
    features: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute the mean and approximate p05, p50 and p95 of each feature in the train and test splits.

    The relative rank error of each percentile is at most 1 / `accuracy`.
    """
    summary_exprs = ", ".join(
        f"struct('{name}' AS feature, avg({name}) AS mean_value, "
        f"percentile_approx({name}, array(0.05, 0.5, 0.95), {accuracy}) AS p)"
        for name in FEATURES
    )
    return (
        features.filter("split != 'unused'")
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"), F.expr(f"array({summary_exprs}) AS summaries")
        )
        .selectExpr("split", "n_rows", "inline(summaries)")
        .selectExpr(
            "split",
            "feature",
            "n_rows",
            "mean_value",
            "p[0] AS p05",
            "p[1] AS p50",
            "p[2] AS p95",
        )
    )
