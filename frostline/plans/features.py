"""Queries that build model features and training sets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.config import DEFAULT_CUTOFFS, HISTORY_FEATURES, SplitCutoffs
from frostline.jobs.features import refresh_features, write_training_set
from frostline.jobs.ingest import ingest_downloads
from frostline.operators import features
from frostline.plans.workspace import new_store
from frostline.sources.dataset import read_table, table_path

TARGET_TIME = datetime(2025, 2, 26, 12)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each observation's time of day and time of year as cyclical features."""
    return features.with_calendar_features(
        read_table(spark, data_dir, "observations").select("series_id", "ts")
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags, rolling mean and standard deviation, and trend to observations; null if history is insufficient."""
    observations = read_table(spark, data_dir, "observations")
    return features.with_history_features(observations).selectExpr(
        *observations.columns, *HISTORY_FEATURES
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled feature vectors from the stored observations, in the feature order that models expect."""
    return features.assemble_feature_vectors(
        features.build_feature_rows(read_table(spark, data_dir, "observations"))
    )


def next_step_features(
    spark: SparkSession, data_dir: str, target: datetime = TARGET_TIME
) -> DataFrame:
    """Build each series' features for `target` from its latest observations before that time."""
    return features.build_features_for_target(
        read_table(spark, data_dir, "observations"), target
    )


def prepare_training_set(
    spark: SparkSession, data_dir: str, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Write and return a chronologically split training set built from the archive and newer observations."""
    store = new_store(spark, data_dir, "observations")
    return write_training_set(
        store, read_table(spark, data_dir, "archive_files"), cutoffs
    )


def chronological_split(
    spark: SparkSession, data_dir: str, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Write a train/test split of the stored observations and report the split sizes per series."""
    return features.compute_split_sizes(
        write_training_set(new_store(spark, data_dir, "observations"), cutoffs=cutoffs)
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, ingest the downloads, and return the resulting feature rows to upsert."""
    store = new_store(spark, data_dir, "observations")
    refresh_features(store)
    ingest_downloads(store, table_path(data_dir, "feed_payloads"))
    return refresh_features(store)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Summarize each feature's train and test distributions to check that the cutoffs are still appropriate."""
    feature_rows = features.build_feature_rows(
        read_table(spark, data_dir, "observations")
    )
    return features.summarise_feature_distributions(
        features.with_split(feature_rows, cutoffs)
    )
