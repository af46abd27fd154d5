"""Isolated stores for the jobs run by named queries."""

from pyspark.sql import SparkSession

from frostline.session import new_folder
from frostline.sources.dataset import table_path
from frostline.sources.store import Store


def new_store(spark: SparkSession, data_dir: str, *seed_tables: str) -> Store:
    """Create a store in the shared directory, seeding `seed_tables` from `data_dir` without copying the data."""
    store = Store(spark, new_folder(spark, "store"))
    for table_name in seed_tables:
        store.tables()[table_name].start_from(table_path(data_dir, table_name))
    return store
