"""Readers for input tables, each stored in a data directory as a `<table_name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from frostline.sources.schemas import INPUT_TABLES


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet at `path` with the declared schema for `table_name`."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(path)


def stream_input(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land at `path` as a stream, oldest file first."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a directory or glob but not a single file, so pass the path as a glob.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_input(spark, table_path(data_dir, table_name), table_name)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir` as a stream."""
    return stream_input(spark, table_path(data_dir, table_name), table_name)
