"""SparkSession setup, the shared checkpoint directory, and execution helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
ROWS_PER_TASK = 400_000
# For scans that hold an entire split in memory, where downloads and observations expand to 15-30x their file size.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Library results do not depend on the session's settings or time zone."""
    builder = SparkSession.builder.appName("frostline").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="frostline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_folder(spark)}/frostline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], size: int, size_per_task: int | None = None
) -> DataFrame:
    """Repartition `rows` by `keys`, targeting `size_per_task` of the total `size` (rows by default) per partition.

    Adaptive query execution sizes partitions by compressed bytes, a poor estimate of the memory that a sort or
    aggregation needs. Here the partition count grows with the input instead of the partition size.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(size / (size_per_task or ROWS_PER_TASK))), *keys
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a model or run metrics, without triggering a Spark job."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
