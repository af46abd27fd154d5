"""Column expressions and DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of fixed-width rows or array elements on the broadcast side of a join.
BROADCAST_LIMIT = 500_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_num_partitions(spark: SparkSession, total: float, per_task: float) -> int:
    """Return the partition count `ceil(total / per_task)`, with `spark.sql.shuffle.partitions` as the minimum."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / per_task)
    )


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to `base_name` until it does not collide with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the measured `size` allows. Otherwise the join shuffles and splits skewed keys."""
    return F.broadcast(df) if size <= BROADCAST_LIMIT else df


def join_document_attributes(
    docs: DataFrame, attrs_df: DataFrame, name: str, row_hash: Column, size: int
) -> DataFrame:
    """Left join `attrs_df` onto `docs` as the struct column `name`, which is null for unmatched documents.

    `attrs_df` must be unique on `doc_id` and `row_hash`. The hash distinguishes rows with null or duplicate ids.
    """
    struct_df = broadcast_if_small(attrs_df.select(F.struct("*").alias(name)), size)
    join_condition = F.col("doc_id").eqNullSafe(F.col(name)["doc_id"]) & (
        row_hash == F.col(name)["row_hash"]
    )
    return docs.join(struct_df, join_condition, "left")


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def cache_per_worker[S, T](
    spark: SparkSession, build: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Return a getter that computes `build(source)` once per worker process and caches it across tasks."""
    cache = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        if "built" not in cache.value:
            cache.value["built"] = build(cache.value["source"])
        return cache.value["built"]

    return get_or_build
