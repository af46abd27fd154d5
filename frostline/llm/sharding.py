"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005), in SQL only."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.frames import get_unused_column_name, hash_to_unit_interval

# All shards together are numbered in this many stripes, which bounds the broadcast table of their first slots.
STRIPES = 65_536


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, counted from 0, that bids highest for `key`. Each wins a share in proportion to its weight.

    A bid depends only on the key as text, the shard's number and its weight. So a new shard takes rows only
    into itself, and a shard that is retired with weight 0 gives up only its own. Null is a key like any other.
    """
    if (
        not 0 < len(weights) <= STRIPES
        or not any(weights)
        or not all(0 <= weight < math.inf for weight in weights)
    ):
        raise ValueError(
            f"give 1 to {STRIPES} finite weights, none negative and at least one positive"
        )
    weight_of = F.lit([float(weight) for weight in weights])

    def bid(key_hash: Column, shard: Column) -> Column:
        return F.struct(
            (weight_of[shard] / -F.log(hash_to_unit_interval(key_hash, shard))).alias(
                "bid"
            ),
            shard.alias("shard"),
        )

    return F.array_max(
        F.transform(F.array_repeat(F.xxhash64(key.cast("string")), len(weights)), bid)
    )["shard"]


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard`, and its `slot` there: a gapless position from 0, in a repeatable shuffled order.

    No task numbers a whole shard. Shards are cut into stripes by hash, and each stripe is numbered from the
    total of the stripes before it. `rows` is read twice, and only the key and the tie breakers are looked at.

    Rows with an equal or a null key share a shard, where `tie_breakers` order them and spread them over the
    stripes. Repeated rows take neighbouring slots. An empty table stays empty.
    """
    stripe = get_unused_column_name(rows, "stripe")
    start = get_unused_column_name(rows, "start")
    order = [key, *tie_breakers]
    placed = rows.withColumns(
        {
            "shard": rendezvous_shard(F.col(key), weights),
            stripe: F.pmod(F.xxhash64(*order), F.lit(STRIPES // len(weights))),
        }
    )

    sizes = placed.groupBy("shard", F.col(stripe).alias("stripe")).count()
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    starts = sizes.withColumn("slot", first_slot).select(
        F.struct("shard", "stripe", "slot").alias(start)
    )

    same_stripe = (F.col("shard") == F.col(start)["shard"]) & (
        F.col(stripe) == F.col(start)["stripe"]
    )
    place = F.row_number().over(Window.partitionBy("shard", stripe).orderBy(*order)) - 1
    numbered = placed.join(F.broadcast(starts), same_stripe, "left").withColumn(
        "slot", F.col(start)["slot"] + place
    )
    return numbered.drop(stripe, start)


def moved_rows(
    rows: DataFrame,
    before: Sequence[float],
    after: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """The rows that change their shard when the weights do, with `old_shard` and the new `shard`.

    Nothing is shuffled. Rows with an equal or a null key move together, and equal weights move none.
    """
    shards = {
        "old_shard": rendezvous_shard(F.col(key), before),
        "shard": rendezvous_shard(F.col(key), after),
    }
    return rows.withColumns(shards).filter("old_shard != shard")


def write_shards(
    rows: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Write every row to the Parquet folder `shard=<number>` under the new `path`, and return the files' manifest.

    The manifest has `shard`, `file`, `n_bytes` and `n_rows`. A large shard is split over tasks and files, also if
    one key fills it. A `shard` column of `rows` is replaced. No rows give no files, and an existing `path` fails.
    """
    placed = rows.withColumn("shard", rendezvous_shard(F.col(key), weights))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    written = rows.sparkSession.read.schema("shard int").parquet(path)
    files = written.selectExpr(
        "shard", "_metadata.file_name AS file", "_metadata.file_size AS n_bytes"
    )
    return files.groupBy(*files.columns).agg(F.count("*").alias("n_rows"))
