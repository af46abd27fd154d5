"""Lookup table joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from frostline.session import materialize

SALTS = 16
# At eight bytes per value, this caps a broadcast lookup at 32 MB of data.
BROADCAST_VALUES = 4_000_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    n_salts: int = SALTS,
) -> DataFrame:
    """Inner or left join `df` to a per-key `lookup`, salting the join key with a hash of `salt_by`.

    A lookup is usually an aggregate on the join keys, and Spark cannot split a skewed join that reuses the
    aggregate's shuffle. Salting forces a new shuffle on both sides, so adaptive query execution can split a
    partition that is still too large, or broadcast the lookup based on its runtime size.
    """
    salted_df = df.withColumn("_salt", F.expr(f"pmod(hash({salt_by}), {n_salts})"))
    replicated_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Broadcast join a small, fixed-width `lookup` to avoid shuffling `df`; otherwise fall back to `salted_join`.

    The lookup is materialized and counted first, unless the caller has done so and passes the row count as `size`.
    """
    if size is None:
        lookup = materialize(lookup)
        size = lookup.count()
    is_fixed_width = all(
        isinstance(field.dataType, NumericType | DateType | TimestampNTZType)
        for field in lookup.schema
    )
    if is_fixed_width and size * len(lookup.columns) <= BROADCAST_VALUES:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)
