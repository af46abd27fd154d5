"""Tests that block-wise operators match a per-key reference loop regardless of block boundaries."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.operators import joins
from frostline.operators.quantiles import exact_quantiles
from frostline.operators.sequences import (
    BLOCK_COL,
    Ordering,
    id_block,
    assign_range_blocks,
    asof_join,
    with_lags,
    with_position,
    with_running_max,
)
from tests.building import make_df, collect_tuples
from tests.comparing import assert_rows

SCHEMA = "key int, place int, value int"
key_positions = st.tuples(st.integers(0, 2), st.integers(-20, 60))
tables = st.dictionaries(
    key_positions, st.none() | st.integers(-5, 5), min_size=12, max_size=60
)
block_sizes = st.sampled_from([1, 3, 10, 1000])
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def to_dataframe(spark, table):
    return make_df(
        spark, SCHEMA, [(*key_position, value) for key_position, value in table.items()]
    )


def make_block_ordering(size):
    return Ordering(["key"], ["place"], id_block("place", size))


def group_rows_by_key(table):
    return [
        [
            (*key_position, table[key_position])
            for key_position in sorted(table)
            if key_position[0] == key
        ]
        for key in range(3)
    ]


@hypothesis_settings
@given(table=tables, size=block_sizes)
def test_lags(spark, table, size):
    expected = [
        (
            *row,
            *(
                rows[index - offset][2] if index >= offset else None
                for offset in (1, 4)
            ),
        )
        for rows in group_rows_by_key(table)
        for index, row in enumerate(rows)
    ]
    lags = {"one_back": ("value", 1), "four_back": ("value", 4)}
    assert_rows(
        with_lags(to_dataframe(spark, table), make_block_ordering(size), lags), expected
    )


@hypothesis_settings
@given(table=tables, size=block_sizes)
def test_positions(spark, table, size):
    expected = [
        (*row, position)
        for rows in group_rows_by_key(table)
        for position, row in enumerate(rows, start=1)
    ]
    assert_rows(
        with_position(to_dataframe(spark, table), make_block_ordering(size)), expected
    )


@hypothesis_settings
@given(table=tables, size=block_sizes)
def test_running_max(spark, table, size):
    def max_ignore_nulls(a, b):
        return max((value for value in (a, b) if value is not None), default=None)

    expected = [
        (*row, running_max)
        for rows in group_rows_by_key(table)
        for row, running_max in zip(
            rows, accumulate((row[2] for row in rows), max_ignore_nulls), strict=True
        )
    ]
    assert_rows(
        with_running_max(
            to_dataframe(spark, table), make_block_ordering(size), "value", "highest"
        ),
        expected,
    )


@hypothesis_settings
@given(
    table=tables,
    probes=st.lists(key_positions, min_size=5, max_size=20),
    size=block_sizes,
)
def test_asof_join(spark, table, probes, size):
    def get_last_value_before(key, position):
        prior_values = [
            row[2]
            for row in group_rows_by_key(table)[key]
            if row[1] < position and row[2] is not None
        ]
        return prior_values[-1] if prior_values else None

    probes = [*probes, *list(table)[:3]]
    result_df = asof_join(
        make_df(spark, "key int, place int", probes),
        to_dataframe(spark, table),
        make_block_ordering(size),
        "value",
    )
    assert_rows(
        result_df, [(*probe, get_last_value_before(*probe)) for probe in probes]
    )


def test_range_blocks_split_hot_key_with_tied_sort_values(spark):
    df = spark.range(8000).selectExpr("'busy' AS key", "0 AS moment", "id")
    blocked_df, ordering = assign_range_blocks(df, ["key"], ["moment", "id"], blocks=8)
    assert (
        max(size for _, size in blocked_df.groupBy(BLOCK_COL).count().collect()) < 1500
    )
    assert (
        with_position(blocked_df, ordering).filter("position = id + 1").count() == 8000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("limit", "salted"), [(6, False), (5, True)])
def test_lookup_join_is_salted_only_above_broadcast_limit(
    spark, monkeypatch, capsys, how, limit, salted
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", limit)
    df = spark.range(600).select(
        "id", F.expr("IF(id % 3 = 0, 0, nullif(id % 7, 6)) AS key")
    )
    lookup_df = make_df(
        spark, "key bigint, weight double", [(0, 0.5), (2, None), (50, 1.0)]
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], "id", how)
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == salted
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("sortable", "broadcast_values"), [(5, 1000), (5, 0), (100_000, 1000)]
)
def test_exact_quantiles_match_numpy(spark, monkeypatch, sortable, broadcast_values):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", broadcast_values)
    rng = np.random.default_rng(1)
    groups = {
        "outliers": [*rng.normal(size=3000), 1e12, -1e200],
        "mostly equal": [*[0.25] * 2000, *rng.normal(size=50)],
        "constant": [7.0] * 30,
        "single": [-1.5],
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("single", None)]
    quantiles = {"lowest": 0.0, "low": 0.05, "middle": 0.5, "high": 0.95}
    result_df = exact_quantiles(
        make_df(spark, "name string, x double", rows),
        ["name"],
        "x",
        quantiles,
        sortable,
    )
    assert_rows(
        result_df,
        [
            (name, *np.quantile(values, list(quantiles.values())))
            for name, values in groups.items()
        ],
    )
