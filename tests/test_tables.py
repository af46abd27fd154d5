"""Tests that table writes are atomic and never modify external files."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from frostline.sources.table import Table, UpsertTable
from tests.building import START, make_df, observations, collect_tuples

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table", SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, SCHEMA, pairs)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    table.create()
    assert table.read().isEmpty()


def test_named_write_is_idempotent(table, rows):
    for value in ("first", "second"):
        table.append(rows((1, value)), "load")
    assert collect_tuples(table.read()) == [(1, "first")]


def test_write_name_with_path_traversal_is_rejected(table, rows):
    with pytest.raises(ValueError, match="name of a write"):
        table.append(rows((1, "a")), "../elsewhere")


def test_failed_write_is_not_visible_and_can_be_retried(table, rows):
    table.append(rows((1, "kept")))
    failing_expr = F.expr("IF(key = 3, raise_error('broken'), value)")
    failing_df = (
        rows((2, "a"), (3, "b")).repartition(2).withColumn("value", failing_expr)
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert collect_tuples(table.read()) == [(1, "kept")]
    table.replace(rows((2, "a")), "second")
    assert collect_tuples(table.read()) == [(2, "a")]


def test_files_without_success_marker_are_ignored(table, rows):
    no_marker_writer = rows((9, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/0000000001.append.load")
    assert table.read().isEmpty()
    table.append(rows((1, "whole")), "load")
    assert collect_tuples(table.read()) == [(1, "whole")]
    assert table.superseded() == [f"{table.path}/0000000001.append.load"]


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    first_commit = table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(rows((1, "new")))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )
    assert table.superseded() == [f"{table.path}/{first_commit.folder}"]


def test_insert_new_keeps_the_first_value_even_if_null(table, rows):
    table.insert_new(rows((1, None)))
    table.insert_new(rows((1, "later"), (2, "new")))
    assert collect_tuples(table.read()) == [(1, None), (2, "new")]


def test_table_initializes_from_existing_files_without_modifying_them(
    spark, tmp_path, table, rows
):
    rows((1, "given")).write.parquet(f"{tmp_path}/given")
    original_files = sorted(Path(tmp_path, "given").iterdir())
    for _ in range(2):
        table.start_from(f"{tmp_path}/given")
        table.insert_new(rows((1, "other"), (2, "added")))
    assert collect_tuples(Table(spark, table.path, SCHEMA).read()) == [
        (1, "given"),
        (2, "added"),
    ]
    assert sorted(Path(tmp_path, "given").iterdir()) == original_files


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, tmp_path, rows):
    table = UpsertTable(spark, f"{tmp_path}/upserts", SCHEMA, ["key"], compact_after=3)
    expected = {}
    for changes in [
        {1: "a", 2: "a"},
        {2: "z"},
        {2: None, 3: "c"},
        {1: "d"},
        {3: "e"},
        {},
    ]:
        table.upsert(rows(*changes.items()))
        expected |= changes
        assert dict(collect_tuples(table.read())) == expected
        assert table.read().count() == len(expected)
        assert len(table.commits()) <= 3


def test_appends_are_compacted_without_rewriting_first_commit(spark, tmp_path, rows):
    table = Table(spark, f"{tmp_path}/appends", SCHEMA, compact_after=3)
    commits = [
        table.append(rows((key, "a")), f"load-{key}") for key in (*range(1, 8), 2)
    ]
    assert collect_tuples(table.read(), "key") == [(key,) for key in range(1, 8)]
    assert table.commits()[0] == commits[0] and len(table.commits()) <= 3


def test_id_range_scans_each_commit_once(table, rows):
    assert table.id_range("key") == (0, 0)
    table.append(rows((-4, "a"), (7, "b")))
    assert table.id_range("key") == (-4, 7)
    latest_commit = table.append(rows((9, "c")))
    with patch.object(
        table, "read_commits", wraps=table.read_commits
    ) as mock_read_commits:
        assert table.id_range("key") == table.id_range("key") == (-4, 9)
    mock_read_commits.assert_called_once_with([latest_commit])


def test_month_filter_applies_to_linked_and_appended_rows(spark, store, tmp_path):
    daily_rows = [(1, START + timedelta(days=day), 1.0) for day in range(90)]
    observations(spark, daily_rows[::2]).write.parquet(f"{tmp_path}/given")
    store.observations.start_from(f"{tmp_path}/given")
    for batch in (daily_rows[1::4], daily_rows[3::4]):
        store.observations.append(
            observations(spark, batch).selectExpr("*", "1L AS fetch_id")
        )
    assert (
        collect_tuples(store.observations.read([date(2025, 2, 1)]).drop("fetch_id"))
        == daily_rows[31:59]
    )
    assert store.observations.read([]).isEmpty()
