"""Helpers for comparing results regardless of row order, with a tolerance for floating-point columns."""

import os
from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from frostline.sources.dataset import table_path
from frostline.sources.schemas import INPUT_TABLES


def run_sql(
    query: str, data_dir: str, tables: Sequence[str] = (*INPUT_TABLES, "events")
) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for name in tables:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def _is_float(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype.value_type if pa.types.is_list(dtype) else dtype)


def _sort_table(table: pa.Table) -> pa.Table:
    flat_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sorted(flat_fields, key=lambda f: _is_float(f.type))
        ]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    nullable_schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_table(actual), _sort_table(expected.cast(nullable_schema))
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns, strict=True
    ):
        if not _is_float(field.type):
            assert actual_col.equals(expected_col), next(
                f"{field.name}: {a} != {b}"
                for a, b in zip(actual.to_pylist(), expected.to_pylist(), strict=True)
                if a[field.name] != b[field.name]
            )
            continue
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_list(field.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            tolerance,
            tolerance,
            err_msg=field.name,
        )


def assert_rows(
    actual: DataFrame, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows of `actual` match the `expected` tuples, in any order."""
    actual_table = actual.toArrow()
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in actual_table.schema]
    )
    records = [dict(zip(nullable_schema.names, row, strict=True)) for row in expected]
    assert_same_rows(
        actual_table, pa.Table.from_pylist(records, nullable_schema), tolerance
    )
