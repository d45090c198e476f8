"""Comparing a query's result with what DuckDB computes from the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each Parquet table in a folder."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the exact columns first, so that rounding noise rarely decides the order."""
    names = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in names])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Both have the same columns, types and rows, in any row order and up to rounding noise."""
    found = _sort_rows(actual.toArrow())
    wanted = _sort_rows(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert found.column_names == wanted.column_names, (
        found.column_names,
        wanted.column_names,
    )
    assert found.schema.types == wanted.schema.types, (
        found.schema.types,
        wanted.schema.types,
    )
    assert found.num_rows == wanted.num_rows, (found.num_rows, wanted.num_rows)
    for name in found.column_names:
        if pa.types.is_floating(found[name].type):
            assert (
                found[name].is_null().equals(wanted[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                found[name], wanted[name], rtol=1e-8, atol=1e-11, err_msg=name
            )
        elif not found[name].equals(wanted[name]):
            pairs = zip(found.to_pylist(), wanted.to_pylist(), strict=True)
            raise AssertionError(
                name, next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )
