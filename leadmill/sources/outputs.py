"""Write job results to a caller-specified path.

Rerunning a job overwrites its previous result. To prevent a mistyped path from overwriting unrelated
data, every result gets a marker file, and a non-empty directory without one is rejected. An
interrupted write has no result marker yet, and is recognized by the in-progress marker next to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import DoubleType, FloatType, StringType

from leadmill.errors import OutputError
from leadmill.functions.sql import quoted
from leadmill.operators.shaping import with_expressions
from leadmill.sources.csv_files import CSV_OPTIONS, read_export
from leadmill.sources.storage import RESULT_MARKER, StoragePath


@contextmanager
def _overwrite_result(rows: DataFrame, path: str) -> Iterator[DataFrameWriter]:
    target = StoragePath(rows.sparkSession, path)
    has_content = any(name != "_temporary" for name in target.names())
    if (
        has_content
        and not (target / RESULT_MARKER).exists()
        and not target.was_being_written()
    ):
        raise OutputError(
            f"{path} holds something other than an earlier result; choose another location"
        )
    with target.being_written():
        yield rows.write.mode("overwrite")
        (target / RESULT_MARKER).write_json({"columns": dict(rows.dtypes)})


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a result as Parquet and read it back."""
    with _overwrite_result(rows, path) as writer:
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a result as a directory of CSV files with headers and read it back.

    Nulls, NaNs and empty strings are written as empty fields. All other values round-trip unchanged.
    """
    nullify_exprs = {}
    for field in rows.schema:
        if isinstance(field.dataType, DoubleType | FloatType):
            nullify_exprs[field.name] = f"nanvl({quoted(field.name)}, NULL)"
        elif isinstance(field.dataType, StringType):
            nullify_exprs[field.name] = f"nullif({quoted(field.name)}, '')"
    with _overwrite_result(with_expressions(rows, nullify_exprs), path) as writer:
        writer.options(**CSV_OPTIONS, lineSep="\n").csv(path)
    return read_export(rows.sparkSession, path, rows.schema)


def write_result(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV if the path ends in ``.csv`` and Parquet otherwise, then read the result back."""
    return write_csv(rows, path) if path.endswith(".csv") else write_parquet(rows, path)
