"""Readers for job inputs, and access to the Parquet tables that jobs maintain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from leadmill.errors import SourceError
from leadmill.functions.sql import quoted, build_ddl_schema
from leadmill.sources.csv_files import read_csv
from leadmill.sources.database import DatabaseTable
from leadmill.sources.storage import RESULT_MARKER, StoragePath

Source = DataFrame | DatabaseTable | str


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return read_source(spark, f"{base_dir}/{name}.parquet")


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Load a source as a DataFrame, raising :class:`SourceError` if it cannot be read.

    A string is a catalog table if it starts with ``table:``, CSV if it starts with ``csv:`` or
    ends in ``.csv``, and otherwise a Parquet path. Quoted CSV fields may contain line breaks only in the
    library's own exports, or if the string starts with ``csv-multiline:``.
    """
    if isinstance(source, DataFrame):
        return source
    if not source:
        raise SourceError("No input was given")
    try:
        if isinstance(source, DatabaseTable):
            return source.read(spark)
        if source.startswith("table:"):
            return spark.table(source.removeprefix("table:"))
        if source.startswith("csv-multiline:"):
            return read_csv(
                spark, source.removeprefix("csv-multiline:"), multiline=True
            )
        if source.startswith("csv:") or source.endswith(".csv"):
            path = StoragePath(spark, source.removeprefix("csv:"))
            return read_csv(spark, path.path, multiline=(path / RESULT_MARKER).exists())
        return spark.read.parquet(source)
    except (PySparkException, Py4JJavaError) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        raise SourceError(f"Cannot read {source}: {reason}") from error


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with an explicit schema. Reads return an empty DataFrame until the first write."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    partitioned_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        if StoragePath(self.spark, self.path).exists():
            return self.spark.read.schema(build_ddl_schema(self.types)).parquet(
                self.path
            )
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            for name, data_type in self.types.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def commit(self, entries_df: DataFrame) -> None:
        """Append one run's ledger entries as a single file, so the commit is atomic."""
        self.append(entries_df.coalesce(1))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which makes retries idempotent."""
        if not self.partitioned_by:
            raise ValueError(f"{self.path} has no partitions")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        casts = [
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in self.types.items()
        ]
        return df.selectExpr(*casts).write.partitionBy(*self.partitioned_by)
