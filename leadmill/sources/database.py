"""Read and write warehouse tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table and its connection settings. The URL and properties never appear in messages.

    Reads use ``connections`` parallel range partitions on ``split_column``, which defaults to the
    first integer column. If there is no partition column, the table is read by a single task.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        unpartitioned_df = spark.read.jdbc(self.url, self.table, properties=properties)
        integer_columns = (
            column.name
            for column in unpartitioned_df.schema
            if isinstance(column.dataType, IntegralType)
        )
        partition_column = self.split_column or next(integer_columns, None)
        if partition_column is None:
            return unpartitioned_df
        quoted_column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(partition_column)
        bounds_sql = f"(SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {self.table}) bounds"
        low, high = spark.read.jdbc(self.url, bounds_sql, properties=properties).first()
        return spark.read.jdbc(
            self.url,
            self.table,
            partition_column,
            low or 0,
            high or 0,
            self.connections,
            None,
            properties,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows using at most ``connections`` connections, creating the table if it does not exist."""
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.write.jdbc(self.url, self.table, "append", properties)
