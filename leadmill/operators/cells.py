"""Unpivot multiple columns to long format and count their values.

Profiles, drift tests and vocabularies are all built from per-column value counts. Unpivoting first
lets a single aggregation count every column instead of running one job per column. Counts are
aggregated map-side, so even a heavily skewed value shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leadmill.functions.sql import finite_or_null, quoted, texts
from leadmill.operators.shaping import split_columns_by_type

IS_PRESENT = "(text_value IS NOT NULL OR number_value IS NOT NULL)"


def column_name_at(columns: Sequence[str], index: str = "column_index") -> str:
    """Return a SQL expression that maps a column index to its column name."""
    return f"array({texts(columns)})[{index}]"


def text_cells(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_index`` and ``text_value``, alongside the ``keep`` expressions."""
    values = ", ".join(f"string({quoted(name)})" for name in columns)
    unpivot_expr = f"posexplode(CAST(array({values}) AS array<string>)) AS (column_index, text_value)"
    return rows.selectExpr(*keep, unpivot_expr)


def number_cells(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_index`` and ``number_value``, alongside the ``keep`` expressions.

    Non-finite values become null.
    """
    values = ", ".join(finite_or_null(f"double({quoted(name)})") for name in columns)
    unpivot_expr = f"posexplode(CAST(array({values}) AS array<double>)) AS (column_index, number_value)"
    return rows.selectExpr(*keep, unpivot_expr)


def value_counts(
    rows: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count each column's values, returning the ``group_by`` columns, ``column_name``, the value and ``row_count``.

    Numeric columns populate ``number_value`` and all others populate ``text_value``. A column's missing
    values are counted in a single row where both are null, which ``IS_PRESENT`` filters out.
    """
    numeric_columns, _ = split_columns_by_type(rows, columns)
    text_columns = [name for name in columns if name not in numeric_columns]
    unpivot_specs = [
        (
            text_columns,
            text_cells,
            "text_value",
            ["text_value", "double(NULL) AS number_value"],
        ),
        (
            numeric_columns,
            number_cells,
            "number_value",
            ["string(NULL) AS text_value", "number_value"],
        ),
    ]
    count_dfs = [
        unpivot(rows, names, group_by)
        .groupBy(*group_by, "column_index", value_column)
        .count()
        .selectExpr(
            *group_by,
            f"{column_name_at(names)} AS column_name",
            *value_exprs,
            "count AS row_count",
        )
        for names, unpivot, value_column, value_exprs in unpivot_specs
        if names
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def zero_counts(groups_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a zero count for every group and column, so that empty groups still appear in reports."""
    return groups_df.selectExpr(
        "*",
        f"explode(array({texts(columns)})) AS column_name",
        "string(NULL) AS text_value",
        "double(NULL) AS number_value",
        "0L AS row_count",
    )


def global_group(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame with no columns, representing the single group of an ungrouped table."""
    return spark.range(1, numPartitions=1).select()
