"""Helpers for column naming, column selection, schema validation and reshaping DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from leadmill.columns import ID_COLUMNS, LABEL_COLUMN
from leadmill.errors import SchemaError
from leadmill.functions.sql import finite_or_null, quoted


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    projection = {name: quoted(name) for name in df.columns}
    projection.update(
        {name: f"{expr} AS {quoted(name)}" for name, expr in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def standard_name(name: str) -> str:
    """Trim and lowercase a column name, replacing each space with an underscore."""
    return name.strip().lower().replace(" ", "_")


def standardize_names(df: DataFrame) -> DataFrame:
    """Standardize all column names, raising ``SchemaError`` if that produces duplicates."""
    names = [standard_name(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"Columns collide once standardized: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required_cols: Iterable[str], purpose: str) -> None:
    """Raise ``SchemaError`` listing the missing columns if any required column is absent."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise SchemaError(
            f"The input lacks columns needed for {purpose}: {', '.join(missing_cols)}"
        )


def drop_identifiers(df: DataFrame, strict: bool = False) -> DataFrame:
    """Drop the lead ID columns. If ``strict``, raise ``SchemaError`` when any is missing."""
    if strict:
        require_columns(df, ID_COLUMNS, "dropping identifiers")
    return df.drop(*ID_COLUMNS)


def filter_labeled(df: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(f"{quoted(label_col)} IN (0, 1)")


def split_features_and_label(
    df: DataFrame, key_cols: Sequence[str], label_col: str = LABEL_COLUMN
) -> tuple[DataFrame, DataFrame]:
    """Split into feature and label DataFrames. Rows are unordered, so both keep the join key."""
    return df.drop(label_col), df.select(*key_cols, label_col)


def split_columns_by_type(
    df: DataFrame, columns: Iterable[str] | None = None
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical (string) column names, excluding all other types."""
    types = {
        name: df.schema[name].dataType
        for name in (df.columns if columns is None else columns)
    }
    numeric_cols = [
        name for name, data_type in types.items() if isinstance(data_type, NumericType)
    ]
    categorical_cols = [
        name for name, data_type in types.items() if isinstance(data_type, StringType)
    ]
    return numeric_cols, categorical_cols


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return with_expressions(
        df, {name: finite_or_null(quoted(name)) for name in float_cols}
    )


def shared_columns(left_df: DataFrame, right_df: DataFrame) -> list[str]:
    """Return the column names common to both DataFrames, in ``left_df`` order."""
    return [name for name in left_df.columns if name in right_df.columns]


def union_sides(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union two DataFrames on their shared columns, adding a ``side`` column that identifies the source."""
    shared_cols = [quoted(name) for name in shared_columns(baseline_df, current_df)]
    return baseline_df.selectExpr("'baseline' AS side", *shared_cols).unionByName(
        current_df.selectExpr("'current' AS side", *shared_cols)
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def build_date_spine(df: DataFrame, date_col: str = "run_date") -> DataFrame:
    """Return one row per calendar date from the minimum to the maximum of ``date_col``, inclusive."""
    date_range_df = df.selectExpr(f"sequence(min({date_col}), max({date_col})) AS days")
    return date_range_df.select(F.explode("days").alias(date_col))
