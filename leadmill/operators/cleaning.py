"""Cleaning transformations for raw leads, as individual steps and complete pipelines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.columns import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMNS,
    INDEX_COLUMNS,
    RETRAINING_FLAG_COLUMNS,
    SOURCE_COLUMN,
    STRING_FEATURES,
)
from leadmill.functions import recoding
from leadmill.functions.sql import is_one_of, quoted, text
from leadmill.operators import shaping
from leadmill.operators.cells import value_counts

TOP_SOURCE_COUNT = 8


@dataclass(frozen=True)
class CleaningConfig:
    """Per-column cleaning rules, stored with a model to keep training and scoring consistent.

    ``kept_sources`` are the lead sources that are not collapsed into ``Other``; None keeps all.
    """

    flags: Sequence[str] = ()
    grades: Sequence[str] = ()
    recoded: Sequence[str] = ()
    kept_sources: Sequence[str] | None = None

    def expression(self, column: str, value_expr: str | None = None) -> str:
        """Build the SQL expression that cleans a column, using ``value_expr`` as the input if given."""
        value_expr = value_expr or quoted(column)
        if column in self.flags:
            return recoding.encode_yes_flag(value_expr)
        if column in self.grades:
            return recoding.grade_score(value_expr)
        if column in self.recoded:
            value_expr = recoding.recode_category(column, value_expr)
        if column == SOURCE_COLUMN and self.kept_sources is not None:
            value_expr = recoding.collapse_to_other(value_expr, self.kept_sources)
        return value_expr

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean the configured columns present in ``df`` in a single projection."""
        return shaping.with_expressions(
            df, {name: self.expression(name) for name in df.columns}
        )


NO_CLEANING = CleaningConfig()
RETRAINING_CLEANING = CleaningConfig(flags=RETRAINING_FLAG_COLUMNS)


def encode_flags(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Encode Yes/No columns as 1 and 0, skipping columns missing from ``df``."""
    return CleaningConfig(flags=flags).apply(df)


def decode_grades(
    df: DataFrame, columns: Sequence[str] = INDEX_COLUMNS, strict: bool = False
) -> DataFrame:
    """Convert grades to scores and flag rows with an invalid grade as ``unreadable``.

    With ``strict``, an invalid grade fails the job instead of producing null.
    """
    invalid_exprs = {name: recoding.is_invalid_grade(quoted(name)) for name in columns}
    score_exprs = {name: recoding.grade_score(quoted(name)) for name in columns}
    if strict:
        for name in columns:
            message = f"concat({text(f'Unreadable grade in {name}: ')}, {quoted(name)})"
            score_exprs[name] = (
                f"IF({invalid_exprs[name]}, raise_error({message}), {score_exprs[name]})"
            )
    return shaping.with_expressions(
        df, {**score_exprs, "unreadable": " OR ".join(invalid_exprs.values())}
    )


def recode(df: DataFrame, rules: Mapping[str, Mapping[str, str | None]]) -> DataFrame:
    """Replace whole values using a mapping per column; a replacement of None produces null."""
    return shaping.with_expressions(
        df,
        {
            name: recoding.recoded(quoted(name), mapping)
            for name, mapping in rules.items()
        },
    )


def recode_categories(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Apply the standard category mappings to the given lead columns."""
    return CleaningConfig(recoded=columns).apply(df)


def top_values(df: DataFrame, column: str, count: int) -> DataFrame:
    """Return a column's most frequent non-null values as ``value_rank``, ``value`` and ``row_count``.

    Ties are broken by ascending value.
    """
    top_df = (
        df.selectExpr(f"{quoted(column)} AS value")
        .groupBy("value")
        .agg(F.expr("count(value) AS row_count"))
        .filter("row_count > 0")
        .orderBy(F.desc("row_count"), "value")
        .limit(count)
    )
    return top_df.selectExpr(
        "row_number() OVER (ORDER BY row_count DESC, value) AS value_rank", "*"
    )


def top_sources(df: DataFrame, count: int = TOP_SOURCE_COUNT) -> DataFrame:
    """Return the most frequent lead sources, counted after recoding."""
    return top_values(recode_categories(df.select(SOURCE_COLUMN)), SOURCE_COLUMN, count)


def fit_cleaning_config(df: DataFrame, count: int = TOP_SOURCE_COUNT) -> CleaningConfig:
    """Fit the full cleaning config, keeping the ``count`` most frequent lead sources in ``df``."""
    sources = (
        [row.value for row in top_sources(df, count).collect()]
        if SOURCE_COLUMN in df.columns
        else None
    )
    return CleaningConfig(
        flags=FLAG_COLUMNS,
        grades=INDEX_COLUMNS,
        recoded=CATEGORICAL_COLUMNS,
        kept_sources=sources,
    )


def clean_full(df: DataFrame, config: CleaningConfig | None = None) -> DataFrame:
    """Run the full cleaning pipeline on leads with raw or standardized column names.

    If no ``config`` is given, one is fitted on ``df`` to determine which lead sources to keep.
    """
    df = shaping.standardize_names(df)
    shaping.require_columns(df, (*ID_COLUMNS, *STRING_FEATURES), "cleaning")
    config = config or fit_cleaning_config(df)
    return shaping.nullify_non_finite(config.apply(shaping.drop_identifiers(df)))


def clean_basic(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Standardize column names, drop unlabeled rows and identifier columns, and encode flags."""
    return encode_flags(
        shaping.drop_identifiers(shaping.filter_labeled(shaping.standardize_names(df))),
        flags,
    )


def audit_cleaning(
    df: DataFrame, config: CleaningConfig, columns: Iterable[str] = STRING_FEATURES
) -> DataFrame:
    """Count nulled, filled and changed rows per string column, and distinct values before and after cleaning.

    Cleaning depends only on the value, so it is applied to the value counts instead of every row.
    """
    columns = list(columns)
    when_clauses = " ".join(
        f"WHEN {text(name)} THEN string({config.expression(name, 'text_value')})"
        for name in columns
    )
    changed_count_expr = "sum(IF(text_value != cleaned, row_count, 0))"
    return (
        value_counts(df, columns)
        .selectExpr("*", f"CASE column_name {when_clauses} END AS cleaned")
        .groupBy("column_name")
        .agg(
            F.expr(
                "sum(IF(text_value IS NOT NULL AND cleaned IS NULL, row_count, 0)) AS nulled_count"
            ),
            F.expr(
                "sum(IF(text_value IS NULL AND cleaned IS NOT NULL, row_count, 0)) AS filled_count"
            ),
            F.expr(
                f"IF({is_one_of('column_name', config.recoded)}, {changed_count_expr}, NULL) AS changed_count"
            ),
            F.expr("count(text_value) AS distinct_before"),
            F.expr("count(DISTINCT cleaned) AS distinct_after"),
        )
    )
