"""Summary statistics and percentiles of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.sql import finite_or_null, number, quoted, text
from leadmill.operators.ordering import with_running_totals
from leadmill.session import create_local_df

PERCENTS = (5, 25, 50, 75, 95)


def _percentile(percent: int) -> str:
    """Return a SQL aggregate for a percentile, interpolating linearly between the two closest ranks."""
    rank = f"(row_count_total - 1) * {percent} / 100"
    lower, upper = (
        f"min(IF(row_count_upto > {round_fn}({rank}), number_value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"


def numeric_summary(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics for numeric columns from their value counts.

    Percentiles are derived from distributed running totals, so no task has to hold a whole column.
    Variance, skewness and kurtosis are the bias-corrected sample estimates.
    """
    values_df = counts.filter(F.col("column_name").isin(*columns)).filter(
        "number_value IS NOT NULL"
    )
    weighted_df = values_df.selectExpr(
        "column_name", "number_value", "row_count", "number_value * row_count AS mass"
    )
    deviation = "number_value - mass_total / row_count_total"
    stats_df = (
        with_running_totals(
            weighted_df, ["column_name"], "number_value", ["row_count", "mass"]
        )
        .groupBy("column_name")
        .agg(
            F.expr("double(sum(row_count)) AS n"),
            F.expr("sum(IF(number_value = 0, row_count, 0)) AS zeros"),
            F.expr("min(number_value) AS min_value"),
            F.expr("max(number_value) AS max_value"),
            F.expr("sum(mass) AS sum_value"),
            *[
                F.expr(
                    f"sum(row_count * pow({deviation}, {k})) / sum(row_count) AS m{k}"
                )
                for k in (2, 3, 4)
            ],
            *[
                F.expr(f"{_percentile(percent)} AS p{percent:02d}")
                for percent in PERCENTS
            ],
        )
    )
    has_variance = "min_value < max_value"
    skewness = "try_divide(m3, pow(m2, 1.5D)) * sqrt(n * (n - 1)) / (n - 2)"
    kurtosis = (
        "((n + 1) * (try_divide(m4, m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))"
    )
    all_columns_df = create_local_df(
        counts.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return all_columns_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        "bigint(coalesce(n, 0)) AS present_count",
        "coalesce(zeros, 0) AS zero_count",
        "min_value",
        "max_value",
        "max_value - min_value AS value_range",
        "sum_value",
        "sum_value / n AS mean_value",
        f"IF(n > 1, IF({has_variance}, m2 * n / (n - 1), 0D), NULL) AS variance",
        "sqrt(variance) AS stddev",
        *[f"p{percent:02d}" for percent in PERCENTS],
        "p75 - p25 AS iqr",
        f"IF(n > 2 AND {has_variance}, {skewness}, NULL) AS skewness",
        f"IF(n > 3 AND {has_variance}, {kurtosis}, NULL) AS kurtosis",
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles in one pass, each within ``rank_error`` of its true rank."""
    quantile_levels = ", ".join(number(percent / 100) for percent in percents)
    sketches = []
    for name in columns:
        value = finite_or_null(f"double({quoted(name)})")
        estimates = f"percentile_approx({value}, array({quantile_levels}), {round(1 / rank_error)})"
        sketches.append(
            f"struct({text(name)} AS column_name, count({value}) AS present_count, {estimates} AS estimates)"
        )
    return (
        df.selectExpr(f"array({', '.join(sketches)}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percents))})) AS (percent_index, percent)",
        )
        .selectExpr(
            "column_name",
            "percent",
            "present_count",
            "estimates[percent_index] AS estimate",
        )
    )
