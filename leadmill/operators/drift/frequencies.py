"""Categorical drift tests: Jensen-Shannon, chi-square and the two-proportion z-test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.statistics import chi_square_tail, normal_two_sided_p_value
from leadmill.operators.cells import IS_PRESENT
from leadmill.session import broadcast_if_small, localize_or_checkpoint

_VALUE = "struct(text_value, number_value) AS value"


def summarize_sides(
    baseline: DataFrame,
    current: DataFrame,
    batch_cols: Sequence[str] = (),
    keys: Sequence[str] = ("column_name",),
) -> DataFrame:
    """Summarize the baseline and current value counts for each batch and column.

    Each side gets a row count (``_rows``), non-null count (``_count``), distinct count (``_values``)
    and mean (``_mean``). ``greatest`` holds the baseline's maximum value and its count.
    """
    non_null_count = f"sum(IF({IS_PRESENT}, row_count, 0))"

    def build_aggregates(side: str) -> list[Column]:
        return [
            F.expr(f"sum(row_count) AS {side}_rows"),
            F.expr(f"{non_null_count} AS {side}_count"),
            F.expr(f"count_if({IS_PRESENT}) AS {side}_values"),
            F.expr(
                f"try_divide(sum(number_value * row_count), {non_null_count}) AS {side}_mean"
            ),
        ]

    max_value = F.expr(f"max(struct({_VALUE}, row_count AS known_count)) AS greatest")
    baseline_stats_df = baseline.groupBy(*keys).agg(
        *build_aggregates("baseline"), max_value
    )
    return (
        current.groupBy(*keys, *batch_cols)
        .agg(*build_aggregates("current"))
        .join(F.broadcast(baseline_stats_df), list(keys), "left")
        .fillna(0, ["baseline_rows", "baseline_count", "baseline_values"])
    )


def frequency_tests(
    baseline: DataFrame,
    current: DataFrame,
    batch_cols: Sequence[str] = (),
    keys: Sequence[str] = ("column_name",),
    only_where: str = "true",
) -> DataFrame:
    """Run the three tests on value counts and append the results to the :func:`summarize_sides` output.

    The new columns are ``distinct_values`` across both sides; ``jensen_shannon``; ``chi_square``
    and ``chi_square_p``; and, for at most two values, the ``baseline_share`` and ``current_share``
    of the larger value with their ``z_score`` and ``z_p``. They are null where a side is empty or
    the summary does not satisfy the SQL predicate ``only_where``.

    Only values present in a batch are joined to the baseline. Values missing from the batch
    contribute to each statistic only through their combined baseline share.
    """
    group_keys = [*keys, *batch_cols]
    summary_df = localize_or_checkpoint(
        summarize_sides(baseline, current, batch_cols, keys)
    )
    eligible_df = broadcast_if_small(summary_df).filter(
        f"baseline_count > 0 AND ({only_where})"
    )
    baseline_counts_df = (
        baseline.filter(IS_PRESENT)
        .join(eligible_df, list(keys), "left_semi")
        .selectExpr(*keys, _VALUE, "row_count AS known_count")
    )
    aggregates_df = (
        current.filter(IS_PRESENT)
        .selectExpr(*group_keys, _VALUE, "row_count")
        .join(eligible_df, group_keys)
        .join(baseline_counts_df, [*keys, "value"], "left")
        .selectExpr(
            "*",
            "coalesce(known_count, 0) / baseline_count AS p",
            "row_count / current_count AS q",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(known_count IS NULL) AS new_values"),
            F.expr(
                "1 - sum(coalesce(known_count, 0)) / max(baseline_count) AS vanished_share"
            ),
            F.expr(
                "sum(IF(p > 0, p * ln(2 * p / (p + q)), 0) + q * ln(2 * q / (p + q))) AS divergence"
            ),
            F.expr("sum(try_divide((q - p) * (q - p), p)) AS misfit"),
            F.expr("max(greatest.known_count) AS greatest_known_count"),
            F.expr("sum(IF(value = greatest.value, row_count, 0)) AS at_greatest"),
            F.expr("sum(IF(value > greatest.value, row_count, 0)) AS above_greatest"),
        )
    )
    pooled_share = "((baseline_top + current_top) / (baseline_count + current_count))"
    standard_error = f"sqrt({pooled_share} * (1 - {pooled_share}) * (1 / baseline_count + 1 / current_count))"
    return (
        summary_df.join(aggregates_df, group_keys, "left")
        .selectExpr(
            *summary_df.columns,
            "baseline_values + new_values AS distinct_values",
            "sqrt(abs(divergence + vanished_share * ln(2)) / 2) AS jensen_shannon",
            "IF(new_values = 0, (misfit + vanished_share) * current_count, NULL) AS chi_square",
            "IF(distinct_values <= 2, IF(above_greatest > 0, 0, greatest_known_count), NULL) AS baseline_top",
            "IF(distinct_values <= 2, IF(above_greatest > 0, above_greatest, at_greatest), NULL) AS current_top",
            "new_values",
        )
        .selectExpr(
            "* EXCEPT (baseline_top, current_top, new_values)",
            f"IF(new_values > 0, 0D, {chi_square_tail('chi_square', 'distinct_values - 1')}) AS chi_square_p",
            "try_divide(baseline_top, baseline_count) AS baseline_share",
            "try_divide(current_top, current_count) AS current_share",
            f"""CASE distinct_values
                    WHEN 1 THEN 0D
                    WHEN 2 THEN (baseline_share - current_share) / {standard_error}
                END AS z_score""",
        )
        .selectExpr("*", f"{normal_two_sided_p_value('z_score')} AS z_p")
    )
