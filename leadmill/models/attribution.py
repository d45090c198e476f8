"""Feature attributions for lead scores, using exact Shapley values.

Attributions are stored as one array per lead, with one entry per feature. Their sum plus the base
value equals the lead's score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadmill.functions.sql import round_score, number, text, without_codegen
from leadmill.models.linear import LinearModel
from leadmill.operators.cells import column_name_at


@dataclass(frozen=True)
class Attributions:
    """Per-lead attributions. ``rows`` has the ``key`` columns and an ``attributions`` array in ``features`` order."""

    rows: DataFrame
    key: Sequence[str]
    features: Sequence[str]
    base_value: float | None

    def feature_ranking(self) -> DataFrame:
        """Rank features by mean absolute attribution, also reporting their mean signed attribution."""
        mean_structs = ", ".join(
            f"""struct({text(name)} AS feature, avg(abs(attributions[{index}])) AS mean_abs_attribution,
                       avg(attributions[{index}]) AS mean_attribution)"""
            for index, name in enumerate(self.features)
        )
        order_by = f"{round_score('mean_abs_attribution')} DESC, feature"
        return (
            self.rows.selectExpr(f"array({mean_structs}) AS means")
            .selectExpr("inline(means)")
            .selectExpr("*", f"row_number() OVER (ORDER BY {order_by}) AS feature_rank")
        )

    def reasons(self, top_n: int) -> DataFrame:
        """Return each lead's ``top_n`` features by absolute attribution, ranked within the row to avoid a shuffle."""
        entry = f"struct(-{round_score('abs(value)')}, {column_name_at(self.features, 'index')} AS feature, value)"
        ranked = f"slice(sort_array(transform(attributions, (value, index) -> {entry})), 1, {top_n})"
        return self.rows.selectExpr(
            *self.key, f"posexplode({ranked}) AS (index, reason)"
        ).selectExpr(
            *self.key,
            "index + 1 AS reason_rank",
            "reason.feature",
            "reason.value AS attribution",
            f"{number(self.base_value)} AS base_value",
        )


def linear_attributions(
    model: LinearModel, df: DataFrame, background: DataFrame, key_cols: Sequence[str]
) -> Attributions:
    """Compute attributions in log-odds, as each feature's margin contribution minus its mean over ``background``.

    For a linear model these are the Shapley values (Lundberg and Lee, 2017).
    """
    background, contributions = model.contributions(background)
    means = background.selectExpr(
        *[
            f"avg({expr}) AS mean_{index}"
            for index, expr in enumerate(contributions.values())
        ]
    )
    means = list(means.collect()[0])
    df, contributions = model.contributions(df)
    mean_exprs = [without_codegen(number(means[0])), *map(number, means[1:])]
    centred = ", ".join(
        f"{expr} - {mean}"
        for expr, mean in zip(contributions.values(), mean_exprs, strict=True)
    )
    base_value = None if None in means else model.intercept + sum(means)
    return Attributions(
        df.selectExpr(*key_cols, f"array({centred}) AS attributions"),
        key_cols,
        list(contributions),
        base_value,
    )
