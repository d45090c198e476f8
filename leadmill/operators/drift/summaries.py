"""Binned approximations of numeric value counts, with known error bounds.

Exact value counts of a continuous column are nearly as large as the column. Binning reduces each
side to a few thousand bins per column, each with a count and a mean, so very little data is
shuffled. Bin boundaries are derived from the baseline by combining two schemes:

* Quantiles, each of which gets its own bin. No other bin then holds much more than
  ``1 / QUANTILES`` of the baseline, which bounds the error of the Kolmogorov-Smirnov statistic.
* A grid whose spacing is ``GRID_STEP`` standard deviations near the mean and grows proportionally
  further out. This keeps the Wasserstein score error below ``GRID_STEP * (1.5 + score / 2)``.

The CDFs cannot cross outside the baseline's range, so a single bin for each tail adds no error.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.sql import finite_or_null, number, quoted
from leadmill.operators.cells import column_name_at, number_cells
from leadmill.operators.drift.distances import MIN_STDDEV

QUANTILES = 200
GRID_STEP = 0.006


class BinSpec(NamedTuple):
    """Binning parameters for one column: the baseline's ``quantiles`` and a grid centered on its mean."""

    quantiles: Sequence[float]
    mean: float
    deviation: float

    def edges(self) -> list[float]:
        """Return bucket edges that give each quantile its own bucket."""
        quantiles = np.array(self.quantiles)
        return np.unique(
            np.concatenate(
                [[-np.inf, np.inf], quantiles, np.nextafter(quantiles, np.inf)]
            )
            + 0.0
        ).tolist()

    def grid_cell(self, value_expr: str) -> str:
        """Build the SQL expression for a value's grid index."""
        clamped = f"least(greatest({value_expr}, {number(self.quantiles[0])}), {number(self.quantiles[-1])})"
        scale = max(self.deviation, MIN_STDDEV)
        return f"floor(asinh(({clamped} - {number(self.mean)}) / {number(scale)}) / {GRID_STEP}D)"


def fit_bins(baseline: DataFrame, columns: Sequence[str]) -> dict[str, BinSpec]:
    """Fit each column's bins in a single pass over the baseline."""
    probabilities = ", ".join(number(step / QUANTILES) for step in range(QUANTILES + 1))
    stats_df = (
        number_cells(baseline, columns)
        .filter("number_value IS NOT NULL")
        .groupBy("column_index")
        .agg(
            F.expr(
                f"percentile_approx(number_value, array({probabilities}), {10 * QUANTILES}) AS quantiles"
            ),
            F.expr("avg(number_value) AS mean"),
            F.expr("stddev_pop(number_value) AS deviation"),
        )
    )
    bin_specs = {
        columns[index]: BinSpec(*params) for index, *params in stats_df.collect()
    }
    return {name: bin_specs.get(name, BinSpec([0.0], 0.0, 0.0)) for name in columns}


def binned_value_counts(
    df: DataFrame, bin_specs: dict[str, BinSpec], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts with the values in each bin replaced by their mean."""
    value_cols = [f"value_{index}" for index in range(len(bin_specs))]
    bucket_cols = [f"bucket_{index}" for index in range(len(bin_specs))]
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    input_exprs = [
        f"{finite_or_null(quoted(name))} + 0D AS {alias}"
        for name, alias in zip(bin_specs, value_cols, strict=True)
    ]
    edges = [spec.edges() for spec in bin_specs.values()]
    bucketizer = Bucketizer(
        splitsArray=edges,
        inputCols=value_cols,
        outputCols=bucket_cols,
        handleInvalid="keep",
    )
    stack_args = ", ".join(
        f"{index}, {value_cols[index]}, {bucket_cols[index]}, {spec.grid_cell(value_cols[index])}"
        for index, spec in enumerate(bin_specs.values())
    )
    return (
        bucketizer.transform(df.selectExpr(*group_keys, *input_exprs))
        .selectExpr(
            *group_keys,
            f"stack({len(bin_specs)}, {stack_args}) AS (column_index, value, bucket, grid_cell)",
        )
        .groupBy(*group_keys, "column_index", "bucket", "grid_cell")
        .agg(
            F.expr(
                "least(greatest(avg(value), min(value)), max(value)) AS number_value"
            ),
            F.expr("count(*) AS row_count"),
        )
        .selectExpr(
            *group_keys,
            f"{column_name_at(list(bin_specs))} AS column_name",
            "string(NULL) AS text_value",
            "number_value",
            "row_count",
        )
    )
