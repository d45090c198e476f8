"""Exact Kolmogorov-Smirnov and Wasserstein drift tests for numeric columns.

The KS statistic is the largest gap between two cumulative distribution functions (CDFs), and the
Wasserstein distance is the area between them. Values are range-partitioned into slices of bounded
size. Each slice receives the starting value of every CDF and compares the CDFs over its own range.
Spark then aggregates the per-slice results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.sql import build_ddl_schema
from leadmill.operators.ordering import SLICE, with_bounded_slices
from leadmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Keeps the Wasserstein score finite when the baseline is constant.
MIN_STDDEV = 0.001

_SEGMENT_COLUMNS = (
    "area",
    "largest_gap",
    "entry_gap",
    "low",
    "high",
    "base_share",
    "base_mean",
    "base_scatter",
)


def _entries(
    points_df: DataFrame, keys: Sequence[str], cdf_keys: Sequence[str]
) -> DataFrame:
    """Return one offset row per CDF and slice, with the ``row_count`` of all earlier slices and the ``total``."""
    cdf_window = f"PARTITION BY {', '.join(cdf_keys)}"
    ordered_window = f"{cdf_window} ORDER BY {SLICE}"
    # If a CDF has no points in a slice, the offset comes from its next or last non-empty slice.
    covered_slices = f"""sequence(
        coalesce(lag({SLICE}) OVER ({ordered_window}) + 1, first_slice),
        IF(lead({SLICE}) OVER ({ordered_window}) IS NULL, last_slice, {SLICE}))"""
    bounds_df = points_df.groupBy(*keys).agg(
        F.min(SLICE).alias("first_slice"), F.max(SLICE).alias("last_slice")
    )
    return (
        points_df.groupBy(*cdf_keys, SLICE)
        .agg(F.expr("sum(row_count) AS inside"))
        .join(F.broadcast(bounds_df), list(keys))
        .selectExpr(
            "*",
            f"sum(inside) OVER ({ordered_window}) AS upto",
            f"sum(inside) OVER ({cdf_window}) AS total",
            f"{covered_slices} AS covered",
        )
        .selectExpr("*", "explode(covered) AS entered")
        .selectExpr(
            *cdf_keys,
            f"entered AS {SLICE}",
            f"IF(entered > {SLICE}, upto, upto - inside) AS row_count",
            "total",
        )
    )


def _compare_step_functions(
    edges: np.ndarray,
    heights: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    level: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the area and largest gap between each constant segment and a non-decreasing step function.

    The step function equals ``heights[i]`` from ``edges[i]`` to ``edges[i + 1]``. Within a segment,
    it is below the segment's ``level`` before ``lower`` and above it after ``upper``.
    """
    integral = np.concatenate([[0.0], np.cumsum(heights * np.diff(edges))])

    def signed_area(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.interp(right, edges, integral)
            - np.interp(left, edges, integral)
            - level * (right - left)
        )

    lower, upper = (
        np.clip(edges[np.searchsorted(heights, level, side)], start, end)
        for side in ("left", "right")
    )
    at_start = heights[np.searchsorted(edges[:-1], start, "right") - 1]
    before_end = heights[np.searchsorted(edges[:-1], end, "left") - 1]
    gap = np.where(end > start, np.maximum(level - at_start, before_end - level), 0.0)
    return np.abs(signed_area(start, lower)) + np.abs(signed_area(upper, end)), gap


def _compare_slice(points: pa.Table, batch_cols: Sequence[str]) -> pa.Table:
    """Compare each batch's CDF with the baseline CDF over one slice's value range."""
    key_cols = [
        name
        for name in points.column_names
        if name not in ("number_value", "row_count", "total")
    ]
    sort_keys = [
        (name, "ascending") for name in ("is_batch", *batch_cols, "number_value")
    ]
    # Sorting makes each CDF's rows contiguous, starting with its offset row. The baseline sorts first.
    points = points.combine_chunks().sort_by(sort_keys, null_placement="at_start")
    values, counts, totals = (
        points[name].to_numpy() for name in ("number_value", "row_count", "total")
    )
    is_offset = np.isnan(values)
    offset_indices = np.flatnonzero(is_offset)
    cdf_ids = np.cumsum(is_offset) - 1
    low, high = np.nanmin(values), np.nanmax(values)

    start = np.where(is_offset, low, values)
    end = np.where(np.roll(is_offset, -1), high, np.roll(values, -1))
    cum_counts = np.cumsum(counts)
    cdf = (cum_counts - (cum_counts - counts)[offset_indices][cdf_ids]) / totals[
        offset_indices
    ][cdf_ids]
    is_baseline = cdf_ids == 0
    area, gap = _compare_step_functions(
        np.append(start[is_baseline], high), cdf[is_baseline], start, end, cdf
    )

    weights = counts[is_baseline][1:] / totals[0]
    shifted_values = values[is_baseline][1:] - low
    shifted_mean = np.average(shifted_values, weights=weights) if len(weights) else 0.0
    segment_stats = np.broadcast_arrays(
        np.add.reduceat(area, offset_indices),
        np.maximum.reduceat(gap, offset_indices),
        np.abs(cdf[offset_indices] - cdf[0]),
        low,
        high,
        weights.sum(),
        low + shifted_mean,
        np.sum(weights * (shifted_values - shifted_mean) ** 2),
    )
    result = pa.table(
        [*points.select(key_cols).take(offset_indices).columns, *segment_stats],
        names=[*key_cols, *_SEGMENT_COLUMNS],
    )
    has_baseline = not result["is_batch"][0].as_py()
    return result.slice(1 if has_baseline else len(result))


def compute_distances(
    baseline: DataFrame,
    current: DataFrame,
    batch_cols: Sequence[str] = (),
    keys: Sequence[str] = ("column_name",),
) -> DataFrame:
    """Compute both distances per batch and column from materialized value counts.

    Only columns with numeric values on both sides are compared. Returns ``ks_statistic``,
    ``wasserstein``, and ``wasserstein_score``, which is the Wasserstein distance normalized by the
    baseline standard deviation.
    """
    group_keys = [*keys, *batch_cols]
    cdf_keys = [*group_keys, "is_batch"]
    combined_df = baseline.withColumn("is_batch", F.lit(False)).unionByName(
        current.withColumn("is_batch", F.lit(True)), allowMissingColumns=True
    )
    numeric_df = combined_df.filter("number_value IS NOT NULL").selectExpr(
        *cdf_keys, "number_value", "row_count"
    )
    points_df = with_bounded_slices(numeric_df, [*keys, "number_value"])
    output_types = dict(points_df.selectExpr(*cdf_keys, SLICE).dtypes) | dict.fromkeys(
        _SEGMENT_COLUMNS, "double"
    )
    segments_df = (
        points_df.unionByName(
            _entries(points_df, keys, cdf_keys), allowMissingColumns=True
        )
        .groupBy(*keys, SLICE)
        .applyInArrow(
            lambda table: _compare_slice(table, batch_cols),
            build_ddl_schema(output_types),
        )
    )
    window = f"PARTITION BY {', '.join(group_keys)}"
    return (
        segments_df.selectExpr(
            "*",
            f"entry_gap * coalesce(low - lag(high) OVER ({window} ORDER BY {SLICE}), 0) AS area_before",
            f"base_mean - sum(base_share * base_mean) OVER ({window}) / sum(base_share) OVER ({window}) AS off_centre",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("max(greatest(largest_gap, entry_gap)) AS ks_statistic"),
            F.expr("sum(area_before + area) AS wasserstein"),
            F.expr(
                "sqrt(sum(base_scatter + base_share * off_centre * off_centre)) AS deviation"
            ),
        )
        .selectExpr(
            "* EXCEPT (deviation)",
            f"wasserstein / greatest(deviation, {MIN_STDDEV}D) AS wasserstein_score",
        )
    )
