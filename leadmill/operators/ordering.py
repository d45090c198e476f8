"""Skew-resistant row numbers and running totals.

A window partitioned only by model or column would sort all of that group's rows on one executor.
Instead, rows are range-partitioned into slices of roughly equal size, regardless of group skew.
Windows run within each slice, and a small table of slice totals provides the offsets between slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.session import freeze

SLICE = "_slice"
ROWS_PER_SLICE = 500_000

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``SLICE``, a range partition ID that is non-decreasing in ``order_by`` and equal for tied rows.

    Range boundaries are sampled, so call ``freeze`` on the result before using it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())


def with_bounded_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a stable ``SLICE`` column, with roughly ``ROWS_PER_SLICE`` rows per slice.

    The input must be materialized with ``freeze``. Use this when a task must hold its slice in memory.
    """
    num_slices = math.ceil(df.count() / ROWS_PER_SLICE)
    if num_slices <= 1:
        return df.withColumn(SLICE, F.lit(0))
    return freeze(
        df.repartitionByRange(num_slices, *order_by).withColumn(
            SLICE, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: str, weights: Sequence[str]
) -> DataFrame:
    """Add a running total and a group total for each weight column. Group keys must not be null.

    ``<weight>_upto`` sums the current row, its ties and all preceding rows of the group by ``order_by``.
    ``<weight>_total`` sums the whole group.
    """
    sliced_df = freeze(with_range_slices(df, [*group_cols, order_by]))
    join_keys = [*group_cols, SLICE]
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    offset_window = f"{group_window} ORDER BY {SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        sliced_df.groupBy(*join_keys)
        .agg(*[F.expr(f"sum({weight}) AS {weight}") for weight in weights])
        .selectExpr(
            *join_keys,
            *[
                f"coalesce(sum({weight}) OVER ({offset_window}), 0) AS {weight}_offset"
                for weight in weights
            ],
            *[
                f"sum({weight}) OVER ({group_window}) AS {weight}_total"
                for weight in weights
            ],
        )
    )
    slice_window = f"{group_window}, {SLICE} ORDER BY {order_by}"
    sums = [
        f"{weight}_offset + sum({weight}) OVER ({slice_window}) AS {weight}_upto"
        for weight in weights
    ]
    return (
        sliced_df.join(offsets_df, join_keys)
        .selectExpr("*", *sums)
        .drop(*[f"{weight}_offset" for weight in weights])
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number by ``order_by``. Rows are materialized, so the numbering is stable.

    Ties are broken by source partition ID, which spreads even a large group of duplicates
    across many tasks. Only one count per partition is collected to the driver.
    """
    sorted_df = freeze(
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .selectExpr("* EXCEPT (_origin)", "monotonically_increasing_id() AS _place")
    )
    partition_id_expr = f"int(shiftright(_place, {_ROW_BITS}))"
    partition_sizes = [0] * sorted_df.rdd.getNumPartitions()
    if len(partition_sizes) > 1:
        for partition_id, size in (
            sorted_df.groupBy(F.expr(partition_id_expr)).count().collect()
        ):
            partition_sizes[partition_id] = size
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sizes, initial=0)
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_place)",
        f"array({offsets})[{partition_id_expr}] + (_place & {2**_ROW_BITS - 1}L) AS {output_col}",
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows per group by the SQL expression ``order_by``, ranked from 1.

    Spark limits each map task's output to ``count`` rows per group before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups stay cheap.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {count}"
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row per group by the SQL expression ``order_by``."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")
