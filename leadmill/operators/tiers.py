"""Build lead tiers and sales call lists from conversion probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.columns import LABEL_COLUMN
from leadmill.functions.sql import round_score, number
from leadmill.operators.ordering import top_per_group
from leadmill.session import create_local_df

TIERS = ("High", "Medium", "Low")
HIGH_THRESHOLD = 0.7
MEDIUM_THRESHOLD = 0.4


def with_tier(
    scored_df: DataFrame,
    high: float = HIGH_THRESHOLD,
    medium: float = MEDIUM_THRESHOLD,
    column: str = "probability",
) -> DataFrame:
    """Add ``tier``: 'High' if the probability is at least ``high``, 'Medium' if at least ``medium``, else 'Low'."""
    if not 0 <= medium <= high <= 1:
        raise ValueError(
            f"Tier cut-offs must satisfy 0 <= medium <= high <= 1, got {medium} and {high}"
        )
    tier_expr = f"""CASE WHEN {column} >= {number(high)} THEN 'High'
                    WHEN {column} >= {number(medium)} THEN 'Medium'
                    ELSE 'Low' END"""
    return scored_df.withColumn("tier", F.expr(tier_expr))


def conversion_by_tier(tiered_df: DataFrame) -> DataFrame:
    """Compute actual and predicted conversion rates of labeled leads per tier, including empty tiers."""
    tier_stats_df = tiered_df.groupBy("tier").agg(
        F.expr("count(*) AS lead_count"),
        F.expr(f"count_if({LABEL_COLUMN} = 1) AS converted_count"),
        F.expr(f"avg({LABEL_COLUMN}) AS conversion_rate"),
        F.expr("avg(probability) AS mean_probability"),
    )
    all_tiers_df = create_local_df(
        tiered_df.sparkSession, [(tier,) for tier in TIERS], "tier string"
    )
    return all_tiers_df.join(tier_stats_df, "tier", "left").fillna(
        0, ["lead_count", "converted_count"]
    )


def build_call_list(
    scored_df: DataFrame, group_col: str, top_n: int, tiebreaker: str
) -> DataFrame:
    """Return the ``top_n`` leads per group by probability, ranked from 1 in ``<group_col>_rank``."""
    order_by = f"{round_score('probability')} DESC, {tiebreaker}"
    return top_per_group(scored_df, [group_col], order_by, top_n, f"{group_col}_rank")


def best_lead_per_prospect(scored_df: DataFrame) -> DataFrame:
    """Return each prospect's highest probability and its lead, breaking ties by lowest lead number.

    Rows are pre-aggregated per lead, which spreads a skewed prospect with many leads across all tasks.
    """
    sort_key = (
        f"struct(-{round_score('probability')}, isnull(lead_number), lead_number)"
    )
    return (
        scored_df.filter("prospect_id IS NOT NULL")
        .groupBy("prospect_id", "lead_number")
        .agg(F.expr("count(*) AS row_count"), F.expr("max(probability) AS probability"))
        .groupBy("prospect_id")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(lead_number) AS lead_count"),
            F.expr("max(probability) AS best_probability"),
            F.expr(f"min({sort_key}).lead_number AS best_lead_number"),
        )
    )
