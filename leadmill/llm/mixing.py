"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are randomly ordered and split into blocks, and the output is a sequence of slots
holding one block each. Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and is
due before slot ``ceil((k + 1) / w)``. Each slot is assigned the released block with the earliest deadline, so
after any ``t`` slots each source is less than one block away from ``w * t``.

With integer weights the schedule is periodic, with a period equal to their sum. Only one period is computed,
and each document's slot is derived from it arithmetically, using only DataFrame and SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.llm.frames import constant, create_literal_df, get_shuffle_partitions

# Weights are quantised to multiples of 1 / RESOLUTION, which bounds the period and the broadcast table sizes.
RESOLUTION = 10_000
_BUCKETS_PER_PARTITION = 8

_PLACEMENT = (
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
)

_EARLIEST_DEADLINE_FIRST = """
    aggregate(
        sequence(0, period - 1),
        named_struct('served', transform(quotas, quota -> 0L), 'turns', CAST(array() AS ARRAY<INT>)),
        (state, slot) -> transform(
            array(array_min(transform(state.served, (served, lane) -> if(
                served * period DIV quotas[lane] <= slot,
                named_struct('deadline', ((served + 1) * period + quotas[lane] - 1) DIV quotas[lane], 'lane', lane),
                NULL
            ))).lane),
            winner -> named_struct(
                'served', transform(state.served, (served, lane) -> served + int(lane = winner)),
                'turns', concat(state.turns, array(winner))
            )
        )[0],
        state -> state.turns
    )"""


@dataclass(frozen=True)
class Mixture:
    """Relative weights by source name (None is the null source). All unlisted sources share the ``others`` weight."""

    weights: Mapping[str | None, float]
    others: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.others)
        ):
            raise ValueError("Weights must be finite and not negative")


def compute_temperature_mixture(documents: DataFrame, exponent: float = 0.7) -> Mixture:
    """Weight each source by its document count raised to ``exponent``: 1 is proportional and 0 is uniform.

    Sources below ``1 / RESOLUTION`` of the total weight are pooled into ``others``, so at most ``RESOLUTION`` names
    are collected to the driver. If the pool is still below that threshold, the lowest-weight named source is
    merged into it.
    """
    counts_df = documents.groupBy(
        F.col("source").cast("string").alias("source")
    ).count()
    weights_df = counts_df.select(
        "source", F.pow("count", F.lit(exponent)).alias("weight")
    )
    total_weight, num_sources = weights_df.agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)), F.count("*")
    ).first()
    named_weights = dict(
        weights_df.filter(F.col("weight") >= total_weight / RESOLUTION).collect()
    )
    if len(named_weights) == num_sources:
        return Mixture(named_weights)
    pooled_weight = total_weight - math.fsum(named_weights.values())
    if pooled_weight < total_weight / RESOLUTION:
        pooled_weight += named_weights.pop(
            min(named_weights, key=lambda source: (named_weights[source], source or ""))
        )
    return Mixture(named_weights, pooled_weight)


def pfair_period(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Compute one period of the Pfair schedule, with one row per ``slot``.

    ``lane`` is an index into ``quotas``, and ``turn`` is the slot's zero-based rank within its lane.
    Deadline ties are broken by the lowest lane index.
    """
    params_df = spark.range(1, numPartitions=1).select(
        constant(list(quotas), "array<long>").alias("quotas"),
        F.lit(sum(quotas)).cast("long").alias("period"),
    )
    schedule_df = params_df.select(
        F.posexplode(F.expr(_EARLIEST_DEADLINE_FIRST)).alias("slot", "lane")
    )
    return schedule_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("lane").orderBy("slot")) - 1
    )


def _rank_within_lanes(df: DataFrame, seed: int) -> DataFrame:
    """Assign each row a zero-based rank within its lane, in a seeded random order.

    Rows are ranked within hash-range buckets, then offset by the cumulative count of preceding buckets. This
    avoids sorting a whole lane in one task, and the ranks do not depend on the number of buckets.
    """
    bucket_bits = (
        get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_PARTITION
    ).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), "document.doc_id")
    bucketed_df = df.withColumns(
        {"draw": sort_hash, "bucket": F.shiftright(sort_hash, 64 - bucket_bits)}
    )
    lane_window = Window.partitionBy("lane").orderBy("bucket")
    offsets_df = (
        bucketed_df.groupBy("lane", "bucket")
        .count()
        .select(
            "lane",
            "bucket",
            (F.sum("count").over(lane_window) - F.col("count")).alias("offset"),
        )
    )
    bucket_window = Window.partitionBy("lane", "bucket").orderBy("draw", "tie_break")
    rank = F.col("offset") + F.row_number().over(bucket_window) - 1
    return bucketed_df.join(offsets_df, ["lane", "bucket"]).select(
        "document", "lane", rank.alias("rank")
    )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    block_documents: int = 4,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents by their ``source`` column into a training order that follows the mixture weights.

    The schedule has ``slots`` blocks. By default it runs to the deadline by which every document is scheduled
    at least once, so none are dropped. An exhausted source restarts in its next ``epoch``.

    Returns one row per placement, with ``position`` (zero-based and contiguous), ``slot``, the source's ``block``
    index, its ``release`` and ``deadline``, ``epoch`` and ``target_weight``. An unscheduled document (zero weight
    or too few slots) gets one row with nulls in these columns. Weights are renormalised over non-empty sources.
    Null is treated as a regular source, duplicate rows count as separate documents, and empty input returns no
    rows. ``text`` is optional and only breaks ties between rows with duplicate or null ids.
    """
    spark = documents.sparkSession
    names = sorted(mixture.weights, key=lambda name: (name is None, name))
    weights = [*(mixture.weights[name] for name in names), mixture.others]
    lane_lookup_df = create_literal_df(
        spark, enumerate(names), "named_lane int, name string"
    )
    tie_break = F.xxhash64("document.text") if "text" in documents.columns else F.lit(0)
    assigned_df = (
        documents.drop(*_PLACEMENT)
        .select(F.struct("*").alias("document"))
        .join(
            F.broadcast(lane_lookup_df),
            F.col("document.source").cast("string").eqNullSafe(F.col("name")),
            "left",
        )
        .select(
            "document",
            F.coalesce("named_lane", F.lit(len(names))).alias("lane"),
            tie_break.alias("tie_break"),
        )
    )

    sizes = {
        lane: size
        for lane, size in sorted(assigned_df.groupBy("lane").count().collect())
        if weights[lane] > 0
    }
    total_weight = math.fsum(weights[lane] for lane in sizes)
    quantised_weights = [
        max(1, round(RESOLUTION * weights[lane] / total_weight)) for lane in sizes
    ] or [1]
    divisor = math.gcd(*quantised_weights)
    quotas = [weight // divisor for weight in quantised_weights]
    period = sum(quotas)
    if slots is None:
        block_counts = [-(-size // block_documents) for size in sizes.values()]
        slots = max(
            (
                -(-count * period // quota)
                for count, quota in zip(block_counts, quotas, strict=False)
            ),
            default=0,
        )

    lane_rows = [
        (lane, index, size, quotas[index])
        for index, (lane, size) in enumerate(sizes.items())
    ]
    slots_by_lane = pfair_period(spark, quotas).groupBy(F.col("lane").alias("index"))
    schedule_df = (
        create_literal_df(
            spark, lane_rows, "lane int, index int, size long, quota long"
        )
        .join(
            slots_by_lane.agg(F.expr("sort_array(collect_list(slot)) AS turns")),
            "index",
        )
        .selectExpr(
            "* EXCEPT (index)",
            f"({slots // period}L * quota + size(filter(turns, slot -> slot < {slots % period})))"
            f" * {block_documents} AS places",
        )
    )
    return (
        _rank_within_lanes(assigned_df, seed)
        .join(F.broadcast(schedule_df), "lane", "left")
        .withColumn(
            "epoch",
            F.expr(
                "explode_outer(if(rank < places, sequence(0L, (places - 1 - rank) DIV size), NULL))"
            ),
        )
        .withColumn("place", F.expr("epoch * size + rank"))
        .withColumn("block", F.expr(f"place DIV {block_documents}"))
        .withColumn(
            "slot", F.expr(f"block DIV quota * {period} + turns[int(block % quota)]")
        )
        .selectExpr(
            "document.*",
            f"slot * {block_documents} + place % {block_documents} AS position",
            "slot",
            "block",
            f"block * {period} DIV quota AS release",
            f"((block + 1) * {period} + quota - 1) DIV quota AS deadline",
            "epoch",
            f"if(epoch IS NULL, NULL, quota / {period}) AS target_weight",
        )
    )
