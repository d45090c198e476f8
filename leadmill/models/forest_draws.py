"""Bootstrap and feature sampling for random forests.

Uses Spark's random number generators, so a given seed produces the same samples as ``RandomForestClassifier``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from leadmill.session import create_local_df

_SAMPLING_BATCH_SIZE = 500_000


def with_bootstrap_counts(examples: DataFrame, trees: int, seed: int) -> DataFrame:
    """Append a ``copies`` column with the number of times the row occurs in each tree's bootstrap sample.

    MLlib's sampler has no Python interface, so it is called in the JVM and its two fields are read as columns.
    """
    spark = examples.sparkSession
    scala = spark._jvm.scala
    jvm = spark._jvm.org.apache.spark
    sampler = jvm.ml.tree.impl.BaggedPoint
    encoders = jvm.sql.catalyst.encoders
    scala_none = scala.Option.empty()
    default_weight_fn = getattr(sampler, "convertToBaggedRDD$default$5")()
    bagged_rdd = sampler.convertToBaggedRDD(
        examples._jdf.rdd(), 1.0, trees, True, default_weight_fn, seed
    )
    columns = {
        "datum": jvm.sql.Encoders.row(examples._jdf.schema()),
        "subsampleCounts": spark._jsparkSession.implicits().newIntArrayEncoder(),
    }
    field_cls, product_cls = (
        getattr(encoders, f"AgnosticEncoders${name}")
        for name in ("EncoderField", "ProductEncoder")
    )
    fields = [
        field_cls(
            *column, False, jvm.sql.types.Metadata.empty(), scala_none, scala_none
        )
        for column in columns.items()
    ]
    encoder = product_cls(
        bagged_rdd.elementClassTag(), spark._jvm.PythonUtils.toSeq(fields), scala_none
    )
    bagged_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )
    return bagged_df.selectExpr("datum.*", "subsampleCounts AS copies")


def slots_to_try(
    spark: SparkSession, slots: int, seed: int, skipped: int, nodes: int
) -> np.ndarray:
    """Return a reservoir sample of ``ceil(sqrt(slots))`` slot indices for each of the next ``nodes`` nodes."""
    sample_size = math.ceil(math.sqrt(slots))
    reservoirs = np.tile(np.arange(sample_size), (nodes, 1))
    if sample_size == slots:
        return reservoirs
    java = spark._jvm.java.util
    seeds = json.loads(
        java.Arrays.toString(java.Random(seed).longs(skipped + nodes).toArray())
    )[skipped:]
    remaining_df = create_local_df(
        spark, [(slot,) for slot in range(sample_size, slots)], "slot int"
    )
    for batch in batched(range(nodes), max(_SAMPLING_BATCH_SIZE // slots, 1)):
        draws = remaining_df.selectExpr(
            f"array({', '.join(f'rand({seeds[node]}L)' for node in batch)}) AS draws"
        ).toArrow()
        uniform = draws[0].combine_chunks().flatten().to_numpy().reshape(-1, len(batch))
        positions = (uniform * np.arange(sample_size + 1, slots + 1)[:, None]).astype(
            int
        )
        step, node = np.nonzero(positions < sample_size)
        # If several slots map to the same reservoir position, keep the last one, which has the highest index.
        np.maximum.at(
            reservoirs, (batch[0] + node, positions[step, node]), sample_size + step
        )
    return reservoirs


def get_tree_sampling_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return tree IDs in Scala map iteration order, the order in which they are queued for feature sampling."""
    keys = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(trees), 0)
    ).keysIterator()
    return json.loads(keys.mkString("[", ",", "]"))
