"""Vectorized batch scoring for tree ensembles.

MLlib traverses linked nodes one row at a time, searching the row's sparse vector at each node. This module stores
the nodes in flat arrays and traverses each tree for all rows in a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.encoding import vector_entries
from leadmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of cells (rows x slots) to densify per chunk.
_CELLS = 400_000


class _FlatTrees(NamedTuple):
    """A tree ensemble stored as flat arrays.

    Node n branches to ``children[2 * n + 1]`` if the value in slot ``asked[entry[n]]`` exceeds ``limit[n]``, and to
    ``children[2 * n]`` otherwise. Leaves point to themselves.
    """

    roots: np.ndarray
    depth: int
    asked: np.ndarray
    entry: np.ndarray
    limit: np.ndarray
    children: np.ndarray
    value: np.ndarray


def broadcast_trees(spark: SparkSession, nodes: pd.DataFrame, depth: int) -> Broadcast:
    """Flatten and broadcast a tree model's ``nodes``. The broadcast size is bounded by tree count and depth."""
    positions = np.arange(len(nodes))
    roots = positions - nodes["id"].to_numpy()
    split_values = np.array(
        [split[0] if len(split) else 0.0 for split in nodes["test"]]
    )
    is_indicator = nodes["is_categorical"].to_numpy()
    children = nodes[["left", "right"]].to_numpy()
    children = np.where(children < 0, positions[:, None], children + roots[:, None])
    # An indicator split stores the value that goes left, so swap the children when that value is 1.
    children = np.where(
        (is_indicator & (split_values == 1))[:, None], children[:, ::-1], children
    )
    slots, inverse = np.unique(nodes["entry"], return_inverse=True)
    thresholds = np.where(is_indicator, 0.5, split_values)
    trees = _FlatTrees(
        np.unique(roots),
        depth,
        slots,
        inverse,
        thresholds,
        children.ravel(),
        nodes["value"].to_numpy(),
    )
    return spark.sparkContext.broadcast(tuple(trees))


def _leaf_values(
    trees: _FlatTrees, slots: pa.ListArray, values: pa.ListArray
) -> np.ndarray:
    """Return the predicted leaf values for a batch of sparse vectors, with shape (trees, rows)."""
    width = len(trees.asked) + 1
    chunk_size = max(_CELLS // width, 1)
    predictions = np.empty((len(trees.roots), len(slots)))
    for start in range(0, len(slots), chunk_size):
        chunk = slice(start, start + chunk_size)
        active_slots = slots[chunk].flatten().to_numpy()
        offsets = np.arange(len(slots[chunk])) * width
        # Slots not used by any split are written to a scratch cell at the end of each row.
        columns = np.where(
            np.isin(active_slots, trees.asked),
            np.searchsorted(trees.asked, active_slots),
            width - 1,
        )
        dense = np.zeros(len(offsets) * width)
        dense[offsets.repeat(slots[chunk].value_lengths().to_numpy()) + columns] = (
            values[chunk].flatten().to_numpy()
        )
        for tree_id, root in enumerate(trees.roots):
            node_ids = root
            for _ in range(trees.depth):
                exceeds_threshold = dense.take(
                    offsets + trees.entry.take(node_ids)
                ) > trees.limit.take(node_ids)
                node_ids = trees.children.take(2 * node_ids + exceeds_threshold)
            predictions[tree_id, chunk] = trees.value.take(node_ids)
    return predictions


def leaf_sum(shared: Broadcast, slots: Column, values: Column) -> Column:
    """Sum the predicted leaf values across all trees for the sparse vector given by ``slots`` and ``values``."""

    @F.arrow_udf("double")
    def sum_leaf_values(slots: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(sum(_leaf_values(_FlatTrees(*shared.value), slots, values)))

    return sum_leaf_values(slots, values)


def staged_losses(shared: Broadcast, examples: DataFrame) -> list[float]:
    """Compute the mean log loss on ``label`` and ``features`` after each tree. Leaf values must sum to log-odds."""

    def sum_batch_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = 1 - 2 * batch["label"].to_numpy()
            staged_log_odds = accumulate(
                _leaf_values(_FlatTrees(*shared.value), batch["slots"], batch["values"])
            )
            losses = [
                np.logaddexp(0, signs * log_odds).sum() for log_odds in staged_log_odds
            ]
            yield pa.record_batch(
                {
                    "tree": np.arange(len(losses)),
                    "loss": losses,
                    "n": [len(batch)] * len(losses),
                }
            )

    entries_df = examples.select("label", *vector_entries("features"))
    batch_losses_df = entries_df.mapInArrow(
        sum_batch_losses, "tree long, loss double, n long"
    )
    return [
        loss
        for _, loss in sorted(
            batch_losses_df.groupBy("tree").agg(F.expr("sum(loss) / sum(n)")).collect()
        )
    ]
