"""Gradient boosting with log loss (Friedman, 2001), using one Spark aggregation per tree level.

Fits the same model as MLlib's ``GBTClassifier`` and returns it as an MLlib model. MLlib stores four bytes for
every slot of every row, including zeros, and scans them all at every level. This implementation bins each row into
a few words and aggregates only the smaller child of a split, deriving its sibling by histogram subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from leadmill.models.binning import (
    BitField,
    Tree,
    build_binned_blocks,
    assign_leaves,
    fit_bit_fields,
    passing_bits,
    sums_by_test,
    task_count,
    word_cardinalities,
)
from leadmill.models.saved_trees import LEAF_SPLIT_FIELDS, to_mllib_model
from leadmill.operators.encoding import FeatureSlots
from leadmill.session import get_shared_dir, register_pickle_by_value

register_pickle_by_value(__name__)

# Predictions from small leaves are not regularized, so enforce a minimum leaf size instead.
SMALLEST_LEAF = 20

_FEWEST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 10_000_000
_SUMS_PER_MERGE = 64
_TREES_PER_CHECKPOINT = 20

# Small enough for a block's intermediate arrays to fit in the CPU cache.
_BLOCK_ROWS = 125_000

# Packed words, labels and margins for a block of rows. A margin is half the log-odds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Computes a tree's regression targets from labels and margins.
Targets = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _init_blocks(binned: tuple[np.ndarray, np.ndarray]) -> Iterator[Block]:
    words, labels = binned
    for start in range(0, len(labels), _BLOCK_ROWS):
        row_slice = slice(start, start + _BLOCK_ROWS)
        yield words[:, row_slice].copy(), labels[row_slice], np.zeros(
            len(labels[row_slice])
        )


def _route_to_leaves(
    tree: Tree, leaves: Sequence[int], fields: Sequence[BitField], words: np.ndarray
) -> np.ndarray:
    return assign_leaves(
        tree,
        leaves,
        partial(passing_bits, words, fields),
        np.ones(words.shape[1], bool),
    )


def _add_tree(
    tree: Tree, weight: float, fields: Sequence[BitField], block: Block
) -> Block:
    words, labels, margins = block
    updates = np.array([0, *(total / count * weight for count, total in tree.nodes)])
    return (
        words,
        labels,
        margins
        + updates.take(_route_to_leaves(tree, range(len(tree.nodes)), fields, words)),
    )


def _label_targets(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the labels as regression targets for the first tree."""
    return labels.astype(margins.dtype)


def _residuals(row_count: int, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the loss, quantized so that any sum of ``row_count`` values is exact.

    This makes the trees independent of partitioning and task completion order.
    """
    scale = 2.0 ** (53 - (4 * row_count).bit_length())
    return np.rint(4 * scale * labels / (1 + np.exp(2 * labels * margins))) / scale


def _aggregate_leaf_stats(
    tree: Tree,
    leaves: Sequence[int],
    fields: Sequence[BitField],
    targets: Targets,
    blocks: Iterable[Block],
) -> list[np.ndarray]:
    """Aggregate one partition's row counts and target sums into an array indexed by (leaf, statistic, test)."""
    # Store the count in the real part and the target sum in the imaginary part, so one addition updates both.
    histograms = [
        np.zeros((len(leaves), size), complex) for size in word_cardinalities(fields)
    ]
    for block in blocks:
        leaf_index = np.intp(0)
        if tree.splits:
            leaf_ids = _route_to_leaves(tree, leaves, fields, block[0])
            rows = np.flatnonzero(leaf_ids > 0)
            block, leaf_index = [
                column.take(rows, -1) for column in block
            ], leaf_ids.take(rows).astype(np.intp) - 1
        words, labels, margins = block
        row_stats = np.ones(len(labels), complex)
        row_stats.imag = targets(labels, margins)
        for word, histogram in zip(words, histograms, strict=True):
            np.add.at(
                histogram.ravel(), leaf_index * histogram.shape[1] + word, row_stats
            )
    split_stats = sums_by_test(histograms, fields)
    return [np.stack([split_stats.real, split_stats.imag], axis=1)]


def _split_gains(stats: np.ndarray, is_categorical: np.ndarray) -> np.ndarray:
    """Return the variance reduction for each candidate split, or 0 if either child would be too small."""
    passing, parent = stats[:, :-1], stats[:, -1:]
    failing = parent - passing
    with np.errstate(divide="ignore", invalid="ignore"):
        # Put the child with the lower mean first, so categorical slots that split the rows identically tie exactly.
        swapped = is_categorical & (failing[1] / failing[0] <= passing[1] / passing[0])
        nodes = (
            parent,
            np.where(swapped, failing, passing),
            np.where(swapped, passing, failing),
        )
        # Squared targets cancel out of the gain, so each can be replaced with 1.
        impurity, left, right = (
            count / parent[0] * ((count - total**2 / count) / count)
            for count, total in nodes
        )
    return np.where(
        np.minimum(passing[0], failing[0]) >= SMALLEST_LEAF, impurity - left - right, 0
    )


def _grow_tree(
    blocks: RDD, fields: Sequence[BitField], targets: Targets, depth: int
) -> Tree:
    """Fit a tree level by level, storing (row count, target sum) per node. Ties go to the first candidate split."""
    tests = [
        (index, test)
        for index, field in enumerate(fields)
        for test in range(field.tests)
    ]
    is_categorical = np.array(
        [fields[index].thresholds is None for index, _ in tests], bool
    )
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE))
    )
    tree = Tree([], {})

    def collect_stats(leaves: list[int]) -> dict[int, np.ndarray]:
        partition_stats = blocks.mapPartitions(
            partial(_aggregate_leaf_stats, tree, leaves, fields, targets)
        )
        return dict(
            zip(leaves, partition_stats.treeReduce(np.add, reduce_depth), strict=True)
        )

    frontier = collect_stats([0])
    tree.nodes.append(tuple(frontier[0][:, -1].tolist()))
    for level in range(1, depth + 1):
        siblings = {}
        for node, stats in frontier.items():
            gains = _split_gains(stats, is_categorical)
            if gains.max(initial=0) > 0:
                best, child = gains.argmax(), len(tree.nodes)
                tree.splits[node] = (*tests[best], child, float(gains[best]))
                tree.nodes.extend(
                    tuple(side.tolist())
                    for side in (stats[:, best], stats[:, -1] - stats[:, best])
                )
                smaller, larger = sorted((child, child + 1), key=tree.nodes.__getitem__)
                siblings[smaller] = (larger, stats)
        if level == depth or not siblings:
            break
        frontier = collect_stats(list(siblings))
        frontier |= {
            larger: parent_stats - frontier[smaller]
            for smaller, (larger, parent_stats) in siblings.items()
        }
    return tree


def _to_mllib_nodes(tree: Tree, fields: Sequence[BitField]) -> Iterator[tuple]:
    """Yield nodes in MLlib's persistence format.

    Node variances are not tracked and are written as NaN. Neither scoring nor feature importance uses them.
    """
    for node, (count, total) in enumerate(tree.nodes):
        split_data = LEAF_SPLIT_FIELDS
        if node in tree.splits:
            index, test, child, gain = tree.splits[node]
            slot = fields[index].first_slot
            bin_edges = fields[index].thresholds
            split_data = (
                gain,
                child,
                child + 1,
                (
                    (slot + test, [1.0], 2)
                    if bin_edges is None
                    else (slot, [bin_edges[test]], -1)
                ),
            )
        yield node, total / count, math.nan, [count, total, math.nan], int(
            count
        ), *split_data


def fit_boosted_trees(
    examples: DataFrame,
    row_count: int,
    features: Sequence[FeatureSlots],
    trees: int,
    depth: int,
    learning_rate: float,
    seed: int,
) -> GBTClassificationModel:
    """Fit a gradient-boosted tree classifier without row subsampling.

    The first tree is fitted to the labels with weight 1, and each subsequent tree to the residuals.
    """
    if trees < 1 or depth < 0 or not 0 < learning_rate <= 1:
        raise ValueError(
            "Boosting needs a tree or more, a depth of 0 or more, and a learning rate above 0 and up to 1"
        )
    spark = examples.sparkSession
    get_shared_dir(spark)
    num_partitions = task_count(
        spark, row_count, _FEWEST_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
    )
    fields = fit_bit_fields(examples, row_count, features, seed)
    prev_blocks = build_binned_blocks(examples, fields, num_partitions)
    blocks = prev_blocks.flatMap(_init_blocks)
    weighted_trees = []
    try:
        for tree_id in range(trees):
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if tree_id and tree_id % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            if prev_blocks.isCheckpointed():
                # Reading the checkpoint rebalances the blocks, in case other jobs left them on only a few executors.
                prev_blocks.unpersist()
            targets, weight = (
                (partial(_residuals, row_count), learning_rate)
                if tree_id
                else (_label_targets, 1.0)
            )
            tree = _grow_tree(blocks, fields, targets, depth)
            weighted_trees.append((tree, weight))
            prev_blocks.unpersist()
            prev_blocks, blocks = blocks, blocks.map(
                partial(_add_tree, tree, weight, fields)
            )
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()
    params = {
        "maxIter": trees,
        "maxDepth": depth,
        "stepSize": float(learning_rate),
        "seed": seed,
    }
    ensemble = [
        (_to_mllib_nodes(tree, fields), weight) for tree, weight in weighted_trees
    ]
    num_slots = sum(field.tests if field.thresholds is None else 1 for field in fields)
    return to_mllib_model(
        spark,
        GBTClassificationModel,
        ensemble,
        num_slots,
        params | {"minInstancesPerNode": SMALLEST_LEAF},
    )
