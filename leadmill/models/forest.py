"""Random forest training (Breiman, 2001), using one Spark aggregation per level across all trees.

Fits the same model as MLlib's ``RandomForestClassifier`` and returns it as an MLlib model. For each row, MLlib stores
four bytes per slot and eight per tree, and traverses every tree at every level. This implementation stores a few
bytes of binned features plus one byte per tree, and aggregates only the smaller child of a split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from leadmill.models.binning import (
    BitField,
    Tree,
    build_binned_blocks,
    assign_leaves,
    fit_bit_fields,
    passing_bits,
    threshold_sample_fraction,
    sums_by_test,
    task_count,
    word_cardinalities,
)
from leadmill.models.forest_draws import (
    get_tree_sampling_order,
    slots_to_try,
    with_bootstrap_counts,
)
from leadmill.models.saved_trees import LEAF_SPLIT_FIELDS, to_mllib_model
from leadmill.operators.encoding import FeatureSlots
from leadmill.session import run_concurrently, register_pickle_by_value

register_pickle_by_value(__name__)

SMALLEST_LEAF = 5

_FEWEST_ROWS_PER_TASK = 40_000
_MOST_ROWS_PER_TASK = 1_500_000

# Keep words short, since each aggregated node needs a histogram entry for every value of every word.
_WORD_BITS = 8

# As in MLlib, feature subsets are sampled for groups of nodes, with at most this many candidate bins per group.
_GROUP_BINS = 1 << 24

# Packed words, labels and per-tree bootstrap counts for a block of rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maps a tree's node IDs to their sampled row counts, indexed by (class, test).
Counts = dict[int, np.ndarray]


def _test_counts_per_slot(fields: Sequence[BitField]) -> np.ndarray:
    """Return the number of candidate splits for each slot."""
    counts_by_field = (
        [1] * field.tests if field.thresholds is None else [field.tests]
        for field in fields
    )
    return np.concatenate(list(counts_by_field))


def _count(
    wanted: Mapping[int, tuple[Tree, Sequence[int]]],
    fields: Sequence[BitField],
    blocks: Iterable[Block],
) -> Iterator[tuple[int, Counts]]:
    """Aggregate one partition's class counts for the requested leaves of each tree."""
    cached_blocks = [
        (*block, cache(partial(passing_bits, block[0], fields))) for block in blocks
    ]
    for tree_id, (tree, leaves) in wanted.items():
        histograms = [
            np.zeros((len(leaves), 2, size)) for size in word_cardinalities(fields)
        ]
        for words, labels, bootstrap_counts, get_split_mask in cached_blocks:
            leaf_ids = assign_leaves(
                tree, leaves, get_split_mask, bootstrap_counts[tree_id] > 0
            )
            rows = np.flatnonzero(leaf_ids > 0)
            leaf_class_ids = (
                2 * leaf_ids.take(rows).astype(np.intp) - 2 + (labels.take(rows) > 0)
            )
            offsets = {
                size: leaf_class_ids * size for size in set(word_cardinalities(fields))
            }
            weights = bootstrap_counts[tree_id].take(rows).astype(float)
            for word, histogram in zip(words, histograms, strict=True):
                np.add.at(
                    histogram.ravel(),
                    offsets[histogram.shape[-1]] + word.take(rows),
                    weights,
                )
        yield tree_id, dict(zip(leaves, sums_by_test(histograms, fields), strict=True))


def _merge_counts(some: Counts, others: Counts) -> Counts:
    return some | {node: some.get(node, 0) + counts for node, counts in others.items()}


def _derive_sibling_counts(
    siblings: Mapping[int, Mapping[int, tuple[int, int]]],
    waiting: set[tuple[int, int]],
    counted: tuple[int, Counts],
) -> tuple[int, Counts]:
    """Compute each larger child's counts as parent minus sibling, and keep only the nodes in ``waiting``."""
    tree_id, counts = counted
    for smaller, (larger, parent) in siblings.get(tree_id, {}).items():
        counts[larger] = counts[parent] - counts[smaller]
    return tree_id, {
        node: stats for node, stats in counts.items() if (tree_id, node) in waiting
    }


def _gini(class_counts: Sequence) -> np.ndarray | float:
    """Compute Gini impurity from the negative and positive class counts."""
    negative, positive = (
        count / (class_counts[0] + class_counts[1]) for count in class_counts
    )
    return 1 - negative * negative - positive * positive


def _find_best_splits(
    tried: Mapping[int, Mapping[int, list[int]]],
    fields: Sequence[BitField],
    counted: tuple[int, Counts],
) -> Iterator[tuple[int, list[tuple]]]:
    """Yield a tree's best split per node as (node, test, gain, passing class counts, failing class counts).

    Nodes with no positive gain are omitted. Ties go to the first candidate split.
    """
    tree_id, counts = counted
    if tree_id not in tried:
        return
    nodes = list(tried[tree_id])
    slots = np.array(list(tried[tree_id].values()))
    slot_tests = _test_counts_per_slot(fields)
    widths = slot_tests[slots]
    node_indices = np.arange(len(nodes)).repeat(widths.sum(1))
    tests = np.arange(len(node_indices)) + (
        slot_tests.cumsum()[slots].ravel() - widths.cumsum()
    ).repeat(widths.ravel())
    stats = np.stack([counts[node] for node in nodes], axis=1)
    passing = stats[:, node_indices, tests]
    parent = stats[:, node_indices, -1]
    failing = parent - passing
    is_categorical = np.repeat(
        [field.thresholds is None for field in fields],
        [field.tests for field in fields],
    )
    swapped = is_categorical[tests] & (failing[1] <= passing[1])
    left = np.where(swapped, failing, passing)
    right = np.where(swapped, passing, failing)
    with np.errstate(invalid="ignore"):
        gains = (
            _gini(parent)
            - left.sum(0) / parent.sum(0) * _gini(left)
            - right.sum(0) / parent.sum(0) * _gini(right)
        )
    gains = np.where(np.minimum(left.sum(0), right.sum(0)) >= SMALLEST_LEAF, gains, 0)
    ranked = np.lexsort((-gains, node_indices))
    best = ranked[np.unique(node_indices, return_index=True)[1]]
    best = best[gains[best] > 0]
    best_splits = (
        np.take(nodes, node_indices[best]),
        tests[best],
        gains[best],
        passing.T[best],
        failing.T[best],
    )
    yield tree_id, list(zip(*(column.tolist() for column in best_splits), strict=True))


def _children(tree: Tree, fields: Sequence[BitField], node: int) -> tuple[int, int]:
    """Return a node's left and right children.

    In a categorical split, matching rows go left only if they contain fewer conversions than the other rows.
    """
    field, _, child, _ = tree.splits[node]
    swapped = (
        fields[field].thresholds is None
        and tree.nodes[child + 1][1] <= tree.nodes[child][1]
    )
    return (child + 1, child) if swapped else (child, child + 1)


def _grow_trees(
    spark: SparkSession,
    blocks: RDD,
    fields: Sequence[BitField],
    count: int,
    depth: int,
    seed: int,
) -> list[Tree]:
    """Fit trees that store sampled class counts per node, processing nodes in LIFO order.

    Candidate split statistics stay on the executors; only the best splits are collected to the driver.
    """
    tests = [
        (index, test)
        for index, field in enumerate(fields)
        for test in range(field.tests)
    ]
    bins = _test_counts_per_slot(fields) + 1
    num_partitions = min(blocks.getNumPartitions(), count)
    trees = [Tree([], {}) for _ in range(count)]

    def aggregate_counts(leaves: Mapping[int, Iterable[int]]) -> RDD:
        requested = {
            tree_id: (Tree([], dict(trees[tree_id].splits)), list(nodes))
            for tree_id, nodes in leaves.items()
        }
        return blocks.mapPartitions(partial(_count, requested, fields))

    counts = aggregate_counts(dict.fromkeys(range(count), [0])).reduceByKey(
        _merge_counts, num_partitions
    )
    for tree_id, class_counts in counts.mapValues(
        lambda by_node: tuple(by_node[0][:, -1].tolist())
    ).collect():
        trees[tree_id].nodes.append(class_counts)
    # Track the depth of each (tree, node) that has not yet been evaluated for a split.
    pending, rng_offset = {(tree_id, 0): 0 for tree_id in range(count) if depth}, 0
    while pending:
        # Sample feature subsets while the executors aggregate the counts.
        subsets, _ = run_concurrently(
            spark,
            partial(slots_to_try, spark, len(bins), seed, rng_offset, len(pending)),
            counts.count,
        )
        group_size = max(
            int(np.searchsorted(bins[subsets].sum(1).cumsum(), _GROUP_BINS, "right")), 1
        )
        # The first node that does not fit in the group also consumes a random seed.
        rng_offset += min(group_size + 1, len(pending))
        levels = dict(pending.popitem() for _ in range(group_size))
        candidate_slots = defaultdict(dict)
        siblings = defaultdict(dict)
        for (tree_id, node), slots in zip(
            levels, subsets[:group_size].tolist(), strict=True
        ):
            candidate_slots[tree_id][node] = slots
        best_splits = counts.flatMap(
            partial(_find_best_splits, candidate_slots, fields)
        ).collectAsMap()
        for tree_id in get_tree_sampling_order(spark, candidate_slots):
            tree = trees[tree_id]
            for node, test, gain, *child_counts in best_splits[tree_id]:
                tree.splits[node] = (*tests[test], len(tree.nodes), gain)
                tree.nodes.extend(map(tuple, child_counts))
                if (level := levels[tree_id, node] + 1) < depth:
                    children = _children(tree, fields, node)
                    pending |= {
                        (tree_id, child): level
                        for child in children
                        if all(tree.nodes[child])
                    }
                    (_, smaller), (_, larger) = sorted(
                        (sum(tree.nodes[child]), child) for child in children
                    )
                    siblings[tree_id][smaller] = (larger, node)
        merged = counts.union(aggregate_counts(siblings)).reduceByKey(
            _merge_counts, num_partitions
        )
        counts = merged.map(partial(_derive_sibling_counts, siblings, set(pending)))
    return trees


def _to_mllib_nodes(
    tree: Tree, fields: Sequence[BitField], node: int = 0, start_id: int = 0
) -> list[tuple]:
    """Convert a subtree to MLlib's persistence format, numbering nodes from ``start_id``.

    Sibling leaves that predict the same class are merged into one leaf.
    """
    counts = tree.nodes[node]
    node_data = (
        start_id,
        float(counts[1] > counts[0]),
        _gini(counts) if any(counts) else 0.0,
        list(counts),
        int(sum(counts)),
    )
    if node in tree.splits:
        index, test, child, gain = tree.splits[node]
        left_child, right_child = _children(tree, fields, node)
        left = _to_mllib_nodes(tree, fields, left_child, start_id + 1)
        right = _to_mllib_nodes(tree, fields, right_child, start_id + 1 + len(left))
        if len(left) + len(right) > 2 or left[0][1] != right[0][1]:
            slot = fields[index].first_slot
            bin_edges = fields[index].thresholds
            split = (
                (slot + test, [float(left_child == child)], 2)
                if bin_edges is None
                else (slot, [bin_edges[test]], -1)
            )
            return [(*node_data, gain, left[0][0], right[0][0], split), *left, *right]
    return [(*node_data, *LEAF_SPLIT_FIELDS)]


def fit_random_forest(
    examples: DataFrame,
    row_count: int,
    features: Sequence[FeatureSlots],
    trees: int,
    depth: int,
    seed: int,
) -> RandomForestClassificationModel:
    """Fit a random forest classifier using Gini impurity.

    Each tree uses a bootstrap sample of all rows, and each node considers a random sqrt(n) of the n feature slots.
    """
    if trees < 1 or depth < 0 or not features:
        raise ValueError(
            "A forest needs a tree or more, a depth of 0 or more, and a feature with values"
        )
    spark = examples.sparkSession
    num_partitions = task_count(
        spark, row_count, _FEWEST_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
    )
    fields = fit_bit_fields(
        examples,
        row_count,
        features,
        seed,
        threshold_sample_fraction(row_count) * row_count,
        _WORD_BITS,
    )
    blocks = build_binned_blocks(
        with_bootstrap_counts(examples, trees, seed), fields, num_partitions, ["copies"]
    )
    try:
        fitted_trees = _grow_trees(
            spark,
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER),
            fields,
            trees,
            depth,
            seed,
        )
    finally:
        blocks.unpersist()
    ensemble = [(_to_mllib_nodes(tree, fields), 1.0) for tree in fitted_trees]
    params = {
        "numTrees": trees,
        "maxDepth": depth,
        "featureSubsetStrategy": "sqrt",
        "seed": seed,
    }
    params["minInstancesPerNode"] = SMALLEST_LEAF
    return to_mllib_model(
        spark,
        RandomForestClassificationModel,
        ensemble,
        len(_test_counts_per_slot(fields)),
        params,
    )
