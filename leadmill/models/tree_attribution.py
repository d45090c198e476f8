"""Exact Shapley values for tree ensembles (Lundberg, Erion and Lee, 2018).

When a split feature is absent from a coalition, both branches are followed, weighted by their
fraction of the training rows. The one-hot slots of a categorical feature count as one player. A
Shapley value is the expected marginal contribution when every other player is included with the
same probability, integrated over that probability (Owen, 1972). For a tree, the contribution is a
polynomial of degree less than its depth, so Gauss-Legendre quadrature is exact with a few points.
A leaf's contribution depends only on which features satisfy the split conditions on its path, so
it is computed once per combination and then looked up for each lead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.models.attribution import Attributions
from leadmill.models.trees import TreeModel
from leadmill.session import freeze, register_pickle_by_value

register_pickle_by_value(__name__)


class Node(NamedTuple):
    """A tree node. Leaves set only ``value`` and ``size``.

    A row goes ``left`` if ``vector[entry]`` is at most ``test``, or is in ``test`` if that is a list of categories.
    """

    value: float
    size: float
    feature: int | None = None
    entry: int | None = None
    test: float | list[float] | None = None
    left: int | None = None
    right: int | None = None


def read_trees(model: TreeModel) -> list[dict[int, Node]]:
    """Return each tree as a dict keyed by node id, with leaf values scaled to sum to the model's score.

    The score is the probability for a forest and the log-odds for boosted trees.
    """
    tree_count = model.ensemble.getNumTrees
    weight = 1 / tree_count if model.kind == "forest" else 1
    slot_to_feature = [
        model.features.index(name)
        for name in model.preparation.encoder.entry_features()
    ]
    trees: list[dict[int, Node]] = [{} for _ in range(tree_count)]
    for node in model.nodes.itertuples():
        split = ()
        if node.left >= 0:
            split_value = list(node.test) if node.is_categorical else node.test[0]
            split = (
                slot_to_feature[node.entry],
                node.entry,
                split_value,
                node.left,
                node.right,
            )
        trees[node.tree][node.id] = Node(node.value * weight, node.size, *split)
    return trees


def _depth(tree: dict[int, Node], index: int = 0) -> int:
    node = tree[index]
    return (
        0
        if node.left is None
        else 1 + max(_depth(tree, node.left), _depth(tree, node.right))
    )


def expected_score(trees: Sequence[dict[int, Node]]) -> float:
    """Return the SHAP base value: the expected score with all features absent."""
    return sum(
        node.value * node.size / tree[0].size
        for tree in trees
        for node in tree.values()
        if node.left is None
    )


def shapley_values(
    trees: Sequence[dict[int, Node]], vectors: np.ndarray, feature_count: int
) -> np.ndarray:
    """Compute Shapley values for a batch of feature vectors, with shape (rows, features)."""
    points, weights = np.polynomial.legendre.leggauss(
        max(1, (max(map(_depth, trees)) + 1) // 2)
    )
    inclusion_prob, weights = (points[:, None, None] + 1) / 2, weights[
        :, None, None
    ] / 2
    values_by_slot = np.ascontiguousarray(vectors.T)
    result = np.zeros((feature_count, len(vectors)))

    def add_leaf_contributions(
        leaf: Node, cover_fractions: dict[int, float], off_path_mask: np.ndarray
    ) -> None:
        if 1 << len(cover_fractions) <= len(off_path_mask):
            masks = np.arange(1 << len(cover_fractions))
            mask_indices = off_path_mask.astype(np.intp)
        else:
            masks, mask_indices = np.unique(off_path_mask, return_inverse=True)
        fractions = np.array(list(cover_fractions.values()))[:, None]
        delta = (
            (masks >> np.arange(len(cover_fractions))[:, None]) & 1 == 0
        ) - fractions
        factors = fractions + inclusion_prob * delta
        contributions = (
            leaf.value
            * delta
            * (weights * factors.prod(1, keepdims=True) / factors).sum(0)
        )
        for feature, contribution in zip(cover_fractions, contributions, strict=True):
            result[feature] += contribution.take(mask_indices)

    def walk(
        tree: dict[int, Node],
        node: Node,
        cover_fractions: dict[int, float],
        off_path_mask: np.ndarray,
    ) -> None:
        """Accumulate the contributions of all leaves under a node.

        ``cover_fractions`` maps each feature on the path to the fraction of training rows that follow its splits.
        ``off_path_mask`` has one bit per feature, in the same order, set if that feature takes the row off the path.
        """
        if node.left is None:
            add_leaf_contributions(node, cover_fractions, off_path_mask)
            return
        cover_fractions = {
            **cover_fractions,
            node.feature: cover_fractions.get(node.feature, 1.0),
        }
        bit = np.int32(1 << list(cover_fractions).index(node.feature))
        values = values_by_slot[node.entry]
        goes_left = (
            np.isin(values, node.test)
            if isinstance(node.test, list)
            else values <= node.test
        )
        for child, is_off_path in (
            (tree[node.left], ~goes_left),
            (tree[node.right], goes_left),
        ):
            fraction = cover_fractions[node.feature] * child.size / node.size
            walk(
                tree,
                child,
                {**cover_fractions, node.feature: fraction},
                off_path_mask | is_off_path * bit,
            )

    for tree in trees:
        walk(tree, tree[0], {}, np.zeros(len(vectors), np.int32))
    return result.T


def tree_attributions(
    model: TreeModel, df: DataFrame, key: Sequence[str]
) -> Attributions:
    """Compute SHAP values for raw leads. The trees are broadcast, as tree count and depth bound their size."""
    sc = df.sparkSession.sparkContext
    trees = read_trees(model)
    trees_broadcast = sc.broadcast(
        [{index: tuple(node) for index, node in tree.items()} for tree in trees]
    )
    feature_count = len(model.features)

    @F.pandas_udf("array<double>")
    def compute_shap(vectors: pd.Series) -> pd.Series:
        local_trees = [
            {index: Node(*node) for index, node in tree.items()}
            for tree in trees_broadcast.value
        ]
        return pd.Series(
            list(shapley_values(local_trees, np.stack(vectors), feature_count))
        )

    vectors_df = model.vectors(df, "_features").select(*key, "_features")
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        vectors_df = vectors_df.repartition(sc.defaultParallelism)
    attributions_df = vectors_df.select(
        *key, compute_shap(vector_to_array(F.col("_features"))).alias("attributions")
    )
    return Attributions(
        freeze(attributions_df), key, model.features, expected_score(trees)
    )
