"""Handing finished trees to MLlib, which takes them only in saved form."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from leadmill.session import create_local_df, make_scratch_path

Ensemble = GBTClassificationModel | RandomForestClassificationModel

# The class and the impurity of each ensemble's trees.
_BASE_LEARNERS = {
    GBTClassificationModel: ("regression.DecisionTreeRegressionModel", "variance"),
    RandomForestClassificationModel: (
        "classification.DecisionTreeClassificationModel",
        "gini",
    ),
}

_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""

# The gain, children and split of a saved leaf.
LEAF_SPLIT_FIELDS = (-1.0, -1, -1, (-1, [], -1))


def to_mllib_model(
    spark: SparkSession,
    kind: type[Ensemble],
    weighted: Sequence[tuple[Iterable[tuple], float]],
    slots: int,
    settings: dict,
) -> Ensemble:
    """A binary classifier over ``slots`` slots, from each tree's saved nodes and weight."""
    member, impurity = _BASE_LEARNERS[kind]

    def description(name: str, params: dict, **sizes: int) -> str:
        stamp = {
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "uid": uuid.uuid4().hex,
        }
        name = f"org.apache.spark.ml.{name}"
        defaults = {"impurity": impurity}
        return json.dumps(
            {
                "class": name,
                **stamp,
                "paramMap": params,
                "defaultParamMap": defaults,
                **sizes,
            }
        )

    folder = make_scratch_path(spark, "ensemble")
    sizes = {"numFeatures": slots, "numClasses": 2, "numTrees": len(weighted)}
    whole = description(f"classification.{kind.__name__}", settings, **sizes)
    members, nodes = [], []
    for number, (tree, weight) in enumerate(weighted):
        members.append((number, description(member, {}), weight))
        nodes += [(number, node) for node in tree]
    create_local_df(spark, [(whole,)], "value string").write.text(f"{folder}/metadata")
    create_local_df(spark, members, "_1 int, _2 string, _3 double").write.parquet(
        f"{folder}/treesMetadata"
    )
    create_local_df(spark, nodes, _NODE_SCHEMA).write.parquet(f"{folder}/data")
    return kind.load(folder)
