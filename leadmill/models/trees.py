"""An MLlib tree ensemble bundled with its fitted preprocessor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.sql import quoted
from leadmill.models.preparation import Preprocessor, read_metadata
from leadmill.models.tree_scoring import leaf_sum, broadcast_trees
from leadmill.session import make_scratch_path
from leadmill.sources.storage import StoragePath

_ENSEMBLES = {
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}

_LEAF_VALUES = {
    "forest": "nodeData.impurityStats[1] / greatest(nodeData.impurityStats[0] + nodeData.impurityStats[1], 1)",
    "boosted": "2 * nodeData.prediction",
}


@dataclass(frozen=True)
class TreeModel:
    """A random forest or gradient-boosted tree model that scores raw leads."""

    preparation: Preprocessor
    ensemble: RandomForestClassificationModel | GBTClassificationModel

    @property
    def kind(self) -> str:
        return (
            "boosted" if isinstance(self.ensemble, GBTClassificationModel) else "forest"
        )

    @property
    def features(self) -> list[str]:
        return self.preparation.features

    @property
    def numeric(self) -> Sequence[str]:
        return self.preparation.numeric

    @property
    def used_features(self) -> list[str]:
        """The features with at least one slot in the encoded vector."""
        return [encoded.feature for encoded in self.preparation.encoder.features]

    @cached_property
    def nodes(self) -> pd.DataFrame:
        """All nodes, sorted by ``tree`` and ``id``. MLlib only exposes them through its on-disk format.

        A leaf's ``value`` is its conversion rate in a forest, and its log-odds contribution in boosted trees.
        """
        spark = self.preparation.layout.sparkSession
        folder = make_scratch_path(spark, "trees")
        self.ensemble.write().save(folder)
        nodes_df = spark.read.parquet(f"{folder}/data").selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.rawCount AS size",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS entry",
            "nodeData.split.numCategories > 0 AS is_categorical",
            "nodeData.split.leftCategoriesOrThreshold AS test",
            f"{_LEAF_VALUES[self.kind]} AS value",
        )
        nodes = (
            nodes_df.toArrow()
            .to_pandas()
            .sort_values(["tree", "id"], ignore_index=True)
        )
        return nodes.assign(
            value=nodes["value"] * np.take(self.ensemble.treeWeights, nodes["tree"])
        )

    @cached_property
    def shared_trees(self) -> Broadcast:
        """The broadcast trees, in the format used by :mod:`leadmill.models.tree_scoring`."""
        return broadcast_trees(
            self.preparation.layout.sparkSession,
            self.nodes,
            self.ensemble.getMaxDepth(),
        )

    def vectors(self, df: DataFrame, output_column: str) -> DataFrame:
        """Append the ensemble's input feature vector to raw leads."""
        return self.preparation.vectors(df, output_column)

    def score(self, df: DataFrame) -> DataFrame:
        """Append ``probability`` and ``prediction`` to a batch or streaming DataFrame of raw leads."""
        encoded_df, entries = self.preparation.entries(df)
        raw_score = leaf_sum(self.shared_trees, *entries)
        if self.kind == "forest":
            # Exclude trees with an empty bootstrap sample from the average.
            probability = raw_score / len(self.nodes.query("id == 0 and size > 0"))
        else:
            probability = 1 / (1 + F.exp(-raw_score))
        output_columns = map(quoted, dict.fromkeys([*df.columns, "probability"]))
        scored_df = encoded_df.withColumn("probability", probability).select(
            *output_columns
        )
        return scored_df.withColumn("prediction", F.expr("int(probability > 0.5)"))

    def save(self, path: str) -> None:
        """Save the preprocessor and ensemble, writing ``model.json`` last as the commit marker."""
        self.preparation.save(path)
        self.ensemble.write().save(f"{path}/ensemble")
        StoragePath(
            self.preparation.layout.sparkSession, f"{path}/model.json"
        ).write_json({"kind": self.kind})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        metadata = read_metadata(spark, f"{path}/model.json")
        return cls(
            Preprocessor.load(spark, path),
            _ENSEMBLES[metadata["kind"]].load(f"{path}/ensemble"),
        )
