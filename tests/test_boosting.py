"""Validate gradient boosting on binned features against MLlib's GBTClassifier."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from leadmill.models import binning, boosting, training
from leadmill.models.training import TrainingSet
from leadmill.models.trees import TreeModel
from tests.samples import make_leads_df, make_leads, collect_sorted_tuples


@pytest.fixture(scope="module")
def split(spark):
    """Return a train/test split large enough that bin thresholds are computed from a sample."""
    return training.split_leads(make_leads_df(spark, make_leads(13_000)))


@pytest.fixture(scope="module")
def prepared(split):
    return TrainingSet.of_split(split)


def test_boosting_matches_mllib_for_any_task_count(prepared, split, monkeypatch):
    def predict_probabilities(model: TreeModel) -> list[float]:
        return [
            p
            for _, p in collect_sorted_tuples(
                model.score(split.test), "lead_number", "probability"
            )
        ]

    mllib_model = GBTClassifier(
        maxIter=4, maxDepth=6, stepSize=0.3, minInstancesPerNode=20, seed=42
    ).fit(prepared.examples)
    model = training.fit_boosted(prepared, trees=4)
    single_task_scores = predict_probabilities(model)
    assert single_task_scores == pytest.approx(
        predict_probabilities(TreeModel(prepared.preparation, mllib_model)), abs=1e-9
    )
    assert model.ensemble.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )

    monkeypatch.setattr(boosting, "_MOST_ROWS_PER_TASK", 4000)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    assert (
        predict_probabilities(training.fit_boosted(prepared, trees=4))
        == single_task_scores
    )


def test_binning_packs_all_rows_into_less_than_one_byte_per_feature(prepared):
    fields = binning.fit_bit_fields(
        prepared.examples, prepared.row_count, prepared.preparation.encoder.features, 42
    )
    packed_words = np.hstack(
        [
            block_words
            for block_words, _ in binning.build_binned_blocks(
                prepared.examples, fields, 2
            ).collect()
        ]
    )
    assert packed_words.shape[1] == prepared.row_count
    assert packed_words.nbytes < len(fields) * prepared.row_count


def test_bitwise_leaf_assignment_matches_row_by_row_traversal():
    rng = np.random.default_rng(0)
    fields = [
        binning.BitField(0, [0.5 + i for i in range(7)], 7),
        binning.BitField(1, None, 3, shift=3),
    ]
    numeric_bins = rng.integers(8, size=1001)
    categories = rng.integers(4, size=1001)
    row_mask = rng.random(1001) < 0.8
    packed_words = (numeric_bins | categories << 3).astype(np.uint8)[None]
    splits = {
        node: (node % 2, node % fields[node % 2].tests, 2 * node + 1, 1.0)
        for node in range(511)
    }
    leaves = rng.permutation(range(511, 1023))[:400].tolist()

    def traverse_tree(row: int, node: int = 0) -> int:
        while node in splits:
            field_index, split_value, left_child, _ = splits[node]
            node = left_child + int(
                categories[row] != split_value
                if field_index
                else numeric_bins[row] > split_value
            )
        return leaves.index(node) + 1 if row_mask[row] and node in leaves else 0

    actual = binning.assign_leaves(
        binning.Tree([], splits),
        leaves,
        partial(binning.passing_bits, packed_words, fields),
        row_mask,
    )
    assert actual.tolist() == [traverse_tree(row) for row in range(1001)]
