"""Test that the random forest trained on binned rows matches MLlib's RandomForestClassifier."""

import pytest
from pandas.testing import assert_frame_equal
from pyspark.ml.classification import RandomForestClassifier

from leadmill.models import forest, training
from leadmill.models.training import TrainingSet
from leadmill.models.trees import TreeModel
from tests.samples import make_leads_df, make_leads


@pytest.fixture(scope="module")
def prepared(spark):
    """Return a training set large enough to trigger split threshold sampling, with independently sampled partitions."""
    training_set = TrainingSet.of_rows(make_leads_df(spark, make_leads(10_400)), 10_400)
    return TrainingSet(
        training_set.preparation,
        training_set.examples.repartition(3).localCheckpoint(),
        training_set.row_count,
    )


@pytest.mark.parametrize(
    ("trees", "depth", "megabytes"),
    [(3, 4, 256), (60, 10, 1)],
    ids=["whole levels", "levels in groups"],
)
def test_fit_forest_matches_mllib_without_calling_mllib_fit(
    prepared, monkeypatch, trees, depth, megabytes
):
    params = {
        "featureSubsetStrategy": "sqrt",
        "minInstancesPerNode": 5,
        "seed": 42,
        "maxMemoryInMB": megabytes,
    }
    mllib_model = RandomForestClassifier(numTrees=trees, maxDepth=depth, **params).fit(
        prepared.examples
    )

    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    monkeypatch.setattr(forest, "_GROUP_BINS", megabytes << 16)
    monkeypatch.setattr(forest, "_MOST_ROWS_PER_TASK", 6000)
    model = training.fit_forest(prepared, trees, depth)
    assert_frame_equal(
        model.nodes,
        TreeModel(prepared.preparation, mllib_model).nodes,
        check_exact=True,
    )
    assert model.ensemble.featureImportances == mllib_model.featureImportances
