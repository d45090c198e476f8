"""Tests for batch scoring of tree ensembles, validated against MLlib's row-by-row scoring."""

import pytest

from leadmill.columns import FEATURES
from leadmill.models import training, tree_scoring
from leadmill.models.training import TrainingSet
from tests.samples import make_leads_df, make_leads, collect_sorted_tuples


@pytest.mark.parametrize(
    ("fit", "trees", "count", "features"),
    [
        (training.fit_forest, 10, 300, FEATURES),
        (training.fit_boosted, 2, 300, ["time_on_site", "total_visits"]),
        (training.fit_forest, 100, 2, ["city"]),
    ],
    ids=["sparse vectors", "dense vectors", "empty bootstrap samples"],
)
def test_batch_scoring_matches_mllib_without_calling_transform(
    spark, monkeypatch, fit, trees, count, features
):
    leads = make_leads(count, converted=0) + make_leads(
        count, 2, shifted=True, converted=1
    )
    model = fit(
        TrainingSet.of_rows(make_leads_df(spark, leads), len(leads), features=features),
        trees=trees,
    )
    unseen_df = make_leads_df(
        spark,
        [*make_leads(50, 7), *make_leads(1, 8, city="Nowhere"), {"lead_number": 1}],
    )
    mllib_rows = model.ensemble.transform(
        model.vectors(unseen_df, "features")
    ).collect()

    monkeypatch.setattr(model.ensemble, "transform", None)
    monkeypatch.setattr(tree_scoring, "_CELLS", 100)
    scores = dict(
        collect_sorted_tuples(model.score(unseen_df), "lead_number", "probability")
    )
    assert scores == pytest.approx(
        {row.lead_number: row.probability[1] for row in mllib_rows}, abs=1e-12
    )


def test_loss_curve_matches_mllib_without_calling_evaluate_each_iteration(
    spark, monkeypatch
):
    split = training.split_leads(make_leads_df(spark, make_leads(400)))
    model = training.fit_boosted(TrainingSet.of_split(split), trees=3, depth=3)
    eval_dfs = [
        model.vectors(df, "features").withColumn("label", df.converted)
        for df in (split.train, split.test)
    ]
    deviances = [list(model.ensemble.evaluateEachIteration(df)) for df in eval_dfs]

    monkeypatch.setattr(model.ensemble, "evaluateEachIteration", None)
    _, *losses = zip(
        *collect_sorted_tuples(training.loss_curve(model, split)), strict=True
    )
    for actual, expected in zip(losses, deviances, strict=True):
        assert [2 * loss for loss in actual] == pytest.approx(expected, abs=1e-12)


def test_scoring_skips_vector_assembly_and_overwrites_existing_scores(
    spark, monkeypatch
):
    leads_df = make_leads_df(spark, make_leads(200))
    model = training.fit_boosted(
        TrainingSet.of_rows(leads_df, 200, features=["time_on_site", "city"]),
        trees=1,
        depth=2,
    )
    monkeypatch.setattr(model.preparation.encoder, "vectors", None)
    scored_df = model.score(leads_df)
    rescored_df = model.score(scored_df)
    assert (
        scored_df.columns
        == rescored_df.columns
        == [*leads_df.columns, "probability", "prediction"]
    )
    assert collect_sorted_tuples(
        rescored_df, "lead_number", "probability"
    ) == collect_sorted_tuples(scored_df, "lead_number", "probability")
