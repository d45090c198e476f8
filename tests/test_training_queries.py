"""Tests for model training queries, validated against the exact optimum or held-out leads."""

import math
from functools import partial

import numpy as np
import pytest

from leadmill.models import training as fitting
from leadmill.queries import features, training
from leadmill.queries.features_sql import ASSEMBLE_FEATURES, FEATURE_LAYOUT
from leadmill.queries.shared_sql import LABELED_LEADS
from tests.brute_force import fit_logistic_newton, pairwise_auc, l2_regularized_log_loss
from tests.comparing import assert_same_rows, run_sql
from tests.samples import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def ten_trees(monkeypatch) -> None:
    for name in ("forest", "boosted"):
        fit = partial(fitting.CANDIDATES[name], trees=10)
        monkeypatch.setattr(fitting, f"fit_{name}", fit)
        monkeypatch.setitem(fitting.CANDIDATES, name, fit)


def build_design_matrix(features_sql: str, dataset_dir: str) -> np.ndarray:
    """Return the feature matrix in ascending row ID order, with a leading intercept column of ones."""
    rows, positions, values = (
        column.to_numpy() for column in run_sql(features_sql, dataset_dir)
    )
    row_ids, rows = np.unique(rows, return_inverse=True)
    matrix = np.zeros((len(row_ids), run_sql(FEATURE_LAYOUT, dataset_dir).num_rows + 1))
    matrix[:, 0], matrix[rows, positions + 1] = 1, values
    return matrix


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_logistic_queries_match_exact_optimum(spark, data_dir, scale):
    dataset_dir = str(data_dir / scale)
    labeled_sql = f"SELECT row_number() OVER (ORDER BY converted) AS row_id, * FROM {LABELED_LEADS}"
    x = build_design_matrix(
        f"WITH upload_leads AS MATERIALIZED ({labeled_sql}) FROM ({ASSEMBLE_FEATURES})",
        dataset_dir,
    )
    y = np.sort(run_sql(labeled_sql, dataset_dir)["converted"].to_numpy())
    optimal_weights = fit_logistic_newton(x, y)

    weights = np.array(
        [
            weight
            for _, weight in collect_sorted_tuples(
                training.train_logistic(spark, dataset_dir), "position", "weight"
            )
        ]
    )
    assert l2_regularized_log_loss(x, y, weights) == pytest.approx(
        l2_regularized_log_loss(x, y, optimal_weights), rel=1e-4
    )
    scores = [
        p
        for _, p in collect_sorted_tuples(
            training.train_save_score(spark, dataset_dir), "row_id", "probability"
        )
    ]
    assert (
        np.abs(
            scores
            - 1
            / (
                1
                + np.exp(
                    -build_design_matrix(ASSEMBLE_FEATURES, dataset_dir)
                    @ optimal_weights
                )
            )
        ).mean()
        < 0.002
    )


def test_stratified_split_preserves_labeled_leads_and_is_balanced_across_files(
    spark, data_dir
):
    dataset_dir = str(data_dir / "sf0.1")
    split_df = features.stratified_split(spark, dataset_dir)
    assert_same_rows(
        split_df.drop("side"),
        run_sql(
            f"SELECT lead_number, file_id, converted FROM {LABELED_LEADS}", dataset_dir
        ),
    )
    split_pdf = (
        split_df.toArrow().to_pandas().assign(test=lambda pdf: pdf.side == "test")
    )
    assert split_pdf.test.sum() == math.ceil(len(split_pdf) / 5)
    assert (
        split_pdf.groupby("file_id")
        .test.agg(["size", "mean"])
        .query("size >= 1000")["mean"]
        .between(0.15, 0.25)
        .all()
    )


@pytest.mark.usefixtures("ten_trees")
@pytest.mark.parametrize("query", [training.train_forest, training.train_boosted])
def test_tree_models_use_shared_split_and_reach_expected_holdout_auc(
    spark, folder, query
):
    scored_df = query(spark, folder)
    assert_same_rows(
        scored_df.drop("probability", "prediction"),
        features.stratified_split(spark, folder),
    )
    test_pdf = scored_df.where("side = 'test'").toArrow().to_pandas()
    assert (
        0.75
        < pairwise_auc(test_pdf.converted.to_numpy(), test_pdf.probability.to_numpy())
        < 0.92
    )


@pytest.mark.usefixtures("ten_trees")
def test_training_loss_decreases_over_boosting_rounds(spark, folder):
    losses = [
        loss
        for _, loss in collect_sorted_tuples(
            training.boosting_loss_curve(spark, folder), "boost_round", "train_loss"
        )
    ]
    assert len(losses) == 10
    assert losses == sorted(losses, reverse=True)


@pytest.mark.usefixtures("ten_trees")
def test_tree_explanations_rank_all_features_for_every_upload(spark, folder):
    explanations_pdf = training.explain_tree_scores(spark, folder).toArrow().to_pandas()
    assert len(explanations_pdf) == 30 * run_sql("FROM upload_leads", folder).num_rows
    magnitudes_pdf = explanations_pdf.assign(size=explanations_pdf.attribution.abs())
    assert (
        magnitudes_pdf.groupby("feature_rank")["size"].mean().diff().dropna() < 1e-9
    ).all()
    assert (
        magnitudes_pdf.sort_values("reason_rank")
        .groupby("row_id")["size"]
        .diff()
        .dropna()
        < 1e-9
    ).all()


def test_full_size_candidates_reach_expected_holdout_auc(spark, folder):
    results = training.select_best_model(spark, folder).collect()
    assert [(row.position, row.model_name) for row in results] == [
        (1, "logistic"),
        (2, "forest"),
        (3, "boosted"),
    ]
    assert all(0.75 <= row.auc <= 0.92 for row in results)
    assert [row.auc for row in results if row.is_best] == [
        max(row.auc for row in results)
    ]


def test_retraining_on_latest_batch_reaches_expected_holdout_auc(spark, folder):
    (result,) = training.retrain_latest_batch(spark, folder).collect()
    labeled_count = run_sql(
        f"FROM {LABELED_LEADS} WHERE file_id = {result.file_id}", folder
    ).num_rows
    assert (result.status, result.test_rows) == (
        "published",
        math.ceil(labeled_count / 5),
    )
    assert result.train_rows + result.test_rows == labeled_count
    assert 0.72 < result.auc < 0.95
