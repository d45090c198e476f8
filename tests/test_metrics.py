import math

import numpy as np
import pytest

from leadmill.operators import metrics
from leadmill.queries.evaluation import evaluate_models, roc_auc_approx
from leadmill.session import create_local_df
from tests.brute_force import pairwise_auc

pytestmark = pytest.mark.usefixtures("many_slices")

SCHEMA = "model string, label double, prediction double, probability double"


def scores(model_name: str, label_score_pairs) -> list[tuple]:
    return [
        (model_name, float(label), float(score > 0.5), float(score))
        for label, score in label_score_pairs
    ]


def test_metrics_match_known_values_and_ignore_invalid_rows(spark):
    valid_rows = scores(
        "m",
        [
            (1, 0.9),
            (1, 0.8),
            (0, 0.8),
            (1, 0.5),
            (0, 0.4),
            (1, 0.3),
            (0, 0.3),
            (0, 0.1),
        ],
    )
    invalid_rows = [
        ("m", None, 1.0, 0.5),
        ("m", 1.0, 2.0, 0.5),
        ("m", 1.0, 1.0, math.nan),
        ("m", 0.0, 0.0, -0.1),
    ]
    df = create_local_df(spark, valid_rows + invalid_rows, SCHEMA)
    result = metrics.evaluate(df).first()
    assert (
        result.row_count,
        result.valid_rows,
        result.tn,
        result.fp,
        result.fn,
        result.tp,
    ) == (12, 8, 3, 1, 2, 2)
    assert (result.accuracy, result.f1_score, result.auc) == pytest.approx(
        (0.625, 4 / 7, 0.75)
    )
    assert metrics.log_loss(df).first().log_loss == pytest.approx(0.600990, abs=1e-6)


def test_metrics_handle_degenerate_models(spark):
    data = (
        scores("constant", [(0, 0.2), (1, 0.2)])
        + scores("one class", [(1, 0.0)])
        + [("void", None, None, None)]
    )
    df = create_local_df(spark, data, SCHEMA)
    results = {
        row.model: (row.accuracy, row.f1_score, row.auc)
        for row in metrics.evaluate(df, ["model"]).collect()
    }
    assert results == {
        "constant": (0.5, 0, 0.5),
        "one class": (0, 0, None),
        "void": (None, 0, None),
    }
    clipped_result = metrics.log_loss(df.where("model = 'one class'")).first()
    assert (clipped_result.log_loss, clipped_result.clipped_rows) == (
        pytest.approx(-math.log(1e-15)),
        1,
    )


def test_exact_auc_approximate_auc_and_roc_curve_match_pairwise_auc(spark):
    rng = np.random.default_rng(3)
    labels = rng.random(6000) < 0.4
    probabilities = np.clip(rng.normal(0.4 + 0.2 * labels, 0.2), 0, 1)
    distributions = {
        "spread": probabilities,
        "tied": probabilities.round(1),
        "packed": 0.5 + probabilities * 1e-9,
    }
    rows_by_model = {
        name: scores(name, zip(labels, values, strict=True))
        for name, values in distributions.items()
    }
    df = create_local_df(
        spark,
        [row for model_rows in rows_by_model.values() for row in model_rows],
        SCHEMA,
    )
    expected = {
        name: pairwise_auc(labels, values) for name, values in distributions.items()
    }

    assert {
        row.model: row.auc for row in metrics.evaluate(df, ["model"]).collect()
    } == pytest.approx(expected)
    estimates = {
        row.model: row.auc for row in metrics.approximate_auc(df, ["model"]).collect()
    }
    assert estimates == pytest.approx(expected, abs=0.001)
    for name, curve in (
        metrics.roc_curve(df, ["model"])
        .toArrow()
        .to_pandas()
        .sort_values("point")
        .groupby("model")
    ):
        assert np.trapezoid([0, *curve.tpr], [0, *curve.fpr]) == pytest.approx(
            expected[name]
        )


def test_approximate_auc_matches_exact_on_stored_predictions(spark, data_dir):
    warehouse_dir = str(data_dir / "sf0.1")
    exact_metrics = {
        row.model_name: row for row in evaluate_models(spark, warehouse_dir).collect()
    }
    estimates = roc_auc_approx(spark, warehouse_dir).collect()
    assert len(estimates) == len(exact_metrics)
    for estimate in estimates:
        expected = exact_metrics[estimate.model_name]
        assert (estimate.positives, estimate.negatives) == (
            expected.tp + expected.fn,
            expected.tn + expected.fp,
        )
        assert estimate.auc == (
            None if expected.auc is None else pytest.approx(expected.auc, abs=0.001)
        )
