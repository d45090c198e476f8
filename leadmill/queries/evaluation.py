"""Evaluation metrics for each model's holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.models.runs import runs_table
from leadmill.operators import metrics
from leadmill.plans.evaluation import evaluate_and_log
from leadmill.session import make_scratch_path
from leadmill.sources.tables import read_table

_MODEL_KEYS = ["model_name"]


def _read_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_scores")


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and log each model's confusion counts, accuracy, F1 and exact AUC."""
    output_dir = make_scratch_path(spark, "evaluation")
    return evaluate_and_log(
        _read_holdout_scores(spark, folder),
        runs_table(spark, f"{output_dir}/runs"),
        f"{output_dir}/report",
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's rows by actual and predicted class."""
    return metrics.confusion_matrix(_read_holdout_scores(spark, folder), _MODEL_KEYS)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's per-class and averaged precision, recall and F1."""
    return metrics.classification_report(
        _read_holdout_scores(spark, folder), _MODEL_KEYS
    )


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's mean negative log-likelihood."""
    return metrics.log_loss(_read_holdout_scores(spark, folder), _MODEL_KEYS)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return metrics.roc_curve(_read_holdout_scores(spark, folder), _MODEL_KEYS)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each model at thresholds from 5 to 95 percent to help choose tier boundaries."""
    return metrics.threshold_sweep(_read_holdout_scores(spark, folder), _MODEL_KEYS)


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's AUC from quantile sketches."""
    return metrics.approximate_auc(_read_holdout_scores(spark, folder), _MODEL_KEYS)
