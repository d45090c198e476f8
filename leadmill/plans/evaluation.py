"""Evaluate held-out predictions and persist the results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.models.runs import DEFAULT_EXPERIMENT, log_runs
from leadmill.operators import metrics
from leadmill.operators.shaping import require_columns
from leadmill.session import run_concurrently, localize_or_checkpoint
from leadmill.sources.outputs import write_result
from leadmill.sources.tables import Source, StoredTable, read_source


def evaluate_and_log(
    source: Source,
    runs: StoredTable,
    report_output: str,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Evaluate each model's predictions, log its accuracy and AUC, and write its classification report."""
    scored_df = read_source(runs.spark, source)
    require_columns(
        scored_df, ["model_name", "label", "prediction", "probability"], "evaluation"
    )
    metrics_df = localize_or_checkpoint(metrics.evaluate(scored_df, ["model_name"]))
    report_df = metrics.report_from_counts(
        metrics_df.filter("valid_rows > 0"), ["model_name"]
    )
    run_concurrently(
        runs.spark,
        lambda: log_runs(runs, metrics_df, experiment),
        lambda: write_result(report_df, report_output),
    )
    count_exprs = [
        "valid_rows",
        "row_count - valid_rows AS skipped_rows",
        "tn",
        "fp",
        "fn",
        "tp",
    ]
    return metrics_df.selectExpr(
        "model_name", *count_exprs, "accuracy", "f1_score", "auc"
    )
