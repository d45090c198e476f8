"""Backtest drift-triggered retraining on archived batches to measure whether it improves performance."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.columns import LABEL_COLUMN
from leadmill.models.linear import LinearModel
from leadmill.operators.batches import arrival_order, rows_of_files
from leadmill.operators.drift.report import DriftMonitor
from leadmill.operators.metrics import evaluate
from leadmill.operators.shaping import filter_labeled
from leadmill.plans.retraining import fit_on_batch
from leadmill.session import run_concurrently, create_local_df, localize_or_checkpoint

_RESULT_SCHEMA = """
    file_id bigint, step int, model_file_id bigint, train_rows bigint, labeled_count bigint,
    served_accuracy double, served_auc double, initial_accuracy double, initial_auc double
"""


def _evaluate_batches(
    model: LinearModel, rows: DataFrame, files: DataFrame, role: str
) -> DataFrame:
    scored_df = model.score(
        filter_labeled(rows_of_files(rows, files))
    ).withColumnRenamed(LABEL_COLUMN, "label")
    metric_exprs = [
        f"valid_rows AS {role}_count",
        f"accuracy AS {role}_accuracy",
        f"auc AS {role}_auc",
    ]
    return localize_or_checkpoint(
        files.join(
            evaluate(scored_df, ["file_id"]).selectExpr("file_id", *metric_exprs),
            "file_id",
            "left",
        )
    )


def replay_retraining(
    baseline_df: DataFrame, rows: DataFrame, listing_df: DataFrame
) -> DataFrame:
    """Evaluate each listed CSV batch with both the model serving when it arrived and the initial model.

    The initial model is trained on the baseline. Each drifted, trainable batch produces a model that serves from
    the next step onward, which avoids data leakage. The result is empty if the baseline cannot be trained on.
    """
    spark = rows.sparkSession
    files_df = localize_or_checkpoint(
        arrival_order(rows, listing_df).select("file_id", "step")
    )
    drift_df = DriftMonitor(baseline_df, rows.columns).verdicts(
        rows_of_files(rows, files_df), ["file_id"]
    )
    drifted_files = sorted(
        drift_df.filter("drift_detected")
        .join(files_df, "file_id")
        .select("step", "file_id")
        .collect()
    )
    train_dfs = [
        baseline_df,
        *(rows.filter(F.col("file_id") == file.file_id) for file in drifted_files),
    ]
    fits = run_concurrently(
        spark, *[partial(fit_on_batch, train_df) for train_df in train_dfs]
    )
    if fits[0] is None:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    model_versions = [
        (*lineage, *fit)
        for lineage, fit in zip([(0, None), *drifted_files], fits, strict=True)
        if fit
    ]
    last_steps = [*(step for step, *_ in model_versions[1:]), files_df.count()]
    eval_tasks = [
        partial(
            _evaluate_batches, fits[0][0], rows, files_df.select("file_id"), "initial"
        )
    ]
    for (step, file_id, model, split), last_step in zip(
        model_versions, last_steps, strict=True
    ):
        lineage = {
            "model_file_id": F.lit(file_id).cast("long"),
            "train_rows": F.lit(split.train_rows).cast("long"),
        }
        served_files_df = files_df.filter(
            F.col("step").between(step + 1, last_step)
        ).withColumns(lineage)
        eval_tasks.append(
            partial(_evaluate_batches, model, rows, served_files_df, "served")
        )
    initial_metrics_df, *served_metrics_dfs = run_concurrently(spark, *eval_tasks)
    metrics_df = reduce(DataFrame.unionByName, served_metrics_dfs).join(
        initial_metrics_df, "file_id"
    )
    metric_cols = [
        f"{role}_{metric}"
        for role in ("served", "initial")
        for metric in ("accuracy", "auc")
    ]
    labeled_count = "coalesce(served_count, 0) AS labeled_count"
    return metrics_df.selectExpr(
        "file_id", "step", "model_file_id", "train_rows", labeled_count, *metric_cols
    )
