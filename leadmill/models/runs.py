"""Experiment tracking log, with one row per metric value reported by a training or evaluation run."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.errors import SourceError
from leadmill.functions.sql import finite_or_null, is_one_of, text
from leadmill.models.registry import load_model
from leadmill.models.training import Model
from leadmill.operators.ordering import first_per_group
from leadmill.session import freeze
from leadmill.sources.tables import StoredTable

DEFAULT_EXPERIMENT = "lead-scoring"

_LOG_TYPES = {
    "run_id": "bigint",
    "experiment": "string",
    "model_name": "string",
    "metric": "string",
    "metric_value": "double",
    "logged_at": "timestamp_ntz",
    "model_location": "string",
}

# Maps each leaderboard metric to the aliases it may be logged under.
_METRIC_NAMES = {
    "accuracy": ["accuracy"],
    "f1_score": ["f1_score"],
    "auc": ["auc", "roc_auc"],
}


def runs_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the append-only run log at ``path``. Timestamps are in UTC."""
    return StoredTable(spark, path, _LOG_TYPES)


def log_runs(
    run_log: StoredTable,
    results_df: DataFrame,
    experiment: str,
    metrics: Sequence[str] = ("accuracy", "auc"),
) -> None:
    """Append a new run for each ``model_name`` in ``results_df``, with the values of its metric columns.

    An optional ``model_location`` column links each run to its saved model.
    """
    stack_args = ", ".join(f"{text(metric)}, {metric}" for metric in metrics)
    run_log.append(
        results_df.selectExpr(
            f"xxhash64('{uuid.uuid4().hex}', model_name) AS run_id",
            f"{text(experiment)} AS experiment",
            "model_name",
            f"stack({len(metrics)}, {stack_args}) AS (metric, metric_value)",
            "convert_timezone('UTC', localtimestamp()) AS logged_at",
            (
                "model_location"
                if "model_location" in results_df.columns
                else "NULL AS model_location"
            ),
        )
    )


def load_run_model(run_log: StoredTable, run_id: int) -> Model:
    """Load the model saved by a logged training run, whether or not it was the best run."""
    run_df = run_log.read().filter(F.col("run_id") == run_id)
    row_count, location = run_df.selectExpr("count(*)", "max(model_location)").first()
    if location is None:
        raise SourceError(
            f"Run {run_id} saved no model"
            if row_count
            else f"{run_log.path} has no run {run_id}"
        )
    return load_model(run_log.spark, location)


def build_leaderboard(log_df: DataFrame) -> DataFrame:
    """Return one row per run with the latest finite value of each metric and an ``is_best`` flag.

    The best run in each experiment has the highest AUC; ties are broken by earliest start time.
    """

    def latest_value_expr(aliases: Sequence[str]) -> str:
        is_valid = f"{is_one_of('metric', aliases)} AND {finite_or_null('metric_value')} IS NOT NULL"
        return (
            f"max(IF({is_valid}, struct(logged_at, metric_value), NULL)).metric_value"
        )

    run_key = ["experiment", "run_id"]
    runs_df = freeze(
        log_df.groupBy(*run_key).agg(
            F.expr("min(model_name) AS model_name"),
            *[
                F.expr(f"{latest_value_expr(aliases)} AS {metric}")
                for metric, aliases in _METRIC_NAMES.items()
            ],
            F.expr("min(logged_at) AS started_at"),
        )
    )
    best_df = first_per_group(
        runs_df.filter("auc IS NOT NULL"),
        ["experiment"],
        "auc DESC, started_at, run_id",
    )
    flagged_df = runs_df.join(
        best_df.selectExpr(*run_key, "true AS is_best"), run_key, "left"
    )
    return flagged_df.fillna(False, ["is_best"]).drop("started_at")
