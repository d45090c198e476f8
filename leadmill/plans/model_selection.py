"""Compare candidate classifiers on the same train/test split and publish the best."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadmill.columns import FEATURES
from leadmill.models import training
from leadmill.models.registry import ModelRegistry
from leadmill.models.runs import DEFAULT_EXPERIMENT, log_runs
from leadmill.models.training import CANDIDATES, Model, TrainingSet
from leadmill.operators.splitting import Split
from leadmill.session import run_concurrently, create_local_df
from leadmill.sources.tables import Source, StoredTable, read_source

Fitters = Mapping[str, Callable[[TrainingSet], Model]]

_RESULT_SCHEMA = """
    model_name string, position int, train_rows bigint, test_rows bigint,
    accuracy double, auc double, is_best boolean, folder string, model_location string
"""


class Candidate(NamedTuple):
    """A fitted model and its metrics on the test set."""

    name: str
    model: Model
    metrics: dict[str, float | None]


def fit_candidates(
    split: Split, fitters: Fitters = CANDIDATES, features: Sequence[str] = FEATURES
) -> list[Candidate]:
    """Fit and evaluate the candidate models concurrently, sharing one encoded training set."""
    training_set = TrainingSet.of_split(split, features=features)

    def fit_and_evaluate(name: str) -> Candidate:
        model = fitters[name](training_set)
        return Candidate(name, model, training.evaluate_model(model, split.test))

    return run_concurrently(
        split.rows.sparkSession, *[partial(fit_and_evaluate, name) for name in fitters]
    )


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest test AUC, choosing the first on a tie."""
    return max(candidates, key=lambda candidate: candidate.metrics["auc"] or 0.0)


def select_and_publish(
    source: Source,
    registry: ModelRegistry,
    runs_table: StoredTable,
    training_date: date,
    experiment: str = DEFAULT_EXPERIMENT,
    fitters: Fitters = CANDIDATES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Train every candidate on a table's labeled leads, save and log them all, and publish the best.

    Returns one row per candidate, with its ``folder`` in the registry, or no rows if a class is too
    small to train on. To train on the table's actual columns, set ``features`` to the result of
    :func:`leadmill.models.training.infer_feature_columns`.
    """
    spark = registry.spark
    split = training.split_leads(read_source(spark, source), features)
    if not training.can_train(split.class_sizes):
        return create_local_df(spark, [], _RESULT_SCHEMA)
    candidates = fit_candidates(split, fitters, features)
    save_tasks = [
        partial(registry.store, candidate.model, training_date)
        for candidate in candidates
    ]
    folders = dict(zip(fitters, run_concurrently(spark, *save_tasks), strict=True))
    best = select_best_candidate(candidates)
    split_sizes = (split.train_rows, split.test_rows)
    locations = {
        name: (folder, registry.location(folder)) for name, folder in folders.items()
    }
    rows = [
        (
            name,
            position,
            *split_sizes,
            metrics["accuracy"],
            metrics["auc"],
            name == best.name,
            *locations[name],
        )
        for position, (name, _, metrics) in enumerate(candidates, start=1)
    ]
    results = create_local_df(spark, rows, _RESULT_SCHEMA)
    log_runs(runs_table, results, experiment)
    registry.announce(folders[best.name], training_date, best.metrics)
    return results
