"""Queries that train, compare and publish models.

Training queries return no rows if either class has fewer than two labeled leads.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadmill.columns import LABEL_COLUMN
from leadmill.models import runs, training
from leadmill.models.linear import LinearModel
from leadmill.models.registry import ModelRegistry
from leadmill.models.training import TrainingSet
from leadmill.models.tree_attribution import tree_attributions
from leadmill.models.trees import TreeModel
from leadmill.operators.shaping import filter_labeled
from leadmill.operators.splitting import class_sizes
from leadmill.plans import model_selection
from leadmill.plans.backtesting import replay_retraining
from leadmill.plans.retraining import retrain_on_newest
from leadmill.session import run_concurrently, create_local_df, make_scratch_path
from leadmill.sources.tables import read_table

_WEIGHTS_SCHEMA = "position int, feature string, category string, weight double"
_UPLOAD_SCORES_SCHEMA = (
    "row_id bigint, lead_number bigint, probability double, prediction int"
)
_SPLIT_SCORES_SCHEMA = "lead_number bigint, file_id bigint, converted int, side string, probability double, prediction int"
_LOSS_CURVE_SCHEMA = "boost_round int, train_rows bigint, test_rows bigint, train_loss double, test_loss double"
_RUN_SCORES_SCHEMA = """
    row_id bigint, model_name string, lead_number bigint, logged_auc double, reloaded_auc double, is_best boolean,
    probability double, prediction int
"""
_EXPLANATIONS_SCHEMA = """
    row_id bigint, model_name string, feature string, attribution double, base_value double,
    reason_rank int, feature_rank int
"""


def _fit_logistic_on_all_leads(spark: SparkSession, folder: str) -> LinearModel | None:
    labeled_df = filter_labeled(read_table(spark, folder, "leads"))
    class_counts = class_sizes(labeled_df)
    if not training.can_train(class_counts):
        return None
    return training.fit_logistic(TrainingSet.of_rows(labeled_df, sum(class_counts)))


def _fit_and_score_split(
    spark: SparkSession, folder: str, fit: Callable[[TrainingSet], TreeModel]
) -> DataFrame:
    split = training.split_leads(read_table(spark, folder, "leads"))
    if not training.can_train(split.class_sizes):
        return create_local_df(spark, [], _SPLIT_SCORES_SCHEMA)
    model = fit(TrainingSet.of_split(split))
    model.save(make_scratch_path(spark, model.kind))
    return model.score(split.rows).select(
        "lead_number", "file_id", LABEL_COLUMN, "side", "probability", "prediction"
    )


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic model on all labeled leads, save it, and return its weights and intercept."""
    model = _fit_logistic_on_all_leads(spark, folder)
    if model is None:
        return create_local_df(spark, [], _WEIGHTS_SCHEMA)
    model.save(make_scratch_path(spark, model.kind))
    intercept_df = create_local_df(
        spark, [(-1, "intercept", None, model.intercept)], _WEIGHTS_SCHEMA
    )
    return intercept_df.unionByName(model.terms.select(intercept_df.columns))


def train_save_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish the logistic model, then reload it from the registry and score the raw uploads."""
    model = _fit_logistic_on_all_leads(spark, folder)
    if model is None:
        return create_local_df(spark, [], _UPLOAD_SCORES_SCHEMA)
    registry = ModelRegistry(spark, make_scratch_path(spark, "registry"))
    registry.publish(model, date.today())
    scored_df = registry.load_latest().score(read_table(spark, folder, "upload_leads"))
    return scored_df.select("row_id", "lead_number", "probability", "prediction")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a random forest, and score the training and test sets."""
    return _fit_and_score_split(spark, folder, training.fit_forest)


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save gradient-boosted trees, and score the training and test sets."""
    return _fit_and_score_split(spark, folder, training.fit_boosted)


def boosting_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and test log loss per boosting round, to show where more trees stop helping."""
    split = training.split_leads(read_table(spark, folder, "leads"))
    if not training.can_train(split.class_sizes):
        return create_local_df(spark, [], _LOSS_CURVE_SCHEMA)
    return training.loss_curve(
        training.fit_boosted(TrainingSet.of_split(split)), split
    ).selectExpr(
        "boost_round",
        f"{split.train_rows}L AS train_rows",
        f"{split.test_rows}L AS test_rows",
        "train_loss",
        "test_loss",
    )


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the logistic model, the forest and the boosted trees, and publish the best by AUC."""
    root = make_scratch_path(spark, "selection")
    registry = ModelRegistry(spark, f"{root}/registry")
    run_log = runs.runs_table(spark, f"{root}/runs")
    leads_df = read_table(spark, folder, "leads")
    return model_selection.select_and_publish(
        leads_df, registry, run_log, date.today()
    ).drop("folder", "model_location")


def score_logged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Log a model comparison, then reload each run's model, re-evaluate it and score the uploads."""
    root = make_scratch_path(spark, "selection")
    registry = ModelRegistry(spark, f"{root}/registry")
    run_log = runs.runs_table(spark, f"{root}/runs")
    leads_df = read_table(spark, folder, "leads")
    uploads_df = read_table(spark, folder, "upload_leads")
    model_selection.select_and_publish(leads_df, registry, run_log, date.today())
    test_df = training.split_leads(leads_df).test

    def score_run(run: Row) -> DataFrame:
        model = runs.load_run_model(run_log, run.run_id)
        return model.score(uploads_df).select(
            "row_id",
            F.lit(run.model_name),
            "lead_number",
            *map(
                F.lit,
                (run.auc, training.evaluate_model(model, test_df)["auc"], run.is_best),
            ),
            "probability",
            "prediction",
        )

    scored_dfs = run_concurrently(
        spark,
        *[
            partial(score_run, run)
            for run in runs.build_leaderboard(run_log.read()).collect()
        ],
    )
    return reduce(
        DataFrame.union, scored_dfs, create_local_df(spark, [], _RUN_SCORES_SCHEMA)
    )


def explain_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-feature Shapley values for each uploaded lead, using the better of the two tree models.

    A lead's attributions and ``base_value`` sum to its score: the probability for a random forest,
    the log-odds for boosted trees. ``reason_rank`` ranks the features within the lead, and
    ``feature_rank`` across all uploads, both by absolute attribution.
    """
    split = training.split_leads(read_table(spark, folder, "leads"))
    if not training.can_train(split.class_sizes):
        return create_local_df(spark, [], _EXPLANATIONS_SCHEMA)
    fit_functions = {name: training.CANDIDATES[name] for name in ("forest", "boosted")}
    best = model_selection.select_best_candidate(
        model_selection.fit_candidates(split, fit_functions)
    )
    attributions = tree_attributions(
        best.model, read_table(spark, folder, "upload_leads"), ["row_id"]
    )
    return (
        attributions.reasons(len(attributions.features))
        .join(F.broadcast(attributions.feature_ranking()), "feature")
        .withColumn("model_name", F.lit(best.name))
        .select(
            "row_id",
            "model_name",
            "feature",
            "attribution",
            "base_value",
            "reason_rank",
            "feature_rank",
        )
    )


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Append the tracking log to a runs table, and return each run's metrics, flagging the best per experiment."""
    run_log = runs.runs_table(spark, make_scratch_path(spark, "runs"))
    run_log.append(
        read_table(spark, folder, "run_metrics").withColumn(
            "model_location", F.lit(None)
        )
    )
    return runs.build_leaderboard(run_log.read())


def publish_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all stored model versions to a registry, and return the latest version for each training date."""
    registry = ModelRegistry(spark, make_scratch_path(spark, "registry"))
    registry.import_versions(
        read_table(spark, folder, "model_versions"),
        read_table(spark, folder, "model_terms"),
    )
    return (
        registry.publications()
        .join(registry.term_counts(), "folder", "left")
        .selectExpr(
            "training_date",
            "version_id",
            "model_path",
            "metrics.*",
            "triggered_by",
            "coalesce(term_count, 0) AS term_count",
            "is_latest",
        )
    )


def retrain_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on only the latest archived file, publish the model, and return its held-out metrics."""
    registry = ModelRegistry(spark, make_scratch_path(spark, "registry"))
    return retrain_on_newest(
        read_table(spark, folder, "leads"),
        read_table(spark, folder, "archive_files"),
        registry,
    )


def retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the performance of drift-triggered retraining with the initial model on each archived batch."""
    return replay_retraining(
        *(
            read_table(spark, folder, name)
            for name in ("baseline_leads", "leads", "archive_files")
        )
    )
