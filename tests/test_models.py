import math
import tracemalloc
from datetime import date
from functools import partial
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from leadmill.errors import SchemaError, SourceError
from leadmill.models import runs, training, tree_attribution, versions
from leadmill.models.attribution import linear_attributions
from leadmill.models.linear import LinearModel
from leadmill.models.registry import ModelRegistry, load_model
from leadmill.models.stages import LeadCleaner, LeadVectorizer
from leadmill.models.training import TrainingSet
from leadmill.operators import lookup
from leadmill.plans.model_selection import (
    Candidate,
    select_best_candidate,
    select_and_publish,
)
from leadmill.plans.scoring import score_leads
from leadmill.queries import scoring, scoring_sql
from leadmill.sources.tables import read_table
from tests.brute_force import fit_logistic_newton, l2_regularized_log_loss
from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    make_leads_df,
    make_leads,
    collect_sorted_tuples,
    make_uploads_df,
)

# Use small ensembles to keep the tests fast.
FITTERS = {
    "logistic": training.fit_logistic,
    "forest": partial(training.fit_forest, trees=30, depth=6),
    "boosted": partial(training.fit_boosted, trees=6, depth=3),
}


@pytest.fixture(scope="module")
def leads(spark):
    return make_leads_df(spark, make_leads(1500) + make_leads(20, 2, converted=None))


@pytest.fixture(scope="module")
def uploads(spark):
    null_feature_lead = {"lead_number": 1, "file_id": 9}
    unseen_value_leads = make_leads(
        1, 8, city="Nowhere", lead_source="Nowhere", time_on_site=math.inf
    )
    return make_uploads_df(
        spark, [*make_leads(40, 7), null_feature_lead, *unseen_value_leads]
    )


@pytest.fixture(scope="module")
def split(leads):
    return training.split_leads(leads)


@pytest.fixture(scope="module")
def prepared(split):
    return TrainingSet.of_split(split)


@pytest.fixture(scope="module")
def models(prepared):
    return {name: fit(prepared) for name, fit in FITTERS.items()}


def test_logistic_fit_matches_newton_reference_loss(models, prepared, split):
    examples = prepared.examples.collect()
    x = np.array([[1, *row.features.toArray()] for row in examples])
    y = np.array([row.label for row in examples])
    model = models["logistic"]
    weights = np.array(
        [
            model.intercept,
            *[
                weight
                for _, weight in collect_sorted_tuples(
                    model.terms, "position", "weight"
                )
            ],
        ]
    )
    assert l2_regularized_log_loss(x, y, weights) == pytest.approx(
        l2_regularized_log_loss(x, y, fit_logistic_newton(x, y)), rel=1e-4
    )
    assert sorted(
        row.margin for row in model.score(split.train).collect()
    ) == pytest.approx(sorted(x @ weights))


def test_preprocessing_does_not_leak_test_data(prepared, split):
    (fill_value,) = collect_sorted_tuples(
        prepared.preparation.layout.filter("feature = 'time_on_site'"), "fill_value"
    )[0]
    assert fill_value == pytest.approx(
        np.mean(collect_sorted_tuples(split.train, "time_on_site"))
    )
    assert fill_value != pytest.approx(
        np.mean(collect_sorted_tuples(split.rows, "time_on_site"))
    )


@pytest.mark.parametrize("kind", FITTERS)
def test_holdout_auc_exceeds_threshold(models, split, kind):
    assert training.evaluate_model(models[kind], split.test)["auc"] > 0.8


@pytest.mark.parametrize("kind", FITTERS)
def test_save_and_load_preserves_scores_on_raw_leads(
    spark, models, uploads, tmp_path, kind
):
    models[kind].save(str(tmp_path))
    scored_df = load_model(spark, str(tmp_path)).score(uploads)
    assert collect_sorted_tuples(
        scored_df, "row_id", "probability"
    ) == collect_sorted_tuples(models[kind].score(uploads), "row_id", "probability")
    assert all(
        0 <= p <= 1 and label == (p > 0.5)
        for p, label in collect_sorted_tuples(scored_df, "probability", "prediction")
    )
    assert_same_rows(scored_df.select(uploads.columns), uploads)
    with pytest.raises(SchemaError, match="city"):
        models[kind].score(uploads.drop("city"))


def test_forest_training_is_independent_of_input_partitioning(leads, models, uploads):
    retrained_model = FITTERS["forest"](
        TrainingSet.of_split(training.split_leads(leads.repartition(5)))
    )
    assert_same_rows(retrained_model.score(uploads), models["forest"].score(uploads))


def test_large_training_set_matches_slot_layout_and_is_independent_of_parallelism(
    spark, split, prepared, monkeypatch
):
    def collect_examples(num_cores: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        examples_df = TrainingSet.of_rows(split.train, 60_000).examples
        return examples_df.selectExpr("spark_partition_id() AS task", "*").collect()

    two_core_rows = collect_examples(2)
    assert two_core_rows == collect_examples(200)
    assert len({row.task for row in two_core_rows}) == 6
    assert {row.features.size for row in two_core_rows} == {
        prepared.preparation.layout.count()
    }


def test_loss_curve_ends_at_full_ensemble_log_loss(models, split):
    curve = collect_sorted_tuples(training.loss_curve(models["boosted"], split))
    scored_rows = collect_sorted_tuples(
        models["boosted"].score(split.test), "converted", "probability"
    )
    assert [point[0] for point in curve] == [1, 2, 3, 4, 5, 6]
    assert curve[-1][1] < curve[0][1]
    assert curve[-1][2] == pytest.approx(
        np.mean([-math.log(p if label else 1 - p) for label, p in scored_rows])
    )


def test_linear_attributions_sum_to_margin(models, uploads, leads):
    explanation = linear_attributions(models["logistic"], uploads, leads, ["row_id"])
    totals = {
        row.row_id: explanation.base_value + sum(row.attributions)
        for row in explanation.rows.collect()
    }
    assert totals == pytest.approx(
        dict(
            collect_sorted_tuples(models["logistic"].score(uploads), "row_id", "margin")
        )
    )


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_tree_attributions_sum_to_score(models, uploads, kind):
    explanation = tree_attribution.tree_attributions(models[kind], uploads, ["row_id"])
    totals = {
        row.row_id: explanation.base_value + sum(row.attributions)
        for row in explanation.rows.collect()
    }
    scores = collect_sorted_tuples(models[kind].score(uploads), "row_id", "probability")
    assert totals == pytest.approx(
        {
            row_id: p if kind == "forest" else math.log(p / (1 - p))
            for row_id, p in scores
        }
    )
    assert (
        explanation.feature_ranking().filter("feature_rank = 1").first().feature
        == "time_on_site"
    )


def test_shapley_values_match_brute_force():
    node = tree_attribution.Node
    # Feature 0 spans vector indices 0 and 1, and one path splits on it three times.
    tree = {
        0: node(0, 100, 0, 0, 0.5, 1, 2),
        1: node(0, 60, 1, 2, 0.3, 3, 4),
        2: node(0, 40, 2, 3, 0.6, 5, 6),
        3: node(0, 45, 0, 1, 0.4, 7, 8),
        7: node(0, 30, 0, 0, 0.2, 9, 10),
    }
    tree |= {
        4: node(-2, 15),
        5: node(7, 10),
        6: node(1, 30),
        8: node(4, 15),
        9: node(-5, 5),
        10: node(3, 25),
    }

    def compute_expected_value(x, known_features, index=0):
        current = tree[index]
        if current.left is None:
            return current.value
        if current.feature in known_features:
            return compute_expected_value(
                x,
                known_features,
                current.left if x[current.entry] <= current.test else current.right,
            )
        return sum(
            tree[child].size
            / current.size
            * compute_expected_value(x, known_features, child)
            for child in (current.left, current.right)
        )

    vectors = np.random.default_rng(0).random((40, 4))
    contribution_sums = np.zeros((40, 3))
    for order in permutations(range(3)):
        for position, feature in enumerate(order):
            contribution_sums[:, feature] += [
                compute_expected_value(x, order[: position + 1])
                - compute_expected_value(x, order[:position])
                for x in vectors
            ]
    np.testing.assert_allclose(
        tree_attribution.shapley_values([tree], vectors, 3),
        contribution_sums / 6,
        atol=1e-12,
    )


def test_batched_shapley_values_use_bounded_memory_and_match_per_row_values():
    node = tree_attribution.Node
    tree = {index: node(index % 7, 1) for index in range(63, 127)}
    for index in range(63):
        level = (index + 1).bit_length() - 1
        tree[index] = node(
            0, 64 >> level, level, level, 0.5, 2 * index + 1, 2 * index + 2
        )
    vectors = np.random.default_rng(0).random((20_000, 6))

    tracemalloc.start()
    batch_values = tree_attribution.shapley_values([tree], vectors, 6)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * vectors.nbytes
    per_row_values = [
        tree_attribution.shapley_values([tree], vector[None], 6)[0]
        for vector in vectors[:10]
    ]
    np.testing.assert_allclose(batch_values[:10], per_row_values, atol=1e-12)
    assert not tree_attribution.shapley_values([{0: node(3, 10)}], vectors, 6).any()


def test_scoring_with_joined_weights_matches_sql_reference(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "INLINE_CATEGORIES", 20)
    monkeypatch.setattr(versions, "VERSIONS_PER_SCAN", 4)
    warehouse_dir = str(data_dir / "sf0.001")
    assert_same_rows(
        scoring.score_probability(spark, warehouse_dir),
        run_sql(scoring_sql.SCORE_PROBABILITY, warehouse_dir),
    )
    assert_same_rows(
        scoring.model_backtest(spark, warehouse_dir),
        run_sql(scoring_sql.MODEL_BACKTEST, warehouse_dir),
    )


def test_scoring_keeps_all_columns_when_display_column_is_missing(
    spark, models, uploads, tmp_path
):
    display_df = score_leads(
        spark, uploads, models["logistic"], str(tmp_path / "shown")
    )
    assert display_df.columns == [
        "row_id",
        "upload_id",
        "prospect_id",
        "lead_number",
        "city",
        "country",
        "prediction",
    ]
    all_columns_df = score_leads(
        spark,
        uploads.drop("prospect_id"),
        models["logistic"],
        str(tmp_path / "all.csv"),
    )
    assert {"notes", "prediction"} < set(all_columns_df.columns)
    assert all_columns_df.count() == uploads.count()


def test_failed_publish_leaves_latest_model_unchanged(spark, models, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    run_date = date(2025, 3, 1)
    assert registry.publications().count() == 0
    with pytest.raises(SourceError, match="No model"):
        registry.load_latest()

    registry.publish(models["logistic"], run_date)
    failing_model = LinearModel(
        0.0, models["logistic"].terms.filter("raise_error('disk full') IS NULL")
    )
    with pytest.raises(Exception, match="disk full"):
        registry.publish(failing_model, run_date)
    assert registry.load_latest().intercept == models["logistic"].intercept

    registry.publish(
        LinearModel(1.5, models["logistic"].terms), run_date, {"auc": 0.1}, "test"
    )
    assert registry.load_latest().intercept == 1.5
    assert collect_sorted_tuples(
        registry.publications(), "metrics.auc", "triggered_by", "is_latest"
    ) == [(0.1, "test", True)]


def test_import_versions_is_idempotent(spark, data_dir, tmp_path):
    tables = [
        read_table(spark, str(data_dir / "sf0.001"), name)
        for name in ("model_versions", "model_terms")
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    file_snapshots = []
    for _ in range(2):
        registry.import_versions(*tables)
        file_snapshots.append(
            {path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()}
        )
    assert file_snapshots[0] == file_snapshots[1]
    assert registry.latest()["version_id"] == versions.get_latest_version(*tables)[0]


def test_selection_logs_and_saves_every_candidate_and_publishes_the_best(
    spark, leads, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    run_log = runs.runs_table(spark, str(tmp_path / "runs"))
    results = select_and_publish(
        leads, registry, run_log, date(2025, 3, 1), "trial", FITTERS
    ).collect()
    (best,) = [row for row in results if row.is_best]
    assert [(row.position, row.model_name) for row in results] == list(
        enumerate(FITTERS, start=1)
    )
    assert (best.train_rows, best.test_rows, best.auc) == (
        1200,
        300,
        max(row.auc for row in results),
    )
    assert all(
        (tmp_path / "registry" / row.folder / "model.json").exists() for row in results
    )
    assert registry.load_latest().kind == best.model_name
    logged_runs = collect_sorted_tuples(
        runs.build_leaderboard(run_log.read()),
        "experiment",
        "model_name",
        "auc",
        "is_best",
    )
    assert logged_runs == sorted(
        ("trial", row.model_name, row.auc, row.is_best) for row in results
    )


def test_trains_on_inferred_features_and_loads_models_by_run_id(spark, leads, tmp_path):
    custom_df = leads.selectExpr(
        "* EXCEPT (deal_value, lead_source, time_on_site)",
        "time_on_site AS `Minutes (est.)`",
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    run_log = runs.runs_table(spark, str(tmp_path / "runs"))
    fitters = {name: FITTERS[name] for name in ("logistic", "boosted")}
    select_and_publish(
        custom_df,
        registry,
        run_log,
        date(2025, 3, 1),
        fitters=fitters,
        features=training.infer_feature_columns(custom_df),
    )
    select_and_publish(
        leads,
        registry,
        run_log,
        date(2025, 3, 1),
        "later",
        {"logistic": training.fit_logistic},
    )

    test_df = training.split_leads(
        custom_df, training.infer_feature_columns(custom_df)
    ).test
    for run in (
        runs.build_leaderboard(run_log.read()).filter("experiment != 'later'").collect()
    ):
        model = runs.load_run_model(run_log, run.run_id)
        assert (model.kind, training.evaluate_model(model, test_df)["auc"]) == (
            run.model_name,
            pytest.approx(run.auc),
        )
        assert {"minutes_(est.)", "deal_value", "file_id"} & set(model.features) == {
            "minutes_(est.)"
        }
        assert run.auc > 0.8
    with pytest.raises(SourceError, match="has no run 7"):
        runs.load_run_model(run_log, 7)


def test_selection_requires_two_leads_per_class(spark, tmp_path):
    imbalanced_df = make_leads_df(
        spark, make_leads(20, converted=0) + make_leads(1, 2, converted=1)
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    run_log = runs.runs_table(spark, str(tmp_path / "runs"))
    assert (
        select_and_publish(imbalanced_df, registry, run_log, date(2025, 3, 1)).count()
        == 0
    )
    assert registry.latest() is None


def test_selection_breaks_ties_by_candidate_order():
    candidates = [
        Candidate(name, None, {"auc": auc})
        for name, auc in [("a", None), ("b", 0.8), ("c", 0.8)]
    ]
    assert select_best_candidate(candidates).name == "b"


def test_custom_stages_support_pipeline_save_and_load(split, uploads, tmp_path):
    tree = DecisionTreeClassifier(labelCol="converted", maxDepth=2)
    for output_col, stages in {
        "lead_source": [LeadCleaner()],
        "prediction": [LeadVectorizer(), tree],
    }.items():
        fitted_model = Pipeline(stages=stages).fit(split.train)
        fitted_model.save(str(tmp_path / output_col))
        loaded_model = PipelineModel.load(str(tmp_path / output_col))
        assert collect_sorted_tuples(
            loaded_model.transform(uploads), "row_id", output_col
        ) == collect_sorted_tuples(
            fitted_model.transform(uploads), "row_id", output_col
        )
