import json
import math
from datetime import date

import numpy as np
import pytest

from leadmill.errors import SchemaError
from leadmill.operators import ordering
from leadmill.operators.drift import rolling, summaries
from leadmill.operators.drift.distances import compute_distances
from leadmill.operators.drift.frequencies import frequency_tests
from leadmill.operators.drift.report import DriftMonitor, DriftRules
from leadmill.queries import drift as drift_queries
from leadmill.queries.drift_sql import batch_verdicts
from leadmill.session import freeze, create_local_df
from tests.brute_force import ks_and_wasserstein_distances
from tests.comparing import run_sql
from tests.samples import (
    make_single_column_df,
    make_leads_df,
    make_leads,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_slices")


def make_batches_df(spark, batches: dict[int, np.ndarray], key_col: str = "batch"):
    return create_local_df(
        spark,
        [(key, x) for key, values in batches.items() for x in values],
        f"{key_col} int, x double",
    )


def make_edge_case_samples(size: int) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(size)
    samples = [
        rng.normal(0, 1, size),
        rng.normal(0, 3, size // 2),
        rng.integers(-2, 3, size).astype(float),
        np.where(rng.random(size) < 0.6, 0.0, rng.exponential(2, size)),
        np.append(rng.normal(0, 1, size), [1e7, -1e6]),
        rng.choice([-50.0, 50.0], size),
        np.array([0.25]),
    ]
    return dict(enumerate(samples))


def make_df_from_counts(spark, counts: dict[str, int]):
    return make_single_column_df(
        spark,
        "x string",
        *[value for value, count in counts.items() for _ in range(count)],
    )


def compare_frequencies(spark, baseline: dict[str, int], current: dict[str, int]):
    return frequency_tests(
        *DriftMonitor(make_df_from_counts(spark, baseline), ["x"]).count_sides(
            make_df_from_counts(spark, current)
        )
    ).first()


@pytest.mark.parametrize(("shape", "offset"), [(0, 0), (3, 1e9), (5, 0), (6, 0)])
def test_distances_match_brute_force(spark, shape, offset):
    baseline = make_edge_case_samples(301)[shape] + offset
    batches = {
        key: values + offset for key, values in make_edge_case_samples(120).items()
    } | {99: np.tile(baseline, 3)}
    monitor = DriftMonitor(
        make_single_column_df(spark, "x double", *baseline, None, math.nan, math.inf),
        ["x"],
    )
    distances = compute_distances(
        *monitor.count_sides(make_batches_df(spark, batches), ["batch"]), ["batch"]
    ).collect()
    results = {
        row.batch: (row.ks_statistic, row.wasserstein_score) for row in distances
    }
    assert results == {
        key: pytest.approx(ks_and_wasserstein_distances(baseline, batch), rel=1e-9)
        for key, batch in batches.items()
    }
    assert results[99] == (0, 0)


@pytest.mark.parametrize("shape", [0, 3, 4, 5])
def test_binned_distances_are_within_tolerance(spark, shape):
    baseline = make_edge_case_samples(5001)[shape]
    batches = make_edge_case_samples(3000)
    baseline_df = make_single_column_df(spark, "x double", *baseline)
    bins = summaries.fit_bins(baseline_df, ["x"])
    binned_counts = summaries.binned_value_counts(
        baseline_df, bins
    ), summaries.binned_value_counts(make_batches_df(spark, batches), bins, ["batch"])
    distances = compute_distances(*map(freeze, binned_counts), ["batch"]).collect()
    assert len(distances) == len(batches)
    for row in distances:
        exact_ks, exact_wasserstein = ks_and_wasserstein_distances(
            baseline, batches[row.batch]
        )
        assert row.ks_statistic == pytest.approx(exact_ks, abs=0.01)
        assert row.wasserstein_score == pytest.approx(
            exact_wasserstein, abs=0.01 + 0.02 * exact_wasserstein
        )


def test_approximate_distances_match_exact_on_warehouse_data(spark, data_dir):
    warehouse_dir = str(data_dir / "sf0.01")
    key_cols = ["file_id", "column_name", "baseline_count", "current_count"]
    estimates = collect_sorted_tuples(
        drift_queries.drift_numeric_approx(spark, warehouse_dir),
        *key_cols,
        "ks_statistic",
        "wasserstein_score",
    )
    ks_rows = collect_sorted_tuples(
        drift_queries.drift_ks(spark, warehouse_dir), *key_cols, "statistic"
    )
    wasserstein_rows = collect_sorted_tuples(
        drift_queries.drift_wasserstein(spark, warehouse_dir), *key_cols, "score"
    )
    for (*key, ks, wasserstein), (*exact_key, exact_ks), (*_, exact_wasserstein) in zip(
        estimates, ks_rows, wasserstein_rows, strict=True
    ):
        assert key == exact_key
        assert ks == (
            None if exact_wasserstein is None else pytest.approx(exact_ks, abs=0.01)
        )
        assert wasserstein == (
            None
            if exact_wasserstein is None
            else pytest.approx(exact_wasserstein, abs=0.01 + 0.02 * exact_wasserstein)
        )


def test_chi_square_and_jensen_shannon_match_known_values(spark):
    result = compare_frequencies(
        spark, {"a": 50, "b": 30, "c": 20}, {"a": 30, "b": 30, "c": 40}
    )
    assert (result.chi_square, result.chi_square_p) == pytest.approx(
        (28, math.exp(-14))
    )
    assert result.jensen_shannon == pytest.approx(0.172115, abs=1e-6)


def test_z_test_matches_known_values(spark):
    result = compare_frequencies(spark, {"No": 50, "Yes": 50}, {"No": 70, "Yes": 30})
    assert (result.z_score, result.z_p) == pytest.approx((2.886751, 0.003892), abs=1e-6)


def test_frequency_tests_handle_disjoint_categories(spark):
    result = compare_frequencies(spark, {"a": 5}, {"b": 5})
    assert result.jensen_shannon == pytest.approx(math.sqrt(math.log(2)))
    assert (
        result.chi_square,
        result.chi_square_p,
        result.baseline_share,
        result.current_share,
    ) == (None, 0, 0, 1)


@pytest.mark.parametrize(
    ("size", "tests"),
    [(1000, {"ks", "chi_square", "z_test"}), (4000, {"wasserstein", "jensen_shannon"})],
)
def test_identical_data_reports_no_drift(spark, size, tests):
    leads_df = make_leads_df(spark, make_leads(size))
    report = DriftMonitor(leads_df, leads_df.columns).report(leads_df).collect()
    assert len(report) == 31
    assert {row.test for row in report} == tests
    assert {row.drifted for row in report} == {False}


def test_detects_drift_when_half_of_scored_columns_drift(spark):
    schema = "batch int, a string, b string, c string"
    baseline_df = create_local_df(spark, [(0, "x", "x", "x")] * 30, schema)
    current_df = create_local_df(
        spark,
        [(1, "y", "x", None), (2, "y", "x", "x"), (3, None, None, None)] * 30,
        schema,
    )
    expected_batches_df = make_single_column_df(spark, "batch int", 1, 2, 3, 4)
    result_df = DriftMonitor(baseline_df, "abc").verdicts(
        current_df, ["batch"], expected_batches_df
    )
    assert collect_sorted_tuples(
        result_df,
        "batch",
        "current_rows",
        "scored_columns",
        "drifted_columns",
        "drift_detected",
    ) == [
        (1, 30, 2, ["a"], True),
        (2, 30, 3, ["a"], False),
        (3, 30, 0, [], False),
        (4, 0, 0, [], False),
    ]


def test_empty_baseline_reports_no_scores_and_no_drift(spark):
    result = (
        DriftMonitor(make_single_column_df(spark, "x double"), ["x"])
        .verdicts(make_single_column_df(spark, "x double", 1.0))
        .first()
    )
    assert (result.reference_rows, result.columns_analyzed, result.scored_columns) == (
        0,
        1,
        0,
    )
    assert not result.drift_detected


def test_monitor_requires_shared_columns_with_compatible_types(spark):
    numeric_df = make_single_column_df(spark, "x double", 1.0)
    with pytest.raises(SchemaError, match="share no column"):
        DriftMonitor(numeric_df, ["y"])
    with pytest.raises(SchemaError, match="one side only: x"):
        DriftMonitor(numeric_df, ["x"]).report(
            make_single_column_df(spark, "x string", "one")
        )


def test_rolling_baseline_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(rolling, "LOOK_AHEAD", 6)
    initial_baseline = np.linspace(0, 10, 50)
    batches = {
        step: initial_baseline + shift
        for step, shift in enumerate([0, 5, 5, 5.1, 5.2, 5.4, 0, 9, 9], start=1)
    }
    expected, baseline_step = [], 0
    for step, values in batches.items():
        drifted = (
            ks_and_wasserstein_distances(
                batches.get(baseline_step, initial_baseline), values
            )[1]
            >= 0.1
        )
        expected.append((step, baseline_step, drifted))
        baseline_step = step if drifted else baseline_step

    monitor = DriftMonitor(
        make_single_column_df(spark, "x double", *initial_baseline),
        ["x"],
        DriftRules(small_baseline=10),
    )
    result_df = rolling.detect_rolling_drift(
        monitor, make_batches_df(spark, batches, "step"), len(batches)
    )
    assert (
        collect_sorted_tuples(result_df, "step", "baseline_step", "drift_detected")
        == expected
    )


def test_rolling_baseline_matches_sql_reference_on_warehouse_data(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 10_000)
    warehouse_dir = str(data_dir / "sf0.001")
    csv_files_sql = "FROM archive_files SEMI JOIN leads USING (file_id) WHERE object_key LIKE '%.csv'"
    file_ids = run_sql(
        f"SELECT file_id {csv_files_sql} ORDER BY modified_at, object_key",
        warehouse_dir,
    )["file_id"].to_pylist()
    expected, baseline_file_id = [], None
    for step, file_id in enumerate(file_ids, start=1):
        baseline_sql = (
            f"(FROM leads WHERE file_id = {baseline_file_id})"
            if baseline_file_id
            else "baseline_leads"
        )
        drift_sql = batch_verdicts(
            f"(FROM leads WHERE file_id = {file_id})", baseline_sql
        )
        (result,) = run_sql(
            f"SELECT scored_columns, drifted_count, drift_detected FROM {drift_sql}",
            warehouse_dir,
        ).to_pylist()
        expected.append((step, file_id, baseline_file_id, *result.values()))
        baseline_file_id = file_id if result["drift_detected"] else baseline_file_id
    assert (
        collect_sorted_tuples(
            drift_queries.drift_rolling_baseline(spark, warehouse_dir)
        )
        == expected
    )
