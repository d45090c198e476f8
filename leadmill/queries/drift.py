"""Data drift queries that compare the warehouse with the baseline, overall and per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadmill.columns import FEATURES, LABEL_COLUMN, NUMERIC_FEATURES, STRING_FEATURES
from leadmill.functions.sql import number
from leadmill.functions.statistics import kolmogorov_smirnov_p_value
from leadmill.operators import distributions
from leadmill.operators.batches import arrival_order
from leadmill.operators.cells import IS_PRESENT, value_counts
from leadmill.operators.drift import summaries
from leadmill.operators.drift.distances import compute_distances
from leadmill.operators.drift.frequencies import frequency_tests, summarize_sides
from leadmill.operators.drift.report import DEFAULT_RULES, DriftMonitor
from leadmill.operators.drift.rolling import detect_rolling_drift
from leadmill.plans import drift_checks
from leadmill.queries.scoring import load_latest_model
from leadmill.session import (
    broadcast_if_small,
    run_concurrently,
    freeze,
    make_scratch_path,
    localize_or_checkpoint,
)
from leadmill.sources.drift_store import DriftStore
from leadmill.sources.tables import read_table

_BATCH_KEYS = ["file_id"]
_SIZE_COLUMNS = ("file_id", "column_name", "baseline_count", "current_count")
_VERDICT_COLUMNS = (
    "current_rows",
    "scored_columns",
    "drifted_count",
    "drift_detected",
    "array_join(drifted_columns, ',') AS drifted_columns",
)
_LOW_CARDINALITY_COLUMNS = (*STRING_FEATURES, "contact_attempts", LABEL_COLUMN)
_DISTANCE_THRESHOLD = number(DEFAULT_RULES.distance)
_SIGNIFICANCE_LEVEL = number(DEFAULT_RULES.significance)


def _read_baseline_and_current(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "baseline_leads"), read_table(
        spark, folder, "leads"
    )


def _batch_counts(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> list[DataFrame]:
    baseline, leads = _read_baseline_and_current(spark, folder)
    return DriftMonitor(baseline, columns).count_sides(leads, _BATCH_KEYS)


def _batch_distances(baseline_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    comparison_args = (baseline_counts, batch_counts, _BATCH_KEYS)
    return summarize_sides(*comparison_args).join(
        compute_distances(*comparison_args), ["column_name", *_BATCH_KEYS], "left"
    )


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the whole warehouse with the baseline, and return the stored per-column report."""
    return drift_checks.write_drift_report(
        spark,
        *_read_baseline_and_current(spark, folder),
        make_scratch_path(spark, "drift-report"),
    )


def dataset_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return one drift result for the whole warehouse, with the names of its drifted columns."""
    baseline, leads = _read_baseline_and_current(spark, folder)
    return (
        DriftMonitor(baseline, leads.columns)
        .verdicts(leads)
        .selectExpr(*_VERDICT_COLUMNS)
    )


def drift_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return one drift result per batch, with the names of its drifted columns."""
    baseline, leads = _read_baseline_and_current(spark, folder)
    return (
        DriftMonitor(baseline, leads.columns)
        .verdicts(leads, _BATCH_KEYS)
        .selectExpr(*_BATCH_KEYS, *_VERDICT_COLUMNS)
    )


def batch_drift_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write a full report per batch, and return each column's test result with its baseline and current distributions."""
    store = DriftStore(spark, make_scratch_path(spark, "batch-drift"), _BATCH_KEYS)
    drift_checks.check_batches(*_read_baseline_and_current(spark, folder), store)
    test_columns = ["kind", "test", "score", "drifted"]
    bin_columns = ["category", "lower_edge", "upper_edge"]
    count_exprs = [
        "baseline_in_bin AS baseline_count",
        "current_in_bin AS current_count",
    ]
    return (
        store.reports()
        .filter("bin IS NOT NULL")
        .selectExpr(
            "file_id", "column_name", "bin", *test_columns, *bin_columns, *count_exprs
        )
    )


def daily_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the latest file of each run date for drift, and return the stored records."""
    store = DriftStore(spark, make_scratch_path(spark, "daily-drift"))
    sources = [
        f"{folder}/{table}.parquet"
        for table in ("baseline_leads", "leads", "archive_files")
    ]
    return drift_checks.check_all_dates(*sources, store).selectExpr(
        "run_date",
        "IF(status = 'summary', 'ok', 'error') AS status",
        "file_id",
        "drift_detected",
        "reference_rows",
        "current_rows",
        "columns_analyzed",
        "scored_columns",
        "drifted_count",
        "drifted_columns",
    )


def drift_rolling_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Check batches in arrival order, updating the baseline after each drift so a persistent shift alerts only once."""
    baseline, leads = _read_baseline_and_current(spark, folder)
    batch_order = localize_or_checkpoint(
        arrival_order(leads, read_table(spark, folder, "archive_files")).select(
            "step", "file_id"
        )
    )
    batches = leads.join(broadcast_if_small(batch_order), "file_id")
    drift_results = detect_rolling_drift(
        DriftMonitor(baseline, leads.columns), batches, batch_order.count()
    )
    return (
        drift_results.join(batch_order, "step")
        .join(
            batch_order.toDF("baseline_step", "baseline_file_id"),
            "baseline_step",
            "left",
        )
        .select(
            "step",
            "file_id",
            "baseline_file_id",
            "scored_columns",
            "drifted_count",
            "drift_detected",
        )
    )


def drift_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on each batch's numeric features."""
    counts = _batch_counts(spark, folder, NUMERIC_FEATURES)
    return _batch_distances(*counts).selectExpr(
        *_SIZE_COLUMNS,
        "ks_statistic AS statistic",
        f"{kolmogorov_smirnov_p_value('ks_statistic', 'baseline_count', 'current_count')} AS p_value",
        f"p_value <= {_SIGNIFICANCE_LEVEL} AS drifted",
    )


def drift_wasserstein(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Wasserstein distance for each batch's numeric features, raw and in baseline standard deviations."""
    counts = _batch_counts(spark, folder, NUMERIC_FEATURES)
    return _batch_distances(*counts).selectExpr(
        *_SIZE_COLUMNS,
        "wasserstein AS distance",
        "wasserstein_score AS score",
        f"score >= {_DISTANCE_THRESHOLD} AS drifted",
    )


def drift_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each batch's Kolmogorov-Smirnov statistic and Wasserstein score from binned value counts."""
    baseline, leads = _read_baseline_and_current(spark, folder)
    bins = summaries.fit_bins(baseline, NUMERIC_FEATURES)
    counts = run_concurrently(
        spark,
        lambda: freeze(summaries.binned_value_counts(baseline, bins)),
        lambda: freeze(summaries.binned_value_counts(leads, bins, _BATCH_KEYS)),
    )
    return _batch_distances(*counts).selectExpr(
        *_SIZE_COLUMNS,
        "ks_statistic",
        "wasserstein_score",
        f"wasserstein_score >= {_DISTANCE_THRESHOLD} AS drifted",
    )


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each batch's predicted probabilities, which is detectable before labels arrive."""
    model = load_latest_model(spark, folder)
    baseline, leads = map(model.score, _read_baseline_and_current(spark, folder))
    counts = DriftMonitor(baseline, ["probability"]).count_sides(leads, _BATCH_KEYS)
    return _batch_distances(*counts).selectExpr(
        "file_id",
        "current_rows",
        "baseline_mean",
        "current_mean",
        "wasserstein_score AS score",
        f"score >= {_DISTANCE_THRESHOLD} AS drifted",
    )


def drift_jensen_shannon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jensen-Shannon distance between each batch's value distributions and the baseline's."""
    test_results = frequency_tests(
        *_batch_counts(spark, folder, _LOW_CARDINALITY_COLUMNS), _BATCH_KEYS
    )
    return test_results.selectExpr(
        *_SIZE_COLUMNS,
        "jensen_shannon AS score",
        f"score >= {_DISTANCE_THRESHOLD} AS drifted",
    )


def drift_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chi-square goodness-of-fit test on each batch's value counts against the baseline proportions."""
    return frequency_tests(
        *_batch_counts(spark, folder, _LOW_CARDINALITY_COLUMNS), _BATCH_KEYS
    ).selectExpr(
        *_SIZE_COLUMNS,
        "int(distinct_values - 1) AS degrees",
        "chi_square AS statistic",
        "chi_square_p AS p_value",
        f"p_value < {_SIGNIFICANCE_LEVEL} AS drifted",
    )


def drift_z_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pooled two-proportion z-test on each batch's binary columns."""
    baseline, leads = _read_baseline_and_current(spark, folder)
    baseline_counts = freeze(value_counts(baseline, (*FEATURES, LABEL_COLUMN)))
    # Columns with more than two distinct baseline values cannot be binary, so prune them from the warehouse scan.
    non_binary_columns = (
        baseline_counts.filter(IS_PRESENT)
        .groupBy("column_name")
        .count()
        .filter("count > 2")
        .collect()
    )
    candidate_columns = sorted(
        set(FEATURES) - {column.column_name for column in non_binary_columns}
    )
    batch_counts = freeze(
        value_counts(leads, (*candidate_columns, LABEL_COLUMN), _BATCH_KEYS)
    )
    return (
        frequency_tests(baseline_counts, batch_counts, _BATCH_KEYS)
        .filter("distinct_values <= 2")
        .selectExpr(
            *_SIZE_COLUMNS,
            "baseline_share",
            "current_share",
            "z_score",
            "z_p AS p_value",
            f"p_value < {_SIGNIFICANCE_LEVEL} AS drifted",
        )
    )


def drift_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline and warehouse histograms for each numeric feature, using shared bins."""
    return distributions.paired_histograms(
        *_read_baseline_and_current(spark, folder), NUMERIC_FEATURES
    )


def drift_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative frequency of each string feature value in the baseline and the warehouse."""
    return distributions.paired_value_shares(
        *_read_baseline_and_current(spark, folder), STRING_FEATURES
    )
