"""Drift reporting: select a test for each column and determine whether each batch has drifted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.columns import METADATA_COLUMNS, ID_COLUMNS
from leadmill.errors import SchemaError
from leadmill.functions.sql import is_one_of, number
from leadmill.functions.statistics import kolmogorov_smirnov_p_value
from leadmill.operators.cells import value_counts, global_group, zero_counts
from leadmill.operators.drift.distances import compute_distances
from leadmill.operators.drift.frequencies import frequency_tests
from leadmill.operators.shaping import split_columns_by_type, require_columns
from leadmill.session import run_concurrently, freeze, localize_or_checkpoint

# These columns differ between any two datasets, so testing them for drift is uninformative.
EXCLUDED_COLUMNS = (*ID_COLUMNS, "notes", *METADATA_COLUMNS)


@dataclass(frozen=True)
class DriftRules:
    """Thresholds for selecting drift tests and interpreting their results.

    On large samples, significance tests flag negligible differences. Baselines with more than
    ``small_baseline`` values therefore use the ``distance`` threshold; the rest use ``significance``.
    Numeric columns with at most ``few_values`` distinct values are treated as categorical. A batch
    has drifted when at least ``drifted_share`` of its scored columns have drifted.
    """

    small_baseline: int = 1000
    few_values: int = 5
    distance: float = 0.1
    significance: float = 0.05
    drifted_share: float = 0.5


DEFAULT_RULES = DriftRules()


def compare_counts(
    baseline: DataFrame,
    current: DataFrame,
    numeric_cols: Sequence[str],
    batch_cols: Sequence[str] = (),
    keys: Sequence[str] = ("column_name",),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a drift report from materialized baseline and current value counts.

    Returns the sample sizes, ``kind``, ``test``, ``score``, ``threshold`` and ``drifted`` for each
    batch and column. The last four are null when either side has no non-null values.
    """
    group_keys = [*keys, *batch_cols]
    has_numeric_type = is_one_of("column_name", numeric_cols)
    known_numeric = f"({has_numeric_type} AND greatest(baseline_values, current_values) > {rules.few_values})"
    frequency_df, distance_df = run_concurrently(
        baseline.sparkSession,
        lambda: localize_or_checkpoint(
            frequency_tests(
                baseline, current, batch_cols, keys, only_where=f"NOT {known_numeric}"
            )
        ),
        lambda: localize_or_checkpoint(
            compute_distances(baseline, current, batch_cols, keys)
        ),
    )
    selected_tests_df = frequency_df.join(distance_df, group_keys, "left").selectExpr(
        "*",
        f"""IF({known_numeric} OR ({has_numeric_type} AND distinct_values > {rules.few_values}),
               'numeric', 'categorical') AS kind""",
        f"""CASE WHEN baseline_count = 0 OR current_count = 0 THEN NULL
                 WHEN baseline_count > {rules.small_baseline}
                     THEN IF(kind = 'numeric', 'wasserstein', 'jensen_shannon')
                 WHEN kind = 'numeric' THEN 'ks'
                 WHEN distinct_values > 2 THEN 'chi_square'
                 ELSE 'z_test' END AS test""",
    )
    return selected_tests_df.selectExpr(
        *group_keys,
        "baseline_rows",
        "current_rows",
        "kind",
        "baseline_count",
        "current_count",
        "test",
        f"""CASE test WHEN 'wasserstein' THEN wasserstein_score
                      WHEN 'jensen_shannon' THEN jensen_shannon
                      WHEN 'ks' THEN {kolmogorov_smirnov_p_value("ks_statistic", "baseline_count", "current_count")}
                      WHEN 'chi_square' THEN chi_square_p
                      WHEN 'z_test' THEN z_p END AS score""",
        f"""CASE WHEN test IN ('wasserstein', 'jensen_shannon') THEN {number(rules.distance)}
                 WHEN test IS NOT NULL THEN {number(rules.significance)} END AS threshold""",
    ).selectExpr(
        "*",
        """CASE WHEN test IN ('wasserstein', 'jensen_shannon') THEN score >= threshold
                WHEN test = 'ks' THEN score <= threshold
                ELSE score < threshold END AS drifted""",
    )


def verdicts(
    report_df: DataFrame,
    batch_cols: Sequence[str] = (),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate a report to one row per batch, with row counts, drifted columns and ``drift_detected``."""
    map_entries = "collect_list(struct(column_name, struct(test, score, drifted)))"
    return (
        report_df.groupBy(*batch_cols)
        .agg(
            F.expr("max(baseline_rows) AS reference_rows"),
            F.expr("max(current_rows) AS current_rows"),
            F.expr("int(count(*)) AS columns_analyzed"),
            F.expr("int(count(score)) AS scored_columns"),
            F.expr("int(count_if(drifted)) AS drifted_count"),
            F.expr(
                "sort_array(collect_list(IF(drifted, column_name, NULL))) AS drifted_columns"
            ),
            F.expr(f"map_from_entries(sort_array({map_entries})) AS column_drifts"),
        )
        .selectExpr(
            "*",
            f"scored_columns > 0 AND drifted_count >= scored_columns * {number(rules.drifted_share)}"
            " AS drift_detected",
        )
    )


class DriftMonitor:
    """Compares any number of DataFrames with one baseline, whose value counts are computed only once.

    A baseline column is compared if it is in ``candidate_cols`` and not in ``excluded_cols``.
    """

    def __init__(
        self,
        baseline: DataFrame,
        candidate_cols: Iterable[str],
        rules: DriftRules = DEFAULT_RULES,
        excluded_cols: Iterable[str] = EXCLUDED_COLUMNS,
        name: str = "baseline",
    ):
        included_cols = set(candidate_cols) - set(excluded_cols)
        self.columns = [name for name in baseline.columns if name in included_cols]
        if not self.columns:
            raise SchemaError(
                "The baseline and the current table share no column to compare"
            )
        self.numeric, _ = split_columns_by_type(baseline, self.columns)
        self.rules = rules
        self.name = name
        self._baseline = baseline

    @cached_property
    def baseline_counts(self) -> DataFrame:
        return freeze(value_counts(self._baseline, self.columns))

    def count_sides(
        self,
        current: DataFrame,
        batch_cols: Sequence[str] = (),
        expected_batches: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Return materialized value counts for the baseline and for each batch.

        ``batch_cols`` must be non-null. ``expected_batches`` lists batches to include even if they have no rows.
        """
        require_columns(current, self.columns, "the drift check")
        mismatched_cols = set(self.numeric) ^ set(
            split_columns_by_type(current, self.columns)[0]
        )
        if mismatched_cols:
            raise SchemaError(
                f"Columns are numeric on one side only: {', '.join(sorted(mismatched_cols))}"
            )
        counts = value_counts(current, self.columns, batch_cols)
        expected_batches = (
            expected_batches if batch_cols else global_group(current.sparkSession)
        )
        if expected_batches is not None:
            counts = counts.unionByName(
                zero_counts(expected_batches.select(*batch_cols), self.columns)
            )
        return run_concurrently(
            current.sparkSession, lambda: self.baseline_counts, lambda: freeze(counts)
        )

    def report(
        self,
        current: DataFrame,
        batch_cols: Sequence[str] = (),
        expected_batches: DataFrame | None = None,
    ) -> DataFrame:
        """Test each column of each batch for drift; see :func:`compare_counts`."""
        return compare_counts(
            *self.count_sides(current, batch_cols, expected_batches),
            self.numeric,
            batch_cols,
            rules=self.rules,
        )

    def verdicts(
        self,
        current: DataFrame,
        batch_cols: Sequence[str] = (),
        expected_batches: DataFrame | None = None,
    ) -> DataFrame:
        """Determine whether each batch has drifted; see :func:`verdicts`."""
        return verdicts(
            self.report(current, batch_cols, expected_batches), batch_cols, self.rules
        )
