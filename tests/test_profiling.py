import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadmill.operators.cells import value_counts
from leadmill.operators.profiling import associations, numbers
from leadmill.plans.profiling import read_profile, write_profile
from leadmill.session import create_local_df
from tests.samples import make_single_column_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_slices")


def test_numeric_summary_matches_pandas_and_returns_null_for_undefined_statistics(
    spark,
):
    sample = pd.Series([0.0, -0.0, 1, 1, 2.5, 3, 40, -7])
    data = [
        (x, 0.1, x if index < 1 else None, None)
        for index, x in enumerate([*sample, math.nan, math.inf, None])
    ]
    df = create_local_df(
        spark, data, "x double, constant double, single double, empty double"
    )
    stats = {
        row[0]: row
        for row in numbers.numeric_summary(
            value_counts(df, df.columns), df.columns
        ).collect()
    }
    x = stats["x"]
    assert (x.present_count, x.zero_count) == (8, 2)
    assert (x.variance, x.skewness, x.kurtosis) == pytest.approx(
        (sample.var(), sample.skew(), sample.kurt())
    )
    assert [x.p05, x.p25, x.p50, x.p75, x.p95] == pytest.approx(
        list(sample.quantile([0.05, 0.25, 0.5, 0.75, 0.95]))
    )
    assert (
        stats["constant"].variance,
        stats["constant"].skewness,
        stats["constant"].kurtosis,
    ) == (0, None, None)
    assert (stats["single"].p95, stats["single"].stddev) == (0, None)
    assert set(stats["empty"][3:]) == {None}


def test_joint_counts_are_summed_across_chunks(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(associations, "_CHUNK_ROWS", 10)
    data = [
        (str(n % 3), None if n % 7 == 0 else "" if n % 2 else "é", None)
        for n in range(200)
    ]
    df = create_local_df(spark, data, "a string, b string, empty string")
    expected = Counter((0, 1, a, b) for a, b, _ in data if b is not None)
    assert collect_sorted_tuples(associations.joint_counts(df, df.columns)) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_joint_counts_task_does_not_retain_input_strings_in_memory(spark, monkeypatch):
    df = create_local_df(spark, [], "first string, second string")
    map_funcs = []
    original_map_in_arrow = type(df).mapInArrow

    def capture_map_func(input_df, func, schema):
        map_funcs.append(func)
        return original_map_in_arrow(input_df, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", capture_map_func)
    associations.joint_counts(df, df.columns)
    allocated_bytes = []

    def generate_batches():
        for _ in range(30):
            yield pa.record_batch(
                {"first": ["a" * 100] * 10_000, "second": ["b" * 100, None] * 5_000}
            )
            allocated_bytes.append(pa.total_allocated_bytes())

    assert (
        sum(
            pa.Table.from_batches(map_funcs[0](generate_batches()))[
                "row_count"
            ].to_pylist()
        )
        == 150_000
    )
    assert max(allocated_bytes) - allocated_bytes[0] < 2_000_000


def test_uncertainty_coefficient_is_asymmetric(spark):
    df = create_local_df(
        spark,
        [("a", "x"), ("b", "x"), ("c", "y"), ("d", "y")],
        "city string, country string",
    )
    actual = associations.uncertainty_coefficients(df, df.columns).collect()
    assert {row.target_column: row.uncertainty for row in actual} == pytest.approx(
        {"country": 1, "city": 0.5}
    )


def test_quantiles_of_all_null_column_are_null(spark):
    assert collect_sorted_tuples(
        numbers.approximate_quantiles(
            make_single_column_df(spark, "x double", None), ["x"], [50]
        )
    ) == [("x", 50, 0, None)]


def test_write_profile_accepts_arbitrary_schema_and_overwrites_previous_report(
    spark, tmp_path
):
    df = spark.range(40).selectExpr(
        "id AS `Budget (est.)`", "id * id AS b", "string(id % 3) AS c", "id > 4 AS d"
    )
    sections = write_profile(spark, df, str(tmp_path))
    assert {name: section.count() for name, section in sections.items()} == {
        "overview": 1,
        "columns": 4,
        "values": 65,
        "numeric": 2,
        "histograms": 20,
        "correlations": 1,
        "uncertainty": 2,
        "correlation_ratios": 4,
    }
    assert collect_sorted_tuples(
        write_profile(spark, df.select("c"), str(tmp_path))["columns"], "column_name"
    ) == [("c",)]
    assert list(read_profile(spark, str(tmp_path))) == ["overview", "columns", "values"]


def test_profile_includes_associations_for_high_cardinality_feature(spark, tmp_path):
    df = spark.range(303).selectExpr(
        "string(id % 101) AS city", "int(id % 2) AS converted", "id AS total_visits"
    )
    sections = write_profile(spark, df, str(tmp_path))
    assert collect_sorted_tuples(sections["uncertainty"], "target_column") == [
        ("city",),
        ("converted",),
    ]
    assert ("city", "total_visits") in collect_sorted_tuples(
        sections["correlation_ratios"], "category_column", "number_column"
    )
