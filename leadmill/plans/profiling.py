"""Write and read a table's full data profiling report."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadmill.columns import METADATA_COLUMNS, ID_COLUMNS, LABEL_COLUMN, STRING_FEATURES
from leadmill.errors import SourceError
from leadmill.operators.distributions import histogram
from leadmill.operators.profiling import associations, numbers, values
from leadmill.operators.shaping import standardize_names
from leadmill.session import run_concurrently, freeze, localize_or_checkpoint
from leadmill.sources.outputs import write_parquet
from leadmill.sources.storage import StoragePath
from leadmill.sources.tables import Source, read_source


def write_profile(
    spark: SparkSession, source: Source, output: str
) -> dict[str, DataFrame]:
    """Write each section of a table's profile under ``output``, and return the sections by name.

    Value counts are computed once and shared across sections. Identifiers and free text are excluded
    from association metrics because nearly every value would form its own group. String features and
    the label are always included, regardless of cardinality. Sections with no applicable columns are skipped.

    Each report is written to a new folder and supersedes the previous one once ``report.json`` points to it.
    """
    df = standardize_names(read_source(spark, source))
    columns = [name for name in df.columns if name not in METADATA_COLUMNS]
    counts = freeze(values.profile_counts(df, columns))
    summary = localize_or_checkpoint(values.column_summary(df, columns, counts=counts))
    low_cardinality_columns = {
        column.column_name
        for column in summary.filter("kind IN ('boolean', 'categorical')").collect()
    }
    numeric_columns = values.measure_columns(df, columns)
    grouping_columns = {*low_cardinality_columns, *STRING_FEATURES, LABEL_COLUMN} - {
        *ID_COLUMNS,
        *numeric_columns,
    }
    categorical_columns = [name for name in columns if name in grouping_columns]

    section_builders: dict[str, Callable[[], DataFrame]] = {
        "overview": partial(values.overview, df, columns, summary),
        "columns": lambda: summary,
        "values": partial(values.value_lists, counts),
    }
    if numeric_columns:
        section_builders["numeric"] = partial(
            numbers.numeric_summary, counts, numeric_columns
        )
        section_builders["histograms"] = partial(histogram, df, numeric_columns)
    if len(numeric_columns) > 1:
        section_builders["correlations"] = partial(
            associations.correlations, df, numeric_columns
        )
    if len(categorical_columns) > 1:
        section_builders["uncertainty"] = partial(
            associations.uncertainty_coefficients, df, categorical_columns
        )
    if numeric_columns and categorical_columns:
        section_builders["correlation_ratios"] = partial(
            associations.correlation_ratios, df, categorical_columns, numeric_columns
        )

    folder = f"report-{uuid.uuid4().hex}"

    def write_section(name: str) -> DataFrame:
        return write_parquet(section_builders[name](), f"{output}/{folder}/{name}")

    section_dfs = run_concurrently(
        spark, *[partial(write_section, name) for name in section_builders]
    )
    StoragePath(spark, f"{output}/report.json").write_json(
        {"folder": folder, "sections": list(section_builders)}
    )
    return dict(zip(section_builders, section_dfs, strict=True))


def read_profile(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the current report under ``output``, and return its sections by name."""
    manifest = StoragePath(spark, f"{output}/report.json").read_json()
    if manifest is None:
        raise SourceError(f"No profile has been written to {output}")
    return {
        name: spark.read.parquet(f"{output}/{manifest['folder']}/{name}")
        for name in manifest["sections"]
    }
