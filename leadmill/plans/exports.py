"""Jobs that export leads to downstream systems."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill.columns import FEATURES, FLAG_COLUMNS, LABEL_COLUMN
from leadmill.operators import cleaning, parsing, shaping
from leadmill.session import run_concurrently
from leadmill.sources.landing import read_landing
from leadmill.sources.outputs import write_csv, write_result
from leadmill.sources.tables import Source, read_source

logger = logging.getLogger(__name__)

ROW_KEY = ("file_id", "line_id")


class TrainingExports(NamedTuple):
    """The exported features and labels with their (rows, columns) shapes. ``ROW_KEY`` is the join key."""

    features: DataFrame
    labels: DataFrame
    features_shape: tuple[int, int]
    labels_shape: tuple[int, int]


def export_csv(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Export a table as CSV, overwriting any previous export, and return the written data."""
    return write_csv(read_source(spark, source), output)


def export_cleaned(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Run the full cleaning pipeline on a table and write the result."""
    return write_result(cleaning.clean_full(read_source(spark, source)), output)


def export_training_sets(
    spark: SparkSession, landing_path: str, features_output: str, labels_output: str
) -> TrainingExports:
    """Export matching feature and label datasets from a folder of raw CSV files.

    Unlabeled rows and identifier columns are dropped, and flags are encoded as 1 or 0. A flag missing
    from a file's header stays null, since 0 would imply that the lead answered no.
    """
    parsed = parsing.parse_lines(read_landing(spark, landing_path)).filter(
        "reason IS NULL"
    )
    flag_exprs = {
        flag: f"IF({parsing.in_header(flag)}, {flag}, NULL)" for flag in FLAG_COLUMNS
    }
    cleaned = shaping.with_expressions(cleaning.clean_basic(parsed), flag_exprs)
    features, labels = shaping.split_features_and_label(
        cleaned.select(*ROW_KEY, *FEATURES, "notes", LABEL_COLUMN), ROW_KEY
    )

    def export(df: DataFrame, path: str) -> tuple[DataFrame, tuple[int, int]]:
        exported_df = write_csv(df, path)
        shape = tuple(shaping.table_shape(exported_df).collect()[0])
        logger.info("Exported %d rows and %d columns to %s", *shape, path)
        return exported_df, shape

    exported_dfs, shapes = zip(
        *run_concurrently(
            spark,
            lambda: export(features, features_output),
            lambda: export(labels, labels_output),
        ),
        strict=True,
    )
    return TrainingExports(*exported_dfs, *shapes)
