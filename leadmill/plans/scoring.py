"""Score a batch of leads, or raw CSV uploads line by line."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.columns import LEAD_COLUMNS
from leadmill.functions.sql import texts
from leadmill.models.training import Model
from leadmill.operators import parsing
from leadmill.operators.shaping import standardize_names
from leadmill.session import (
    broadcast_if_small,
    run_concurrently,
    localize_or_checkpoint,
)
from leadmill.sources.landing import read_landing
from leadmill.sources.outputs import write_parquet, write_result
from leadmill.sources.tables import Source, read_source

logger = logging.getLogger(__name__)

DISPLAY_COLUMNS = ("prospect_id", "lead_number", "city", "country", "prediction")

_UPLOAD_KEYS = ("row_id", "upload_id")


def display_view(
    scored: DataFrame, columns: Sequence[str] = DISPLAY_COLUMNS
) -> DataFrame:
    """Select any upload keys followed by the display columns, or all columns if a display column is missing."""
    if not set(columns) <= set(scored.columns):
        return scored
    return scored.select(
        *[key for key in _UPLOAD_KEYS if key in scored.columns and key not in columns],
        *columns,
    )


def score_leads(
    spark: SparkSession,
    source: Source,
    model: Model,
    output: str,
    columns: Sequence[str] = DISPLAY_COLUMNS,
) -> DataFrame:
    """Predict conversion for every raw lead in the source, and write the result."""
    leads = standardize_names(read_source(spark, source))
    return write_result(display_view(model.score(leads), columns), output)


class ScoredUploads(NamedTuple):
    """The written outputs: per-line results (``answers``), rejected lines (``quarantine``) and per-file counts (``files``)."""

    answers: DataFrame
    quarantine: DataFrame
    files: DataFrame


def score_csv_files(
    spark: SparkSession, path: str, model: Model, output: str
) -> ScoredUploads:
    """Write a prediction or a rejection reason for every non-empty line of a CSV file or folder.

    A line's ``outcome`` is 'scored', a line-level error, or a file-level error ('bad_header' or 'missing_feature').
    For 'missing_feature', ``files`` lists the ``missing_features``. An invalid line or file never affects another.
    """
    landed_files = read_landing(spark, path)
    files = localize_or_checkpoint(
        landed_files.csv_files.selectExpr(
            "file_id",
            "object_key",
            f"IF(usable, array_except(array({texts(model.used_features)}), names), NULL) AS missing_features",
            """CASE WHEN NOT usable THEN 'bad_header'
                    WHEN size(missing_features) > 0 THEN 'missing_feature' END AS refusal""",
        )
    )
    extra_column_types = {
        name: "double" if name in model.numeric else "string"
        for name in model.features
        if name not in LEAD_COLUMNS
    }
    file_statuses = broadcast_if_small(files)
    parsed = parsing.parse_lines(landed_files, extra_column_types).join(
        file_statuses.filter("refusal IS NULL"), "file_id"
    )
    rejected_file_lines = landed_files.lines.filter("line_text != ''").join(
        file_statuses.filter("refusal IS NOT NULL"), "file_id"
    )
    line_key = ["file_id", "line_id AS line_number"]
    invalid_lines = parsed.filter("reason IS NOT NULL").selectExpr(
        *line_key, "line_text", "reason"
    )
    quarantine = write_parquet(
        invalid_lines.union(
            rejected_file_lines.selectExpr(*line_key, "line_text", "refusal")
        ),
        f"{output}/quarantine",
    )

    leads = parsed.filter("reason IS NULL").selectExpr(
        f"struct({', '.join(line_key)}) AS _line", *LEAD_COLUMNS, "extra.*"
    )
    scored = model.score(leads).selectExpr(
        "_line.*", "'scored' AS outcome", *DISPLAY_COLUMNS
    )
    unscored = quarantine.selectExpr("file_id", "line_number", "reason AS outcome")
    rejected_counts = quarantine.groupBy("file_id").agg(
        F.count("*").alias("rejected_lines")
    )
    line_results, files = run_concurrently(
        spark,
        lambda: write_parquet(
            scored.unionByName(unscored, allowMissingColumns=True), f"{output}/answers"
        ),
        lambda: write_parquet(
            files.join(rejected_counts, "file_id", "left").fillna(
                0, ["rejected_lines"]
            ),
            f"{output}/files",
        ),
    )
    rejected_line_count, rejected_file_count = files.selectExpr(
        "coalesce(sum(rejected_lines), 0)", "count(refusal)"
    ).first()
    logger.info(
        "%d lines were not scored and %d files were refused; see %s",
        rejected_line_count,
        rejected_file_count,
        output,
    )
    return ScoredUploads(line_results, quarantine, files)
