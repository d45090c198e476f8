"""Ingestion queries for landed files and the batch archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.columns import LABEL_COLUMN
from leadmill.operators import batches, parsing, shaping
from leadmill.plans import archiving, exports
from leadmill.session import (
    broadcast_if_small,
    make_scratch_path,
    localize_or_checkpoint,
)
from leadmill.sources.snapshots import SnapshotTable
from leadmill.sources.tables import read_table
from leadmill.sources.warehouse import Warehouse


def read_landed_files(spark: SparkSession, folder: str) -> parsing.LandedFiles:
    """Read the landed files from the file listing and raw line tables."""
    return parsing.LandedFiles(
        read_table(spark, folder, "incoming_files"),
        read_table(spark, folder, "incoming_lines"),
    )


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's raw and standardized column names, flagging collisions and unknown names."""
    return parsing.header_names(read_table(spark, folder, "incoming_files"))


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed CSV lines and return them with their rejection reasons."""
    quarantine = Warehouse(spark, make_scratch_path(spark, "warehouse")).quarantine
    quarantine.replace_partitions(
        parsing.get_rejected_lines(
            parsing.parse_lines(read_landed_files(spark, folder))
        )
    )
    return quarantine.read().select("file_id", "line_text", "reason")


def discover_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog each landed file's columns with their inferred type and role, and return the catalog."""
    catalog_table = Warehouse(spark, make_scratch_path(spark, "warehouse")).catalog
    catalog_df = parsing.catalog(read_landed_files(spark, folder))
    catalog_table.replace_partitions(catalog_df)
    return catalog_table.read().select(catalog_df.columns)


def latest_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leads from the latest archived CSV file for each run date."""
    latest_files_df = localize_or_checkpoint(
        batches.newest_csv_per_date(read_table(spark, folder, "archive_files"))
    )
    leads_df = batches.rows_of_files(
        read_table(spark, folder, "leads"), latest_files_df
    ).join(broadcast_if_small(latest_files_df), "file_id")
    return leads_df.select(
        "run_date", "object_key", "file_id", "lead_number", "lead_source", LABEL_COLUMN
    )


def latest_batch_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file that retraining would use on each date, with its total and labeled row counts."""
    training_files_df = localize_or_checkpoint(
        batches.training_files(read_table(spark, folder, "archive_files"))
    )
    counts_df = (
        batches.rows_of_files(
            read_table(spark, folder, "leads"),
            training_files_df.filter("file_id IS NOT NULL"),
        )
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({LABEL_COLUMN} IN (0, 1)) AS labeled_count"),
        )
    )
    return training_files_df.join(counts_df, "file_id", "left").selectExpr(
        "run_date",
        "outcome",
        "file_id",
        "object_key",
        *[
            f"IF(file_id IS NULL, NULL, coalesce({column}, 0)) AS {column}"
            for column in ("row_count", "labeled_count")
        ],
    )


def archive_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive, rewrite the latest run date, and return a summary of each batch."""
    leads_df = read_table(spark, folder, "leads")
    files_df = read_table(spark, folder, "archive_files")
    archive = archiving.batch_archive(spark, make_scratch_path(spark, "archive"))
    archiving.archive_listed_batches(leads_df, files_df, archive)
    latest_run_date = files_df.agg(F.max("run_date")).first()[0]
    archiving.archive_listed_batches(leads_df, files_df, archive, latest_run_date)
    return archiving.summarize_archive(archive)


def merge_resent_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert historical batches and then the latest run date into the current leads table, and return it."""
    leads_df = read_table(spark, folder, "leads")
    files_df = read_table(spark, folder, "archive_files")
    target_table = SnapshotTable(spark, make_scratch_path(spark, "current-leads"))
    latest_run_date = files_df.agg(F.max("run_date")).first()[0]
    archiving.upsert_batches(
        leads_df, files_df.filter(F.col("run_date") < latest_run_date), target_table
    )
    archiving.upsert_batches(leads_df, files_df, target_table, latest_run_date)
    return target_table.read().select(
        "lead_number", "file_id", "run_date", LABEL_COLUMN
    )


def export_warehouse_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the warehouse leads to CSV and read the export back."""
    return exports.export_csv(
        spark, read_table(spark, folder, "leads"), make_scratch_path(spark, "export")
    )


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Union the baseline and uploaded leads on their common columns."""
    baseline_df = read_table(spark, folder, "baseline_leads")
    uploads_df = read_table(spark, folder, "upload_leads")
    return shaping.nullify_non_finite(shaping.union_sides(baseline_df, uploads_df))
