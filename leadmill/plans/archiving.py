"""Archive warehouse batches by run date and maintain the latest record for each lead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.columns import BATCH_TYPES, LABEL_COLUMN, LEAD_COLUMNS
from leadmill.operators.batches import NEWEST_FIRST, files_of_date, rows_of_files
from leadmill.session import broadcast_if_small, localize_or_checkpoint
from leadmill.sources.snapshots import SnapshotTable
from leadmill.sources.tables import StoredTable

_FILE_TYPES = {
    "object_key": "string",
    "modified_at": "timestamp_ntz",
    "run_date": "date",
}


def _with_file_metadata(
    df: DataFrame, listing_df: DataFrame, run_date: date | None
) -> DataFrame:
    files_df = localize_or_checkpoint(
        files_of_date(listing_df, run_date).select("file_id", *_FILE_TYPES)
    )
    return (
        rows_of_files(df, files_df)
        .selectExpr(*BATCH_TYPES)
        .join(broadcast_if_small(files_df), "file_id")
    )


def batch_archive(spark: SparkSession, path: str) -> StoredTable:
    """Return the archive table at ``path``: leads with file metadata, partitioned by run date and file ID."""
    return StoredTable(
        spark, path, {**BATCH_TYPES, **_FILE_TYPES}, ["run_date", "file_id"]
    )


def archive_listed_batches(
    df: DataFrame,
    listing_df: DataFrame,
    archive: StoredTable,
    run_date: date | None = None,
) -> None:
    """Archive the listed batches, optionally for one run date, overwriting only their partitions."""
    # Rebalancing splits a large batch across tasks and writes a small one as a single file.
    archive.replace_partitions(
        _with_file_metadata(df, listing_df, run_date).hint("rebalance", "file_id")
    )


def summarize_archive(archive: StoredTable) -> DataFrame:
    """Count the rows, distinct leads and conversions in each archived batch."""
    return (
        archive.read()
        .groupBy("file_id", "run_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT lead_number) AS lead_count"),
            F.expr(f"count_if({LABEL_COLUMN} = 1) AS converted_count"),
        )
    )


def upsert_batches(
    df: DataFrame,
    listing_df: DataFrame,
    target: SnapshotTable,
    run_date: date | None = None,
) -> None:
    """Upsert the listed batches, optionally for one run date, into a table keyed by lead number.

    The latest file takes precedence, then the row with the highest label. Existing rows keep their
    file name and modification time and are ranked by the same rules, so upserts are idempotent and
    order-independent. Each upsert writes only the new batches' rows.
    """
    updates_df = _with_file_metadata(
        df.filter("lead_number IS NOT NULL"), listing_df, run_date
    )
    precedence = (
        f"{NEWEST_FIRST}, {LABEL_COLUMN} DESC, xxhash64({', '.join(LEAD_COLUMNS)})"
    )
    target.upsert(updates_df, "lead_number", precedence)
