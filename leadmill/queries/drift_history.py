"""Queries over the stored daily drift records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.drift import records
from leadmill.operators.shaping import build_date_spine
from leadmill.session import make_scratch_path
from leadmill.sources.drift_store import DriftStore
from leadmill.sources.tables import read_table


def _read_latest_writes(spark: SparkSession, folder: str) -> DataFrame:
    return records.standing_writes(read_table(spark, folder, "drift_flags"))


def drift_flag_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest record for each date to a drift store, and read the records back."""
    store = DriftStore(spark, make_scratch_path(spark, "drift-records"))
    store.write_records(_read_latest_writes(spark, folder))
    return store.verdicts().select(
        "run_date",
        "status",
        "drift_detected",
        "current_data",
        "columns_analyzed",
        "current_rows",
        "error",
    )


def drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert message for every date whose record reports drift."""
    return records.alerts(_read_latest_writes(spark, folder))


def retrain_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retraining decision and its reason for each date."""
    writes = read_table(spark, folder, "drift_flags")
    return records.decisions(build_date_spine(writes), records.standing_writes(writes))


def drifted_column_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each column's drift frequency, maximum score and most recent drift date."""
    return records.column_history(_read_latest_writes(spark, folder))
