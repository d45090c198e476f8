"""Streaming drift detection for incoming batches, with retraining on drifted batches.

The input is Parquet files of warehouse rows. All rows of a batch, identified by ``file_id``, must
become visible atomically: write them to a staging directory and rename it into place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadmill.columns import BATCH_TYPES
from leadmill.functions.sql import text
from leadmill.models.registry import ModelRegistry
from leadmill.operators.batches import arrival_order
from leadmill.operators.drift import records
from leadmill.plans.drift_checks import open_monitor, record_drift
from leadmill.plans.retraining import action_log, retrain_drifted
from leadmill.session import localize_or_checkpoint
from leadmill.sources.drift_store import DriftStore
from leadmill.sources.tables import Source, StoredTable, read_source
from leadmill.streaming import triggers


class DriftStream:
    """Appends incoming batches to ``leads`` and keeps one drift record per batch in ``store``.

    Baseline counts are computed once, and all batches in a micro-batch are checked in one job. Rows are
    partitioned by micro-batch and drift records by batch, so a replay overwrites them without adding duplicates.
    """

    def __init__(self, spark: SparkSession, baseline: Source, output: str):
        self.spark = spark
        self.leads = StoredTable(
            spark, f"{output}/leads", {**BATCH_TYPES, "epoch": "bigint"}, ["epoch"]
        )
        self.store = DriftStore(spark, f"{output}/drift", ["file_id"])
        self._monitor = open_monitor(spark, baseline, list(BATCH_TYPES))

    def start(
        self, input_dir: str, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming from ``input_dir``; see :func:`leadmill.streaming.triggers.start`."""
        stream_df = triggers.read_arrivals(self.spark, input_dir, BATCH_TYPES)
        return triggers.start(
            stream_df.writeStream.foreachBatch(self._receive), checkpoint_dir, interval
        )

    def _receive(self, df: DataFrame, epoch_id: int) -> None:
        self.leads.replace_partitions(df.withColumn("epoch", F.lit(epoch_id)))
        self._react(self.leads.read().filter(F.col("epoch") == epoch_id), epoch_id)

    def _react(self, df: DataFrame, epoch_id: int) -> None:
        path_literal = text(f"{self.leads.path}/epoch={epoch_id}")
        files_df = df.selectExpr(
            "file_id", "current_date() AS run_date", f"{path_literal} AS object_key"
        ).distinct()
        record_drift(self._monitor, df, files_df, self.store)


class RetrainingStream(DriftStream):
    """A :class:`DriftStream` that publishes a model for each drifted batch.

    Only CSV files in the archive ``listing`` are checked, oldest first within a micro-batch. A batch
    that arrives before its listing row stays pending, and is processed by a later micro-batch or on restart.
    ``actions`` records the action taken for each batch, and which batch's model was the latest afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        baseline: Source,
        listing: Source,
        registry: ModelRegistry,
        output: str,
    ):
        super().__init__(spark, baseline, output)
        self.actions = action_log(spark, f"{output}/actions")
        self._arrived = StoredTable(
            spark,
            f"{output}/arrived",
            {"file_id": "bigint", "epoch": "bigint"},
            ["epoch"],
        )
        self._listing = listing
        self._registry = registry

    def start(
        self, input_dir: str, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        self._handle_pending()
        return super().start(input_dir, checkpoint_dir, interval)

    def _react(self, df: DataFrame, epoch_id: int) -> None:
        self._arrived.replace_partitions(df.select("file_id", "epoch").distinct())
        self._handle_pending()

    def _handle_pending(self) -> None:
        pending_df = self._arrived.read().join(
            self.actions.read(), "file_id", "left_anti"
        )
        if pending_df.isEmpty():
            return
        files_df = localize_or_checkpoint(
            arrival_order(pending_df, read_source(self.spark, self._listing))
        )
        if files_df.isEmpty():
            return
        min_epoch = pending_df.join(files_df, "file_id").agg(F.min("epoch")).first()[0]
        leads_df = self.leads.read().filter(F.col("epoch") >= min_epoch)
        drift_df = record_drift(self._monitor, leads_df, files_df, self.store)
        decisions_df = files_df.join(
            records.decisions(files_df.select("file_id"), drift_df), "file_id"
        )
        retrain_drifted(leads_df, decisions_df, self._registry, self.actions)
