"""Streaming inference for uploaded leads."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadmill.columns import UPLOAD_TYPES
from leadmill.models.training import Model
from leadmill.operators.tiers import with_tier
from leadmill.sources.tables import StoredTable
from leadmill.streaming import triggers

_SCORE_TYPES = {
    "row_id": "bigint",
    "upload_id": "bigint",
    "lead_number": "bigint",
    "probability": "double",
    "prediction": "int",
    "tier": "string",
}


class ScoringStream:
    """Scores each incoming lead with a fixed model and appends the result to ``scores``.

    Scoring is stateless, and the file sink's commit log guarantees exactly-once output.
    """

    def __init__(self, spark: SparkSession, model: Model, output: str):
        self.scores = StoredTable(spark, output, _SCORE_TYPES)
        self._model = model

    def start(
        self, input_dir: str, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming Parquet uploads from ``input_dir``; see :func:`leadmill.streaming.triggers.start`."""
        uploads_df = triggers.read_arrivals(self.scores.spark, input_dir, UPLOAD_TYPES)
        scored_df = with_tier(self._model.score(uploads_df)).select(*_SCORE_TYPES)
        return triggers.start(
            scored_df.writeStream.format("parquet").option("path", self.scores.path),
            checkpoint_dir,
            interval,
        )
