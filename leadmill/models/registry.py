"""File-based registry of published models.

::

    <root>/latest.json                        metadata of the version used for scoring
    <root>/models/<date>/metadata.json        metadata of the current version for a training date
    <root>/models/<date>/<version id>.json    commit marker for a fully published version
    <root>/reserved/<version id>.json         the saved model reserved for a version
    <root>/models/<date>/model-<random>/      model artifacts

A model is always saved to a new folder before any metadata points to it, so scoring is unaffected
by a publish that fails partway through or replaces the model in use.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadmill.errors import SourceError
from leadmill.models.linear import LinearModel
from leadmill.models.preparation import read_metadata
from leadmill.models.training import Model
from leadmill.models.trees import TreeModel
from leadmill.session import run_concurrently, create_local_df
from leadmill.sources.storage import StoragePath

DEFAULT_TRIGGER = "manual"

_METADATA_SCHEMA = """
    training_date date, version_id bigint, model_path string, folder string, triggered_by string,
    metrics struct<accuracy: double, f1_score: double, auc: double>
"""


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model of any kind."""
    kind = read_metadata(spark, f"{path}/model.json")["kind"]
    return (LinearModel if kind == LinearModel.kind else TreeModel).load(spark, path)


class ModelRegistry:
    """Tracks the current model for each training date and the most recently published model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = StoragePath(spark, root)

    def store(self, model: Model, training_date: date) -> str:
        """Save a model without publishing it, and return its folder relative to the registry root."""
        folder = f"models/{training_date}/model-{uuid.uuid4().hex}"
        model.save((self._root / folder).path)
        return folder

    def location(self, folder: str) -> str:
        """Return the URI for loading a stored model directly, without the registry."""
        return (self._root / folder).uri()

    def reserve(
        self, version_id: int, folder: str, metrics: Mapping[str, float | None]
    ) -> None:
        """Pin a version to a stored model before publishing, so that a resumed run publishes the same model."""
        (self._root / f"reserved/{version_id}.json").write_json(
            {"folder": folder, "metrics": metrics}
        )

    def reservation(self, version_id: int) -> tuple[str, dict] | None:
        """Return the folder and metrics reserved for a version, if any."""
        reserved = (self._root / f"reserved/{version_id}.json").read_json()
        return reserved and (reserved["folder"], reserved["metrics"])

    def announce(
        self,
        folder: str,
        training_date: date,
        metrics: Mapping[str, float | None] | None = None,
        triggered_by: str | None = None,
        version_id: int | None = None,
        model_path: str | None = None,
    ) -> dict:
        """Register a stored model as current for its date and as the latest, regardless of its date or metrics.

        ``version_id`` defaults to the epoch time in microseconds. ``model_path`` defaults to the
        model's storage path; an imported model keeps its original path.
        """
        metadata = {
            "training_date": training_date,
            "version_id": time.time_ns() // 1000 if version_id is None else version_id,
            "model_path": (
                (self._root / folder).path if model_path is None else model_path
            ),
            "folder": folder,
            "triggered_by": DEFAULT_TRIGGER if triggered_by is None else triggered_by,
            "metrics": metrics,
        }
        date_dir = f"models/{training_date}"
        for name in (
            f"{date_dir}/metadata.json",
            "latest.json",
            f"{date_dir}/{metadata['version_id']}.json",
        ):
            (self._root / name).write_json(metadata)
        return metadata

    def publish(
        self,
        model: Model,
        training_date: date,
        metrics: Mapping[str, float | None] | None = None,
        triggered_by: str | None = None,
    ) -> dict:
        """Save a model and register it as the latest version."""
        return self.announce(
            self.store(model, training_date), training_date, metrics, triggered_by
        )

    def import_versions(self, versions: DataFrame, terms: DataFrame) -> None:
        """Publish the models in the ``versions`` and ``terms`` tables, in their original publication order.

        The import is idempotent: versions already in the registry are not stored again.
        """

        def store_if_missing(version: Row) -> str:
            if existing := self.receipt(version.training_date, version.version_id):
                return existing["folder"]
            model = LinearModel(
                version.intercept,
                terms.filter(F.col("version_id") == version.version_id),
            )
            return self.store(model, version.training_date)

        history = sorted(
            versions.collect(),
            key=lambda version: (version.published_at, version.version_id),
        )
        save_tasks = [partial(store_if_missing, version) for version in history]
        for version, folder in zip(
            history, run_concurrently(self.spark, *save_tasks), strict=True
        ):
            metrics = version.metrics.asDict() if version.metrics else None
            self.announce(
                folder,
                version.training_date,
                metrics,
                version.triggered_by,
                version.version_id,
                version.model_path,
            )

    def receipt(self, training_date: date, version_id: int) -> dict | None:
        """Return a version's metadata if it was fully published, even if it has since been superseded."""
        return (self._root / f"models/{training_date}/{version_id}.json").read_json()

    def latest(self) -> dict | None:
        """Return the metadata of the most recently published model."""
        return (self._root / "latest.json").read_json()

    def load_latest(self) -> Model:
        latest = self.latest()
        if latest is None:
            raise SourceError(f"No model has been published to {self._root.path}")
        return load_model(self.spark, (self._root / latest["folder"]).path)

    def publications(self) -> DataFrame:
        """Return the current metadata for each training date, with an ``is_latest`` flag."""
        latest = self.latest()
        if latest is None:
            return create_local_df(
                self.spark, [], f"{_METADATA_SCHEMA}, is_latest boolean"
            )
        metadata_df = self.spark.read.schema(_METADATA_SCHEMA).json(
            f"{self._root.path}/models/*/metadata.json"
        )
        return metadata_df.withColumn("is_latest", F.col("folder") == latest["folder"])

    def term_counts(self) -> DataFrame:
        """Count the stored terms per logistic model ``folder``, omitting models with no terms."""
        models_dir = self._root / "models"
        if not models_dir.exists():
            return create_local_df(self.spark, [], "folder string, term_count bigint")
        artifacts_df = self.spark.read.schema("feature string").parquet(
            models_dir.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        folder = F.regexp_extract(
            "_metadata.file_path", r"/(models/[^/]+/[^/]+)/terms/[^/]+\z", 1
        )
        return (
            artifacts_df.select(folder.alias("folder"))
            .filter("folder != ''")
            .groupBy("folder")
            .agg(F.expr("count(*) AS term_count"))
        )
