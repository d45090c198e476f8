"""A keyed table that supports upserts with snapshot isolation for readers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.ordering import first_per_group
from leadmill.sources.storage import StoragePath

MAX_DELTAS = 16


class SnapshotTable:
    """A merge-on-read table with a base and one delta per upsert. A pointer file lists only completed writes.

    Reads deduplicate the keys found in the deltas. Exceeding ``MAX_DELTAS`` triggers compaction into a new base.
    Old directories are kept for active readers, and cleanup is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = StoragePath(spark, root)
        self._pointer = self._root / "current.json"

    def read(self) -> DataFrame | None:
        """Return the current snapshot, or None before the first upsert."""
        manifest = self._pointer.read_json()
        if manifest is None:
            return None
        reader = self._root.spark.read.schema(manifest["schema"])
        key = manifest["key"]
        base_path, *delta_paths = [
            (self._root / folder).path for folder in manifest["folders"]
        ]
        base_df = reader.parquet(base_path)
        if not delta_paths:
            return base_df
        deltas_df = reader.parquet(*delta_paths)
        candidates_df = base_df.join(deltas_df, key, "left_semi").unionByName(deltas_df)
        return base_df.join(deltas_df, key, "left_anti").unionByName(
            first_per_group(candidates_df, [key], manifest["precedence"])
        )

    def upsert(self, df: DataFrame, key: str, precedence: str) -> None:
        """Upsert rows, keeping the first existing or new row per ``key`` by the SQL ordering ``precedence``."""
        existing_folders = (self._pointer.read_json() or {}).get("folders", [])
        folders = [
            *existing_folders,
            self._write(first_per_group(df, [key], precedence)),
        ]
        schema = df.schema.toNullable().toDDL()
        self._pointer.write_json(
            {"folders": folders, "key": key, "precedence": precedence, "schema": schema}
        )
        if len(existing_folders) > MAX_DELTAS:
            self.compact()

    def compact(self) -> None:
        """Merge the base and deltas into a new base."""
        if manifest := self._pointer.read_json():
            self._pointer.write_json(manifest | {"folders": [self._write(self.read())]})

    def _write(self, df: DataFrame) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        df.write.parquet((self._root / folder).path)
        return folder
