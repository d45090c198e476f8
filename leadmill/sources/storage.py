"""File system utilities for any storage that Spark can access: local, HDFS or an object store.

Used for listings, headers, metadata files and renames. Row data is always read and written by Spark tasks.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from leadmill.errors import OutputError, SourceError

RESULT_MARKER = "_result.json"

# Directories where this library and Spark's writers keep uncommitted output.
_TEMP_DIR_PATTERN = re.compile(r"_staging-[0-9a-f]{32}|_temporary")


class StoragePath:
    """A path accessed through a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def require(self, description: str) -> StoragePath:
        """Return this path, or raise :class:`SourceError` if it doesn't exist."""
        if not self.exists():
            raise SourceError(f"The {description} {self.path} does not exist")
        return self

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's URI and modification time in milliseconds, including hidden files."""
        statuses = self._files.listStatusIterator(self._hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            uri = status.getPath().toString()
            if status.isFile():
                yield uri, status.getModificationTime()
            elif not _TEMP_DIR_PATTERN.fullmatch(uri.rpartition("/")[2]):
                yield from StoragePath(self.spark, uri).walk()

    def first_line(self) -> str | None:
        """Return a text file's first line without its line terminator, or None if the file is empty."""
        hadoop = self.spark._jvm.org.apache.hadoop
        codec = hadoop.io.compress.CompressionCodecFactory(
            self._files.getConf()
        ).getCodec(self._hadoop_path)
        stream = self._files.open(self._hadoop_path)
        line = hadoop.io.Text()
        try:
            size = hadoop.util.LineReader(
                codec.createInputStream(stream) if codec else stream, b"\n"
            ).readLine(line)
            return line.toString().removesuffix("\r") if size else None
        finally:
            stream.close()

    def copy_to(self, target: StoragePath) -> StoragePath:
        """Copy this file to ``target`` and return ``target``."""
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._files,
            self._hadoop_path,
            target._files,
            target._hadoop_path,
            False,
            self._files.getConf(),
        )
        return target

    def names(self) -> Iterator[str]:
        """Iterate over the names of this directory's direct children; empty if it doesn't exist."""
        statuses = self._files.listStatus(self._hadoop_path) if self.exists() else []
        return (status.getPath().getName() for status in statuses)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OutputError(f"Cannot move {self.path} to {target.path}")

    def read_json(self) -> dict | None:
        """Parse a small JSON file, or return None if it doesn't exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        self.write_text(json.dumps(content, default=str))

    def write_text(self, content: str) -> None:
        """Write a small file by renaming a temporary file, so readers never see a partial write."""
        jvm = self.spark._jvm
        temp_path = jvm.org.apache.hadoop.fs.Path(
            self._hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        rename_enum = jvm.org.apache.hadoop.fs.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(temp_path, self._hadoop_path, options)

    def _note(self) -> StoragePath:
        parent, _, name = self.uri().rpartition("/")
        return StoragePath(self.spark, f"{parent}/_writing-{name}.json")

    def was_being_written(self) -> bool:
        """Return whether a :meth:`being_written` block started on this path but did not complete."""
        return self._note().exists()

    @contextmanager
    def being_written(self) -> Iterator[None]:
        """Create an in-progress marker and remove it once the block succeeds.

        The marker is a sibling of this path, so overwriting the path cannot delete it.
        """
        marker = self._note()
        marker.write_json({"path": self.path})
        yield
        self._files.delete(marker._hadoop_path, False)

    @contextmanager
    def staging(self) -> Iterator[StoragePath]:
        """Yield a unique, hidden staging subdirectory and delete it on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._hadoop_path, True)
