"""Read and write directories of CSV objects with differing headers, such as the landing zone and the archive.

An object is a file, or a directory named like one whose part files each start with the header. Archived
parts are split further into chunks so that tasks can copy them in parallel; concatenating them restores the part.

Directories are listed through the file system, because Spark's own listing skips names that start with ``_``
or ``.``. Headers come from each part's first line. The text is parsed once and materialized in the shared directory.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.csv_text import is_csv_key, split_fields
from leadmill.functions.sql import text
from leadmill.operators.parsing import LandedFiles
from leadmill.session import (
    broadcast_if_small,
    run_concurrently,
    materialise,
    create_df_in_batches,
    make_scratch_path,
    localize_or_checkpoint,
)
from leadmill.sources.storage import StoragePath

# Matches the suffix after the object key in the path of a part file or chunk.
_PART_FILE_SUFFIX_PATTERN = text(
    r"(?:/file_id=(-?\d+)/part=(\d+)/offset=(\d+)|(?<=\.csv))/part-[^/]*\z"
)
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_PART_HEADER_SCHEMA = (
    "path string, file_id bigint, part int, offset bigint, header_line string"
)


@dataclass(frozen=True)
class LandedDelivery(LandedFiles):
    """A file-backed delivery, where ``line_id`` is the line number within the object (the header is line 1).

    ``raw`` holds the unparsed lines, including headers, in the format that :func:`write_objects` expects.
    """

    raw: DataFrame


def list_part_files(root: StoragePath, any_suffix: bool = False) -> DataFrame:
    """List the CSV files at or under a path with their object key, modification time and ID, without opening them.

    Keys start with the base name of ``root``. An object's ID is parsed from its path if present, and is otherwise a
    hash of its key and modification time, so a file redelivered under the same name counts as a new file.
    With ``any_suffix``, non-hidden files with other extensions are included too.
    """
    parent = posixpath.dirname(root.uri()).rstrip("/")
    partition_exprs = [
        f"try_cast(regexp_extract(uri, {_PART_FILE_SUFFIX_PATTERN}, {group}) AS bigint)"
        for group in (1, 2, 3)
    ]
    return (
        create_df_in_batches(
            root.spark, root.walk(), "uri string, modified_millis bigint"
        )
        .selectExpr(
            "*",
            f"regexp_replace(substring(uri, {len(parent) + 2}), {_PART_FILE_SUFFIX_PATTERN}, '') AS object_key",
            f"{partition_exprs[0]} AS stated_id",
            f"coalesce(lpad({partition_exprs[1]}, 10, '0'), uri) AS part_name",
            f"coalesce({partition_exprs[2]}, 0) AS offset",
        )
        .filter(
            f"{is_csv_key()} OR ({any_suffix} AND object_key NOT RLIKE '(^|/)[_.][^/]*$')"
        )
        .selectExpr(
            "*",
            "timestamp_millis(max(modified_millis) OVER (PARTITION BY object_key, stated_id)) AS modified_at",
        )
        .withColumn(
            "file_id", F.expr("coalesce(stated_id, xxhash64(object_key, modified_at))")
        )
        .drop("stated_id", "modified_millis")
    )


def _open(spark: SparkSession, piece: Row) -> tuple[str, tuple]:
    """Return a Spark-readable path for a part file, and its metadata row matching ``_PART_HEADER_SCHEMA``."""
    file = StoragePath(spark, piece.uri)
    name = posixpath.basename(piece.uri)
    if name.startswith(("_", ".")):
        file = file.copy_to(
            StoragePath(spark, make_scratch_path(spark, "hidden-file")) / f"copy{name}"
        )
    header = None if piece.offset else file.first_line()
    escaped_path = _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", file.path)
    return escaped_path, (
        file.absolute_path(),
        piece.file_id,
        piece.part,
        piece.offset,
        header,
    )


def _read_raw_lines(
    spark: SparkSession, paths: list[str], part_headers_df: DataFrame
) -> DataFrame:
    scheme_and_host = text(r"\A[^/]*:(//[^/]*)?")
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "value",
        "monotonically_increasing_id() AS line_id",
        f"url_decode(replace(regexp_replace(_metadata.file_path, {scheme_and_host}, ''), '+', '%2B')) AS path",
        "_metadata.file_block_start AS split_start",
    )
    return lines_df.join(broadcast_if_small(part_headers_df), "path").selectExpr(
        "file_id", "part", "offset + split_start AS offset", "line_id", "value"
    )


def _assign_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Materialize the lines with their parsed fields, then number them using each input split's line count."""
    split_keys = ["file_id", "part", "offset"]
    lines_df = materialise(
        raw_df.selectExpr("*", "endswith(value, '\\r') AS ends_in_return")
        .selectExpr(
            "* EXCEPT (value)",
            "IF(ends_in_return, left(value, length(value) - 1), value) AS line_text",
        )
        .selectExpr("*", f"{split_fields('line_text')} AS fields"),
        "landed-lines",
    )
    split_starts_df = (
        lines_df.groupBy(*split_keys)
        .agg(
            F.expr("min(line_id) + int(offset = 0) AS first_id"),
            F.expr("count(*) - int(offset = 0) AS size"),
        )
        .selectExpr(
            *split_keys,
            "first_id",
            "sum(size) OVER (PARTITION BY file_id ORDER BY part, offset) - size AS before",
        )
    )
    return (
        lines_df.join(
            broadcast_if_small(localize_or_checkpoint(split_starts_df)), split_keys
        )
        .filter("line_id >= first_id")
        .selectExpr(
            "file_id",
            "line_id - first_id + before + 2 AS line_id",
            "line_text",
            "ends_in_return",
            "fields",
        )
    )


def read_part_files(parts_df: DataFrame) -> LandedDelivery:
    """Read complete objects listed by :func:`list_part_files`. Only the given listing is collected to the driver.

    An object whose parts have mismatched headers gets a null header and is rejected downstream.
    """
    spark = parts_df.sparkSession
    parts_df = localize_or_checkpoint(
        parts_df.selectExpr(
            "*", "dense_rank() OVER (PARTITION BY file_id ORDER BY part_name) AS part"
        )
    )
    part_metadata = run_concurrently(
        spark, *[partial(_open, spark, part_file) for part_file in parts_df.collect()]
    )
    part_headers_df = create_df_in_batches(
        spark, (row for _, row in part_metadata), _PART_HEADER_SCHEMA
    )
    common_header = F.expr(
        "IF(min(header_line) = max(header_line), min(header_line), NULL) AS header_line"
    )
    metadata_df = parts_df.select("file_id", "object_key", "modified_at").unionByName(
        part_headers_df, allowMissingColumns=True
    )
    files_df = metadata_df.groupBy("file_id").agg(
        *[F.max(name).alias(name) for name in ("object_key", "modified_at")],
        common_header,
    )
    raw_df = _read_raw_lines(
        spark, [path for path, _ in part_metadata], part_headers_df
    )
    return LandedDelivery(files_df, _assign_line_numbers(raw_df), raw_df)


def read_landing(
    spark: SparkSession, path: str, any_suffix: bool = False
) -> LandedDelivery:
    """Read a CSV file, or all CSV objects under a directory."""
    return read_part_files(
        list_part_files(StoragePath(spark, path).require("CSV input"), any_suffix)
    )


def write_objects(files_df: DataFrame, raw_df: DataFrame, root: str) -> None:
    """Copy each file's raw text to ``<root>/<object_key>``, one chunk per input split and without a shuffle.

    Tasks write the chunks in parallel to a hidden staging directory, and each object is then published with a
    single rename. Existing objects are skipped, and two files with the same key are both kept.
    """
    files_df = localize_or_checkpoint(files_df.select("file_id", "object_key"))
    partition_columns = ["file_id", "part", "offset"]
    sorted_df = raw_df.join(
        broadcast_if_small(files_df), "file_id", "left_semi"
    ).sortWithinPartitions(*partition_columns, "line_id")
    root_dir = StoragePath(files_df.sparkSession, root)

    def publish(staging: StoragePath, file: Row) -> None:
        target = root_dir / f"{file.object_key}/file_id={file.file_id}"
        if not target.exists():
            (staging / f"file_id={file.file_id}").move_to(target)

    with root_dir.staging() as staging:
        sorted_df.select(*partition_columns, "value").write.partitionBy(
            *partition_columns
        ).text(staging.path)
        run_concurrently(
            root_dir.spark,
            *[partial(publish, staging, file) for file in files_df.collect()],
        )
