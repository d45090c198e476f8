"""Parse the lines of many CSV files, each with its own header, into one typed lead table.

Every line is joined to the column positions of its file, so one scan handles all files and a
large file is spread over as many tasks as it has splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.columns import (
    ID_COLUMNS,
    LABEL_COLUMN,
    LEAD_COLUMNS,
    NUMERIC_COLUMN_TYPES,
)
from leadmill.functions import csv_text
from leadmill.functions.sql import is_one_of, once, quoted, texts, without_codegen
from leadmill.session import broadcast_if_small, localize_or_checkpoint


def _with_header_names(files_df: DataFrame) -> DataFrame:
    return (
        files_df.filter(csv_text.is_csv_key())
        .selectExpr("*", f"{csv_text.parse_header('header_line')} AS raw_names")
        .selectExpr(
            "*",
            f"transform(raw_names, name -> {csv_text.normalize_column_name('name')}) AS names",
        )
    )


@dataclass(frozen=True)
class LandedFiles:
    """Metadata and raw text of files in the landing zone.

    ``files`` has ``file_id``, ``object_key``, ``modified_at`` and ``header_line``. ``lines`` has
    the lines after the header: ``file_id``, a ``line_id`` that increases within the file, ``line_text`` and,
    if they have been split already, ``fields``.
    """

    files: DataFrame
    lines: DataFrame

    @cached_property
    def csv_files(self) -> DataFrame:
        """The CSV files, with their normalized column ``names`` and a ``usable`` flag.

        A file is unusable if its header is missing, empty or incorrectly quoted, or has duplicate names.
        """
        usable_expr = (
            "names IS NOT NULL AND size(array_distinct(names)) = size(names) AS usable"
        )
        return localize_or_checkpoint(
            _with_header_names(self.files).selectExpr(
                "* EXCEPT (raw_names)", usable_expr
            )
        )

    @property
    def usable_files(self) -> DataFrame:
        return self.csv_files.filter("usable")


def header_names(files_df: DataFrame) -> DataFrame:
    """Return the raw and normalized name of each CSV header field, flagging collisions and known lead columns."""
    return (
        _with_header_names(files_df)
        .selectExpr(
            "file_id", "raw_names", "names", "posexplode(names) AS (index, clean_name)"
        )
        .selectExpr(
            "file_id",
            "index + 1 AS position",
            "raw_names[index] AS raw_name",
            "clean_name",
            "size(filter(names, name -> name = clean_name)) > 1 AS collides",
            f"{is_one_of('clean_name', LEAD_COLUMNS)} AS is_known",
        )
    )


def _split_lines(
    landed_files: LandedFiles, columns: Sequence[str] = LEAD_COLUMNS
) -> DataFrame:
    """Split the non-empty lines of usable files into ``fields``, setting ``fault`` on malformed lines."""
    files_df = broadcast_if_small(landed_files.csv_files)
    layouts_df = files_df.filter("usable").selectExpr(
        "file_id",
        "size(names) AS width",
        f"transform(array({texts(columns)}), name -> int(array_position(names, name)) - 1) AS positions",
    )
    lines_df = landed_files.lines.filter("line_text != ''").join(layouts_df, "file_id")
    if "fields" not in lines_df.columns:
        lines_df = lines_df.selectExpr(
            "*", f"{once(csv_text.split_fields('line_text'))} AS fields"
        )
    error_expr = "CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN size(fields) > width THEN 'too_many_fields' END"
    return lines_df.selectExpr("*", f"{error_expr} AS fault")


def in_header(column: str) -> str:
    """Return a SQL predicate on parsed lines that checks whether the file's header has the given lead column."""
    return f"positions[{LEAD_COLUMNS.index(column)}] >= 0"


def parse_lines(
    landed_files: LandedFiles, extra_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the non-empty lines of usable files into typed lead columns, with a rejection ``reason`` if invalid.

    Missing columns and missing trailing fields are null. Unknown columns are ignored unless
    ``extra_types`` maps them to a type, in which case they are returned in the ``extra`` struct.
    """
    extra_types = extra_types or {}
    columns = [*LEAD_COLUMNS, *extra_types]
    fields = [
        csv_text.nullify_null_token(f"get(fields, get(positions, {index}))")
        for index in range(len(columns))
    ]
    ordered_fields = f"array({', '.join([without_codegen(fields[0]), *fields[1:]])})"
    raw = {name: f"get(raw, {index})" for index, name in enumerate(columns)}
    numeric_casts = [
        f"{csv_text.try_cast_field(raw[name], data_type)} AS {name}"
        for name, data_type in NUMERIC_COLUMN_TYPES.items()
    ]
    cast_failures = [
        f"({raw[name]} IS NOT NULL AND {name} IS NULL)" for name in NUMERIC_COLUMN_TYPES
    ]
    extra_casts = {
        name: csv_text.try_cast_field(raw[name], data_type)
        for name, data_type in extra_types.items()
    }
    cast_failures += [
        f"({raw[name]} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in extra_casts.items()
    ]
    # Emit the numeric casts from a generator so that filtering on the reason doesn't re-evaluate them.
    return (
        _split_lines(landed_files, columns)
        .selectExpr("*", f"{ordered_fields} AS raw")
        .selectExpr("*", f"inline(array(struct({', '.join(numeric_casts)})))")
        .selectExpr(
            "file_id",
            "line_id",
            "line_text",
            "positions",
            *[
                name if name in NUMERIC_COLUMN_TYPES else f"{raw[name]} AS {name}"
                for name in LEAD_COLUMNS
            ],
            f"struct({', '.join(f'{expr} AS {quoted(name)}' for name, expr in extra_casts.items())}) AS extra",
            f"coalesce(fault, IF({' OR '.join(cast_failures)} OR {LABEL_COLUMN} NOT IN (0, 1), 'bad_number', NULL)) AS reason",
        )
    )


def get_valid_leads(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and the lead columns for lines that parsed successfully."""
    return parsed_df.filter("reason IS NULL").selectExpr("file_id", *LEAD_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of each rejected line with the first applicable rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_text", "reason"
    )


def catalog(landed_files: LandedFiles) -> DataFrame:
    """Infer each usable file's schema: every column's role and the narrowest type that fits all its values."""
    column_stats_df = (
        _split_lines(landed_files)
        .filter("fault IS NULL")
        .selectExpr("file_id", "posexplode(fields) AS (index, field)")
        .filter(f"NOT {is_one_of('field', csv_text.NULL_TOKENS)}")
        .groupBy("file_id", "index")
        .agg(
            F.expr("count(*) AS present"),
            F.expr(f"max({csv_text.infer_type_index('field')}) AS type_index"),
        )
    )
    return (
        landed_files.usable_files.selectExpr(
            "file_id", "posexplode(names) AS (index, column_name)"
        )
        .join(column_stats_df, ["file_id", "index"], "left")
        .selectExpr(
            "file_id",
            "index + 1 AS position",
            "column_name",
            f"coalesce(get(array({texts(csv_text.INFERRED_TYPES)}), type_index), 'string') AS data_type",
            f"""CASE WHEN {is_one_of("column_name", ID_COLUMNS)} THEN 'identifier'
                     WHEN column_name = '{LABEL_COLUMN}' THEN 'label'
                     WHEN data_type = 'string' THEN 'categorical'
                     ELSE 'numeric' END AS role""",
            "coalesce(present, 0) AS present_count",
        )
    )
