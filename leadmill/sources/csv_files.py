"""Read a CSV file, or a directory of files with the same header, as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.columns import LEAD_TYPES
from leadmill.errors import SchemaError, SourceError
from leadmill.functions import csv_text
from leadmill.functions.sql import once, quoted, text
from leadmill.operators.ordering import with_running_totals
from leadmill.operators.shaping import standardize_names, with_expressions
from leadmill.session import freeze
from leadmill.sources.landing import read_landing

# Quotes are escaped by doubling rather than with a backslash, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _build_strict_cast_sql(name: str, data_type: str) -> str:
    column = quoted(name)
    cast_sql = (
        f"try_cast({column} AS double)"
        if data_type == "double"
        else csv_text.try_cast_field(column, data_type)
    )
    error_sql = (
        f"raise_error(concat({text(f'Not a {data_type} in {name}: ')}, {column}))"
    )
    return (
        column
        if data_type == "string"
        else f"IF({column} IS NULL, NULL, coalesce({cast_sql}, {error_sql}))"
    )


def _get_common_header(files_df: DataFrame, path: str) -> list[str]:
    headers_df = files_df.selectExpr(f"{csv_text.parse_header('header_line')} AS names")
    headers = [header.names for header in headers_df.distinct().limit(2).collect()]
    if len(headers) != 1 or headers[0] is None:
        raise SchemaError(f"The files of {path} need one and the same readable header")
    return headers[0]


def _merge_multiline_records(lines_df: DataFrame, path: str) -> DataFrame:
    """Merge the lines spanned by a quoted field. A line starts a record if all preceding quotes are balanced."""
    line_columns = ["file_id", "line_id", "line_text", "ends_in_return"]
    quote_counts_df = lines_df.selectExpr(
        *line_columns,
        """length(line_text) - length(replace(line_text, '"')) AS quotes""",
    )
    quote_counts_df = with_running_totals(
        quote_counts_df, ["file_id"], "line_id", ["quotes"]
    )
    if not quote_counts_df.filter("quotes_total % 2 = 1").isEmpty():
        raise SourceError(f"A quote in {path} is never closed")
    flagged_df = quote_counts_df.selectExpr(
        "file_id",
        "line_id",
        "IF(ends_in_return AND quotes_upto % 2 = 1, concat(line_text, '\\r'), line_text) AS line_text",
        "int((quotes_upto - quotes) % 2 = 0) AS starts",
    )
    record_sql = "array_join(sort_array(collect_list(struct(line_id, line_text))).line_text, '\\n') AS line_text"
    grouped_lines = with_running_totals(
        flagged_df, ["file_id"], "line_id", ["starts"]
    ).groupBy("file_id", "starts_upto")
    records_df = grouped_lines.agg(
        F.expr("min(line_id) AS line_id"), F.expr(record_sql)
    )
    return freeze(
        records_df.selectExpr(
            "*", f"{once(csv_text.split_fields('line_text'))} AS fields"
        )
    )


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV, standardizing column names and converting common missing-value tokens to null.

    Each line is one record, unless ``multiline`` allows line breaks in quoted fields. Parsing is strict:
    records with invalid quoting or too many fields raise an error that reports their count, and files with
    mismatched headers are rejected. To quarantine malformed lines instead, load or score the files as a delivery.

    Lead columns are cast to their declared types, and an invalid value fails the job. Any other
    column is inferred as the narrowest type that fits all its values.
    """
    delivery = read_landing(spark, path, any_suffix=True)
    nonempty_files_df = delivery.files.join(
        delivery.lines.select("file_id").distinct(), "file_id", "left_semi"
    )
    header = _get_common_header(
        delivery.files.filter("header_line IS NOT NULL").unionByName(nonempty_files_df),
        path,
    )
    records_df = (
        _merge_multiline_records(delivery.lines, path) if multiline else delivery.lines
    ).filter("line_text != ''")
    malformed_df = records_df.filter(f"fields IS NULL OR size(fields) > {len(header)}")
    malformed_count, first_malformed = malformed_df.selectExpr(
        "count(*)", "min(struct(file_id, line_id))"
    ).first()
    if malformed_count:
        object_key = (
            delivery.files.filter(F.col("file_id") == first_malformed.file_id)
            .first()
            .object_key
        )
        raise SourceError(
            f"{path} has {malformed_count} badly quoted or overlong records, such as line {first_malformed.line_id} of {object_key}."
            " If quoted fields may hold line breaks, read it as csv-multiline:<path>"
        )

    # Predicate pushdown may evaluate a downstream filter on header lines, where a strict cast would fail the job.
    field_exprs = [
        csv_text.nullify_null_token(f"get(IF(line_id > 1, fields, NULL), {index})")
        for index in range(len(header))
    ]
    df = standardize_names(records_df.selectExpr(*field_exprs).toDF(*header))
    types = {name: LEAD_TYPES[name] for name in df.columns if name in LEAD_TYPES}
    types |= infer_column_types(df, [name for name in df.columns if name not in types])
    return with_expressions(
        df,
        {
            name: _build_strict_cast_sql(name, data_type)
            for name, data_type in types.items()
        },
    )


def infer_column_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each given string column."""
    if not columns:
        return {}
    max_type_indexes = df.selectExpr(
        *[f"max({csv_text.infer_type_index(quoted(name))})" for name in columns]
    ).first()
    return {
        name: "string" if index is None else csv_text.INFERRED_TYPES[index]
        for name, index in zip(columns, max_type_indexes, strict=True)
    }


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export losslessly: only empty fields are null, so the string ``NA`` is preserved."""
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)
