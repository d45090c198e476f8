"""SQL expressions for parsing the lines and fields of landed files in a strict CSV dialect.

Each record is one line. A field either contains no double quotes, or is fully quoted with embedded
quotes doubled. Backslashes are literal and whitespace is not trimmed. Spark's CSV reader repairs
malformed quoting heuristically; these expressions detect it so that the line can be quarantined.
"""

from __future__ import annotations

from leadmill.functions.sql import text, texts

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _matches(value: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {text(anchored_pattern)})"


def is_csv_key(object_key: str = "object_key") -> str:
    """Check whether an object key ends in ``.csv`` (case-sensitive)."""
    return f"endswith({object_key}, '.csv')"


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {text(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquoted = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    has_valid_quoting = _matches(
        line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
    )
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN {has_valid_quoting} THEN transform({raw_fields}, f -> {unquoted}) END"""


def parse_header(header_line: str) -> str:
    """Parse a header into raw column names, stripping any BOM. Return null if it is empty or has malformed quoting."""
    bom_pattern = text(r"\A\x{FEFF}")
    return split_fields(f"nullif(regexp_replace({header_line}, {bom_pattern}, ''), '')")


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a column name, replacing each space with an underscore."""
    trim_pattern = text(r"(?U)\A\s+|\s+\z")
    return f"replace(lower(regexp_replace({name}, {trim_pattern}, '')), ' ', '_')"


def nullify_null_token(field: str) -> str:
    """Replace a field with null if it is in ``NULL_TOKENS``."""
    is_short = f"octet_length({field}) <= {max(map(len, NULL_TOKENS))}"
    return f"IF({is_short} AND array_contains(array({texts(NULL_TOKENS)}), {field}), NULL, {field})"


def try_cast_field(field: str, data_type: str) -> str:
    """Cast a field to ``data_type``, returning null if it is invalid. ``3.0`` is accepted as an integer."""
    if data_type == "string":
        return field
    if data_type == "double":
        return f"IF({_matches(field, _DECIMAL_PATTERN)}, try_cast({field} AS double), NULL)"
    is_integer = _matches(field, rf"{_INTEGER_PATTERN}(\.0+)?")
    return f"IF({is_integer}, try_cast(substring_index({field}, '.', 1) AS {data_type}), NULL)"


def infer_type_index(field: str) -> str:
    """Return the index of the narrowest matching type in ``INFERRED_TYPES``, or null for a null field."""
    return f"""CASE WHEN {_matches(field, _INTEGER_PATTERN)} THEN 0
                    WHEN {_matches(field, _DECIMAL_PATTERN)} THEN 1
                    WHEN {field} IS NOT NULL THEN 2 END"""
