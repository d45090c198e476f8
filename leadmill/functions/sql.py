"""Helpers for building Spark SQL fragments safely.

Most projections in this library span thirty or more columns. Passing each to Spark as one SQL
expression takes a single JVM call, whereas the Column API takes several per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Escape dollar signs because Spark substitutes "${name}" even inside literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Format a value as an escaped SQL string literal."""
    return "string(NULL)" if value is None else f"'{value.translate(_ESCAPES)}'"


def texts(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(map(text, values))


def number(value: float | None) -> str:
    """Format a value as a full-precision SQL double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_one_of(value: str, choices: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate over strings or integers, or ``false`` if ``choices`` is empty."""
    literals = ", ".join(
        text(choice) if isinstance(choice, str) else f"{choice}L" for choice in choices
    )
    return f"{value} IN ({literals})" if literals else "false"


def finite_or_null(value: str) -> str:
    """Replace NaN and positive or negative infinity with null, preserving the numeric type.

    Spark orders NaN above infinity, so one comparison excludes all three.
    """
    return f"IF(abs(double({value})) < double('inf'), {value}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning zero on division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_score(value: str) -> str:
    """Round a score so that floating-point summation order does not affect rankings."""
    return f"(rint(({value}) * 1e9) / 1e9)"


def once(value: str) -> str:
    """Wrap an expensive expression as a standalone column that the optimizer won't inline into downstream filters."""
    return f"explode(array({value}))"


def without_codegen(value: str) -> str:
    """Wrap an expression in a no-op that disables whole-stage code generation for its projection.

    A fused projection becomes one Java method, and the JVM does not JIT-compile methods over 8 KB.
    An unfused projection still uses generated code, but split into small methods. Apply this to one
    cheap operand when a projection does nontrivial computation on thirty columns.
    """
    return f"transform(array({value}), same -> same)[0]"


def build_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
