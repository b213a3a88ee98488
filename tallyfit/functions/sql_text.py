"""Helpers for building Spark SQL expression strings.

Every Column operation makes several JVM calls, so expressions that repeat over many columns are
built as SQL strings and parsed in a single call.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def dot_product_sql(left: Iterable[str], right: Iterable[str]) -> str:
    """Build SQL for the dot product of two equal-length expression lists, summed left to right."""
    return " + ".join(f"{x} * {y}" for x, y in zip(left, right, strict=True))
