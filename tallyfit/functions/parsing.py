"""Strict string parsers. Invalid input returns null regardless of ANSI mode.

Spark's built-in casts are too permissive for dirty exports: they accept ``NaN``, ``1d`` and
``0x1p3`` as doubles and ``y`` as a boolean.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, when

_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER = r"\A[+-]?+\d++\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``. Whitespace is not trimmed."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_as(text: Column, data_type: str) -> Column:
    """Strictly parse text as ``string``, ``int``, ``bigint``, ``double`` or ``boolean``."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_decimal(text)
        case "boolean":
            return parse_boolean(text)
    raise ValueError(f"cannot parse text as {data_type}")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive projection so that downstream filters do not recompute it.

    Catalyst inlines a projected expression into every filter that references it, but it does not
    push filters through a generator.
    """
    return explode(array(expr))
