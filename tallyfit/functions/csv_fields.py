"""Functions for parsing CSV records stored in a string column.

Unlike ``from_csv`` these need no schema, so the number and order of fields may differ by row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'
_WELL_QUOTED_FIELD = r'(?:(?:"[^"]*+")++|[^",][^,]*+)?+'
_CLOSED_FIELD = r'(?:"[^"]*+")*+(?!")[^,]*+'


def split_raw_fields(record: Column) -> Column:
    """Split a record on commas outside double quotes, preserving the quotes in each field."""
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA)
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def is_well_quoted(record: Column) -> Column:
    """Check that every quoted field has a closing quote immediately before its delimiter."""
    return _all_fields_match(record, _WELL_QUOTED_FIELD)


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the record has an unterminated quoted field."""
    return ~_all_fields_match(record, _CLOSED_FIELD)


def _all_fields_match(record: Column, field: str) -> Column:
    return ~record.contains('"') | record.rlike(rf"\A{field}(?:,{field})*+\z")


def field_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the first ``name`` in an unquoted header, or null if absent."""
    position = array_position(header, name)
    return when(position > 0, position - 1).cast("int")
