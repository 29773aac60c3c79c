"""Strict CSV field parsing and type casting.

Spark's CSV reader binds columns by position, repairs malformed quoting and accepts numbers such as
`1e3` or `+7`. Imports must report each error instead, so lines are parsed with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillhouse.functions.dates import parse_date
from tillhouse.schema import Field

# Values that represent null in the source files, whether quoted or not.
NULL_VALUES = ("", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quote is misplaced or unclosed."""
    terminated_line = concat(line, lit(","))
    quoted_fields = regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        transform(quoted_fields, _unquote),
    )


def text_or_null(field: Column) -> Column:
    """Return the field's text, or null if it is one of `NULL_VALUES`."""
    return when(~field.isin(*NULL_VALUES), field)


def format_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoted if it contains a comma or quote. Null becomes `NULL`."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.isNull(), "NULL").when(text.rlike('[,"]'), quoted).otherwise(text)


def cast_field(text: Column, field: Field) -> Column:
    """Cast text to the field's type. Return null if it is too long or invalid for that type."""
    if field.type == "string":
        return when(length(text) <= field.length, text)
    if field.type == "date":
        return parse_date(text)
    pattern = _DECIMAL_PATTERN if field.type.startswith("decimal") else _INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(field.source_type))


def get_cast_failure_reason(text: Column, value: Column, field: Field) -> Column:
    """Return why `cast_field` failed: `length`, `type` or `date`. Null for valid or null text."""
    if field.type == "date":
        reason = when(length(text) > field.length, "length").otherwise("date")
    else:
        reason = "length" if field.length else "type"
    return when(text.isNotNull() & value.isNull(), reason)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
