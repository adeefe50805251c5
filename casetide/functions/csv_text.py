"""Strict parsing and validation of individual CSV lines.

Spark's CSV reader repairs malformed quoting and applies one schema to all files. Published case files
have different schemas, and corrupt lines must be reported rather than silently repaired, so lines are
read as text and split here. All unbounded regex quantifiers are possessive, which keeps matching
linear and non-recursive regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    try_to_date,
    when,
)

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_COUNT_PATTERN = r"(?:-?[0-9]{1,15})?+"
_ALL_COUNTS_PATTERN = rf'\A(?:(?:"{_COUNT_PATTERN}"|{_COUNT_PATTERN}),)*+\z'
_MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a carriage return or a line feed."""
    return text.contains("\n") | text.contains("\r")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null for malformed quoting or a line break."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return (
        when(has_line_break(line), lit(None))
        .when(~line.contains('"'), split(line, ","))
        .when(array_join(fields, ",") == line, fields)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def quote_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting only when required. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def are_valid_counts(fields: Column) -> Column:
    """Check whether every field is empty or an integer of up to 15 digits, optionally quoted."""
    return concat(array_join(fields, ","), lit(",")).rlike(_ALL_COUNTS_PATTERN)


def parse_count(field: Column) -> Column:
    """Parse a field that passed `are_valid_counts` as a bigint. Return null if it is empty."""
    digits = replace(field, lit('"'))
    return when(~field.isin("", '""'), digits.cast("bigint"))


def parse_date(column_name: Column, date_format: str | None = None) -> Column:
    """Parse a column name as a date. Return null if it is not a valid date.

    ``date_format`` is a Spark date pattern. The default is M/d/yy (such as 3/31/24), with years read as 20yy.
    """
    if date_format is not None:
        return try_to_date(column_name, date_format)
    iso_date = regexp_replace(column_name, _MONTH_DAY_YEAR_PATTERN, "20$3-$1-$2")
    return when(column_name.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))
