"""Shared column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
)

# ASCII whitespace. Listing the characters instead of using a range lets Java's regex engine use a bit set.
WHITESPACE_CHARS = r"\x20\x09\x0A\x0B\x0C\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, treating null as an empty string."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches returned by `words`."""
    return size(words(text, pattern)).cast("long")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines a column expression wherever it is referenced, so an expensive expression inside a
    lambda would otherwise be re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: Column | int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each sliding window of ``width`` items. ``start`` is zero-based."""
    starts = array_repeat(lit(0), size(items) - width + 1)
    return transform(
        starts, lambda _, start: func(F.slice(items, start + 1, width), start)
    )


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, an array of (start, end) structs in ascending order."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        added_length = end - greatest(acc["end"], span["start"])
        return struct((acc["total"] + added_length).alias("total"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        spans,
        struct(zero.alias("total"), zero.alias("end")),
        merge_span,
        lambda acc: acc["total"],
    )
