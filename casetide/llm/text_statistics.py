"""Document-level text counts and ratios, implemented as column expressions that need no shuffle."""

import operator
from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    concat_ws,
    crc32,
    get,
    greatest,
    length,
    lit,
    log1p,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from casetide.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    covered_length,
    let,
    null_to_empty,
    words,
)

REPEAT_WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_counts(text: Column | str) -> Column:
    """Return a struct of text counts, all 0 for null. Bind it with `let` before reading multiple fields.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. ``word_chars``
    counts the code points in words, and ``n_dup_lines`` the lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by repeated n-grams of `REPEAT_WINDOW_WORDS` words,
    including the first occurrence. ``n_echoes`` counts the words equal to the preceding word.
    """
    text = null_to_empty(text)
    # Prose is mostly lowercase, so extract the other characters once and count them in that shorter string.
    remaining_chars = regexp_replace(
        text, f"[{ascii_lowercase}{WHITESPACE_CHARS}]+", ""
    )
    parsed = struct(
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(remaining_chars, r"[\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )

    def compute_counts(parsed: Column) -> Column:
        all_words = parsed["words"]
        lines = parsed["lines"]
        special_chars = parsed["marks"]

        def count_chars(char_class: str) -> Column:
            return length(special_chars) - length(
                regexp_replace(special_chars, f"{char_class}+", "")
            )

        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": count_chars(SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(all_words)),
            "n_short_words": size(
                F.filter(all_words, lambda word: length(word).isin(2, 3))
            ),
            "n_echoes": size(
                F.filter(
                    all_words, lambda word, index: word == get(all_words, index - 1)
                )
            ),
            "n_marks": length(special_chars),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars(r"\p{Nd}"),
            "n_exclamations": count_chars("!"),
            "n_stops": count_chars("[.?。]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(parsed, compute_counts)


def text_ratios(counts: Column) -> dict[str, Column]:
    """Derive non-null features from `text_counts` that are comparable across text lengths and languages."""

    def safe_ratio(numerator: Column, denominator_field: str) -> Column:
        return numerator / greatest(counts[denominator_field], lit(1))

    return {
        "log_words": log1p(counts["n_words"]),
        "word_length": safe_ratio(counts["word_chars"], "n_words"),
        "words_per_line": safe_ratio(counts["n_words"], "n_lines"),
        "symbols_per_word": safe_ratio(counts["n_symbols"], "n_words"),
        "exclamations_per_word": safe_ratio(counts["n_exclamations"], "n_words"),
        "stops_per_word": safe_ratio(counts["n_stops"], "n_words"),
        "short_word_share": safe_ratio(counts["n_short_words"], "n_words"),
        "repeated_word_share": safe_ratio(counts["n_repeat_words"], "n_words"),
        "echo_share": safe_ratio(counts["n_echoes"], "n_words"),
        "repeated_line_share": safe_ratio(counts["n_dup_lines"], "n_lines"),
        "capital_share": safe_ratio(counts["n_capitals"], "word_chars"),
        "digit_share": safe_ratio(counts["n_digits"], "word_chars"),
        "punctuation_share": safe_ratio(
            counts["n_marks"] - counts["n_capitals"] - counts["n_digits"], "word_chars"
        ),
        # Herdan's C: unlike the type-token ratio, it barely decreases with text length.
        "vocabulary": log1p(counts["n_distinct_words"])
        / log1p(greatest(counts["n_words"], lit(1))),
    }


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only candidates with matching checksums are compared as text."""
    width = REPEAT_WINDOW_WORDS

    def build_window(start: Column) -> Column:
        window = concat_ws(" ", *(all_words[start + offset] for offset in range(width)))
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(checksums: Column) -> Column:
        # Pack the checksum into the high 32 bits and the start into the low 32, so windows sort as plain longs.
        packed_keys = transform(
            checksums, lambda checksum, start: shiftleft(checksum, 32) + start
        )
        candidates = _filter_duplicates(
            packed_keys, lambda packed: shiftright(packed, 32)
        )
        windows = transform(
            candidates,
            lambda packed: build_window(packed.bitwiseAND(0xFFFFFFFF).cast("int")),
        )
        starts = sort_array(
            _filter_duplicates(windows, lambda entry: entry["window"])["start"]
        )
        spans = transform(
            starts,
            lambda start: struct(start.alias("start"), (start + width).alias("end")),
        )
        all_distinct = size(array_distinct(checksums)) == size(checksums)
        return when(all_distinct, 0).otherwise(covered_length(spans))

    return let(
        let(transform(all_words, lambda word: crc32(word)), _window_checksums),
        count_covered_words,
    )


def _window_checksums(word_checksums: Column) -> Column:
    """Return a polynomial hash of each window's 32-bit word checksums. The sum is too small to overflow a long."""

    def hash_window(_: Column, start: Column) -> Column:
        return reduce(
            operator.add,
            (
                word_checksums[start + offset] * 131**offset
                for offset in range(REPEAT_WINDOW_WORDS)
            ),
        )

    return transform(
        array_repeat(lit(0), size(word_checksums) - REPEAT_WINDOW_WORDS + 1),
        hash_window,
    )


def _filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose ``key`` occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return key(entry).eqNullSafe(prev_key) | key(entry).eqNullSafe(next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)
