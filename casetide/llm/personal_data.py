"""Finding personal data by its form, and then by the contexts in which it was found, in built-in functions alone.

Well-formed emails, IP addresses, card and phone numbers are the seeds. The words around a mention make
lexical patterns, such as ``call _`` or ``write to _``, and patterns and identifiers form a graph. A
pattern is as trustworthy for a kind as the identifiers it is seen with, and an unknown identifier as the
trusted patterns it is seen in (Agichtein and Gravano, 2000). Scoring the two sides in turn discovers
what no format describes: local phone numbers, spelt-out addresses, handles. Each identifier counts once
per pattern, so a page that was copied a million times carries no more weight than any other.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from casetide.llm.text import let, null_to_empty, words
from casetide.operators.sharding import SkewAwareLookup
from casetide.storage.scratch import materialize

# A word of a context is a run of letters or of digits with the marks that follow it, or marks alone.
_STEM = r"(?:[\p{L}\p{M}]++|[0-9]++)"
_MARK = r"[^\p{L}\p{M}0-9\s]"
_CONTEXT_WORD_PATTERN = rf"{_STEM}{_MARK}*+|{_MARK}++"
_FIRST_TWO_WORDS_PATTERN = rf"\A(?:\s*+(?:{_CONTEXT_WORD_PATTERN})){{0,2}}"
_FIRST_TWO_WORDS_REVERSED_PATTERN = rf"\A(?:\s*+(?:{_MARK}*+{_STEM}|{_MARK}++)){{0,2}}"


@dataclass(frozen=True)
class PiiRecognizer:
    """Text that matches ``pattern``, leftmost and without overlap, and then passes ``is_valid``.

    Every match has one of the characters in ``needs``, so texts without them skip the costlier search.
    """

    kind: str | None
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _digit_count(value: Column) -> Column:
    return length(regexp_replace(value, "[^0-9]", ""))


def _is_valid_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(words(reverse(value), "[0-9]"), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return _digit_count(value).between(12, 19) & passes


# The look-behinds and possessive repeats change no match. They keep the search linear and off the
# stack on endless runs of letters or digits.
SEED_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiRecognizer(
        "ip", digits, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ip
    ),
    PiiRecognizer("card", digits, r"[0-9](?:[\x20-]?+[0-9])++", _is_valid_card_number),
    PiiRecognizer(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(9, 15),
    ),
)

_OBFUSCATED_EMAIL_PATTERN = r"[\w.%+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++"
_DIGIT_GROUPS_PATTERN = r"(?:\([0-9]++\)|[0-9]++)(?:[\x20./-][0-9]{2,}+)++(?![\w@])"
_TOKEN_WITH_DIGIT_PATTERN = r"(?=[A-Za-z_.:%+/-]*+[0-9@])[@+]?\w++(?:[.:@%+/-]++\w++)*+"

# Whatever might identify someone. Only its contexts can make it personal data.
CANDIDATE_RECOGNIZER = PiiRecognizer(
    None,
    digits + "@[(",
    rf"(?<![\w.:@%+/-])(?:{_OBFUSCATED_EMAIL_PATTERN}|{_DIGIT_GROUPS_PATTERN}|{_TOKEN_WITH_DIGIT_PATTERN})",
    lambda value: length(value) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is trusted from ``min_support`` known identifiers of one kind and ``min_confidence``.

    The graph is scored until no identifier is added. Confidence falls with every step away from the
    seeds, so ``min_confidence`` also limits how far their meaning can drift.
    """

    min_confidence: float = 0.75
    min_support: int = 3


DEFAULT_BOOTSTRAP = BootstrapConfig()


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``: (kind, start, end, by_form, confidence), by start and kind.

    Places are code points, and ends exclusive. Matches of `SEED_FORMS` are ``by_form`` with confidence 1,
    and those of different kinds may overlap. A discovered identifier is reported wherever it occurs
    outside them. ``seeds`` (``value``, ``kind``) adds known identifiers, also of new kinds.

    A null text is empty and has no spans, and a very long one is searched whole, in linear time. Every row
    is returned with the spans of its own text, whether its id is null or repeated. If two kinds are equally
    likely, the later name wins. Other columns are ignored, and an empty table stays empty.
    """
    text = null_to_empty("text")
    matches = concat(
        *(
            _find_matches(text, form, order)
            for order, form in enumerate((*SEED_RECOGNIZERS, CANDIDATE_RECOGNIZER))
        )
    )
    row = monotonically_increasing_id().alias("row")
    rows = materialize(docs.select("doc_id", row, matches.alias("all")), "matches")
    mentions = materialize(
        _extract_mentions(rows.select("row", inline("all"))), "mentions"
    )
    by_form = mentions.filter(isnotnull("kind"))
    unknown = mentions.filter(isnull("kind")).drop("kind")

    known = by_form.select("value", "kind")
    if seeds is not None:
        known = known.unionByName(seeds.select("value", "kind").dropna())
    identifiers = score_identifiers(
        mentions.select("value", explode(_context_patterns()).alias("pattern")),
        known,
        bootstrap,
    )
    by_context = (
        SkewAwareLookup(identifiers, "value")
        .join_to(unknown, "row")
        .withColumn("by_form", lit(False))
    )
    found = by_form.withColumns(
        {"confidence": lit(1.0), "by_form": lit(True)}
    ).unionByName(by_context)

    span = struct("kind", "start", "end", "by_form", "confidence").alias("span")
    in_order = sort_array(collect_list(struct("start", "form", span)))["span"]
    spans = found.groupBy("row").agg(in_order.alias("spans"))
    return rows.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", F.array()).alias("spans")
    )


def score_identifiers(
    contexts: DataFrame,
    seeds: DataFrame,
    bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """The ``seeds`` and what ``contexts`` (``pattern``, ``value``) lead to: ``value``, ``kind``, ``confidence``."""
    graph = materialize(contexts.distinct(), "pattern-graph")
    certain = seeds.groupBy("value").agg(
        F.max("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    seeds = materialize(certain, "seeds")
    unknown = graph.join(seeds, "value", "left_anti")
    discovered, n_discovered = seeds.limit(0), 0
    while True:
        trusted = SkewAwareLookup(
            find_trusted_patterns(graph, seeds.unionByName(discovered), bootstrap),
            "pattern",
        )
        if not trusted.n_rows:
            break
        # An identifier is wrong only if all its patterns are.
        any_right = F.round(1 - F.product(1 - col("confidence")), 9).alias("confidence")
        per_kind = (
            trusted.join_to(unknown, "value").groupBy("value", "kind").agg(any_right)
        )
        # What was discovered stays so, which makes sure that the passes end.
        scores = per_kind.unionByName(discovered).groupBy("value")
        likeliest = scores.agg(F.max(struct("confidence", "kind")).alias("best"))
        discovered = materialize(likeliest.select("value", "best.*"), "discovered")
        n_before = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_before:
            break
    return seeds.unionByName(discovered)


def find_trusted_patterns(
    graph: DataFrame, known: DataFrame, bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Each ``pattern`` that is trusted for a ``kind``, with its ``confidence``.

    That is the summed confidence of its ``known`` identifiers of the kind, over all its identifiers
    and one more that is taken to be wrong, so that a few lucky hits prove nothing.
    """
    edges = SkewAwareLookup(known, "value").join_to(graph, "pattern", "left")
    per_kind = edges.groupBy("pattern", "kind").agg(
        count("*").alias("support"), F.sum("confidence").alias("weight")
    )
    n_identifiers = F.sum("support").over(Window.partitionBy("pattern"))
    scored = per_kind.withColumn(
        "confidence", F.round(col("weight") / (n_identifiers + 1), 9)
    )
    enough = (col("support") >= bootstrap.min_support) & (
        col("confidence") >= bootstrap.min_confidence
    )
    return scored.filter(enough).select("pattern", "kind", "confidence")


def _find_matches(text: Column, form: PiiRecognizer, order: int) -> Column:
    """All matches of a form, valid or not, each with the length of the gap before it.

    The valid ones have the two words of the text ``before`` and ``after`` them, at any distance. Every match
    holds a word, so these lie within the next two matches and their gaps, and no more than that is read.
    """

    def describe(values: Column, gaps: Column) -> Column:
        def stretch(first: Column) -> Column:
            pieces = [
                get(array, first + step)
                for step in range(3)
                for array in (gaps, values)
            ]
            return concat_ws("", *pieces[:-1])

        def match(value: Column, index: Column) -> Column:
            return let(
                form.is_valid(value), lambda is_valid: checked(value, index, is_valid)
            )

        def checked(value: Column, index: Column, is_valid: Column) -> Column:
            before = reverse(
                regexp_extract(
                    reverse(stretch(index - 2)), _FIRST_TWO_WORDS_REVERSED_PATTERN, 0
                )
            )
            fields = {
                "form": lit(order),
                "kind": lit(form.kind).cast("string"),
                "index": index,
                "value": value,
                "is_valid": is_valid,
                "gap": length(gaps[index]),
                "before": when(is_valid, before),
                "after": when(
                    is_valid,
                    regexp_extract(stretch(index + 1), _FIRST_TWO_WORDS_PATTERN, 0),
                ),
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        return transform(values, match)

    def with_gaps(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, form.pattern)),
            lambda gaps: describe(values, gaps),
        )

    searched = when(text.rlike(f"[{re.escape(form.needs)}]"), text)
    return let(words(searched, form.pattern), with_gaps)


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """The valid matches with their ``start`` and ``end``, less the candidates that touch a seed form's match."""
    so_far = (
        Window.partitionBy("row", "form")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = matches.repartition("row").withColumn(
        "end", F.sum(col("gap") + length("value")).over(so_far)
    )
    valid = placed.filter("is_valid").withColumn("start", col("end") - length("value"))

    is_seed = isnotnull("kind")
    start = col("start")
    end = col("end")
    earlier_end = F.max(when(is_seed, end)).over(
        Window.partitionBy("row").orderBy(start)
    )
    later_start = F.min(when(is_seed, start)).over(
        Window.partitionBy("row").orderBy(start.desc())
    )
    marked = valid.withColumn(
        "touches_seed",
        coalesce((earlier_end > start) | (later_start < end), lit(False)),
    )
    return marked.filter(is_seed | ~col("touches_seed")).drop(
        "index", "gap", "is_valid", "touches_seed"
    )


def _context_patterns() -> Column:
    """The lexical patterns of a mention, from up to two words on each side, in lower case and with numbers as 0."""
    sides = (regexp_replace(lower(side), "[0-9]+", "0") for side in ("before", "after"))
    before, after = (words(side, _CONTEXT_WORD_PATTERN) for side in sides)
    far_left, left = (try_element_at(before, lit(place)) for place in (-2, -1))
    right, far_right = (try_element_at(after, lit(place)) for place in (1, 2))
    space, slot = lit(" "), lit(" _ ")
    shapes = (
        (left, slot),
        (far_left, space, left, slot),
        (left, slot, right),
        (slot, right, space, far_right),
    )
    return array_compact(F.array(*(concat(*parts) for parts in shapes)))
