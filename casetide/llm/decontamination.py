"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of short shingles, all of which a matching document must contain.
With shingles ordered by corpus frequency, the prefix that the document must share with the window is just
the rarest shingle (Chaudhuri, Ganti and Kaushik, 2006), so joining on it yields few candidates. The shingle's
positions in the window and the document determine the candidate span, which must lie within the document.
The words in that span are then compared with the window's, so hash collisions cannot cause false matches.

The corpus is scanned once to count shingles and once to locate the prefixes, so only prefix shingles carry
a position. Each window is searched for once, even if many items share it, as with a common prompt.

A-Z are lowercased, and words are runs of ASCII letters, digits and any non-ASCII characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from casetide.llm.rows import document_key, pack_rows, unpack_rows
from casetide.llm.text import (
    covered_length,
    let,
    lower_ascii,
    map_sliding_windows,
    null_to_empty,
    word_count,
    words,
)
from casetide.operators.sharding import SkewAwareLookup
from casetide.storage.scratch import materialize

# List the separators individually rather than as ranges so that Java's regex engine compiles them to a bit set.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
SHINGLE_WORDS = 4


def find_benchmark_passages(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find every occurrence in ``docs`` of the distinct ``windows``, given as space-separated words.

    Each result row has the ``document`` key, its ``n_words``, the ``start`` and ``end`` word offsets, and the
    columns of the matched ``window``.
    """
    windows = SkewAwareLookup(windows, "window")
    shingles = materialize(_build_window_shingles(windows.table), "window-shingles")
    occurrences = _build_corpus_shingles(docs, shingles)
    prefixes = SkewAwareLookup(
        _select_prefix_shingles(shingles, occurrences.select("shingle")), "shingle"
    )

    start = col("position") - col("offset")
    joined = prefixes.join_to_few(occurrences, struct("document", "position"))
    alignments = joined.select("document", "n_words", "position", inline("places"))
    in_bounds = alignments.filter(
        (col("length") <= col("n_words"))
        & start.between(0, col("n_words") - col("length"))
    )
    spans = collect_set(struct(start.alias("start"), "length")).alias("stretches")
    candidates = SkewAwareLookup(
        in_bounds.groupBy("document", "n_words").agg(spans), "document"
    )

    def extract_passages(all_words: Column) -> Column:
        def extract_passage(span: Column) -> Column:
            window = lower_ascii(
                concat_ws(" ", F.slice(all_words, span["start"] + 1, span["length"]))
            )
            end = span["start"] + span["length"]
            return struct(
                window.alias("window"), span["start"].alias("start"), end.alias("end")
            )

        return transform("stretches", extract_passage)

    candidate_docs = candidates.join_to_few(docs.select(document_key(), "text"))
    passages = candidate_docs.select(
        "document",
        "n_words",
        inline(let(words("text", WORD_PATTERN), extract_passages)),
    )
    return windows.join_to(passages, struct("document", "start"))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    inverse_threshold: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` flag.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the
    whole item if it is shorter but not empty. ``n_hit`` counts the words covered by any matched window, and
    ``items`` holds the IDs of the matched items as sorted strings. A document with hits is contaminated if
    they cover at least ``1 / inverse_threshold`` of its words.

    Null text in either table has no words, and long text is never truncated. Every row is returned and
    evaluated on its own text, even if its ID is null or duplicated. Items that share an ID count as one item,
    and a null item ID becomes the empty string. Other columns are ignored. An empty benchmark produces no
    hits, and an empty corpus produces an empty report.
    """
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "item-windows"
    )
    # Windows that occur in the same items share an ``item_set``, identified by a 128-bit digest of the item IDs.
    item_set = struct(
        *(bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low"))
    )
    windows = materialize(
        item_windows.groupBy("window").agg(item_set.alias("item_set")), "windows"
    )
    hits = materialize(
        _aggregate_hits(
            docs, windows, inverse_threshold, collect_set("item_set").alias("item_sets")
        ),
        "hits",
    )
    hits_lookup = SkewAwareLookup(
        hits.drop("item_sets").join(
            _collect_matched_items(hits, windows, item_windows), "document"
        ),
        "document",
    )
    word_counts = docs.select(
        document_key(), word_count("text", WORD_PATTERN).alias("n_words")
    )
    return hits_lookup.join_to(word_counts, how="left").select(
        "document.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    inverse_threshold: int = 20,
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    windows = (
        _build_benchmark_windows(benchmark, window_words).select("window").distinct()
    )
    contaminated = (
        _aggregate_hits(docs, windows, inverse_threshold)
        .filter("contaminated")
        .select("document")
    )
    return unpack_rows(
        SkewAwareLookup(contaminated, "document").join_to_few(
            pack_rows(docs), how="left_anti"
        )
    )


def _aggregate_hits(
    docs: DataFrame, windows: DataFrame, inverse_threshold: int, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_hit``, ``contaminated`` and any ``extra_aggs`` for each ``document`` with a hit."""
    n_hit = covered_length(sort_array(collect_set(struct("start", "end")))).alias(
        "n_hit"
    )
    hits = (
        find_benchmark_passages(docs, windows)
        .groupBy("document", "n_words")
        .agg(n_hit, *extra_aggs)
    )
    return hits.withColumn(
        "contaminated", inverse_threshold * col("n_hit") >= col("n_words")
    ).drop("n_words")


def _collect_matched_items(
    hits: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Collect the matched ``items`` per ``document``, resolving each item set once via a representative window."""
    doc_item_sets = hits.select("document", explode("item_sets").alias("item_set"))
    representatives = windows.groupBy("item_set").agg(F.min("window").alias("window"))
    matched_sets = representatives.join(
        doc_item_sets.select("item_set").distinct(), "item_set"
    )
    members = (
        SkewAwareLookup(matched_sets, "window")
        .join_to(item_windows, "item")
        .drop("window")
    )
    doc_items = SkewAwareLookup(members, "item_set").join_to(doc_item_sets, "document")
    return doc_items.groupBy("document").agg(
        sort_array(collect_set("item")).alias("items")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct pairs of ``item`` (its ID as a string) and ``window`` (space-separated words)."""

    def build_windows(all_words: Column) -> Column:
        width = greatest(least(size(all_words), lit(window_words)), lit(1))
        return map_sliding_windows(
            all_words, width, lambda window, _: concat_ws(" ", window)
        )

    item = null_to_empty(col("item_id").cast("string")).alias("item")
    return benchmark.select(
        item,
        explode(let(words(lower_ascii("text"), WORD_PATTERN), build_windows)).alias(
            "window"
        ),
    ).distinct()


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each ``window`` into ``shingle`` hashes, with its ``length`` and their ``width`` and ``offset``."""
    tokenized = windows.select("window").withColumn("words", split("window", " "))
    width = least(size("words"), lit(SHINGLE_WORDS))
    hashes = map_sliding_windows(
        col("words"), width, lambda shingle, _: xxhash64(shingle)
    )
    size_cols = [size("words").alias("length"), width.alias("width")]
    return tokenized.select(
        "window", *size_cols, posexplode(hashes).alias("offset", "shingle")
    )


def _build_corpus_shingles(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Hash the ``shingle`` at each ``position`` of a ``document``, in every width in ``shingles``, with ``n_words``."""
    # Items shorter than a shingle produce narrower shingles; there are at most SHINGLE_WORDS widths.
    widths = sorted(
        width for (width,) in shingles.select("width").distinct().collect()
    ) or [SHINGLE_WORDS]
    tokenized = docs.select(
        document_key(), words(lower_ascii("text"), WORD_PATTERN).alias("words")
    )
    # Zip shifted copies instead of calling a lambda per shingle, so that the hashing runs in codegen.
    # Hashing several columns gives the same result as hashing an array of their values.
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(f"word_{offset}")
        for offset in range(SHINGLE_WORDS)
    ]
    ngrams = tokenized.withColumn("n_words", size("words")).select(
        "document",
        "n_words",
        posexplode_outer(arrays_zip(*shifted)).alias("position", "run"),
    )
    word_cols = [col("run")[name] for name in ngrams.schema["run"].dataType.names]
    hashes = array(
        *(
            when(word_cols[width - 1].isNotNull(), xxhash64(*word_cols[:width]))
            for width in widths
        )
    )
    return ngrams.select(
        "document", "n_words", "position", explode(hashes).alias("shingle")
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each ``shingle`` that is the rarest in some window, with its ``places`` (offset, length) in those windows.

    The window length bounds the size of ``places``, so an occurrence yields few candidates even if many
    windows contain it.
    """
    counts = SkewAwareLookup(shingles.select("shingle").distinct(), "shingle").count_in(
        occurrences
    )
    with_counts = SkewAwareLookup(counts, "shingle").join_to(shingles, "window", "left")
    rarest = F.min(
        struct(zeroifnull("count").alias("count"), "shingle", "offset")
    ).alias("rarest")
    prefixes = (
        with_counts.groupBy("window", "length")
        .agg(rarest)
        .select("length", "rarest.*")
        .filter(col("count") > 0)
    )
    return prefixes.groupBy("shingle").agg(
        collect_set(struct("offset", "length")).alias("places")
    )
