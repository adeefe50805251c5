"""Group spelling variants in a corpus using a similarity join on PartEnum signatures.

Each word's letter multiset is encoded as a binary vector, with one dimension for the first ``e``, one for
the second ``e`` and so on. A single edit changes at most two dimensions. PartEnum (Arasu, Ganti and
Kaushik, 2006) partitions the dimensions and enumerates unions of the parts so that two such vectors match
on at least one union. The projections onto these unions are the signatures. An equi-join on signature
generates candidate pairs, which are then verified by edit distance.

Signatures cannot distinguish anagrams, so the join is restricted to blocks of words called frames. Each
initial frame contains the words of two adjacent lengths. A single edit leaves one half of a word unchanged,
so oversized frames are recursively split by shared prefix or suffix. Splitting preserves all matching pairs
and bounds the number of candidates per word regardless of vocabulary size.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    posexplode,
    right,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from casetide.llm.text import lower_ascii, words
from casetide.operators.sharding import SkewAwareLookup
from casetide.session import configured, get_shuffle_partitions
from casetide.storage.scratch import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MAX_HAMMING_DISTANCE = 2

_VECTOR_BITS = 64
# Allow a join on (frame, signature) to reuse the partitioning by frame, so signatures are never shuffled.
_CO_PARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class PartEnum:
    """Tuning parameters for the PartEnum signature scheme.

    Dimensions are partitioned into ``groups`` groups of ``parts`` parts each. Frames with more than
    ``frame_words`` words are split. More parts produce more signatures and fewer candidates. These
    settings affect only performance, not the result.
    """

    groups: int = 1
    parts: int = 4
    frame_words: int = 500

    def __post_init__(self):
        if self.groups < 1 or self.parts <= MAX_HAMMING_DISTANCE // self.groups:
            raise ValueError(
                "A group needs more parts than the differences that may fall into it"
            )

    def unions(self) -> list[int]:
        """Return a signed 64-bit mask of the dimensions in each signature.

        By the pigeonhole principle, some group has at most ``MAX_HAMMING_DISTANCE // groups`` differing
        bits, and some combination of its parts excludes all of them.
        """
        n_selected = self.parts - MAX_HAMMING_DISTANCE // self.groups
        n_parts = self.groups * self.parts
        bit_values = [
            *(1 << bit for bit in range(_VECTOR_BITS - 1)),
            -(1 << (_VECTOR_BITS - 1)),
        ]
        return [
            sum(sum(bit_values[part::n_parts]) for part in selected)
            for group in range(self.groups)
            for selected in itertools.combinations(
                range(group * self.parts, (group + 1) * self.parts), n_selected
            )
        ]


DEFAULT_SCHEME = PartEnum()


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Null or empty texts produce no rows, long texts are not truncated, and
    duplicate input rows are not deduplicated. Other columns are ignored.
    """
    matches = docs.select(
        "doc_id",
        explode(words("text", f"{LETTER_PATTERN}{{{min_length},}}+")).alias("run"),
    )
    return matches.select("doc_id", lower_ascii("run").alias("word"))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    scheme: PartEnum = DEFAULT_SCHEME,
) -> DataFrame:
    """Map each word to its dominant spelling and its variant group.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.
    ``n`` is its occurrence count and ``n_near`` is its number of neighbours from `find_similar_words`.
    ``form`` is the most frequent neighbour, with ties broken by code point order, provided that its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` identifies the
    group: it is the last word in the chain of ``form`` links.

    Null words are skipped, and long words are not truncated. Every row counts as an occurrence,
    including duplicates. Other columns are ignored, and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(counts.filter(col("n") >= min_count), "vocabulary")

    top_match = F.min(struct((-col("near_n")).alias("minus_n"), "near")).alias(
        "strongest"
    )
    match_stats = (
        find_similar_words(vocabulary, scheme)
        .groupBy("word")
        .agg(count("*").alias("n_near"), top_match)
    )
    top_match_count = -col("strongest.minus_n")
    is_dominant = top_match_count >= dominance * col("n")
    variants = vocabulary.join(match_stats.hint("merge"), "word", "left").select(
        "word",
        when(is_dominant, col("strongest.near")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_dominant, top_match_count).alias("form_n"),
    )
    with configured(occurrences.sparkSession, _CO_PARTITION_JOIN_CONF):
        variants = materialize(variants, "variants")
    return _with_root(variants).select("word", "form", "root", "n", "n_near", "form_n")


def find_similar_words(
    vocabulary: DataFrame, scheme: PartEnum = DEFAULT_SCHEME
) -> DataFrame:
    """Return all pairs of words at edit distance 1 as (``word``, ``n``, ``near``, ``near_n``).

    ``vocabulary`` must contain distinct words (``word``, ``n``). An edit inserts, deletes or replaces one
    code point. A pair can match on several signatures and in several frames, so it is kept only for the
    first matching signature, in the frame whose gap contains its first difference. This emits each pair
    once per direction without an extra shuffle to deduplicate.
    """
    masks = [lit(mask).cast("long") for mask in scheme.unions()]
    framed = _assign_frames(
        vocabulary.select("word", "n", letter_vector(col("word")).alias("vector")),
        scheme.frame_words,
    )
    projections = array(*(col("vector").bitwiseAND(mask) for mask in masks))
    # Fix the partition count so Spark does not coalesce partitions that are small only until signatures are exploded.
    signatures = (
        framed.repartition(get_shuffle_partitions(vocabulary.sparkSession), "frame")
        .select("*", posexplode(projections).alias("union", "projection"))
        .withColumn("signature", xxhash64("frame", "union", "projection"))
    )
    candidates = signatures.alias("a").join(
        signatures.alias("b").hint("merge"), ["signature", "frame"]
    )

    word = col("a.word")
    other_word = col("b.word")
    gap_end = col("a.gap_end")
    diff_bits = col("a.vector").bitwiseXOR(col("b.vector"))
    first_match = coalesce(
        *(
            when(diff_bits.bitwiseAND(mask) == 0, index)
            for index, mask in enumerate(masks)
        )
    )
    similar_pairs = candidates.filter(
        (bit_count(diff_bits) <= MAX_HAMMING_DISTANCE)
        & (col("a.union") == first_match)
        & (least(F.length(word), F.length(other_word)) == col("a.length"))
        & (
            (gap_end == col("a.length"))
            | (left(word, gap_end) != left(other_word, gap_end))
        )
        & (word != other_word)
        & (levenshtein(word, other_word, 1) == 1)
    )
    return similar_pairs.select(
        word, "a.n", other_word.alias("near"), col("b.n").alias("near_n")
    )


def letter_vector(word: Column) -> Column:
    """Encode the word's letter multiset as a 64-bit vector. Hash collisions never increase Hamming distance."""

    def make_state(letter: Column, repeat_index: Column, bits: Column) -> Column:
        return struct(
            letter.alias("letter"), repeat_index.alias("repeat"), bits.alias("bits")
        )

    def add_letter(acc: Column, letter: Column) -> Column:
        repeat_index = when(letter == acc["letter"], acc["repeat"] + 1).otherwise(0)
        bit = call_function(
            "shiftleft",
            lit(1).cast("long"),
            pmod(F.hash(letter, repeat_index), lit(_VECTOR_BITS)),
        )
        return make_state(letter, repeat_index, acc["bits"].bitwiseXOR(bit))

    initial_state = make_state(lit(""), lit(0), lit(0).cast("long"))
    return aggregate(
        sort_array(split(word, "")), initial_state, add_letter, lambda acc: acc["bits"]
    )


def _assign_frames(vocabulary: DataFrame, max_frame_words: int) -> DataFrame:
    """Return one row per word and frame, splitting frames that exceed ``max_frame_words``.

    A ``frame`` contains the words of ``length`` or ``length + 1`` code points that are identical outside a
    gap, which spans ``gap_start`` to ``gap_end`` in the shorter words. Frames with a one-letter gap are
    not split further, since their size is bounded by the alphabet.
    """
    word, length, start, end = (
        col(name) for name in ("word", "length", "gap_start", "gap_end")
    )
    frame_key = xxhash64(
        length, start, end, left(word, start), right(word, length - end)
    )
    midpoint = shiftright(start + end, 1)

    def make_gap(low: Column, high: Column) -> Column:
        return struct(low.alias("gap_start"), high.alias("gap_end"))

    by_length = vocabulary.withColumn(
        "length", explode(array(F.length(word) - 1, F.length(word)))
    )
    framed = by_length.select("*", inline(array(make_gap(lit(0), length))))
    while True:
        framed = materialize(framed, "frames").withColumn("frame", frame_key)
        frame_sizes = framed.filter(end - start > 1).groupBy("frame").count()
        oversized_frames = SkewAwareLookup(
            frame_sizes.filter(col("count") > max_frame_words), "frame"
        )
        if not oversized_frames.n_rows:
            return framed
        split_gaps = array(make_gap(start, midpoint), make_gap(midpoint, end))
        gaps = when(isnull("count"), array(make_gap(start, end))).otherwise(split_gaps)
        framed = oversized_frames.join_to(framed, "word", "left").select(
            *by_length.columns, inline(gaps)
        )


def _with_root(variants: DataFrame) -> DataFrame:
    """Add the ``root`` column by following ``form`` links with pointer jumping.

    Chains are short because counts grow geometrically along them, and each iteration doubles the
    number of links followed.
    """
    pointers = variants.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = pointers.toDF("root", "further").join(
            pointers.select("root").distinct().hint("merge"), "root"
        )
        next_hops = SkewAwareLookup(next_hops, "root")
        if not next_hops.n_rows:
            return variants.join(pointers.hint("merge"), "word", "left").withColumn(
                "root", coalesce("root", "word")
            )
        updated = next_hops.join_to(pointers, "word", "left").select(
            "word", coalesce("further", "root").alias("root")
        )
        pointers = materialize(updated, "roots")
