"""Tests for spelling variant detection. All words and misspellings are synthetic test data."""

import itertools
import re
from collections import Counter

import pytest

from casetide.llm import spelling
from casetide.llm.spelling import (
    PartEnum,
    extract_words,
    find_similar_words,
    find_spelling_variants,
)
from tests.llm.corpora import frame, make_edge_case_rows, with_conflicting_columns


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y),
        len(short),
    )
    return len(long) == len(short) + 1 and short[prefix_len:] == long[prefix_len + 1 :]


def brute_force_corrections(occurrences, min_length=7, min_count=2, dominance=10):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in neighbours
        if neighbours[word]
    }
    corrections = {
        word: candidate
        for word, candidate in most_frequent.items()
        if counts[candidate] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def variants(spark, occurrences, **options):
    words_df = with_conflicting_columns(
        frame(spark, [(word, 7) for word in occurrences], "word string, n int")
    )
    return sorted(map(tuple, find_spelling_variants(words_df, **options).collect()))


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(3, 1), PartEnum(2, 3), PartEnum(1, 6)], ids=str
)
def test_vectors_within_two_bits_share_a_signature(scheme):
    for first_bit, second_bit in itertools.product(range(64), repeat=2):
        assert any(
            mask & (1 << first_bit | 1 << second_bit) == 0 for mask in scheme.unions()
        )


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(frame_words=10**6), PartEnum(2, 3, 40), PartEnum(3, 1, 1)],
    ids=str,
)
def test_returns_each_similar_pair_once_per_direction(spark, rng, scheme):
    words = {"".join(rng.choices("aaabé😀", k=rng.randint(0, 8))) for _ in range(2200)}
    pairs = find_similar_words(
        frame(spark, [(word, 1) for word in words], "word string, n bigint"), scheme
    )
    expected = [
        pair for pair in itertools.permutations(words, 2) if is_one_edit_apart(*pair)
    ]
    assert len(expected) > 5000
    assert sorted((row.word, row.near) for row in pairs.collect()) == sorted(expected)


def test_corrections_handle_dominance_ties_and_chains(spark, either_join):
    counts = {
        "hospital": 20_000,
        "hospitel": 2000,
        "hospiteel": 200,
        "hospitee": 20,
        "hospite": 2,
        "hospitam": 2001,
    }
    counts |= {
        "vaccinés": 30,
        "vaccinez": 30,
        "vaccines": 3,
        "vaccinex": 1,
        "vaccin": 500,
        "isolated": 2,
    }
    actual = variants(spark, [*Counter(counts).elements(), None])
    assert actual == brute_force_corrections(Counter(counts).elements())
    assert ("hospite", "hospitel", "hospital", 2, 2, 2000) in actual
    assert ("hospitam", None, "hospitam", 2001, 1, None) in actual
    assert ("vaccines", "vaccinez", "vaccinez", 3, 2, 30) in actual


def test_long_correction_chain_resolves_to_root(spark):
    chain = ["a" * (20 - step) for step in range(12) for _ in range(2**step)]
    actual = variants(spark, chain, min_count=1, dominance=2)
    assert actual == brute_force_corrections(chain, min_count=1, dominance=2)
    assert {root for _, _, root, *_ in actual} == {"a" * 9}


def test_anagrams_are_split_into_small_frames(spark):
    rows = [
        ("pre" + "".join(letters), 2) for letters in itertools.permutations("abcdefg")
    ]
    anagrams = frame(spark, rows, "word string, n int")
    assert (
        max(
            row["count"]
            for row in spelling._assign_frames(anagrams, 50)
            .groupBy("frame")
            .count()
            .collect()
        )
        <= 50
    )
    assert find_similar_words(anagrams, PartEnum(frame_words=50)).count() == 0


def test_edge_cases_match_brute_force(spark, rng):
    rows = (
        make_edge_case_rows(rng)
        + [
            (1, "x" * 20_000 + " ÉCOLIERS écoliers 1ÉCOLIERS_écoliers"),
            (2, "x" * 19_999),
        ]
        * 2
    )
    tokens = [
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = brute_force_corrections(
        re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens
    )
    variants_df = find_spelling_variants(
        extract_words(with_conflicting_columns(frame(spark, rows)))
    )
    assert sorted(map(tuple, variants_df.collect())) == expected
    assert (
        sum(
            n_neighbours for word, *_, n_neighbours, _ in expected if len(word) > 10_000
        )
        == 2
    )


def test_empty_table(spark):
    assert find_spelling_variants(extract_words(frame(spark, []))).count() == 0


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="more parts"):
        PartEnum(groups=1, parts=2)
    with pytest.raises(ValueError, match="dominance"):
        variants(spark, [], dominance=1)
