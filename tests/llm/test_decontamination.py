import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from casetide.llm import decontamination, queries
from casetide.llm.decontamination import contamination_report, drop_contaminated
from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY
from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def collect_report(docs, benchmark):
    return Counter(
        (*row[:3], tuple(row[3]), row[4])
        for row in contamination_report(docs, benchmark).collect()
    )


def test_matches_13_grams_and_flags_five_percent_overlap(spark):
    item = [f"w{n}" for n in range(20)]
    ngram = "-".join(item[2:15]).upper()
    rows = [
        (1, ngram + " x" * 247),
        (2, ngram + " x" * 248),
        (3, " ".join(item[:12])),
        (4, " ".join(item[::-1])),
    ]
    assert collect_report(
        frame(spark, rows), frame(spark, [(7, " ".join(item))], BENCHMARK_SCHEMA)
    ) == Counter(
        [
            (1, 260, 13, ("7",), True),
            (2, 261, 13, ("7",), False),
            (3, 12, 0, (), False),
            (4, 20, 0, (), False),
        ]
    )


def test_edge_case_rows_and_short_items_match_brute_force(spark, rng, either_join):
    def repetitive_text(n_words):
        return " ".join(
            rng.choices(["a", "A", "b", "é", "É"], [9, 3, 4, 1, 1], k=n_words)
        )

    rows = make_edge_case_rows(rng) + [(n, repetitive_text(n % 60)) for n in range(200)]
    items = [(n, repetitive_text(n)) for n in range(3, 25)] + [
        (30, rows[3][1][5000:5600]),
        (31, rows[4][1]),
        (32, "École"),
    ]
    items += [(9, None), (10, "?!"), (None, "b é"), items[12], (5, "É b É")]
    docs = with_conflicting_columns(frame(spark, rows))
    benchmark = with_conflicting_columns(frame(spark, items, BENCHMARK_SCHEMA))
    assert collect_report(docs, benchmark) == Counter(
        brute_force_contamination(rows, items)
    )


def test_only_contaminated_rows_are_dropped(spark, rng):
    rows = make_edge_case_rows(rng)
    docs = with_conflicting_columns(frame(spark, rows))
    clean_docs = drop_contaminated(
        docs, frame(spark, [(1, rows[4][1]), (2, rows[3][1][:300])], BENCHMARK_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        row for row in rows if row[1] != rows[4][1]
    )


def test_drops_contaminated_rows_when_only_a_filter_fits_broadcast_limit(
    spark, rng, configure
):
    configure({BROADCAST_BYTES_CONFIG_KEY: "1000"})
    items = [(n, prose(rng, 20)) for n in range(15)]
    leaked_rows = [
        (n, f"{prose(rng, 5 * n)} {items[n % 15][1]}") for n in range(0, 120, 2)
    ]
    rows = leaked_rows + [(n, prose(rng, 50)) for n in range(1, 120, 2)]
    clean_docs = drop_contaminated(
        with_conflicting_columns(frame(spark, rows)),
        frame(spark, items, BENCHMARK_SCHEMA),
    )
    expected_ids = sorted(
        doc_id
        for doc_id, *_, contaminated in brute_force_contamination(rows, items)
        if not contaminated
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == expected_ids
    assert 60 < len(expected_ids) < 100


def test_prompt_shared_by_many_items_is_matched_once_per_occurrence(
    spark, rng, monkeypatch
):
    prompt = prose(rng, 40)
    passage_dfs = []
    original_find = decontamination.find_benchmark_passages
    items = [(n, f"{prompt} q{n}") for n in range(300)]
    rows = [(n, f"{prose(rng, 20)} {prompt} end") for n in range(20)] + [
        (20, items[7][1])
    ]

    def spy_find(docs, windows):
        passage_dfs.append(original_find(docs, windows))
        return passage_dfs[-1]

    monkeypatch.setattr(decontamination, "find_benchmark_passages", spy_find)
    assert collect_report(
        frame(spark, rows), frame(spark, items, BENCHMARK_SCHEMA)
    ) == Counter(brute_force_contamination(rows, items))
    assert [df.count() for df in passage_dfs] == [21 * 28 + 1]


def test_empty_tables(spark, rng):
    assert collect_report(
        frame(spark, [(1, "two words")]), frame(spark, [], BENCHMARK_SCHEMA)
    ) == {(1, 2, 0, (), False): 1}
    assert not collect_report(
        frame(spark, []), frame(spark, [(1, prose(rng, 20))], BENCHMARK_SCHEMA)
    )


def test_query_matches_brute_force_and_reference_sql(spark, medium_data):
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_overlap(spark, medium_data).toArrow()
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(expected)
    assert_rows_equal(
        actual, run_sql(medium_data, queries.get_reference_sql("benchmark_overlap"))
    )
