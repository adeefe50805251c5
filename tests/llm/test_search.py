import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetide.llm import queries, top_documents
from casetide.llm.search import SearchIndex
from casetide.llm.top_documents import Postings
from casetide.storage.files import Folder
from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_search(rows, items, count=10):
    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    n_terms = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    norms = [8 * (25 + 75 * tf.total() * len(docs) // n_terms) for _, tf in docs]
    query_terms = defaultdict(list)
    for item_id, text in set(items):
        query_terms[item_id] += tokenize(text)
    for item_id, terms in query_terms.items():
        scores = []
        for (doc_id, tf), norm in zip(docs, norms, strict=True):
            term_scores = (
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + norm))
                for term in terms
                if term in tf
            )
            scores.append((doc_id, sum(term_scores)))
        ranked_hits = sorted(
            (hit for hit in scores if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(ranked_hits[:count], start=1)
        )


def make_postings(impacts: dict[int, int]) -> Postings:
    ordinals = sorted(impacts)
    return Postings(
        np.array(ordinals),
        np.array([impacts[ordinal] for ordinal in ordinals]),
        max(impacts.values()),
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3),
            st.dictionaries(st.integers(0, 25), st.integers(0, 4), min_size=1),
        )
    ),
    st.integers(1, 5),
    st.integers(0, 12),
)
def test_pruning_preserves_top_k_and_breaks_ties_by_ordinal(
    terms, count, short_postings
):
    scores = sum(
        (
            Counter({ordinal: weight * impact for ordinal, impact in impacts.items()})
            for weight, impacts in terms
        ),
        Counter(),
    )
    actual = top_documents.top_documents(
        [(weight, make_postings(impacts)) for weight, impacts in terms],
        count,
        short_postings,
    )
    assert actual == sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:count]


def test_pruning_skips_most_entries_in_long_posting_lists(monkeypatch, rng):
    visited = []
    original_take = top_documents._PostingCursor.take
    monkeypatch.setattr(
        top_documents._PostingCursor,
        "take",
        lambda cursor, ordinal: visited.append(ordinal)
        or original_take(cursor, ordinal),
    )
    common_terms = [
        (1, make_postings({ordinal: rng.randint(1, 9) for ordinal in range(10_000)}))
        for _ in range(5)
    ]
    rare_terms = [
        (
            50,
            make_postings(
                {rng.randrange(10_000): rng.randint(1, 9) for _ in range(40)}
            ),
        )
        for _ in range(3)
    ]
    assert len(top_documents.top_documents(common_terms + rare_terms, 10, 100)) == 10
    assert len(visited) < 500


@pytest.mark.parametrize("short_share", [0, 0.25, 1])
def test_edge_cases_match_brute_force_across_segments_and_blocks(
    spark, rng, tmp_path, configure, short_share
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    duplicate_text = prose(rng, 30)
    rows = (
        make_edge_case_rows(rng)
        + [(n, prose(rng, n % 90)) for n in range(200)]
        + [(n, duplicate_text) for n in range(400, 300, -1)]
    )
    items = [(n, prose(rng, n)) for n in range(20)]
    items += [
        (30, duplicate_text),
        (31, rows[4][1]),
        (32, rows[3][1]),
        (33, rows[10][1]),
    ]
    items += [
        (40, None),
        (41, "?!"),
        (42, "unheard"),
        (None, "of é of"),
        (None, "the"),
        items[5],
        (6, "x" * 20_000),
    ]
    SearchIndex.build(
        with_conflicting_columns(frame(spark, rows)),
        f"{tmp_path}/index",
        segment_bytes=5000,
    )
    items_df = with_conflicting_columns(frame(spark, items, ITEMS_SCHEMA))
    hits_df = SearchIndex(spark, f"{tmp_path}/index").search(
        items_df, short_share=short_share, block_items=8
    )
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        brute_force_search(rows, items)
    )


def test_supports_string_item_ids_with_and_without_broadcast(
    spark, rng, tmp_path, either_join
):
    rows = [(n, prose(rng, 40)) for n in range(100)]
    items = [(f"item {n}", prose(rng, 6)) for n in range(10)]
    index = SearchIndex.build(frame(spark, rows), f"{tmp_path}/index")
    hits_df = index.search(frame(spark, items, "item_id string, text string"), count=3)
    assert sorted(map(tuple, hits_df.collect())) == sorted(
        brute_force_search(rows, items, count=3)
    )


def test_incremental_index_matches_full_corpus_after_failure_and_replay(
    spark, rng, tmp_path, monkeypatch
):
    rows = [(n * 7 % 90, prose(rng, n % 40)) for n in range(90)] + make_edge_case_rows(
        rng
    )
    items = [(n, prose(rng, 6)) for n in range(10)]
    index_dir = f"{tmp_path}/index"
    initial_index = SearchIndex.build(frame(spark, rows[:30]), index_dir)

    def fail_write(*_):
        raise InterruptedError

    def collect_hits(index):
        return Counter(
            map(tuple, index.search(frame(spark, items, ITEMS_SCHEMA)).collect())
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", fail_write)
        initial_index.add(frame(spark, rows[30:60]), "crawl 2024/03: a")
    for batch_id, batch_rows in [
        ("crawl 2024/03: a", rows[30:60]),
        ("", []),
        ("built", rows[60:]),
        ("built", rows[60:]),
    ]:
        updated_index = initial_index.add(frame(spark, batch_rows), batch_id)
    assert collect_hits(updated_index) == Counter(brute_force_search(rows, items))
    assert collect_hits(initial_index) == Counter(brute_force_search(rows[:30], items))
    with pytest.raises(FileExistsError):
        SearchIndex.build(frame(spark, rows), index_dir)


def test_opening_missing_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SearchIndex(spark, str(tmp_path))


def test_empty_tables(spark, tmp_path):
    items_df = frame(spark, [(1, "word")], ITEMS_SCHEMA)
    empty_items_df = frame(spark, [], ITEMS_SCHEMA)
    assert (
        SearchIndex.build(frame(spark, []), f"{tmp_path}/empty")
        .search(items_df)
        .count()
        == 0
    )
    assert (
        SearchIndex.build(frame(spark, [(1, None), (2, "?")]), f"{tmp_path}/blank")
        .search(items_df)
        .count()
        == 0
    )
    assert (
        SearchIndex.build(frame(spark, [(1, "word")]), f"{tmp_path}/one")
        .search(empty_items_df)
        .count()
        == 0
    )


def test_query_matches_brute_force_and_reference_sql(spark, medium_data):
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    actual = queries.benchmark_search(spark, medium_data).toArrow()
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(
        brute_force_search(rows, items)
    )
    assert_rows_equal(
        actual, run_sql(medium_data, queries.get_reference_sql("benchmark_search"))
    )
