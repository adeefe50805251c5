import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetide.llm import queries
from casetide.llm.repeated_passages import remove_repeated_passages
from casetide.llm.suffix_buckets import RecordLayout, deal, sample_keys
from casetide.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def brute_force_passage_dedup(rows, length):
    """Yield (doc_id, removed spans, kept bytes), removing passages that also occur under a lower doc_id."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, tuple(
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ), kept_bytes


def collect_results(deduped_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_df.collect()
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=80
    )
)
def test_multikey_quicksort_orders_strings_and_marks_equal_runs(strings):
    order, run_starts = multikey_quicksort(
        np.array(strings, np.uint64).reshape(-1, 3).T
    )
    expected = sorted(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == expected
    assert list(run_starts) == [
        index == 0 or expected[index - 1] != string
        for index, string in enumerate(expected)
    ]


def test_removes_only_duplicates_of_at_least_50_bytes(spark, rng):
    passage = "".join(rng.choices("abcdefgh", k=50))
    rows = [(1, f"<{passage}>{passage}"), (2, f"[{passage}]"), (3, f"({passage[:49]})")]
    rows += [(4, passage[:25]), (5, passage[25:])]
    results = {
        row.doc_id: row
        for row in remove_repeated_passages(frame(spark, rows)).collect()
    }
    assert (results[2].kept, [tuple(span) for span in results[2].removed]) == (
        b"[]",
        [(1, 51)],
    )
    assert all(
        results[doc_id].kept == text.encode() for doc_id, text in rows if doc_id != 2
    )


@pytest.mark.parametrize(
    "length, bucket_records, waves",
    [(50, 200_000, 3), (50, 40, 2), (8, 300, 1), (33, 100, 1)],
)
def test_matches_brute_force_regardless_of_bucket_boundaries(
    spark, rng, length, bucket_records, waves
):
    shared_text = prose(rng, 25)
    duplicate_text = prose(rng, 60)
    texts = [
        f"{prose(rng, 10)} {shared_text[rng.randrange(40) :]} {prose(rng, 10)}"
        for _ in range(90)
    ]
    texts += [duplicate_text] * 20 + [
        duplicate_text[:i] + "!" + duplicate_text[i:] for i in range(0, 300, 23)
    ]
    texts += ["ab" * rng.randint(20, 60) + "\0" * rng.randint(0, 70) for _ in range(15)]
    texts += ["".join(rng.choices("ab", weights=[12, 1], k=150)) for _ in range(15)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    deduped_df = remove_repeated_passages(
        frame(spark, rows), length, bucket_records, waves
    )
    assert collect_results(deduped_df) == Counter(
        brute_force_passage_dedup(rows, length)
    )


def test_passage_in_every_document_does_not_skew_buckets():
    texts = {
        "doc_id": range(20_000),
        "version": [0] * 20_000,
        "text": [bytes(range(50))] * 20_000,
    }
    batches = [pa.record_batch(texts)]
    layout = RecordLayout(50)
    keys = sorted(
        key
        for batch in sample_keys(batches, layout, 64 / 1000)
        for key in batch["key"].to_pylist()
    )
    blocks = pa.Table.from_batches(
        deal(batches, layout, b"".join(keys[63::64]), range(1000))
    )
    assert sum(blocks["n_records"].to_pylist()) == 20_000
    assert max(blocks["n_records"].to_pylist()) < 1600


def test_handles_edge_cases_and_conflicting_columns(spark, rng):
    rows = make_edge_case_rows(rng)
    rows.append((9100, rows[3][1][1000:150_000] + "x" * 60))
    deduped_df = remove_repeated_passages(with_conflicting_columns(frame(spark, rows)))
    assert collect_results(deduped_df) == Counter(brute_force_passage_dedup(rows, 50))
    assert {"version", "row", "odd.name"} <= set(deduped_df.columns)


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected = []
    for doc_id, spans, kept_bytes in brute_force_passage_dedup(
        [(doc["doc_id"], doc["text"]) for doc in docs], 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, queries.repeated_passages(spark, small_data).collect())
    ) == sorted(expected)
