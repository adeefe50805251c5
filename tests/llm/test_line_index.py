import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from casetide.llm import queries
from casetide.llm.cuckoo import KEY_BYTES, CuckooFilter
from casetide.llm.line_index import LineIndex
from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY
from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    random_sentence,
    with_conflicting_columns,
)


def key_of(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\r\x0b\x0c"))


def brute_force_line_dedup(rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            if len(key) >= 10 and doc_id is not None:
                doc_ids_by_key[key].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(ids := doc_ids_by_key[key_of(line)]) < 2 or min(ids) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def collect_deduplicated(index, docs):
    deduplicated = index.drop_repeated_lines(docs).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    return Counter(map(tuple, deduplicated.collect()))


def random_keys(seed, count):
    return np.random.default_rng(seed).integers(0, 256, count * KEY_BYTES, np.uint8)


@pytest.mark.parametrize("count", [0, 1, 9, 20_000])
def test_cuckoo_filter_supports_lookup_and_deletion(count):
    retained_keys = random_keys(1, count)
    deleted_keys = random_keys(2, count)
    cuckoo_filter = CuckooFilter(
        CuckooFilter.of(np.append(retained_keys, deleted_keys)).to_bytes()
    )
    assert cuckoo_filter.contains(deleted_keys).all()
    assert cuckoo_filter.contains(random_keys(3, 50_000)).mean() < 0.001
    cuckoo_filter.delete(deleted_keys)
    assert cuckoo_filter.contains(retained_keys).all()
    cuckoo_filter.delete(retained_keys)
    assert not any(cuckoo_filter.to_bytes())


def test_cuckoo_filter_reaches_90_percent_load_and_reports_overflow():
    cuckoo_filter = CuckooFilter(bytes(2 * 4096))
    assert (
        cuckoo_filter.insert(random_keys(1, 3700))
        and cuckoo_filter.contains(random_keys(1, 3700)).all()
    )
    assert not cuckoo_filter.insert(random_keys(2, 500))


def test_edge_case_rows_match_brute_force(spark, rng, tmp_path, either_join):
    rows = make_edge_case_rows(rng) + [
        (
            1,
            "Ten chars!\nnine char\nTen chars!\nonly in the first\nonly in the first\nÉÉÉÉÉÉÉÉÉÉ\néééééé",
        ),
        (2, " \tTEN CHARS!\r\nnine char\n\néééééééééé\néééééé\n"),
        (3, "ten chars!"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    index = LineIndex(spark, str(tmp_path))
    index.insert(docs)
    actual = collect_deduplicated(index, docs)
    assert actual == Counter(brute_force_line_dedup(rows))
    assert {
        (2, "nine char\n\néééééééééé\néééééé\n", 6, 1),
        (3, "", 1, 1),
        (*rows[-3], 7, 0),
    } <= actual.keys()


def test_incremental_inserts_and_deletes_match_full_recompute(spark, rng, tmp_path):
    lines = [random_sentence(rng, 5) for _ in range(200)]
    rows = [
        (doc_id, "\n".join(["In every document", *rng.choices(lines, k=6)]))
        for doc_id in range(90)
    ]
    indexed_rows = []
    # The second batch overflows the filters built for the first; the third deletes most line-owning documents.
    for action, batch in [
        ("insert", rows[80:]),
        ("insert", rows[:80]),
        ("delete", rows[:60]),
        ("insert", rows[:5]),
    ]:
        index = LineIndex(spark, str(tmp_path), n_shards=2)
        getattr(index, action)(frame(spark, batch))
        indexed_rows = (
            indexed_rows + batch
            if action == "insert"
            else [row for row in indexed_rows if row not in batch]
        )
        assert collect_deduplicated(index, frame(spark, indexed_rows)) == Counter(
            brute_force_line_dedup(indexed_rows)
        )


def test_growing_index_reshards_and_probes_keys_in_batches(
    spark, rng, tmp_path, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            BROADCAST_BYTES_CONFIG_KEY: "-1",
        }
    )
    lines = [random_sentence(rng, 5) for _ in range(150)]
    rows = [
        (doc_id, "\n".join(["In every document", *rng.choices(lines, k=6)]))
        for doc_id in range(60)
    ]
    index = LineIndex(spark, str(tmp_path), n_shards=1, shard_keys=20)
    index.insert(frame(spark, rows[:3]))
    index.insert(frame(spark, rows[3:]))
    shards_before, shards_after = (
        pq.read_table(f"{update_dir}/filters").num_rows
        for update_dir in index.folders()
    )
    assert shards_before == 1 and shards_after >= 8
    reopened = LineIndex(spark, str(tmp_path))
    reopened.delete(frame(spark, rows[:20]))
    assert collect_deduplicated(reopened, frame(spark, rows[20:])) == Counter(
        brute_force_line_dedup(rows[20:])
    )


def test_small_update_writes_only_the_changed_filter(spark, tmp_path):
    shared_text = "\n".join(f"Shared line {number}" for number in range(50))
    rows = [
        (1, f"{shared_text}\nShared only later"),
        (2, shared_text),
        (3, "Shared only later"),
    ]
    index = LineIndex(spark, str(tmp_path), n_shards=4)
    index.insert(frame(spark, rows[:2]))
    index.insert(frame(spark, rows[2:]))
    assert [
        pq.read_table(f"{update_dir}/filters").num_rows
        for update_dir in index.folders()
    ] == [4, 1]
    assert collect_deduplicated(index, frame(spark, rows)) == Counter(
        brute_force_line_dedup(rows)
    )


def test_compaction_purges_deleted_documents_and_retains_batch_ids(spark, tmp_path):
    rows = [
        (doc_id, f"A line they share\nThe own line of {doc_id}")
        for doc_id in (1, 2, 3, 4)
    ]
    index = LineIndex(spark, str(tmp_path), max_updates=2)
    index.insert(frame(spark, rows[:3]), "first")
    index.delete(frame(spark, rows[:1]))
    index.insert(frame(spark, rows[3:]))
    reopened = LineIndex(spark, str(tmp_path))
    reopened.insert(frame(spark, rows[:3]), "first")
    compacted_dir, _ = reopened.folders()
    assert sorted(
        pq.read_table(f"{compacted_dir}/references")["doc_id"].to_pylist()
    ) == [2, 2, 3, 3]
    assert collect_deduplicated(reopened, frame(spark, rows[1:])) == Counter(
        brute_force_line_dedup(rows[1:])
    )


def test_tolerates_interrupted_and_replayed_inserts_and_unknown_deletes(
    spark, tmp_path, stop_before_publishing
):
    rows = [(doc_id, "A line they share") for doc_id in (1, 2, 3)]
    index = LineIndex(spark, str(tmp_path / "index"))
    stop_before_publishing("index")
    with pytest.raises(InterruptedError):
        index.insert(frame(spark, rows[:2]), "first")
    index.insert(frame(spark, rows[:2]), "first")
    index.insert(frame(spark, rows[:2]), "first")
    index.delete(frame(spark, [rows[0], rows[2]]))
    index.insert(frame(spark, rows[2:]))
    assert collect_deduplicated(index, frame(spark, rows[1:])) == Counter(
        [(2, "A line they share", 1, 0), (3, "", 1, 1)]
    )


def test_deletes_documents_by_id(spark, tmp_path):
    rows = [
        (doc_id, f"A line they share\nShared by the pair {doc_id // 2}")
        for doc_id in range(4)
    ]
    index = LineIndex(spark, str(tmp_path))
    index.insert(frame(spark, rows + rows[:1]))
    index.delete_ids(frame(spark, [(0,), (0,), (2,), (None,), (99,)], "doc_id int"))
    assert collect_deduplicated(index, frame(spark, rows[1::2])) == Counter(
        brute_force_line_dedup(rows[1::2])
    )


def test_filter_false_positives_do_not_drop_lines(spark, tmp_path, monkeypatch):
    rows = [
        (1, "A line they share\nThe first one's own"),
        (2, "A line they share\nThe second one's own"),
    ]
    index = LineIndex(spark, str(tmp_path))
    index.insert(frame(spark, rows))
    monkeypatch.setattr(index, "_probe", lambda keys: keys)
    assert collect_deduplicated(index, frame(spark, rows)) == Counter(
        brute_force_line_dedup(rows)
    )


def test_empty_table(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.insert(frame(spark, []))
    assert not collect_deduplicated(index, frame(spark, []))


def test_query_matches_brute_force_and_reference_sql(spark, medium_data):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    ]
    expected = [
        (i, *counts, hashlib.sha256(text.encode()).hexdigest())
        for i, text, *counts in brute_force_line_dedup(rows)
    ]
    actual = queries.repeated_lines(spark, medium_data).toArrow()
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(expected)
    assert_rows_equal(
        actual, run_sql(medium_data, queries.get_reference_sql("repeated_lines"))
    )
