import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from casetide.llm import queries, simhash
from casetide.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from casetide.operators.sharding import (
    BROADCAST_BYTES_CONFIG_KEY,
    DEFAULT_BROADCAST_BYTES,
)
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_close_pairs(values, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def brute_force_near_dedup(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    components = find_connected_components(values, find_close_pairs(values))
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                i
                for i, other in fingerprints
                if other in components[value] and i is not None
            ),
            default=None,
        )


def flip_random_bits(rng, value, n_bits, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def to_signed_int64(values):
    return sorted({value - (value >> 63 << 64) for value in values})


def test_short_text_simhash_matches_spark_xxhash64_of_normalised_text(spark):
    (spark_hash,) = spark.range(1).select(xxhash64(lit("two wÖrds"))).first()
    assert simhash.simhash(" Two\n\tWÖRDS".encode()) == spark_hash & UINT64_MASK


@pytest.mark.parametrize(
    "distance, block_rows", [(4, 32_768), (4, 16), (0, 50), (3, 50), (7, 50)]
)
def test_connected_components_match_brute_force(
    spark, rng, monkeypatch, distance, block_rows
):
    monkeypatch.setattr(simhash, "_ROWS_AT_ONCE", 1000)
    centres = [rng.getrandbits(64) for _ in range(150)]
    values = centres + [
        flip_random_bits(rng, centre, distance + index % 2)
        for index, centre in enumerate(centres)
    ]
    values = to_signed_int64(
        values
        + [
            flip_random_bits(rng, centres[0], rng.randint(1, 9), range(20, 64))
            for _ in range(200)
        ]
    )
    fingerprints = frame(spark, [(value,) for value in values], "fingerprint bigint")
    edges = link_similar_fingerprints(fingerprints, distance, block_rows).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_close_pairs(values, distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    values = to_signed_int64((1 << a) | (1 << b) for a, b in combinations(range(64), 2))
    edges = link_similar_fingerprints(
        frame(spark, [(value,) for value in values], "fingerprint bigint")
    ).collect()
    assert len(find_connected_components(values, edges)[3]) == len(values)
    assert len(edges) < 10 * len(values)


def test_edge_cases_and_near_duplicates_match_brute_force(spark, rng, either_join):
    words = prose(rng, 900).split()
    rows = (
        make_edge_case_rows(rng)
        + [(100 - n, " ".join(words[: 900 - 4 * n])) for n in range(40)]
        + [(None, prose(rng, 20))]
    )
    actual = near_duplicate_groups(
        with_conflicting_columns(frame(spark, rows))
    ).collect()
    assert Counter(
        (i, value & UINT64_MASK, group_id) for i, value, group_id in actual
    ) == Counter(brute_force_near_dedup(rows))


@pytest.mark.parametrize(
    "broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 64], ids=["broadcast", "filtered"]
)
def test_deduplication_keeps_one_row_per_group(spark, rng, configure, broadcast_bytes):
    configure({BROADCAST_BYTES_CONFIG_KEY: str(broadcast_bytes)})
    null_id_text = prose(rng, 20)
    rows = make_edge_case_rows(rng) + [
        (None, null_id_text),
        (None, null_id_text.replace(" ", "  ")),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [9001, 9004, 9005, 9006, -7, 2**62, None]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_data):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force_near_dedup(rows)
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, medium_data).collect())
    ) == sorted(expected)
