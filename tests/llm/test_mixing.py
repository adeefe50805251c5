import itertools
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from casetide.llm import mixing, queries
from casetide.llm.text import word_count
from tests.llm.corpora import frame, make_edge_case_rows, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def collect_targets(spark, sources, **options):
    return {
        row.source: row.target
        for row in mixing.plan_mix(
            frame(spark, sources, SOURCES_SCHEMA), **options
        ).collect()
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 1,500 words, "a" is capped at 200. Its excess raises "b" to 867, above its cap of 600, so "c" gets the rest.
    sources = [("a", 100, 5.0), ("b", 300, 2.0), ("c", 600, 1.0), ("empty", 0, 5.0)]
    assert collect_targets(spark, sources, total_share=1.5, max_rate=2) == {
        "a": 200,
        "b": 600,
        "c": 700,
        "empty": 0,
    }


def test_unreachable_total_sets_every_weighted_source_to_its_cap(spark):
    sources = [("a", 100, 5.0), ("b", 300, 1.0), ("unwanted", 50, 0.0)]
    assert collect_targets(spark, sources, total_share=9, max_rate=2) == {
        "a": 200,
        "b": 600,
        "unwanted": 0,
    }


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "a10", "a2", "�", "😀", None]
    weighted = mixing.with_cyclic_weights(
        frame(spark, [(name,) for name in names], "source string"), [5, 2, 1]
    )
    assert dict(weighted.collect()) == dict(
        zip(names, [5, 2, 1, 5, 2, 1, 5, 2], strict=True)
    )


def test_named_weights_fall_back_to_default(spark):
    sources = frame(spark, [("web",), ("code",), (None,)], "source string")
    assert dict(
        mixing.with_named_weights(sources, {"web": 3}, default=1).collect()
    ) == {"web": 3, "code": 1, None: 1}


def test_resampling_replicates_integer_rate_and_samples_fraction_deterministically(
    spark, either_join
):
    rates = {"thin": 0.25, "same": 1.0, None: 2.6}
    rows = [(doc_id, "word", list(rates)[doc_id % 3]) for doc_id in range(9000)]
    docs = frame(spark, rows, DOCS_SCHEMA)
    plan = frame(spark, list(rates.items()), "source string, rate double")
    resampled = mixing.resample_documents(docs, plan, copy_column="copy").collect()
    for source, rate in rates.items():
        copy_counts = Counter(row.doc_id for row in resampled if row.source == source)
        assert set(copy_counts.values()) <= {int(rate), int(rate) + 1}
        assert copy_counts.total() / 3000 == pytest.approx(rate, abs=0.03)
    assert len({(row.doc_id, row.copy) for row in resampled}) == len(resampled)
    assert Counter(
        mixing.resample_documents(
            docs.repartition(7), plan, copy_column="copy"
        ).collect()
    ) == Counter(resampled)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinct_texts_with_same_id_are_sampled_independently(spark, doc_id):
    docs = frame(
        spark, [(doc_id, f"text {n}", "web") for n in range(3000)], DOCS_SCHEMA
    )
    resampled = mixing.resample_documents(
        docs, frame(spark, [("web", 1.5)], "source string, rate double")
    )
    assert resampled.count() / 3000 == pytest.approx(1.5, abs=0.03)


def test_edge_case_rows_and_conflicting_columns(spark, rng):
    docs = with_conflicting_columns(
        frame(spark, [(*row, None) for row in make_edge_case_rows(rng)], DOCS_SCHEMA)
    )
    sources = mixing.with_cyclic_weights(
        mixing.source_sizes(docs, word_count("text")), [1]
    )
    resampled = mixing.resample_documents(docs, mixing.plan_mix(sources, total_share=2))
    assert resampled.columns == docs.columns
    assert Counter(resampled.collect()) == Counter(docs.collect() * 2)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = frame(spark, rows, DOCS_SCHEMA)
    assert (
        mixing.resample_documents(
            docs, queries.plan_training_mix(docs, word_count("text"))
        ).count()
        == 0
    )


def reference_mix(rows):
    """Yield the expected query rows by redistributing excess iteratively and hashing each document as Spark does."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)),
            itertools.cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sizes.total()
    while uncapped_weights:
        targets |= {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                name for name in uncapped_weights if targets[name] > 2 * sizes[name]
            ]
        ):
            break
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del uncapped_weights[name]

    def spark_xxhash64(*parts):
        hashed = 42
        for part in parts:
            hashed = hashed if part is None else xxh64_intdigest(part, hashed)
        return hashed

    for doc_id, text, source in rows:
        id_bytes = None if doc_id is None else struct.pack("<q", doc_id)
        uniform_sample = (
            spark_xxhash64(
                struct.pack("<i", 42),
                id_bytes,
                struct.pack("<Q", spark_xxhash64(text)),
                source,
            )
            / 2**64
        )
        base_copies, fraction = divmod(targets[source] / (sizes[source] or 1), 1)
        size = len((text or "").encode().split())
        yield doc_id, size, sizes[source], round(targets[source], 4), size * int(
            base_copies + (uniform_sample < fraction)
        ), source


@pytest.mark.parametrize("n_rows", [0, 300])
def test_query_matches_python_reference_on_edge_case_rows(spark, rng, tmp_path, n_rows):
    rows = [(*row, rng.choice(["a", None])) for row in make_edge_case_rows(rng)] + [
        (1, None, "wordless")
    ]
    sources = rng.choices(["", "B", "c", "d", None], [1, 9, 30, 4, 9], k=300)
    rows += [(n, "w " * rng.randrange(900), source) for n, source in enumerate(sources)]
    frame(spark, rows[:n_rows], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.source_mix(spark, str(tmp_path)).collect()
    assert Counter(
        (*row[:3], round(row.target, 4), *row[4:]) for row in actual
    ) == Counter(reference_mix(rows[:n_rows]))


def test_query_samples_each_source_close_to_its_target(spark, medium_data):
    mix_pdf = queries.source_mix(spark, medium_data).toPandas()
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    expected_sizes = sorted(
        (doc["doc_id"], len(doc["text"].encode().split())) for doc in docs
    )
    assert (
        sorted(zip(mix_pdf["doc_id"], mix_pdf["size"], strict=True)) == expected_sizes
    )
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    assert mix_pdf.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum()
    )
    for _, source_pdf in mix_pdf.groupby("source"):
        assert (source_pdf["source_size"] == source_pdf["size"].sum()).all()
        max_stddev = 0.5 * (source_pdf["size"] ** 2).sum() ** 0.5
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0])
            < 3 * max_stddev
        )
