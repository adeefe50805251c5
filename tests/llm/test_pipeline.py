import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casetide.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import (
    frame,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        with_conflicting_columns(
            frame(spark, tables.get(name, []), schema)
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_remaining_rows_are_written_to_token_files(
    spark, rng, tmp_path
):
    texts = {
        doc_id: (prose if doc_id < 200 else junk)(rng, rng.randint(60, 200))
        for doc_id in range(260)
    }
    benchmark_text = prose(rng, 40)
    texts |= {
        300: texts[1],
        301: texts[2].replace(" ", "  "),
        302: f"{prose(rng, 100)} {benchmark_text}",
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, ["a", "b", None][doc_id % 3])
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 200)) for doc_id in range(260)],
        benchmark=[(1, benchmark_text)],
    )
    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        assert spark.read.parquet(f"{data_dir}/{name}").schema == docs.schema
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = list(range(200))
    assert ids_by_stage[:3] == [
        clean_ids + [300, 301, 302],
        clean_ids + [302],
        clean_ids,
    ]
    assert (
        len(ids_by_stage[3]) == pytest.approx(300, rel=0.1)
        and max(Counter(ids_by_stage[3]).values()) == 2
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = [
        (n, zlib.crc32(np.array([*tokenizer.encode(texts[n]).ids, 0], "<u4")))
        for n in ids_by_stage[3]
    ]
    written_rows = (
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens", file_tokens=3000)
        .orderBy("start")
        .collect()
    )
    assert len(list(tmp_path.glob("tokens/data/*/*.tokens"))) > 10
    assert [(row.doc_id, row.ids_crc32) for row in written_rows] == expected


def test_all_stages_handle_edge_case_rows(spark, rng, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, documents=[(*row, None) for row in make_edge_case_rows(rng)]
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        -7,
        9001,
        9004,
        9005,
        9006,
        2**62,
    }


def test_edge_case_rows_with_non_empty_labels_and_benchmark(spark, rng, tmp_path):
    edge_case_rows = make_edge_case_rows(rng)
    rows = [
        (doc_id, (prose if doc_id < 150 else junk)(rng, rng.randint(25, 200)))
        for doc_id in range(200)
    ] + edge_case_rows
    labels = [(doc_id, int(doc_id < 150)) for doc_id in range(200)]
    labels += [(9004, 1), (9005, 1), (9001, 0), (None, 1), (9, None)]
    benchmark = [
        (1, edge_case_rows[4][1]),
        (1, edge_case_rows[4][1]),
        (None, rows[0][1]),
        (2, None),
        (3, edge_case_rows[3][1][:400]),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(*row, None) for row in rows],
        labels=labels,
        benchmark=benchmark,
    )
    written_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert written_ids & {*range(200), 9004, 9005} == {*range(1, 150), 9004}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).count() == 0
