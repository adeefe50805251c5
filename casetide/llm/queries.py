"""Queries that run each operator on the tables in a data directory with production settings.

The queries return summaries and checksums that are easy to compare across runs. Call the operators
directly to get the full texts, spans and files.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    monotonically_increasing_id,
    sha2,
    struct,
    transform,
    zeroifnull,
)

from casetide.llm import mixing
from casetide.llm.decontamination import contamination_report
from casetide.llm.language import fit_language_model, with_language
from casetide.llm.line_index import LineIndex
from casetide.llm.main_text import main_text
from casetide.llm.personal_data import SEED_RECOGNIZERS, find_personal_data
from casetide.llm.quality_rules import assess_quality
from casetide.llm.repeated_passages import remove_repeated_passages
from casetide.llm.rows import document_key
from casetide.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from casetide.llm.search import SearchIndex
from casetide.llm.simhash import near_duplicate_groups
from casetide.llm.text import utf8_bytes, word_count
from casetide.llm.token_files import (
    TOKENS_PER_FILE,
    read_token_files,
    write_token_files,
)
from casetide.operators.sharding import SkewAwareLookup
from casetide.sources.tables import read_table
from casetide.storage.scratch import materialize, new_unique_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of the format-matched PII spans, plus all spans as ``kind:start:end``."""
    format_matched_spans = F.filter("spans", lambda span: span["by_form"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(format_matched_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(recognizer.kind) for recognizer in SEED_RECOGNIZERS),
        sha2(serialize_spans(format_matched_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the weighted vote of the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages that occur in an earlier document, and return per-document counts and a hash."""
    deduplicated_docs = remove_repeated_passages(
        _read_texts(spark, data_dir), passage_bytes=50
    )
    n_bytes = length(utf8_bytes("text")).cast("long")
    return deduplicated_docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality classifier score and whether it was held out from training."""
    docs = _read_texts(spark, data_dir)
    score = train_quality_classifier(docs, read_table(spark, data_dir, "labels")).score(
        "text"
    )
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in an earlier document using a new line index, and return counts and a hash."""
    index = LineIndex(spark, new_unique_dir(spark, "line-index"), min_chars=10)
    deduplicated_docs = index.insert_and_drop(_read_texts(spark, data_dir))
    return deduplicated_docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    return export_tokens(_read_texts(spark, data_dir), new_unique_dir(spark, "tokens"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id", document_key(), "source", word_count("text").alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row", monotonically_increasing_id()), "sizes"
    )
    plan = plan_training_mix(doc_sizes, col("size"))
    sampled_sizes = (
        mixing.resample_documents(doc_sizes, plan, identity=col("document"))
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    source_key = struct("source").alias("source_key")
    target_lookup = SkewAwareLookup(
        plan.select(source_key, "source_size", "target"), "source_key"
    )
    joined_rows = target_lookup.join_to(
        doc_sizes.drop("document")
        .join(sampled_sizes, "row", "left")
        .select("*", source_key),
        "row",
    )
    return joined_rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, the number of matching items and a hash of their ids."""
    report = contamination_report(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(docs, fit_language_model(docs.filter(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new search index and return the top 10 documents for each benchmark item."""
    index = SearchIndex.build(
        _read_texts(spark, data_dir), new_unique_dir(spark, "search-index")
    )
    return index.search(read_table(spark, data_dir, "benchmark"), count=10)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train a classifier on ``labels.quality``, holding out 20% of the documents by a checksum of their id."""
    return fit_rule_ensemble(
        docs,
        labels.filter(~_is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def plan_training_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a mix of 150% of the corpus size, with round-robin weights 5, 2 and 1 and at most 2x upsampling."""
    weighted_sources = mixing.with_cyclic_weights(
        mixing.source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(weighted_sources, total_share=1.5, max_rate=2)


def export_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_dir: str | None = None,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write token files, then read them back to return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, file_tokens=file_tokens)
    tokenized_docs = read_token_files(docs.sparkSession, output_dir, as_bytes=True)
    n_tokens = (length("ids") / 4).cast("long")
    return tokenized_docs.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL reference implementation of a query, used in tests. Not every query has one."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
