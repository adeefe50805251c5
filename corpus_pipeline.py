"""Convert raw documents to token files for training: filter, deduplicate, decontaminate, mix, tokenize.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_DIR

``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark``. Each stage takes the session, the previous
stage's output and that directory. All stages but the last preserve the input schema. See each operator's
docstring for how it handles nulls, duplicate rows, extra columns and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casetide.llm.decontamination import drop_contaminated
from casetide.llm.mixing import resample_documents
from casetide.llm.queries import (
    MIN_QUALITY_SCORE,
    export_tokens,
    train_quality_classifier,
    plan_training_mix,
)
from casetide.llm.simhash import drop_near_duplicates
from casetide.llm.text import word_count
from casetide.llm.token_files import TOKENS_PER_FILE
from casetide.session import create_session
from casetide.sources.tables import read_table
from casetide.storage.scratch import new_unique_dir, new_scratch_dir, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the rule ensemble on the labelled documents and drop those it rejects. Without labels, keep all rows."""
    classifier = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score("text") >= MIN_QUALITY_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints linked by Hamming distance <= 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return resample_documents(docs, plan_training_mix(docs, word_count("text")))


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    token_dir: str | None = None,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write each row's token ids, by default to a new shared directory, and return their locations and checksums."""
    return export_tokens(
        docs, token_dir or new_unique_dir(spark, "tokens"), file_tokens=file_tokens
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_dir: str | None = None,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Apply the `STAGES` to ``documents`` and return one row per document in the token files.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor does not
    recompute earlier stages. These intermediate tables are deleted once the token files are written.
    """
    *selection_stages, (_, export_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark):
        for name, stage in selection_stages:
            stage_dir = new_scratch_dir(spark, name)
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
            docs = spark.read.parquet(stage_dir)
        return export_stage(spark, docs, sf_dir, token_dir, file_tokens)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into token files for training."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "token_dir", help="new folder for the token files and their table of documents"
    )
    parser.add_argument(
        "--file-tokens",
        type=int,
        default=TOKENS_PER_FILE,
        help="tokens per file (default: %(default)s)",
    )
    args = parser.parse_args()
    spark = create_session("corpus-pipeline")
    documents = run(spark, args.data_dir, args.token_dir, args.file_tokens)
    documents.write.parquet(f"{args.token_dir}/documents")


if __name__ == "__main__":
    main()
