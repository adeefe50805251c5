"""Helpers for joining per-document results back to input rows with arbitrary extra columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def document_key() -> Column:
    """Return a non-null join key named ``document`` that distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    ).alias("document")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the `document_key` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def unpack_rows(
    rows: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `pack_rows` and append ``extra_columns``, replacing any with the same name."""
    extra_columns = extra_columns or {}
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in extra_columns.items())
    )
