"""Merge-on-read tables for workloads where each batch upserts a small fraction of the rows."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from casetide.keys import Keys
from casetide.storage.table import Table


class KeyedTable:
    """A table with the primary key ``keys``. The ``partition`` expression must depend only on the key.

    Each batch appends its changed rows with a sequence number, and reads return the latest row per key.
    Superseded rows are dropped when their partition is compacted. With ``distinct_batches``, keys must be
    unique within each batch, and partitions written by a single batch are read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Keys,
        partition: Column | None = None,
        distinct_batches: bool = False,
    ):
        self.changes = Table(spark, path, f"{schema}, change_number bigint", partition)
        self._keys = keys
        self._distinct_batches = distinct_batches

    def read(
        self,
        partitions: Iterable[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key in all or the given ``partitions``. ``key_filter`` runs before the shuffle."""
        if not self._distinct_batches:
            return self._latest(key_filter(self.changes.read(partitions))).drop(
                "change_number"
            )
        single_write_df, multi_write_df = self.changes.read_apart(partitions)
        return (
            key_filter(single_write_df)
            .unionByName(self._latest(key_filter(multi_write_df)))
            .drop("change_number")
        )

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Insert the rows of ``df``, superseding any existing rows with the same key."""
        change_number = lit(self.changes.version()).cast("bigint")
        self.changes.append(
            df.withColumn("change_number", change_number),
            batch_id,
            condense=self._latest,
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("change_number"))
        )
        return df.withColumn("age", row_num).filter(col("age") == 1).drop("age")
