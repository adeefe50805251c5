"""Partitioning balanced by row count, reusable across aggregations, windows and writes."""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, pmod, xxhash64, zeroifnull

from casetide.keys import PARTITION_KEY, Keys
from casetide.session import get_shuffle_partitions, create_small_dataframe

MIN_ROWS_PER_PARTITION = 20_000
MOST_ROWS_PER_LANE = 500_000

# Hash buckets per group for counting rows; enough to detect a hot key that would overload its partition.
_HASH_SLOTS = 256


class BalancedPartitioner:
    """Split ``df`` into partitions of roughly equal size, scaling their number with the row count.

    Rows with the same ``keys`` share a partition. Given a ``group``, such as a table's partition column, each
    partition holds as few groups as possible, so it can be written to few files without another shuffle. The
    partition ID is then added as the `PARTITION_KEY` column, which aggregations and windows must include in
    their keys. ``group`` must have low cardinality.
    """

    def __init__(self, df: DataFrame, keys: Keys, group: Column | None = None):
        self._rows = df
        self._keys = keys
        self._group = group
        buckets = df.select(
            lit(True) if group is None else group, pmod(F.hash(*keys), lit(_HASH_SLOTS))
        )
        bucket_counts = buckets.toDF("group", "slot").groupBy("group", "slot").count()
        group_sizes = bucket_counts.groupBy("group").agg(
            F.sum("count").alias("rows"), F.max("count").alias("most")
        )
        group_stats = group_sizes.collect()
        *offsets, total_rows = itertools.accumulate(
            (stats.rows for stats in group_stats), initial=0
        )
        self.count = max(
            min(
                get_shuffle_partitions(df.sparkSession),
                math.ceil(total_rows / MIN_ROWS_PER_PARTITION),
            ),
            math.ceil(total_rows / MOST_ROWS_PER_LANE),
            1,
        )
        self._rows_per_lane = total_rows // self.count + 1
        self._is_flooded = any(
            stats.most > 2 * stats.rows / _HASH_SLOTS + MOST_ROWS_PER_LANE
            for stats in group_stats
        )
        spans = [
            (stats.group, stats.rows, offset)
            for stats, offset in zip(group_stats, offsets, strict=True)
        ]
        self._spans = create_small_dataframe(
            df.sparkSession, spans, group_sizes.toDF("_group", "_rows", "_start").schema
        )

    def reduced(self, reduce_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Repartition the rows and apply ``reduce_fn``, which must drop rows within a key and be idempotent."""
        return reduce_fn(self.bounded(reduce_fn))

    def bounded(self, reduce_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Repartition the rows. If there is a hot key, apply ``reduce_fn`` first so reduction starts map-side."""
        return self.deal(
            reduce_fn(self._rows) if self._is_flooded else self._rows, self._keys
        )

    def deal(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Repartition ``df`` by ``keys``. It must be the original DataFrame or one derived from it."""
        if self._group is None:
            return df.repartition(self.count, *keys)
        position = col("_start") + pmod(xxhash64(*keys), col("_rows"))
        joined = df.join(broadcast(self._spans), self._group == col("_group"), "left")
        partition_id = zeroifnull(floor(position / self._rows_per_lane)).cast("int")
        return (
            joined.withColumn(PARTITION_KEY, partition_id)
            .drop(*self._spans.columns)
            .repartitionById(self.count, PARTITION_KEY)
        )
