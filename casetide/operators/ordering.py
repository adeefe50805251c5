"""Distributed ranks and running totals for tables or groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from casetide.keys import Keys
from casetide.storage.scratch import cached, materialize

# Sort keys, ascending with nulls first. Negate a numeric column to sort it in descending order.
SortOrder = Sequence[Column | str]


def get_top_n(
    df: DataFrame, order: SortOrder, n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows in ``order``, with a 1-based rank as the first column.

    Each task keeps its local top rows, and only the global top ``n`` are collected into one array.
    """
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    indexed = top_rows.select(posexplode("entries.row").alias("index", "row"))
    return indexed.select((col("index") + 1).alias(output_col), "row.*")


def with_rank(
    df: DataFrame, order: SortOrder, output_col: str = "rank", within: Keys = ()
) -> DataFrame:
    """Add a 1-based row number in ``order``, restarting for each ``within`` group."""
    return with_running_total(df, order, lit(1), output_col, within)


def with_running_total(
    df: DataFrame, order: SortOrder, value: Column, output_col: str, within: Keys = ()
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, for each ``within`` group.

    Rows are range-partitioned into roughly equal sizes regardless of group size, and each partition
    is summed independently. Only a partition's first group can need an offset, its total from earlier
    partitions. That is at most one value per partition, so the offsets are small enough to broadcast.
    """
    range_keys = ["range", "group"]
    # Wrap the group keys in a struct so that null keys and an empty key list need no special join handling.
    key_columns = {"range": spark_partition_id(), "group": struct(lit(True), *within)}
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with cached(df):
        partitioned = df.repartitionByRange(*within, *order).withColumns(key_columns)
        # Every query resamples the range boundaries, so materialize the result before reading it twice.
        local_sums = materialize(
            partitioned.withColumn(output_col, F.sum(value).over(local_window)),
            "ranges",
        )

    offset_window = (
        Window.partitionBy("group")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        local_sums.groupBy(*range_keys)
        .agg(F.sum(value).alias("total"))
        .select(*range_keys, F.sum("total").over(offset_window).alias("carried"))
        .filter(col("carried").isNotNull())
    )
    joined = local_sums.join(broadcast(offsets), range_keys, "left")
    return joined.select(
        *df.columns, (col(output_col) + zeroifnull("carried")).alias(output_col)
    )
