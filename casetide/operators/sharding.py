"""Skew-aware joins, for data in which one join key may account for a large share of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from casetide.keys import Keys
from casetide.session import get_shuffle_partitions
from casetide.storage.scratch import materialize

SALT_BUCKETS_PER_PARTITION = 4
BROADCAST_BYTES_CONFIG_KEY = "spark.casetide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Broadcast size of one 64-bit Bloom filter word, and the load at which the false positive rate is about 1/6.
_BYTES_PER_FILTER_WORD = 32
_KEYS_PER_FILTER_WORD = 16


def with_salt(df: DataFrame, *salt_by: Column | str) -> DataFrame:
    """Add ``shard``, a salt that spreads a key's rows over all partitions and is deterministic across retries."""
    n_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.withColumn("shard", pmod(xxhash64(*salt_by), lit(n_buckets)))


def salted_join(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    also_on: Keys = (),
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``salted_df``, the output of `with_salt`, on ``keys`` and ``also_on``.

    A lookup row is replicated only to the salt buckets in which its key occurs, so a hot key is spread
    over the cluster without inflating the many small keys. Both sides may grow with the data, so
    neither is broadcast.
    """
    replicated_df = (
        salted_df.select(*keys, "shard")
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "shard", *also_on], how)


class SkewAwareLookup:
    """A lookup table to be joined on ``key`` to DataFrames that may be skewed on that key.

    The table is materialized and its size is estimated from its JSON encoding. It is broadcast if it fits
    the byte limit set by `BROADCAST_BYTES_CONFIG_KEY`. Otherwise the other side is salted, so that a hot
    key is spread over all partitions.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = materialize(table, "lookup")
        self._key = key
        json_size = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
        self.n_rows, n_bytes = self.table.agg(count("*"), json_size).first()
        max_bytes = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self._is_small = n_bytes <= max_bytes
        self._n_filter_words = max_bytes // _BYTES_PER_FILTER_WORD

    def join_to(
        self, df: DataFrame, salt_by: Column | str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` with the lookup table. ``salt_by`` should vary within a key; omit it for unique keys."""
        if self._is_small:
            return df.join(broadcast(self.table), self._key, how)
        if salt_by is None:
            return df.join(self.table.hint("merge"), self._key, how)
        return salted_join(
            with_salt(df, salt_by), self.table, [self._key], how=how
        ).drop("shard")

    def join_to_few(
        self, df: DataFrame, salt_by: Column | str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Like `join_to`, but optimized for a ``df`` with few matching rows. ``how`` must be inner or a left join.

        If the table is too large to broadcast, a Bloom filter of its keys may still fit the limit. Then only
        the rows that pass the filter are shuffled, and a join that keeps unmatched rows scans ``df`` again.
        """
        if self._is_small or not self._can_filter(df):
            return self.join_to(df, salt_by, how)
        joined_df = self.join_to(self._filtered(df, "left_semi"), salt_by, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(
            self._filtered(df, "left_anti"), allowMissingColumns=True
        )

    def count_in(self, df: DataFrame) -> DataFrame:
        """Return the row ``count`` in ``df`` of each lookup key found there. Only partial counts are shuffled."""
        if self._is_small:
            return self.join_to(df, how="left_semi").groupBy(self._key).count()
        candidates_df = self._filtered(df, "left_semi") if self._can_filter(df) else df
        return self.join_to(candidates_df.groupBy(self._key).count(), how="left_semi")

    def _can_filter(self, df: DataFrame) -> bool:
        lookup_key_type, df_key_type = (
            side.schema[self._key].dataType.simpleString() for side in (self.table, df)
        )
        return (
            lookup_key_type == df_key_type
            and self.n_rows <= self._n_filter_words * _KEYS_PER_FILTER_WORD
        )

    def _filtered(self, df: DataFrame, how: str) -> DataFrame:
        word, mask = _bloom_word_and_mask(self.table[self._key], self._n_filter_words)
        bloom_df = broadcast(
            self.table.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
        )
        word, mask = _bloom_word_and_mask(df[self._key], self._n_filter_words)
        return df.join(
            bloom_df,
            (bloom_df["word"] == word) & (bloom_df["bits"].bitwiseAND(mask) == mask),
            how,
        )


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the word index of ``key`` in a blocked Bloom filter, and the mask of the three bits it sets."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return pmod(shiftright(key_hash, 18), lit(n_words)), first.bitwiseOR(
        second
    ).bitwiseOR(third)
