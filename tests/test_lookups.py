from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit, nullif

from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY, SkewAwareLookup
from casetide.session import configured

# A 300-key lookup table exceeds this broadcast threshold, but its Bloom filter fits within it.
FILTER_ONLY_BROADCAST_CONF = {BROADCAST_BYTES_CONFIG_KEY: "2000"}


def make_sparse_lookup(spark) -> SkewAwareLookup:
    return SkewAwareLookup(
        spark.range(0, 30_000, 100).select(
            col("id").alias("word"), (-col("id")).alias("bits")
        ),
        "word",
    )


def make_skewed_rows_with_null_key(spark):
    return spark.range(-2000, 10_000).withColumn(
        "word", nullif(greatest("id", lit(0)), lit(7))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_plain_join(spark, configure, how):
    configure(FILTER_ONLY_BROADCAST_CONF)
    lookup = make_sparse_lookup(spark)
    df = make_skewed_rows_with_null_key(spark)
    expected = Counter(df.join(lookup.table, "word", how).collect())
    for salt_column in (None, "id"):
        assert Counter(lookup.join_to_few(df, salt_column, how).collect()) == expected


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle(
    spark, configure, monkeypatch
):
    configure(FILTER_ONLY_BROADCAST_CONF)
    monkeypatch.setattr(
        SkewAwareLookup, "join_to", lambda _, filtered_df, *args: filtered_df
    )
    assert (
        100
        <= make_sparse_lookup(spark)
        .join_to_few(spark.range(10_000).toDF("word"))
        .count()
        < 400
    )


def test_join_keys_of_different_types_still_match(spark, configure):
    configure(FILTER_ONLY_BROADCAST_CONF)
    df = spark.range(1000).select(col("id").cast("int").alias("word"))
    assert make_sparse_lookup(spark).join_to_few(df).count() == 10


def test_skips_broadcast_when_bloom_filter_exceeds_threshold(spark, configure, capsys):
    configure({BROADCAST_BYTES_CONFIG_KEY: "100"})
    make_sparse_lookup(spark).join_to_few(
        make_skewed_rows_with_null_key(spark), "id"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_spark_conf_is_restored_after_error(spark):
    with pytest.raises(InterruptedError), configured(
        spark, {"spark.sql.shuffle.partitions": "3", **FILTER_ONLY_BROADCAST_CONF}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise InterruptedError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get(BROADCAST_BYTES_CONFIG_KEY, None),
    ) == ("8", None)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "1000", "-1"])
def test_counts_only_lookup_keys(spark, configure, broadcast_bytes):
    configure({BROADCAST_BYTES_CONFIG_KEY: broadcast_bytes})
    df = spark.range(3000).selectExpr("if(id < 1000, 0, id % 1000) AS id")
    counts = SkewAwareLookup(spark.range(0, 2000, 10), "id").count_in(df)
    assert dict(counts.collect()) == {0: 1002} | dict.fromkeys(range(10, 1000, 10), 2)
