import itertools

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from casetide.models.training import split_by_date, split_by_position, with_position
from casetide.operators.ordering import with_rank, with_running_total
from casetide.operators.sharding import salted_join, with_salt
from casetide.session import create_small_dataframe
from tests.builders import day, make_panel, collect_sorted


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ranks_continue_across_range_partitions_and_restart_per_group(
    spark, many_ranges
):
    sizes = {None: 90, "a": 1, "hot": 300, "z": 7}
    df = create_small_dataframe(
        spark,
        [(group, n) for group, size in sizes.items() for n in range(size)],
        "team string, n int",
    )
    ranked_df = with_rank(df, [-col("n")], within=["team"])
    assert collect_sorted(ranked_df) == [
        (group, n, size - n) for group, size in sizes.items() for n in range(size)
    ]


def test_global_running_total(spark, many_ranges):
    totals_df = with_running_total(spark.range(500), ["id"], col("id"), "total")
    assert collect_sorted(totals_df) == list(
        enumerate(itertools.accumulate(range(500)))
    )


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, many_ranges):
    skewed_df = spark.range(4000).withColumn(
        "key", when(col("id") < 3990, 0).otherwise(col("id"))
    )
    lookup_df = create_small_dataframe(
        spark, [(0, "hot"), (3999, "cold"), (-1, "unused")], "key bigint, name string"
    )
    joined_pdf = (
        salted_join(with_salt(skewed_df, "id"), lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert joined_pdf["name"].fillna("none").value_counts().to_dict() == {
        "hot": 3990,
        "none": 9,
        "cold": 1,
    }
    assert joined_pdf["task"].value_counts().max() < 4000 / 3


@pytest.mark.parametrize(
    ("sizes", "test_rows"),
    [({"b": 9, "B": 20, " z": 6}, 7), ({"A": 8, "B": 2}, 2), ({"A": 1}, 1)],
    ids=["inside a country", "between countries", "single row"],
)
def test_positional_splits_hold_out_last_20_percent_rounded_up(
    spark, many_ranges, sizes, test_rows
):
    df = make_panel(spark, {name: range(size) for name, size in sizes.items()}).drop(
        "confirmed"
    )
    total_rows = sum(sizes.values())
    expected_splits = ["train"] * (total_rows - test_rows) + ["test"] * test_rows
    assert [row[2:] for row in collect_sorted(with_position(df))] == list(
        enumerate(expected_splits, start=1)
    )
    assert [row[2] for row in collect_sorted(split_by_position(df))] == expected_splits


def test_date_split_holds_out_last_7_of_35_dates(spark):
    assert set(
        collect_sorted(
            split_by_date(make_panel(spark, {"A": range(35), "B": range(3)})),
            "cutoff_date",
        )
    ) == {(day(28),)}


def test_rejects_test_share_outside_open_unit_interval(spark):
    with pytest.raises(ValueError, match="share"):
        split_by_date(make_panel(spark, {}), test_share=1)
