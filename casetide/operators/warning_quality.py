"""Evaluate real-time warning rules against retrospectively confirmed breakouts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    median,
    sequence,
    struct,
    try_divide,
)

from casetide.keys import COUNTRY_KEYS, Keys
from casetide.session import create_small_dataframe
from casetide.storage.scratch import materialize


def compare_warnings(
    warnings_by_rule: Mapping[str, DataFrame],
    segments_df: DataFrame,
    days_before: int = 7,
    days_after: int = 14,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return one row of metrics per ``rule``, given the series and ``date`` of each of its warnings.

    ``breakouts`` counts the breakouts in ``segments_df``, the output of `segment_by_level`. A warning is timely
    from ``days_before`` a breakout's start to ``days_after`` it, and a breakout with such a warning is ``caught``.
    ``median_delay_days`` runs from the start to the first timely warning, and is negative for a rule that warns
    early. A rule that warns every day catches everything, so read ``caught_share`` (recall) together with
    ``timely_share`` (precision). A share is null if its denominator is 0.

    Breakouts are exploded to one row per day and equi-joined on the date, which avoids comparing each with all
    warnings of its series. Warnings are deduplicated.
    """
    if not warnings_by_rule or days_before < 0 or days_after < 0:
        raise ValueError(
            "There must be a rule to judge, and the days must not be negative"
        )
    rule_dfs = (
        df.select(lit(name).alias("rule"), *keys, "date")
        for name, df in warnings_by_rule.items()
    )
    # Wrap the keys in a struct to make the join null-safe.
    series_key = struct(*keys).alias("series")
    warnings_df = materialize(
        reduce(DataFrame.union, rule_dfs).select("rule", series_key, "date").distinct(),
        "warnings",
    )
    breakouts_df = materialize(
        segments_df.filter("is_breakout").select(series_key, "start_date"), "breakouts"
    )

    delays_df = breakouts_df.withColumn(
        "delay", explode(sequence(lit(-days_before), lit(days_after)))
    )
    timely_df = warnings_df.join(
        delays_df.withColumn("date", date_add("start_date", "delay")).hint("merge"),
        ["series", "date"],
    )
    first_warnings_df = timely_df.groupBy("rule", "series", "start_date").agg(
        F.min("delay").alias("delay")
    )
    metric_dfs = (
        first_warnings_df.groupBy("rule").agg(
            count("*").alias("caught"), median("delay").alias("median_delay_days")
        ),
        warnings_df.groupBy("rule").agg(count("*").alias("warnings")),
        timely_df.groupBy("rule").agg(count_distinct("series", "date").alias("timely")),
    )
    rule_names_df = create_small_dataframe(
        segments_df.sparkSession, [(name,) for name in warnings_by_rule], "rule string"
    )
    summary_df = reduce(
        lambda acc, df: acc.join(df, "rule", "left"), metric_dfs, rule_names_df
    )
    breakout_count = lit(breakouts_df.count()).cast("bigint")
    return summary_df.fillna(0, ["caught", "warnings", "timely"]).select(
        "rule",
        breakout_count.alias("breakouts"),
        "caught",
        try_divide("caught", breakout_count).alias("caught_share"),
        "median_delay_days",
        "warnings",
        "timely",
        try_divide("timely", "warnings").alias("timely_share"),
    )
