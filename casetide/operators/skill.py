"""Backtest how well the risk score predicts spikes, using only point-in-time data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from casetide.functions.numeric import round_for_comparison
from casetide.functions.risk import LOW
from casetide.keys import date_ordered_window
from casetide.operators.alerts import (
    SPIKE_THRESHOLD,
    baseline_z_score,
    with_expanding_baseline,
)
from casetide.operators.ordering import with_running_total
from casetide.operators.risk import with_point_in_time_risk
from casetide.session import create_small_dataframe


def evaluate_warning_skill(
    features_df: DataFrame,
    horizons: Sequence[int] = range(7, 15),
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Return one row per horizon on how well the score predicts a spike within that many days, all countries pooled.

    A trial is a scored day that is not itself a spike and whose country has a row ``horizon`` days later.
    It is positive if a spike against the expanding baseline follows by then, and warned if its label is above Low.
    ``score_auc`` is the probability that a positive trial scored higher than a negative one, ties counting half.
    ``growth_auc`` is the same for the growth rate alone, a benchmark that the score should beat.

    Trials are counted per value and the counts are accumulated range by range, which avoids pairwise comparisons.
    """
    is_positive = col("positive")
    is_warned = col("warned")
    signals = stack(
        lit(2), lit("score"), "risk_score_then", lit("growth"), "growth_rate"
    )
    per_value_df = (
        _build_trials(features_df, horizons, threshold)
        .select("horizon", is_positive, is_warned, signals.alias("signal", "value"))
        .groupBy("horizon", "signal", round_for_comparison(col("value")).alias("value"))
        .agg(
            F.count("*").alias("trials"),
            count_if(is_positive).alias("positives"),
            count_if(is_warned).alias("warnings"),
            count_if(is_positive & is_warned).alias("hits"),
        )
    )
    count_cols = ("trials", "positives", "warnings", "hits")
    negatives = col("trials") - col("positives")
    cumulative_df = with_running_total(
        per_value_df,
        ["value"],
        negatives,
        "negatives_so_far",
        within=["horizon", "signal"],
    )
    u_statistic = F.sum(col("positives") * (col("negatives_so_far") - negatives / 2))
    auc = try_divide(u_statistic, F.sum("positives").cast("double") * F.sum(negatives))
    sums = [F.sum(name).alias(name) for name in count_cols]
    per_signal_df = cumulative_df.groupBy("horizon", "signal").agg(
        auc.alias("auc"), *sums
    )

    horizons_df = create_small_dataframe(
        features_df.sparkSession, [(horizon,) for horizon in horizons], "horizon int"
    )
    totals = {name: zeroifnull(F.max(name)) for name in count_cols}
    return (
        horizons_df.unionByName(per_signal_df, allowMissingColumns=True)
        .groupBy("horizon")
        .agg(
            *(count.alias(name) for name, count in totals.items()),
            try_divide(totals["hits"], totals["warnings"]).alias("warning_precision"),
            try_divide(totals["hits"], totals["positives"]).alias("warning_recall"),
            *(
                F.max(when(col("signal") == name, col("auc"))).alias(f"{name}_auc")
                for name in ("score", "growth")
            ),
        )
    )


def _build_trials(
    features_df: DataFrame, horizons: Sequence[int], threshold: float
) -> DataFrame:
    """Return one row per trial and ``horizon``, with its two signals and the ``warned`` and ``positive`` flags."""
    is_spike = coalesce(
        round_for_comparison(baseline_z_score()) > threshold, lit(False)
    )
    lookahead_window = date_ordered_window().rowsBetween(1, max(horizons))
    daily_df = (
        with_expanding_baseline(features_df)
        .withColumn("is_spike", is_spike)
        .withColumns(
            {
                "next_spike": F.min(when(col("is_spike"), col("date"))).over(
                    lookahead_window
                ),
                "coming": collect_list("date").over(lookahead_window),
            }
        )
    )
    candidates_df = with_point_in_time_risk(daily_df).filter(
        isnotnull("risk_score_then") & ~col("is_spike")
    )
    end_date = date_add("date", "horizon")
    trials_df = candidates_df.withColumn(
        "horizon", explode(lit(list(horizons)))
    ).filter(array_contains("coming", end_date))
    return trials_df.withColumns(
        {
            "positive": coalesce(col("next_spike") <= end_date, lit(False)),
            "warned": col("risk_label_then") != LOW,
        }
    )
