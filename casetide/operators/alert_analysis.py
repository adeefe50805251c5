"""Alert analysis: episodes, likely causes, contributing provinces, lead times and threshold sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    format_string,
    greatest,
    inline_outer,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    stddev_samp,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from casetide.functions.numeric import round_for_comparison, round_half_even
from casetide.keys import (
    COUNTRY_KEYS,
    LOCATION_KEYS,
    Keys,
    preceding_rows_window,
    date_ordered_window,
    series_window,
)
from casetide.operators.alerts import (
    SPIKE_THRESHOLD,
    spike_days,
    with_z_scores,
    z_score,
)
from casetide.operators.features import with_daily_cases
from casetide.operators.sharding import salted_join, with_salt

SWEEP_THRESHOLD_TENTHS = (15, 20, 25, 30, 35, 40)


def episodes(
    features_df: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Merge alerts on consecutive calendar days into episodes with their length, peak and case count."""
    with_last_date_df = features_df.withColumn(
        "last_date", F.max("date").over(series_window(keys))
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    episode_id = unix_date("date") - row_number().over(date_ordered_window(keys))
    episodes_df = (
        spike_days(with_last_date_df, threshold, keys)
        .withColumn("episode", episode_id)
        .groupBy(*keys, "episode", "last_date")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("alert_days"),
            F.min(_peak_sort_key("z_score")).alias("peak"),
            F.sum(col("daily_new_cases").cast("bigint")).alias("new_cases"),
        )
    )
    return episodes_df.select(
        *keys,
        "start_date",
        "end_date",
        "alert_days",
        col("peak.date").alias("peak_date"),
        col("peak.ma_7").alias("peak_ma_7"),
        col("peak.z_score").alias("peak_z"),
        "new_cases",
        (col("end_date") == col("last_date")).alias("ongoing"),
    )


def compute_lead_times(
    features_df: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    lookback_days: int = 28,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Compute how many days before each series' highest peak an alert based only on prior data first fired."""
    preceding_window = preceding_rows_window(keys)
    expanding_z_score = z_score(
        col("ma_7"),
        avg("ma_7").over(preceding_window),
        stddev_samp("ma_7").over(preceding_window),
    )
    scored_df = features_df.select(
        *keys,
        "date",
        expanding_z_score.alias("z_score"),
        F.min(_peak_sort_key()).over(series_window(keys)).alias("peak"),
    )
    is_warning = (round_for_comparison(col("z_score")) > threshold) & datediff(
        "peak.date", "date"
    ).between(0, lookback_days)
    peaks_df = (
        scored_df.filter(col("peak.ma_7") > 0)
        .groupBy(
            *keys,
            col("peak.date").alias("peak_date"),
            col("peak.ma_7").alias("peak_ma_7"),
        )
        .agg(
            count_if(is_warning).cast("int").alias("warning_days"),
            F.min(when(is_warning, col("date"))).alias("first_warning"),
        )
    )
    return peaks_df.withColumn("lead_days", datediff("peak_date", "first_warning"))


def detect_onsets(features_df: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Return the days on which cases resume after 13 or more days without any.

    On these days the previous week has no cases, so the growth rate is undefined and there is no risk
    score; after a shorter gap the day is scored as usual. ``quiet_days`` is the number of days without
    cases since the last case in the feature rows, or null if there is none. ``first_week_cases`` sums
    the current row and the next six. ``first_scored`` is the next date that has a score, if any.
    """
    date_window = date_ordered_window(keys)
    preceding_window = preceding_rows_window(keys)
    has_cases = col("daily_new_cases") > 0
    # The 7-day average contains only the current day's cases, and the previous week had none.
    is_onset = (
        has_cases & (col("ma_7") == col("daily_new_cases") / 7) & isnull("growth_rate")
    )
    flagged_df = features_df.select(
        *keys,
        "date",
        is_onset.alias("returns"),
        col("case_acceleration").isNotNull().alias("scorable"),
        (
            datediff("date", F.max(when(has_cases, col("date"))).over(preceding_window))
            - 1
        ).alias("quiet_days"),
        F.sum(col("daily_new_cases").cast("bigint"))
        .over(date_window.rowsBetween(0, 6))
        .alias("first_week_cases"),
    )
    lookahead_window = series_window(keys).orderBy(desc("date"))
    first_scored = F.min(when(col("scorable"), col("date"))).over(lookahead_window)
    onsets_df = flagged_df.withColumn("first_scored", first_scored).filter(
        col("returns")
    )
    return onsets_df.drop("returns", "scorable")


def sweep_thresholds(
    features_df: DataFrame, threshold_tenths: Sequence[int] = SWEEP_THRESHOLD_TENTHS
) -> DataFrame:
    """Count alert days, episodes and countries for each threshold, given in tenths, in a single pass."""
    date_window = date_ordered_window()
    is_consecutive = datediff("date", lag("date").over(date_window)) == 1
    scored_df = (
        with_z_scores(features_df)
        .select("country", "date", round_half_even(col("z_score"), 9).alias("z"))
        .withColumn("z_day_before", when(is_consecutive, lag("z").over(date_window)))
    )
    country_aggs = []
    last_date_aggs = []
    threshold_aggs = []
    for tenths in threshold_tenths:
        threshold = tenths / 10
        days_col, starts_col, ever_alerted_col, current_col = (
            f"{prefix}_{tenths}" for prefix in ("days", "starts", "ever", "now")
        )
        is_alert = col("z") > threshold
        prev_day_is_alert = coalesce(col("z_day_before") > threshold, lit(False))
        country_aggs += [
            count_if(is_alert).alias(days_col),
            count_if(is_alert & ~prev_day_is_alert).alias(starts_col),
        ]
        last_date_aggs += [
            F.sum(days_col).alias(days_col),
            F.sum(starts_col).alias(starts_col),
            count_if(col(days_col) > 0).alias(ever_alerted_col),
            count_if(col("last_z") > threshold).alias(current_col),
        ]
        threshold_aggs.append(
            struct(
                lit(tenths).alias("threshold_tenths"),
                zeroifnull(F.sum(days_col)).alias("alert_days"),
                zeroifnull(F.sum(starts_col)).alias("episodes"),
                zeroifnull(F.sum(ever_alerted_col)).alias("countries"),
                zeroifnull(max_by(current_col, "last_date")).alias("current_countries"),
            )
        )
    country_stats_df = scored_df.groupBy("country").agg(
        F.max("date").alias("last_date"),
        max_by("z", "date").alias("last_z"),
        *country_aggs,
    )
    totals_df = (
        country_stats_df.groupBy("last_date")
        .agg(*last_date_aggs)
        .agg(array(*threshold_aggs).alias("thresholds"))
    )
    return totals_df.select(inline_outer("thresholds"))


def get_top_contributors(
    location_panel_df: DataFrame, spikes_df: DataFrame, limit: int = 3
) -> DataFrame:
    """For each country and spike day, return the ``limit`` provinces with the most new cases in the trailing week.

    Provinces are ranked within salted shards first. Only each shard's top rows and total are shuffled to
    the final ranking, so this scales to any number of provinces per country.
    """
    week_cases = F.sum(col("daily_new_cases").cast("bigint")).over(
        date_ordered_window(LOCATION_KEYS).rowsBetween(-6, 0)
    )
    weekly_df = with_daily_cases(location_panel_df, LOCATION_KEYS).select(
        *LOCATION_KEYS, "date", week_cases.alias("week_cases")
    )
    spike_weeks_df = salted_join(
        with_salt(weekly_df, "province"),
        spikes_df.select("country", "date"),
        COUNTRY_KEYS,
        also_on=["date"],
        how="inner",
    )

    def get_top_provinces(
        df: DataFrame, partition_keys: Keys, cases: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            desc("week_cases"), "province"
        )
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = df.withColumns(
            {
                "total": F.sum(cases).over(total_window),
                "rank": row_number().over(rank_window),
            }
        )
        return ranked_df.filter((col("rank") <= limit) & (col("week_cases") > 0))

    shard_top_df = get_top_provinces(
        spike_weeks_df, ["country", "shard", "date"], col("week_cases")
    )
    country_top_df = get_top_provinces(
        shard_top_df, ["country", "date"], when(col("rank") == 1, col("total"))
    )
    share = col("week_cases") / col("total")
    return country_top_df.select(
        "country", "date", "rank", "province", "week_cases", share.alias("share")
    )


def explain_alerts(
    features_df: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Label each alert with its likely ``cause`` and a one-line ``explanation`` of the evidence.

    Reporting artefacts are checked first, since they call for a data quality review rather than an
    outbreak response: a total that dropped and rebounded, a backlog after a reporting gap, or a one-day
    jump. Real increases are then classified by their trend. The first matching rule applies.
    """
    date_window = date_ordered_window(keys)
    window_7d = date_window.rowsBetween(-6, 0)
    window_14d = date_window.rowsBetween(-13, 0)
    decrease = greatest(lag("confirmed").over(date_window) - col("confirmed"), lit(0))
    last_case_date = F.max(when(col("daily_new_cases") > 0, col("date"))).over(
        preceding_rows_window(keys)
    )
    daily_df = features_df.withColumns(
        {"fall": decrease, "silent_days": datediff("date", last_case_date) - 1}
    )
    evidence_df = daily_df.withColumns(
        {
            "week_cases": F.round(7 * col("ma_7")),
            "taken_back": F.sum("fall").over(window_14d),
            "top": F.max(
                struct(col("daily_new_cases").alias("cases"), "date", "silent_days")
            ).over(window_7d),
            "top_before": F.max("daily_new_cases").over(
                date_window.rowsBetween(-13, -7)
            ),
            "cases_before": F.sum("daily_new_cases").over(
                date_window.rowsBetween(-13, -7)
            ),
        }
    )
    first_match = coalesce(
        *(
            when(condition, struct(lit(cause).alias("cause"), message.alias("text")))
            for cause, condition, message in _build_cause_rules()
        )
    )
    message_suffix = format_string(
        "; the 7-day average of %,.1f is %.1f deviations above the mean",
        "ma_7",
        "z_score",
    )
    return (
        spike_days(evidence_df, threshold, keys)
        .withColumn("found", first_match)
        .select(
            *keys,
            col("date").cast("string"),
            round_half_even(col("ma_7"), 1).alias("ma_7"),
            round_half_even(col("z_score"), 2).alias("z_score"),
            col("found.cause").alias("cause"),
            concat("found.text", message_suffix).alias("explanation"),
        )
    )


def _build_cause_rules() -> list[tuple[str, Column, Column]]:
    """Return the (cause, condition, message) rules in priority order."""
    week_cases = col("week_cases")
    growth_rate = col("growth_rate")
    peak_day = col("top")
    peak_date = peak_day["date"].cast("string")
    # A series that always reports weekly has all its cases on one day, which is not a backlog.
    is_reported_weekly = (peak_day["silent_days"] == 6) & (
        col("top_before") == col("cases_before")
    )
    is_one_day_spike = (peak_day["cases"] > 0.6 * week_cases) & ~coalesce(
        is_reported_weekly, lit(False)
    )
    return [
        (
            "recount_rebound",
            col("taken_back") >= 0.5 * week_cases,
            format_string(
                "The total fell by %,d and rose again, which counts as new cases",
                "taken_back",
            ),
        ),
        (
            "few_cases",
            week_cases < 10,
            format_string(
                "A weekly count of only %.0f stands out in a very quiet series",
                week_cases,
            ),
        ),
        (
            "reporting_backlog",
            is_one_day_spike & (peak_day["silent_days"] >= 3),
            format_string(
                "%,.0f cases were reported on %s after %d days without any",
                peak_day["cases"],
                peak_date,
                peak_day["silent_days"],
            ),
        ),
        (
            "one_day_jump",
            is_one_day_spike,
            format_string(
                "%s alone brought %.0f%% of the week's cases",
                peak_date,
                100 * peak_day["cases"] / week_cases,
            ),
        ),
        (
            "new_outbreak",
            growth_rate.isNull(),
            format_string("%,.0f cases followed a week without any", week_cases),
        ),
        (
            "accelerating_growth",
            (growth_rate >= 20) & (col("case_acceleration") > 0),
            format_string(
                "Cases are up %,.0f%% in a week and growth is speeding up", growth_rate
            ),
        ),
        (
            "sustained_growth",
            growth_rate >= 5,
            format_string("Cases are up %,.0f%% in a week", growth_rate),
        ),
        (
            "receding_wave",
            growth_rate <= -5,
            format_string(
                "Cases are down %.0f%% in a week but still high", -growth_rate
            ),
        ),
        (
            "wave_crest",
            lit(True),
            format_string("Cases hold at a high level, %+.0f%% in a week", growth_rate),
        ),
    ]


def _peak_sort_key(*extra_cols: str) -> Column:
    """Build a struct that sorts by ``ma_7`` descending, then by date, so its minimum is the earliest peak."""
    return struct((-col("ma_7")).alias("depth"), "date", "ma_7", *extra_cols)
