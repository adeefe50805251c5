"""Gap detection for the report feed: periods with no reports from a location (silence) or most of a country (outage)."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    timestamp_add,
    try_divide,
    unix_date,
    when,
    window,
)

from casetide.functions.numeric import sorted_median
from casetide.keys import LOCATION_KEYS, date_ordered_window, cumulative_window
from casetide.operators.reports import filter_valid_reports

SILENCE_TIMEOUT = dt.timedelta(hours=96)
SILENCE_KEYS = (*LOCATION_KEYS, "last_heard_at")
SILENCE_SCHEMA = "country string, province string, last_heard_at timestamp_ntz, alarm_at timestamp_ntz, resumed_at timestamp_ntz"


@dataclass(frozen=True)
class CadenceRule:
    """Settings for inferring a location's reporting cadence from its recent silences.

    A location has a cadence if at least ``least_silences`` began in the ``days`` before the current one began.
    It is then allowed ``allowance`` times their median duration to report again.
    """

    days: int = 56
    least_silences: int = 3
    allowance: float = 1.5

    def __post_init__(self):
        if self.days < 1 or self.least_silences < 1 or self.allowance < 1:
            raise ValueError(
                "A habit takes at least one day and one silence, and an allowance of at least 1"
            )


DEFAULT_CADENCE_RULE = CadenceRule()


def detect_silences(
    reports_df: DataFrame, timeout: dt.timedelta = SILENCE_TIMEOUT
) -> DataFrame:
    """Return every gap longer than ``timeout`` in which a location published no valid report.

    ``alarm_at`` is when the timeout expired, and ``resumed_at`` is when the location next reported, if ever.
    Open gaps are measured up to the feed's last valid report.
    """
    return detect_silences_from_timestamps(filter_valid_reports(reports_df), timeout)


def detect_silences_from_timestamps(
    timestamps_df: DataFrame, timeout: dt.timedelta
) -> DataFrame:
    """Like `detect_silences`, but for each location's ``published_at`` timestamps.

    A silence cannot fit inside a tumbling window as long as the timeout. Each window is therefore reduced to
    its first and last timestamp on the map side, which leaves few rows per location however often it reports.
    """
    time_window = window(
        "published_at", f"{timeout // dt.timedelta.resolution} microseconds"
    )
    windowed_df = timestamps_df.groupBy(*LOCATION_KEYS, time_window).agg(
        F.min("published_at").alias("first_heard_at"),
        F.max("published_at").alias("last_heard_at"),
    )
    gaps_df = windowed_df.select(
        *SILENCE_KEYS,
        (col("last_heard_at") + lit(timeout)).alias("alarm_at"),
        lead("first_heard_at")
        .over(date_ordered_window(LOCATION_KEYS, "last_heard_at"))
        .alias("resumed_at"),
    )
    return gaps_df.filter(
        coalesce("resumed_at", timestamps_df.agg(F.max("published_at")).scalar())
        > col("alarm_at")
    )


def last_report_time(reports_df: DataFrame) -> Column:
    """Return the timestamp of the last valid report as a scalar subquery."""
    return filter_valid_reports(reports_df).agg(F.max("published_at")).scalar()


def overdue(
    alarms_df: DataFrame, now: Column, rule: CadenceRule = DEFAULT_CADENCE_RULE
) -> DataFrame:
    """Keep the alarms that exceed their location's usual cadence, so a weekly reporter does not alarm every week.

    ``alarms_df`` comes from `detect_silences` or a running monitor, and an open alarm lasts until ``now``. An
    alarm is kept if it lasts beyond ``overdue_at``, which is when the `CadenceRule` allowance on ``usual_hours``
    expires. Without a cadence, ``usual_hours`` is null and ``overdue_at`` equals ``alarm_at``. Both are known as
    soon as the silence begins.

    Each silence is longer than the timeout, so the date range bounds a location's rows however often it reports.
    """
    start_day = unix_date(col("last_heard_at").cast("date"))
    lookback_window = date_ordered_window(LOCATION_KEYS, "began").rangeBetween(
        -rule.days, -1
    )
    gap_seconds = (col("resumed_at") - col("last_heard_at")).cast("bigint")
    history_df = alarms_df.withColumn("began", start_day).withColumn(
        "earlier", sort_array(collect_list(gap_seconds).over(lookback_window))
    )
    median_seconds = when(
        size("earlier") >= rule.least_silences, sorted_median(col("earlier"))
    )
    deadline = timestamp_add(
        "SECOND", ceil(rule.allowance * median_seconds), "last_heard_at"
    )
    deadlines_df = history_df.select(
        *alarms_df.columns,
        (median_seconds / 3600).alias("usual_hours"),
        greatest("alarm_at", deadline).alias("overdue_at"),
    )
    return deadlines_df.filter(coalesce("resumed_at", now) > col("overdue_at"))


def get_first_report_times(reports_df: DataFrame) -> DataFrame:
    """Return each location with ``first_heard_at``, the timestamp of its first valid report."""
    return (
        filter_valid_reports(reports_df)
        .groupBy(*LOCATION_KEYS)
        .agg(F.min("published_at").alias("first_heard_at"))
    )


def detect_outages(
    alarms_df: DataFrame,
    locations_df: DataFrame,
    least_share: float = 0.5,
    least_locations: int = 2,
) -> DataFrame:
    """Merge overlapping alarms into country-level outages, which point to a common cause.

    ``alarms_df`` comes from `detect_silences` or a running monitor, and ``locations_df`` from
    `get_first_report_times`. The state is evaluated on the hour, from earlier events only. A country is in an
    outage while at least ``least_locations``, and at least ``least_share`` of the locations seen so far, have an
    open alarm. ``ended_at`` is the first hour at which that no longer holds, and null while it does.
    ``most_silent`` is the peak number of open alarms, and ``locations`` the number known by the outage's last hour.

    Alarms become +1/-1 deltas that are summed per hour on the map side. The sweep over a country therefore
    has at most one row per hour, however many locations go silent, and alarms are never compared pairwise.
    """
    if not 0 <= least_share <= 1 or least_locations < 1:
        raise ValueError(
            "An outage takes at least one location, and a share from 0 to 1"
        )

    def delta(time_col: str, known: int = 0, silent: int = 0) -> Column:
        return struct(
            col(time_col).alias("moment"),
            lit(known).alias("known"),
            lit(silent).alias("silent"),
        )

    location_deltas_df = locations_df.select(
        "country", inline(array(delta("first_heard_at", known=1)))
    )
    alarm_deltas_df = alarms_df.select(
        "country",
        inline(array(delta("alarm_at", silent=1), delta("resumed_at", silent=-1))),
    )
    deltas_df = location_deltas_df.unionByName(alarm_deltas_df).dropna(subset="moment")
    hourly_df = deltas_df.groupBy(
        "country", window("moment", "1 hour")["end"].alias("hour")
    ).agg(F.sum("known").alias("known"), F.sum("silent").alias("silent"))
    running_window = cumulative_window(date="hour")
    states_df = hourly_df.withColumns(
        {name: F.sum(name).over(running_window) for name in ("known", "silent")}
    )
    is_outage = (col("silent") >= least_locations) & (
        try_divide("silent", "known") >= least_share
    )
    runs_df = states_df.select(
        "*",
        count_if(~is_outage).over(running_window).alias("run"),
        lead("hour").over(date_ordered_window(date="hour")).alias("next_hour"),
    )
    outages_df = (
        runs_df.filter(is_outage)
        .groupBy("country", "run")
        .agg(
            F.min("hour").alias("started_at"),
            max_by("next_hour", "hour").alias("ended_at"),
            F.max("silent").alias("most_silent"),
            F.max("known").alias("locations"),
        )
    )
    return outages_df.drop("run")
