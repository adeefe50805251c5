"""Process the report feed: cumulative counts per location and day, which may be late, duplicated or revised."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    last,
    lit,
    shiftleft,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from casetide.functions.calendar import to_utc
from casetide.keys import (
    LOCATION_KEYS,
    preceding_rows_window,
    date_ordered_window,
    get_partition_keys,
    cumulative_window,
    series_window,
)
from casetide.operators.lanes import BalancedPartitioner
from casetide.operators.panel import build_cumulative_panel, has_country

CURRENT_REPORT_SCHEMA = (
    "country string, province string, report_date date, confirmed bigint, report_id bigint, "
    "published_at timestamp_ntz"
)
CURRENT_REPORT_COLUMNS = (
    *LOCATION_KEYS,
    "report_date",
    "confirmed",
    "report_id",
    "published_at",
)

# A report date closes after this many further full calendar days. Reports that arrive afterwards are late.
GRACE_DAYS = 3


def rejection_reason() -> Column:
    """Return the first validation rule that a report fails, or null if it is valid."""
    return (
        when(~has_country(), "no_country")
        .when(col("report_date").isNull(), "no_date")
        .when(delay_days() < 0, "future_date")
        .when(col("confirmed").isNull(), "no_count")
        .when(col("confirmed") < 0, "negative_count")
    )


def delay_days() -> Column:
    """Return the number of calendar days from ``report_date`` to ``published_at``."""
    return datediff(to_date("published_at"), "report_date")


def is_published_before(cutoff: dt.datetime) -> Column:
    """Return whether a report was published before ``cutoff``. A naive datetime is interpreted as UTC."""
    return col("published_at") < lit(to_utc(cutoff).isoformat()).cast("timestamp_ntz")


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep rows with no `rejection_reason`, using a predicate that can be pushed down to the scan."""
    return reports.filter(has_country() & (delay_days() >= 0) & (col("confirmed") >= 0))


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Remove duplicate deliveries of each report.

    Nearly all rows are distinct, so they are partitioned with `BalancedPartitioner` before any task buffers them.
    """
    return BalancedPartitioner(reports, ["report_id"]).reduced(lambda df: df.distinct())


def get_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return one row per invalid report, with its rejection ``reason`` and number of ``deliveries``.

    Duplicate deliveries are identical, so grouping by all columns combines them map-side.
    """
    invalid = reports.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )
    return invalid.groupBy(*invalid.columns).agg(count("*").alias("deliveries"))


def latest_report_agg(among: Column | None = None) -> Column:
    """Return an aggregate that selects the most recently published report, breaking ties by highest ID."""
    report = struct("published_at", "report_id", "confirmed")
    return F.max(report if among is None else when(among, report))


def location_day_keys() -> list[Column | str]:
    """Return the keys for grouping by location and report date.

    Selecting the latest report sorts by these keys. A leading numeric key avoids string comparisons
    in that sort and leaves each location's rows in date order for the downstream window.
    """
    sort_key = shiftleft(F.hash(*LOCATION_KEYS).cast("bigint"), 31) + unix_date(
        "report_date"
    )
    return [sort_key.alias("sort_key"), *LOCATION_KEYS, "report_date"]


def current_reports(valid: DataFrame) -> DataFrame:
    """Return the latest report for each location and day, dropping duplicates and superseded reports."""
    partition_keys = get_partition_keys(valid)
    latest = valid.groupBy(*location_day_keys(), *partition_keys).agg(
        latest_report_agg().alias("current")
    )
    return latest.select(
        *LOCATION_KEYS, "report_date", "current.*", *partition_keys
    ).select(*CURRENT_REPORT_COLUMNS, *partition_keys)


def with_change(current: DataFrame) -> DataFrame:
    """Add ``change``, the difference between each current report and the location's previous total."""
    previous = lag("confirmed", default=0).over(
        date_ordered_window(
            [*LOCATION_KEYS, *get_partition_keys(current)], "report_date"
        )
    )
    return current.withColumn("change", col("confirmed") - previous)


def aggregate_country_changes(changes: DataFrame) -> DataFrame:
    """Sum the output of `with_change` by country and date, and count the ``locations_reporting``."""
    return changes.groupBy("country", col("report_date").alias("date")).agg(
        F.sum("change").alias("change"), count("*").alias("locations_reporting")
    )


def reports_to_panel(reports: DataFrame) -> DataFrame:
    """Build a gap-free country panel, forward-filling each location's count until its next report.

    Aggregating deltas instead of totals means that days without a report need no location rows, and
    each country's window processes one row per day regardless of how many locations it has.
    """
    return build_cumulative_panel(
        aggregate_country_changes(
            with_change(current_reports(filter_valid_reports(reports)))
        )
    )


def compare_panel_as_of(reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Compare the point-in-time panel from just before ``as_of`` with the current counts for the same days.

    Both versions are computed in the same shuffles, so the feed is scanned only once.
    """
    valid = filter_valid_reports(reports).filter(
        col("report_date") <= to_utc(as_of).date()
    )
    counts = valid.groupBy(*location_day_keys()).agg(
        latest_report_agg(among=is_published_before(as_of))["confirmed"].alias("then"),
        latest_report_agg()["confirmed"].alias("confirmed"),
    )
    prev_as_of_count = last("then", ignorenulls=True).over(
        preceding_rows_window(LOCATION_KEYS, "report_date")
    )
    changes = with_change(counts.withColumn("earlier_then", prev_as_of_count))
    daily = changes.groupBy("country", col("report_date").alias("date")).agg(
        F.sum("change").alias("change"),
        F.sum(col("then") - zeroifnull("earlier_then")).alias("change_then"),
        count("then").alias("reports_then"),
    )
    panel = build_cumulative_panel(daily).withColumn(
        "day_then", when(col("reports_then") > 0, col("date"))
    )
    as_of_panel = panel.withColumns(
        {
            "confirmed_then": F.sum("change_then").over(cumulative_window()),
            "first_then": F.min("day_then").over(series_window()),
            "last_then": F.max("day_then").over(series_window()),
        }
    )
    return as_of_panel.filter(
        col("date").between(col("first_then"), col("last_then"))
    ).select(
        "country",
        "date",
        "confirmed_then",
        col("confirmed").alias("confirmed_now"),
        (col("confirmed") - col("confirmed_then")).alias("difference"),
    )
