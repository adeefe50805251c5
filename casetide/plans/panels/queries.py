"""Queries that convert each input format to a panel of cumulative cases, and export back to wide CSV."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs.aliases import merge_country_aliases
from casetide.jobs.csv_export import publish_wide_csv
from casetide.jobs.ingest import load_csv_folder
from casetide.keys import LOCATION_KEYS
from casetide.models.training import profile_stages
from casetide.operators import notices, reports
from casetide.operators.backlogs import redistribute_backlogs_by_location
from casetide.operators.repair import with_repaired_totals
from casetide.operators.wide_csv import render_reports
from casetide.plans.inputs import export_latest_release, load_sheet_panel
from casetide.sources.tables import read_notices, read_reports, read_sheet
from casetide.storage.scratch import materialize, new_unique_dir


def wide_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the typed wide sheet to one row per country and date, summing over provinces."""
    return load_sheet_panel(spark, data_dir)


def monotone_panel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's panel with the closest non-decreasing totals and the corresponding daily counts."""
    return with_repaired_totals(load_sheet_panel(spark, data_dir))


def backlog_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's panel with each location's backlogs redistributed over the days its reporting was paused."""
    return redistribute_backlogs_by_location(
        load_sheet_panel(spark, data_dir, LOCATION_KEYS)
    )


def country_alias_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each country name to its canonical spelling, and store the panel merged by canonical name.

    Writes the ``aliases`` and ``panel`` tables to the ``output`` directory, if given.
    """
    return merge_country_aliases(
        read_sheet(spark, data_dir), output or new_unique_dir(spark, "aliases")
    )


def load_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest release's CSV files into a panel table, quarantining invalid lines."""
    return load_csv_folder(
        spark, export_latest_release(spark, data_dir), new_unique_dir(spark, "csv-load")
    )


def reports_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled country panel from the feed of late, duplicate and revised reports."""
    return reports.reports_to_panel(read_reports(spark, data_dir)).drop("change")


def notices_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-case notices per country and day, with a running total."""
    return notices.notices_to_panel(read_notices(spark, data_dir))


def notice_nowcast(
    spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """Return each country's last 14 daily counts with a nowcast that adjusts for notices not yet received."""
    return notices.nowcast(read_notices(spark, data_dir), today)


def panel_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 3, 1)
) -> DataFrame:
    """Return the point-in-time report panel at ``as_of``, with the changes made by later reports."""
    return reports.compare_panel_as_of(read_reports(spark, data_dir), as_of)


def reports_to_wide_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the feed's current counts as wide CSV, and return the header and one line per location.

    Overwrites the files in the ``output`` directory, if given.
    """
    lines = materialize(render_reports(read_reports(spark, data_dir)), "csv-lines")
    publish_wide_csv(lines, output or new_unique_dir(spark, "wide-csv"))
    return lines


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the countries, rows and dates remaining after each stage of preprocessing the sheet."""
    return profile_stages(load_sheet_panel(spark, data_dir))
