"""Data quality queries for invalid, missing and late input data."""

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs.ingest import clean_reports, quarantine_lines
from casetide.operators import quality, silences
from casetide.operators.releases import ARCHIVE_FILE_KEYS
from casetide.sources.tables import read_csv_archive, read_reports, read_sheet
from casetide.storage.scratch import new_unique_dir


def wide_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the archived CSV lines that cannot be loaded, and return them with their rejection reasons."""
    quarantined = quarantine_lines(
        read_csv_archive(spark, data_dir),
        ARCHIVE_FILE_KEYS,
        new_unique_dir(spark, "csv-check"),
    )
    return quarantined.select("file_id", "release_date", "line_no", "reason")


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned feed to a table, and return the quarantined reports with their rejection reasons."""
    quarantined = clean_reports(
        read_reports(spark, data_dir), new_unique_dir(spark, "report-check")
    )
    return quarantined.select("report_id", "reason", "deliveries")


def series_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each country for duplicate provinces, blank cells, decreasing or stalled totals and spelling variants."""
    return quality.audit_sheet(read_sheet(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive days for which a location has no report."""
    return quality.reporting_gaps(read_reports(spark, data_dir))


def overdue_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the silences of over 96 hours that are not explained by the location's usual reporting cadence."""
    reports = read_reports(spark, data_dir)
    return silences.overdue(
        silences.detect_silences(reports), silences.last_report_time(reports)
    )


def country_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which at least two, and at least half, of a country's locations were silent at once."""
    reports = read_reports(spark, data_dir)
    return silences.detect_outages(
        silences.detect_silences(reports), silences.get_first_report_times(reports)
    )


def reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the reporting delay in hours, per country and overall."""
    return quality.compute_delay_quantiles(read_reports(spark, data_dir))


def daily_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting locations and countries per day and week."""
    return quality.estimate_daily_coverage(read_reports(spark, data_dir))
