"""Readers for the input tables, each stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

REPORT_SCHEMA = (
    "report_id bigint, country string, province string, report_date date, confirmed bigint, "
    "published_at timestamp_ntz"
)
NOTICE_SCHEMA = "notice_id bigint, country string, province string, confirmed_at timestamp_ntz, received_at timestamp_ntz"
CSV_LINE_SCHEMA = "file_id bigint, release_date date, line_no bigint, line_text string"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring the schema if none is given."""
    return spark.read.load(
        f"{data_dir.rstrip('/')}/{name}.parquet", format="parquet", schema=schema
    )


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed wide-format table: one row per location and one column of cumulative cases per day."""
    return read_table(spark, data_dir, "confirmed_wide")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report feed: one cumulative count per delivery, including duplicates and revisions."""
    return read_table(spark, data_dir, "case_reports", REPORT_SCHEMA)


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notice feed: one confirmed case per delivery, including duplicates."""
    return read_table(spark, data_dir, "case_notices", NOTICE_SCHEMA)


def read_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of published CSV files: one row per line of each file in each release."""
    return read_table(spark, data_dir, "wide_csv_lines", CSV_LINE_SCHEMA)
