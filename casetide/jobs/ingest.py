"""Jobs that ingest raw data into clean tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from casetide.keys import Keys
from casetide.operators.reports import (
    deduplicate_reports,
    get_invalid_reports,
    filter_valid_reports,
)
from casetide.operators.wide_csv import (
    accepted_panel,
    validate_files,
    validate_lines,
    rejected_lines,
    tally_files,
)
from casetide.sources.csv_files import read_text
from casetide.storage.scratch import cached, scratch_scope
from casetide.storage.table import Table


def load_csv_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    date_format: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load wide CSV files into the ``panel`` and ``quarantine`` tables, parsing each file with its own header.

    Both tables are overwritten. Dates are expected in the form 3/31/24 unless ``date_format``
    is given. Returns the stored panel.
    """
    panel = Table(spark, f"{output_folder}/panel")
    if not panel.is_at(batch_id):
        with scratch_scope(spark), cached(
            validate_files(read_text(spark, input_folder), date_format)
        ) as validated:
            Table(spark, f"{output_folder}/quarantine").replace(
                rejected_lines(tally_files(validated)), batch_id
            )
            panel.replace(
                accepted_panel(validated).orderBy("country", "date"), batch_id
            )
    return panel.read()


def quarantine_lines(
    lines: DataFrame, file_keys: Keys, output_folder: str
) -> DataFrame:
    """Write invalid CSV lines to the ``quarantine`` table with their text and rejection reason."""
    quarantine = Table(lines.sparkSession, f"{output_folder}/quarantine")
    with scratch_scope(lines.sparkSession):
        quarantine.replace(rejected_lines(validate_lines(lines, file_keys)))
    return quarantine.read()


def clean_reports(reports: DataFrame, output_folder: str) -> DataFrame:
    """Write deduplicated valid reports to ``reports`` and invalid ones to ``quarantine``.

    Returns the quarantine table, with each report's ``deliveries`` and ``reason``.
    """
    spark = reports.sparkSession
    Table(spark, f"{output_folder}/reports").replace(
        deduplicate_reports(filter_valid_reports(reports))
    )
    quarantine = Table(spark, f"{output_folder}/quarantine")
    quarantine.replace(get_invalid_reports(reports))
    return quarantine.read()
