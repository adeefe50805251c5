"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casetide.jobs.csv_export import restore_files
from casetide.keys import COUNTRY_KEYS, Keys
from casetide.models.training import training_table
from casetide.operators.digest import build_country_digests, build_snapshot_from_digests
from casetide.operators.features import with_trend_features
from casetide.operators.risk import with_risk
from casetide.operators.sheet import sheet_to_panel
from casetide.sources.tables import read_csv_archive, read_sheet
from casetide.storage.scratch import materialize, new_unique_dir


def load_sheet_panel(
    spark: SparkSession, data_dir: str, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Load the wide sheet and unpivot it into a panel."""
    return sheet_to_panel(read_sheet(spark, data_dir), keys)


def load_sheet_features(
    spark: SparkSession, data_dir: str, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Load the sheet as a panel with trend features."""
    return with_trend_features(load_sheet_panel(spark, data_dir, keys), keys)


def load_sheet_scores(
    spark: SparkSession, data_dir: str, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Load the sheet's trend features with risk scores and labels."""
    return with_risk(load_sheet_features(spark, data_dir, keys))


def load_sheet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored country's latest known values, computed in a single pass over the sheet's features."""
    return build_snapshot_from_digests(
        build_country_digests(load_sheet_features(spark, data_dir))
    )


def materialize_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sheet's training table and materialize it, since splitting and fitting scan it several times."""
    return materialize(training_table(load_sheet_features(spark, data_dir)), "training")


def export_latest_release(spark: SparkSession, data_dir: str) -> str:
    """Export the archive's latest release as CSV files to a new directory and return its path."""
    archive = read_csv_archive(spark, data_dir)
    latest_release_date = archive.agg(F.max("release_date")).first()[0]
    output_dir = new_unique_dir(spark, "release-files")
    restore_files(
        archive.filter(col("release_date") == lit(latest_release_date)), output_dir
    )
    return output_dir
