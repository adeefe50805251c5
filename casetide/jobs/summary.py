"""Read and write the JSON summary used by the web page."""

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from casetide.storage.files import Folder

SUMMARY_FILE = "summary.json"
SUMMARY_COUNTS = (
    "total_countries",
    "high_risk_count",
    "medium_risk_count",
    "low_risk_count",
    "total_alerts",
)
SUMMARY_SCHEMA = (
    "generated_at string, total_countries bigint, high_risk_count bigint, medium_risk_count bigint, "
    "low_risk_count bigint, top_10_high_risk array<struct<country: string, risk_score: double, "
    "risk_label: string, ma_7: double, growth_rate: double>>, total_alerts bigint"
)


def write_summary(summary: DataFrame, path: str) -> dict:
    """Write the single row from `build_risk_summary` to ``path`` as JSON, atomically replacing any existing file."""
    document = summary.first().asDict(recursive=True)
    folder, filename = posixpath.split(path)
    text = json.dumps(document, indent=2, allow_nan=False)
    Folder(summary.sparkSession, folder or ".").write_text(filename, text, replace=True)
    return document


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON summary at ``path`` as a single-row DataFrame."""
    return spark.read.json(path, SUMMARY_SCHEMA, multiLine=True, mode="FAILFAST")


def flatten_summary(summary: DataFrame) -> DataFrame:
    """Explode the top ten into ranked rows with the summary counts; an empty list still yields one row."""
    entries = summary.select(
        posexplode_outer("top_10_high_risk").alias("index", "entry"), *SUMMARY_COUNTS
    )
    return entries.select((col("index") + 1).alias("rank"), "entry.*", *SUMMARY_COUNTS)
