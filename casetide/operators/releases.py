"""Compare successive CSV releases, each of which is a full snapshot of the history."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lag,
    lit,
    stack,
    when,
)

from casetide.functions.risk import label_counts, latest_label
from casetide.keys import RELEASE_COUNTRY_KEYS
from casetide.operators.alerts import SPIKE_THRESHOLD, with_z_scores
from casetide.operators.features import with_trend_features
from casetide.operators.risk import with_risk_per_release
from casetide.operators.wide_csv import accepted_panel, validate_lines

ARCHIVE_FILE_KEYS = ("file_id", "release_date")


def list_release_dates(archive: DataFrame) -> list[dt.date]:
    """Return all release dates, oldest first. Safe to collect, as there is at most one row per date."""
    return sorted(
        date for (date,) in archive.select("release_date").distinct().collect()
    )


def build_release_panels(archive: DataFrame) -> DataFrame:
    """Build the panels of all releases in the archive, keyed by ``release_date``."""
    return accepted_panel(
        validate_lines(archive, ARCHIVE_FILE_KEYS), RELEASE_COUNTRY_KEYS
    )


def build_release_panel(archive: DataFrame, release_date: dt.date) -> DataFrame:
    """Build the panel for a single release."""
    return accepted_panel(
        validate_lines(
            archive.filter(col("release_date") == release_date), ARCHIVE_FILE_KEYS
        )
    )


def diff_case_counts(panels: DataFrame, release_dates: Sequence[dt.date]) -> DataFrame:
    """Return the counts that each release ``added``, ``removed`` or ``restated`` relative to the previous one.

    ``release_dates`` must list every release, including those with an empty panel. To avoid a self-join,
    each count is emitted twice: as the new value for its own release and as the old value for the next.
    """
    release_num = _release_number(release_dates)
    confirmed = col("confirmed")
    null_count = lit(None).cast("bigint")
    stacked = stack(
        lit(2),
        release_num,
        null_count,
        confirmed,
        release_num + 1,
        confirmed,
        null_count,
    )
    pairs = (
        panels.select("country", "date", stacked.alias("number", "old", "new"))
        .filter(col("number").between(2, len(release_dates)))
        .groupBy("number", "country", "date")
        .agg(F.max("old").alias("old_confirmed"), F.max("new").alias("new_confirmed"))
    )
    old = col("old_confirmed")
    new = col("new_confirmed")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("restated")
    )
    release_date = element_at(_date_array(release_dates), col("number"))
    return pairs.filter(~old.eqNullSafe(new)).select(
        release_date.alias("release_date"),
        "country",
        "date",
        change_type.alias("change"),
        old,
        new,
    )


def diff_risk_labels(panels: DataFrame, release_dates: Sequence[dt.date]) -> DataFrame:
    """Return the country-days whose risk label changed between consecutive releases."""
    release_window = Window.partitionBy("country", "date").orderBy("release_date")
    scored = _score_releases(panels).withColumn(
        "number", _release_number(release_dates)
    )
    pairs = scored.select(
        "release_date",
        "country",
        "date",
        lag("risk_score").over(release_window).alias("old_score"),
        col("risk_score").alias("new_score"),
        lag("risk_label").over(release_window).alias("old_label"),
        col("risk_label").alias("new_label"),
        (lag("confirmed").over(release_window) != col("confirmed")).alias(
            "count_changed"
        ),
        (col("number") - lag("number").over(release_window) == 1).alias("in_both"),
    )
    return pairs.filter(
        col("in_both") & ~col("old_label").eqNullSafe(col("new_label"))
    ).drop("in_both")


def summarize_risk_by_release(
    panels: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Count countries by latest risk label, and total alerts, for each release that has feature rows."""
    country_stats = (
        with_z_scores(_score_releases(panels), RELEASE_COUNTRY_KEYS)
        .groupBy(*RELEASE_COUNTRY_KEYS)
        .agg(
            latest_label(col("risk_label"), col("date")).alias("risk_label"),
            count_if(col("z_score") > threshold).alias("alerts"),
        )
    )
    return country_stats.groupBy("release_date").agg(
        count("risk_label").alias("total_countries"),
        *label_counts(col("risk_label")),
        F.sum("alerts").alias("total_alerts"),
    )


def _score_releases(panels: DataFrame) -> DataFrame:
    return with_risk_per_release(with_trend_features(panels, RELEASE_COUNTRY_KEYS))


def _date_array(release_dates: Sequence[dt.date]) -> Column:
    return array(*map(lit, release_dates)).cast("array<date>")


def _release_number(release_dates: Sequence[dt.date]) -> Column:
    return array_position(_date_array(release_dates), col("release_date")).cast("int")
