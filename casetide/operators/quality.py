"""Data quality checks for input completeness and timeliness."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    getbit,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    translate,
    unix_date,
    when,
    xxhash64,
)

from casetide.keys import LOCATION_KEYS, date_ordered_window, cumulative_window
from casetide.operators.reports import filter_valid_reports
from casetide.operators.sharding import salted_join, with_salt
from casetide.operators.sheet import (
    counts_array,
    filter_rows_with_country,
    sheet_to_panel,
)

# Spaces, tabs and no-break spaces are ignored when comparing country names.
_WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


def audit_sheet(sheet: DataFrame) -> DataFrame:
    """Return per-country metrics for issues that aggregating the sheet would hide.

    Covers duplicate rows, blank cells, decreasing totals, stalled totals and country name variants.
    """
    sheet_counts = filter_rows_with_country(sheet).select(
        *LOCATION_KEYS, counts_array(sheet).alias("cells")
    )
    location_stats = sheet_counts.groupBy(*LOCATION_KEYS).agg(
        count("*").alias("rows"),
        F.sum(size("cells") - size(array_compact("cells"))).alias("blanks"),
    )
    row_counts = location_stats.groupBy("country").agg(
        F.sum("rows").alias("sheet_rows"),
        F.sum(col("rows") - 1).alias("surplus_rows"),
        F.sum("blanks").alias("blank_cells"),
    )
    series_stats = _summarize_decreases_and_stalls(sheet_to_panel(sheet))
    similar_names = _find_similar_names(sheet_counts.select("country").distinct())
    return row_counts.join(series_stats.hint("merge"), "country").join(
        similar_names.hint("merge"), "country"
    )


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """Return each run of days with no report, between a location's first report and the feed's latest date.

    Report dates are aggregated map-side into 64-day bitmaps. Only the first and last day of each
    run of set bits are expanded back into rows.
    """
    report_dates = filter_valid_reports(reports).select(*LOCATION_KEYS, "report_date")
    bitmaps = (
        report_dates.withColumn("day", unix_date("report_date"))
        .groupBy(
            *LOCATION_KEYS,
            expr("date_sub(report_date, pmod(day, 64))").alias("word_start"),
        )
        .agg(expr("bit_or(shiftleft(1L, pmod(day, 64)))").alias("bits"))
    )
    bits, bit_index = col("bits"), col("bit")
    is_run_start = (
        getbit(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))), bit_index) == 1
    )
    is_run_end = (
        getbit(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1))), bit_index)
        == 1
    )
    run_ends = (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(is_run_start | is_run_end)
        .withColumn("report_date", date_add("word_start", bit_index))
        .withColumn(
            "next_report",
            lead("report_date").over(date_ordered_window(LOCATION_KEYS, "report_date")),
        )
        .filter(is_run_end)
    )
    gaps = run_ends.select(
        *LOCATION_KEYS,
        date_add("report_date", 1).alias("gap_start"),
        coalesce(
            date_sub("next_report", 1), report_dates.agg(F.max("report_date")).scalar()
        ).alias("gap_end"),
        col("next_report").isNull().alias("ongoing"),
    )
    missing_days = datediff("gap_end", "gap_start") + 1
    return gaps.filter(missing_days > 0).select(
        *LOCATION_KEYS,
        "gap_start",
        "gap_end",
        missing_days.alias("missing_days"),
        "ongoing",
    )


def compute_delay_quantiles(reports: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute reporting delay percentiles per country, plus an overall row with a null country.

    The delay is the number of hours from the start of the report date to publication. Percentiles
    come from mergeable sketches and have a relative rank error of at most ``1/accuracy``.
    """
    delay = col("published_at") - col("report_date").cast("timestamp_ntz")
    delay_hours = delay.cast("decimal(18, 6)").cast("double") / 3600
    deduplicated = (
        filter_valid_reports(reports)
        .select("report_id", "country", delay_hours.alias("hours"))
        .distinct()
    )
    aggs = [
        count("*").alias("reports"),
        percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
        F.max("hours").alias("max_hours"),
    ]
    stats = (
        deduplicated.groupBy("country")
        .agg(*aggs)
        .unionByName(deduplicated.agg(*aggs), allowMissingColumns=True)
    )
    quantiles = [
        col("quantiles")[index].alias(f"p{pct}_hours")
        for index, pct in enumerate((50, 90, 99))
    ]
    return stats.filter(col("reports") > 0).select(
        "country", "reports", *quantiles, "max_hours"
    )


def estimate_daily_coverage(reports: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct locations and countries reporting each day, and locations over the trailing week.

    Each day is aggregated into HyperLogLog sketches with ``2**precision`` registers. Weekly estimates
    union the daily sketches, so location rows are never shuffled. The default relative error is about 0.8%.
    """
    location_hash = xxhash64("country", col("province").isNull(), "province")
    daily_sketches = (
        filter_valid_reports(reports)
        .groupBy("report_date")
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg(location_hash, precision).alias("locations"),
            hll_sketch_agg(xxhash64("country"), precision).alias("countries"),
        )
    )

    def estimate_distinct(sketches: Column) -> Column:
        # Force a union: the estimate of a sketch that was never merged depends on input order.
        merged = hll_union_agg(sketches)
        return hll_sketch_estimate(hll_union(merged, merged))

    def current_day_value(col_name: str) -> Column:
        return when(col("days_later") == 0, col(col_name))

    coverage = (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("report_date", "days_later").alias("report_date"))
        .agg(
            F.sum(current_day_value("deliveries")).alias("deliveries"),
            estimate_distinct(current_day_value("locations")).alias("locations"),
            estimate_distinct(current_day_value("countries")).alias("countries"),
            estimate_distinct(col("locations")).alias("locations_7d"),
        )
    )
    return coverage.filter(col("deliveries").isNotNull())


def _summarize_decreases_and_stalls(panel: DataFrame) -> DataFrame:
    window = date_ordered_window()
    deltas = panel.withColumns(
        {
            "step": col("confirmed") - lag("confirmed").over(window),
            "row": row_number().over(window),
        }
    )
    last_change_row = F.max(when(~col("step").eqNullSafe(0), col("row"))).over(
        cumulative_window()
    )
    return (
        deltas.withColumn("stall", col("row") - last_change_row)
        .groupBy("country")
        .agg(
            count_if(col("step") < 0).alias("falls"),
            F.sum(greatest(-col("step"), lit(0))).alias("cases_taken_back"),
            F.max("stall").cast("bigint").alias("longest_stall"),
        )
    )


def _find_similar_names(countries: DataFrame) -> DataFrame:
    normalized_name = translate(
        "country", string.ascii_uppercase + _WHITESPACE_CHARS, string.ascii_lowercase
    )
    names = countries.withColumn("plain", normalized_name)
    variant_counts = names.groupBy("plain").agg((count("*") - 1).alias("similar_names"))
    return salted_join(with_salt(names, "country"), variant_counts, ["plain"]).select(
        "country", "similar_names"
    )
