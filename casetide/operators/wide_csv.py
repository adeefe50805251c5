"""Validate and aggregate published wide-format CSV lines, and render counts in the same format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    md5,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from casetide.functions.csv_text import (
    are_valid_counts,
    parse_count,
    parse_date,
    quote_field,
    split_fields,
    unquote,
)
from casetide.functions.evaluation import evaluate_once
from casetide.keys import COUNTRY_KEYS, LOCATION_KEYS, Keys, date_ordered_window
from casetide.operators.panel import BLOCK_DAYS, sum_wide_rows
from casetide.operators.reports import current_reports, filter_valid_reports
from casetide.operators.sharding import SkewAwareLookup
from casetide.session import create_small_dataframe
from casetide.sources.csv_files import extract_headers, count_lines
from casetide.storage.scratch import cached

# The non-date columns of a published file. Only the country is required.
PROVINCE_HEADER = "Province/State"
COUNTRY_HEADER = "Country/Region"
LOCATION_HEADERS = (PROVINCE_HEADER, COUNTRY_HEADER, "Lat", "Long")


def parse_header_layouts(
    headers_df: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Return one row per distinct valid ``header``, with its hash as ``layout`` and its field positions.

    A valid header includes the country, contains only `LOCATION_HEADERS` and valid dates, and has no duplicates.
    """
    names, dates = col("names"), col("dates")
    parsed_df = (
        headers_df.select("header")
        .distinct()
        .withColumn(
            "names", evaluate_once(transform(split_fields(col("header")), unquote))
        )
        .withColumn(
            "dates",
            evaluate_once(
                transform(names, lambda name: unix_date(parse_date(name, date_format)))
            ),
        )
    )
    epoch_days = array_compact(dates)
    n_distinct_known = size(array_intersect(names, lit(list(LOCATION_HEADERS)))) + size(
        array_distinct(epoch_days)
    )
    valid_df = parsed_df.filter(
        array_contains(names, COUNTRY_HEADER) & (n_distinct_known == size(names))
    )
    return valid_df.withColumn("days", epoch_days).select(
        _header_hash(),
        size(names).alias("width"),
        (array_position(names, COUNTRY_HEADER) - 1).cast("int").alias("country_field"),
        array_compact(
            transform(dates, lambda day, index: when(day.isNotNull(), index))
        ).alias("count_fields"),
        _calendar_blocks(col("days")).alias("blocks"),
    )


def validate_lines(
    lines_df: DataFrame, file_keys: Keys, date_format: str | None = None
) -> DataFrame:
    """Parse and validate each numbered line against the header of its file, identified by ``file_keys``.

    Returns all lines except valid headers. A rejected line has a ``reason``: the first that applies of
    ``bad_header``, ``malformed``, ``no_country`` and ``bad_count``. An accepted line has, instead of
    its text, its ``country`` and the ``cells`` and ``blocks`` for `accepted_panel`.
    """
    keyed_df = lines_df.withColumn("file_key", struct(*file_keys))
    headers_df = keyed_df.filter(col("line_no") == 1).select(
        "file_key", col("line_text").alias("header")
    )
    checked = _parse_lines_by_header(
        keyed_df, headers_df, "file_key", "line_no", date_format
    ).drop("file_key")
    return checked.filter((col("line_no") != 1) | (col("reason") == "bad_header"))


def validate_files(text_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Like `validate_lines`, for the output of `read_text`. Cache the result for `accepted_panel` and `tally_files`.

    Lines are not numbered here, so headers remain in the result, but they contribute nothing to a panel.
    """
    headers_df = extract_headers(text_df, containing=COUNTRY_HEADER)
    return _parse_lines_by_header(
        text_df, headers_df, "path", "split_start", date_format
    )


def tally_files(checked: DataFrame) -> DataFrame:
    """Group the output of `validate_files` into counts of ``lines`` per ``file``, excluding valid headers.

    Each rejected line is a group of its own, with its ``line_no``.
    """
    groups_df = count_lines(
        checked.drop("country", "cells", "blocks"), isnotnull("reason")
    )
    is_header = col("is_copy") | (
        (col("line_no") == 1) & ~col("reason").eqNullSafe("bad_header")
    )
    return (
        groups_df.withColumn("lines", col("lines") - is_header.cast("int"))
        .filter("lines > 0")
        .drop("is_copy")
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the rejected lines from `validate_lines` or `tally_files`, with their text and reason."""
    return checked.filter(col("reason").isNotNull()).drop(
        "country", "cells", "blocks", "lines"
    )


def accepted_panel(checked: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Sum the lines that `validate_lines` accepted into a panel.

    The panel is partitioned by country only, so releases of one country can be compared without a shuffle.
    """
    return sum_wide_rows(
        checked.filter(col("reason").isNull()), keys, partition_by=COUNTRY_KEYS
    )


def render_reports(reports_df: DataFrame) -> DataFrame:
    """Render the feed's current counts as one ``line_text`` per location, plus a header row with a null country.

    There is a column for every date that any location reported for. Counts are forward-filled until the
    location's next report, and cells before its first report are empty. The list of dates is collected
    to the driver and broadcast; like the length of a line, its size is bounded by the date range.
    """
    spark = reports_df.sparkSession
    valid_df = filter_valid_reports(reports_df)
    dates = sorted(
        date for (date,) in valid_df.select("report_date").distinct().collect()
    )
    header_names = [
        PROVINCE_HEADER,
        COUNTRY_HEADER,
        *(f"{date.month}/{date.day}/{date:%y}" for date in dates),
    ]
    header_df = create_small_dataframe(
        spark,
        [(None, None, ",".join(header_names))],
        "country string, province string, line_text string",
    )
    date_index_df = create_small_dataframe(
        spark, enumerate(dates), "column int, report_date date"
    )

    next_column = lead("column", default=len(dates)).over(
        date_ordered_window(LOCATION_KEYS, "column")
    )
    cells = repeat(
        concat(lit(","), col("confirmed").cast("string")), next_column - col("column")
    )
    runs_df = (
        current_reports(valid_df)
        .join(broadcast(date_index_df), "report_date")
        .select(*LOCATION_KEYS, struct("column", cells.alias("cells")).alias("stretch"))
        .groupBy(*LOCATION_KEYS)
        .agg(sort_array(collect_list("stretch")).alias("stretches"))
    )
    line = concat(
        quote_field(col("province")),
        lit(","),
        quote_field(col("country")),
        repeat(lit(","), col("stretches")[0]["column"]),
        array_join("stretches.cells", ""),
    )
    return header_df.unionByName(
        runs_df.select(*LOCATION_KEYS, line.alias("line_text"))
    )


def _parse_lines_by_header(
    lines_df: DataFrame,
    headers_df: DataFrame,
    file_key: str,
    salt_by: str,
    date_format: str | None,
) -> DataFrame:
    """Parse lines using the ``header`` of their file.

    Most files share a header, so each file maps to a header hash and each distinct header is parsed
    once. As long as both lookups are small enough to broadcast, lines are parsed without a shuffle.
    """
    with cached(headers_df):
        file_lookup = SkewAwareLookup(
            headers_df.select(file_key, _header_hash()), file_key
        )
        layout_lookup = SkewAwareLookup(
            parse_header_layouts(headers_df, date_format), "layout"
        )
    joined_df = layout_lookup.join_to(
        file_lookup.join_to(lines_df, salt_by, "left"),
        struct(file_key, salt_by),
        "left",
    )
    fields = col("fields")
    split_df = joined_df.withColumn(
        "fields", split_fields(col("line_text"))
    ).withColumns(
        {
            "country": unquote(get(fields, col("country_field"))),
            "counts": transform("count_fields", lambda index: get(fields, index)),
        }
    )
    # With dates like 20240331, a header would otherwise be parsed as a valid line of counts.
    is_header_line = (col("country") == COUNTRY_HEADER) & (
        _header_hash("line_text") == col("layout")
    )
    reason = (
        when(isnull("width"), "bad_header")
        .when(fields.isNull() | (size(fields) != col("width")), "malformed")
        .when(col("country") == "", "no_country")
        .when(
            ~are_valid_counts(col("counts")) | (is_header_line & (size("counts") > 0)),
            "bad_count",
        )
    )
    is_accepted = isnull("reason")
    cells = when(is_accepted, transform("counts", parse_count)).alias("cells")
    flagged_df = split_df.withColumn("reason", evaluate_once(reason))
    checked = flagged_df.select(*lines_df.columns, "reason", "country", cells, "blocks")
    return checked.withColumn("line_text", when(~is_accepted, col("line_text")))


def _header_hash(header_col: str = "header") -> Column:
    return md5(header_col).alias("layout")


def _calendar_blocks(epoch_days: Column) -> Column:
    """Build the ``blocks`` that `sum_wide_rows` expects, for count columns dated ``epoch_days`` since 1970."""

    def build_block(block_number: Column) -> Column:
        block_days = sequence(
            block_number * BLOCK_DAYS, (block_number + 1) * BLOCK_DAYS - 1
        )
        positions = transform(
            block_days, lambda day: array_position(epoch_days, day).cast("int")
        )
        return struct(
            block_number.alias("number"),
            transform(positions, lambda slot: when(slot > 0, slot)).alias("slots"),
        )

    block_numbers = transform(
        epoch_days, lambda day: floor(day / BLOCK_DAYS).cast("int")
    )
    return transform(array_distinct(block_numbers), build_block)
