"""Build the training table and split it into train and test sets, by row position or by date."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    get,
    inline_outer,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from casetide.functions.numeric import is_finite
from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window
from casetide.operators.features import is_warmed_up, with_daily_cases, with_trends
from casetide.operators.ordering import with_running_total

# Feature columns, in the order every model expects them.
FEATURES = (
    "lag_1",
    "lag_7",
    "ma_7",
    "ma_14",
    "growth_rate",
    "case_acceleration",
    "doubling_time",
    "day_of_week",
)

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2


def has_complete_features() -> Column:
    """Check that all features are finite. The two columns tested here imply that the others are too."""
    return is_finite(col("growth_rate")) & is_finite(col("case_acceleration"))


def training_table(features_df: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Return the rows with complete features, using the same day's new cases as ``label``.

    The moving averages already include that day, so models trained on this label produce nowcasts.
    `casetide.models.forecast` pairs the rows with future labels instead.
    """
    return features_df.filter(has_complete_features()).select(
        *keys, "date", *FEATURES, col("daily_new_cases").alias("label")
    )


def profile_stages(panel_df: DataFrame) -> DataFrame:
    """Compute country count, row count and date range for the panel, feature and training stages in one pass."""
    stage_filters = {
        "panel": lit(True),
        "features": is_warmed_up(),
        "training": is_warmed_up() & has_complete_features(),
    }
    country_aggs, stage_aggs = [], []
    for stage, condition in stage_filters.items():
        date = when(condition, col("date"))
        rows_col, first_col, last_col = (
            f"{stage}_{suffix}" for suffix in ("rows", "first", "last")
        )
        country_aggs += [
            count(date).alias(rows_col),
            F.min(date).alias(first_col),
            F.max(date).alias(last_col),
        ]
        stage_aggs.append(
            struct(
                lit(stage).alias("stage"),
                count(first_col).alias("countries"),
                zeroifnull(F.sum(rows_col)).alias("row_count"),
                F.min(first_col).alias("first_date"),
                F.max(last_col).alias("last_date"),
            )
        )
    country_stats_df = (
        with_trends(with_daily_cases(panel_df)).groupBy("country").agg(*country_aggs)
    )
    return country_stats_df.agg(array(*stage_aggs).alias("stages")).select(
        inline_outer("stages")
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows whose ``split`` equals ``split_name``."""
    return df.filter(col("split") == split_name)


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets."""
    return filter_split(df, TRAIN), filter_split(df, TEST)


def with_position(
    training_df: DataFrame, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add each row's ``position`` by country and date, and a ``split`` that assigns the last rows to the test set.

    Rows are numbered within each country, so only the per-country row counts need a global sort.
    """
    offsets_df = _compute_country_offsets(training_df)
    position = col("rows_before") + row_number().over(date_ordered_window())
    numbered_df = training_df.join(offsets_df, "country", "left").select(
        *training_df.columns, position.alias("position")
    )
    return _with_split(
        numbered_df, col("position") > _compute_train_size(offsets_df, test_share)
    )


def split_by_position(
    training_df: DataFrame, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add the same ``split`` as `with_position`, which holds out the last countries by name.

    The first test row is looked up once, so each later pass during model fitting only compares against
    literals, with no join or sort. ``training_df`` is scanned three times and should be cached or materialized.
    """
    offsets_df = _compute_country_offsets(training_df)
    train_size = _compute_train_size(offsets_df, test_share)
    boundary_rows = offsets_df.filter(
        (col("rows_before") <= train_size) & (col("rows_through") > train_size)
    ).collect()
    if not boundary_rows:
        return _with_split(training_df, lit(True))
    country = boundary_rows[0].country
    dates = sorted(
        date
        for (date,) in training_df.filter(col("country") == country)
        .select("date")
        .collect()
    )
    first_test_date = dates[train_size - boundary_rows[0].rows_before]
    is_test = (col("country") > country) | (
        (col("country") == country) & (col("date") >= first_test_date)
    )
    return _with_split(training_df, is_test)


def split_by_date(
    training_df: DataFrame, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` that assigns all rows on or after ``cutoff_date`` to the test set.

    An existing ``cutoff_date`` column, as added by `with_cutoff_date`, is reused.
    """
    if "cutoff_date" not in training_df.columns:
        training_df = training_df.withColumn(
            "cutoff_date", _compute_cutoff_date(training_df, test_share).scalar()
        )
    return _with_split(training_df, col("date") >= col("cutoff_date"))


def with_cutoff_date(
    training_df: DataFrame, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Eagerly compute the first test date and add it as a literal, so that later actions do not recompute it."""
    return training_df.withColumn(
        "cutoff_date",
        lit(_compute_cutoff_date(training_df, test_share).first()[0]).cast("date"),
    )


def _compute_cutoff_date(training_df: DataFrame, test_share: float) -> DataFrame:
    fraction = _to_fraction(test_share)
    dates_df = (
        training_df.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("dates"))
    )
    num_test_dates = ceil(
        size("dates") * fraction.numerator / fraction.denominator
    ).cast("int")
    return dates_df.select(get("dates", size("dates") - num_test_dates))


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _compute_country_offsets(training_df: DataFrame) -> DataFrame:
    counts_df = training_df.groupBy("country").agg(count("*").alias("rows"))
    cumulative_df = with_running_total(
        counts_df, ["country"], col("rows"), "rows_through"
    )
    return cumulative_df.select(
        "country",
        (col("rows_through") - col("rows")).alias("rows_before"),
        "rows_through",
    )


def _compute_train_size(offsets_df: DataFrame, test_share: float) -> int:
    total_rows = offsets_df.agg(F.max("rows_through")).first()[0] or 0
    return total_rows - math.ceil(total_rows * _to_fraction(test_share))


def _to_fraction(test_share: float) -> Fraction:
    """Convert the share to an exact fraction, because 35 * 0.2 exceeds 7 in floating point and would round up."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    return Fraction(test_share).limit_denominator(10_000)
