"""Hierarchical forecast reconciliation across locations, countries and the world.

Each level is forecast independently, so the base forecasts do not add up. Bottom-up aggregation would discard
the information in the smoother totals. Reconciliation projects all forecasts onto the nearest coherent ones,
using inverse-variance weights (Hyndman, Lee and Wang, 2016). A count's variance is assumed to equal its value.
"""

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from casetide.functions.metrics import mean_absolute_error, mean_squared_error
from casetide.functions.numeric import round_for_comparison
from casetide.keys import COUNTRY_KEYS, LOCATION_KEYS, Keys
from casetide.models.forecast import HORIZONS
from casetide.models.linear import LinearModel
from casetide.models.recursive import (
    collect_counts_around_origins,
    fit_next_day_model,
    recent_counts,
    forecast_from_recent_counts,
)
from casetide.operators.sharding import SkewAwareLookup
from casetide.storage.scratch import materialize


class HierarchyLevel(NamedTuple):
    """The ``base`` forecasts of one level, with one row per series (identified by ``keys``) and ``horizon``."""

    name: str
    keys: Keys
    forecasts: DataFrame


def build_base_forecasts(
    locations: DataFrame, countries: DataFrame, horizons: Sequence[int] = HORIZONS
) -> list[HierarchyLevel]:
    """Build recursive forecasts for a location panel, its country panel and the world.

    Locations and countries each get their own model. The world series is the sum of the countries' daily
    counts. It has too little data for a separate model, so it is forecast with the country model.
    """
    location_model = fit_next_day_model(locations, LOCATION_KEYS)
    country_model = fit_next_day_model(countries)
    country_counts = materialize(recent_counts(countries), "recent-counts")
    world_counts = country_counts.groupBy("date").agg(
        F.sum("daily_new_cases").alias("daily_new_cases")
    )
    return [
        HierarchyLevel(
            "location",
            LOCATION_KEYS,
            _forecast_level(
                recent_counts(locations, LOCATION_KEYS),
                location_model,
                LOCATION_KEYS,
                horizons,
            ),
        ),
        HierarchyLevel(
            "country",
            COUNTRY_KEYS,
            _forecast_level(country_counts, country_model, COUNTRY_KEYS, horizons),
        ),
        HierarchyLevel(
            "world", (), _forecast_level(world_counts, country_model, (), horizons)
        ),
    ]


def build_historical_forecasts(
    locations: DataFrame,
    countries: DataFrame,
    origins: Sequence[dt.date],
    horizons: Sequence[int] = HORIZONS,
) -> list[HierarchyLevel]:
    """Build base forecasts as of each ``origin_date``, with the ``actual`` count where the panels have it.

    Models are trained on data up to the earliest origin, and each forecast uses only data up to its own origin.
    The origin is an extra key at every level, so all origins are forecast and reconciled in the same passes.
    """

    def prepare_counts_and_model(
        panel: DataFrame, keys: Keys
    ) -> tuple[DataFrame, LinearModel | None]:
        model = fit_next_day_model(
            panel.filter(col("date") <= min(origins, default=dt.date.min)), keys
        )
        return (
            materialize(
                collect_counts_around_origins(panel, origins, max(horizons), keys),
                "counts",
            ),
            model,
        )

    def build_level(
        name: str, keys: Keys, counts: DataFrame, model: LinearModel | None
    ) -> HierarchyLevel:
        keys = (*keys, "origin_date")
        is_known = col("date") <= col("origin_date")
        join_key = struct(*keys, "target_date").alias("day")
        actuals_df = counts.filter(~is_known).withColumnsRenamed(
            {"date": "target_date", "daily_new_cases": "actual"}
        )
        forecasts_df = _forecast_level(
            counts.filter(is_known), model, keys, horizons
        ).select("*", join_key)
        return HierarchyLevel(
            name,
            keys,
            forecasts_df.join(
                actuals_df.select(join_key, "actual").hint("merge"), "day", "left"
            ).drop("day"),
        )

    country_counts, country_model = prepare_counts_and_model(countries, COUNTRY_KEYS)
    world_counts = country_counts.groupBy("origin_date", "date").agg(
        F.sum("daily_new_cases").alias("daily_new_cases")
    )
    return [
        build_level(
            "location",
            LOCATION_KEYS,
            *prepare_counts_and_model(locations, LOCATION_KEYS),
        ),
        build_level("country", COUNTRY_KEYS, country_counts, country_model),
        build_level("world", (), world_counts, country_model),
    ]


def evaluate_reconciliation(reconciled_df: DataFrame) -> DataFrame:
    """Compare the errors of `build_historical_forecasts` before and after reconciliation, per level and horizon.

    ``forecasts`` counts the rows with a known actual. ``improved`` and ``worsened`` count those whose absolute
    error decreased or increased.
    """
    actual = col("actual")
    forecast_columns = ("base", "reconciled")
    error_reduction = round_for_comparison(
        F.abs(col("base") - actual) - F.abs(col("reconciled") - actual)
    )
    return (
        reconciled_df.dropna(subset="actual")
        .groupBy("level", "horizon")
        .agg(
            count("*").alias("forecasts"),
            count_if(error_reduction > 0).alias("improved"),
            count_if(error_reduction < 0).alias("worsened"),
            *(
                mean_absolute_error(actual, col(name)).alias(f"{name}_mae")
                for name in forecast_columns
            ),
            *(
                sqrt(mean_squared_error(actual, col(name))).alias(f"{name}_rmse")
                for name in forecast_columns
            ),
        )
    )


def reconcile(levels: Sequence[HierarchyLevel]) -> DataFrame:
    """Return all levels' rows with their ``level`` and ``reconciled`` forecast. Keys that a level lacks are null.

    Levels must be ordered finest first, each keyed by a subset of the previous level's keys, and base forecasts
    must be non-negative. Per horizon, the result minimizes the sum of ``(reconciled - base) ** 2 / base`` subject
    to every series equalling the sum of its children. A base of 0 stays 0, and no result is negative.

    A tree needs no matrix algebra. The bottom-up pass pools each series' base with the sum of its children's
    estimates. The top-down pass scales the children to match their parent's result. Both aggregate and join by
    parent, using map-side aggregation and salting so that no single task receives all of a country's locations.
    """
    finest, *coarser_levels = levels
    level_dfs = _reconcile_level(
        finest, finest.forecasts.withColumn("estimate", col("base")), 1, coarser_levels
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df.drop("series"), allowMissingColumns=True),
        level_dfs,
    )
    return combined_df.select("level", *finest.forecasts.columns, "reconciled")


def _forecast_level(
    recent_df: DataFrame, model: LinearModel | None, keys: Keys, horizons: Sequence[int]
) -> DataFrame:
    forecasts_df = forecast_from_recent_counts(
        recent_df, model, max(horizons), keys
    ).filter(col("horizon").isin(*horizons))
    return forecasts_df.withColumnRenamed("predicted", "base")


def _reconcile_level(
    level: HierarchyLevel,
    estimates_df: DataFrame,
    n_pooled: int,
    coarser_levels: Sequence[HierarchyLevel],
) -> list[DataFrame]:
    """Reconcile this level and all coarser ones, given an ``estimate`` pooled from ``n_pooled`` levels' bases."""
    estimates_df = materialize(
        estimates_df.withColumn("level", lit(level.name)), "estimates"
    )
    if not coarser_levels:
        return [estimates_df.withColumn("reconciled", col("estimate"))]

    parent_level = coarser_levels[0]
    base = col("base")
    child_sum = col("below")
    parent_key = struct(*parent_level.keys, "horizon")
    child_sums_df = estimates_df.groupBy(parent_key.alias("series")).agg(
        F.sum("estimate").alias("below")
    )
    # Inverse-variance weighted mean: the children's sum has variance child_sum / n_pooled, the base has variance base.
    pooled_estimate = zeroifnull(
        try_divide((n_pooled + 1) * child_sum * base, n_pooled * base + child_sum)
    )
    parents_df = parent_level.forecasts.withColumn("series", parent_key).join(
        child_sums_df.hint("merge"), "series", "left"
    )
    coarser_dfs = _reconcile_level(
        parent_level,
        parents_df.withColumn("estimate", pooled_estimate),
        n_pooled + 1,
        coarser_levels[1:],
    )

    factors_df = coarser_dfs[0].select(
        col("series").alias("parent"),
        try_divide("reconciled", child_sum).alias("factor"),
    )
    joined_df = SkewAwareLookup(factors_df, "parent").join_to(
        estimates_df.withColumn("parent", parent_key), struct(*level.keys), "left"
    )
    return [
        joined_df.withColumn("reconciled", col("estimate") * zeroifnull("factor")).drop(
            "parent"
        ),
        *coarser_dfs,
    ]
