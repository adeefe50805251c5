"""Space-time scan statistic: detect areas with significantly more recent cases than their history predicts.

Each occupied one-degree grid cell is the centre of a 3x3 zone. Under the null hypothesis, a zone's share of
recent cases equals the global share. Zones are scored by the Poisson log-likelihood ratio of observed to
expected cases (Neill et al., 2005). To correct for multiple testing across thousands of zones, each score is
compared with the maximum scores of Monte Carlo replicates simulated under the null (Kulldorff, 1997).

Waves, backlogs and batch reporting make real counts overdispersed relative to Poisson, so any large zone
appears significant. The overdispersed scan estimates each cell's dispersion factor from its history, divides
each zone's log-likelihood ratio by its dispersion (Wedderburn, 1974), and simulates counts with matching variance.
"""

import datetime as dt
import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    log1p,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from casetide.functions.geo import is_valid_coordinate
from casetide.functions.numeric import round_for_comparison
from casetide.keys import date_ordered_window
from casetide.operators.ordering import with_rank
from casetide.operators.sheet import filter_rows_with_country, sheet_to_panel
from casetide.session import register_pickle_by_value, get_shuffle_partitions
from casetide.storage.scratch import materialize

register_pickle_by_value(__name__)

CELL_KEYS = ("cell_lat", "cell_lon")

# Tile width in degrees. Zones in the same tile are simulated together because they share most of their cells.
_TILE_DEGREES = 16


@dataclass(frozen=True)
class ScanSettings:
    """Scan configuration: lookback ``periods`` in days, Monte Carlo ``replicates``, seed and variance model."""

    periods: tuple[int, ...] = (7, 14)
    replicates: int = 999
    seed: int = 42
    overdispersed: bool = False

    def __post_init__(self):
        if not self.periods or any(
            shorter >= longer
            for shorter, longer in itertools.pairwise((0, *self.periods))
        ):
            raise ValueError("The periods must be positive and rising")


DEFAULT_SCAN_SETTINGS = ScanSettings()


def build_cell_panel(sheet: DataFrame) -> DataFrame:
    """Sum the rows with valid coordinates by grid cell. `CELL_KEYS` identify a cell by its south-west corner."""
    geolocated = filter_rows_with_country(sheet).filter(
        is_valid_coordinate(col("lat"), col("lon"))
    )
    cells = geolocated.withColumns(
        {
            "lat": floor("lat").cast("int"),
            "lon": _wrap_longitude(floor("lon").cast("int")),
        }
    )
    return sheet_to_panel(cells, ["lat", "lon"]).toDF(*CELL_KEYS, "date", "confirmed")


def scan_cells(
    panel: DataFrame, scan_date: dt.date, settings: ScanSettings = DEFAULT_SCAN_SETTINGS
) -> DataFrame:
    """Detect and rank clusters in the output of `build_cell_panel`, ignoring rows after ``scan_date``.

    A candidate is a zone and lookback period, with its ``observed`` and ``expected`` cases. It is a cluster
    if its ``score`` is positive and it shares no cell with a higher-ranked candidate, even a discarded one.
    ``p_value`` is the fraction of replicates, counting the observed data as one, whose maximum score is at
    least the cluster's. An overdispersed scan also returns the zone's ``dispersion`` (variance-to-mean ratio).
    """
    cells = materialize(_aggregate_cell_cases(panel, scan_date, settings), "cell-cases")
    period_indices = range(len(settings.periods))
    sums = (
        zeroifnull(F.sum(cases))
        for cases in (col("total"), *(col("recent")[i] for i in period_indices))
    )
    global_total, *global_recent = cells.agg(*sums).first()
    zones = materialize(_build_zones(cells, period_indices), "zones")

    def build_candidate(i: int) -> Column:
        observed = col("recent")[i]
        expected = col("total") * (global_recent[i] / max(global_total, 1))
        # Use exact integer arithmetic so that rounding cannot create an excess when observed equals expected.
        has_excess = (
            observed.cast("decimal(19)") * global_total
            > col("total").cast("decimal(19)") * global_recent[i]
        )
        log_likelihood_ratio = observed * log1p((observed - expected) / expected) - (
            observed - expected
        )
        return struct(
            lit(settings.periods[i]).alias("days"),
            observed.alias("observed"),
            expected.alias("expected"),
            when(has_excess, log_likelihood_ratio / col("dispersion"))
            .otherwise(0.0)
            .alias("score"),
        )

    candidates = zones.select(
        *CELL_KEYS,
        "members",
        "dispersion",
        inline(array(*map(build_candidate, period_indices)))
    )
    sort_keys = [
        (-round_for_comparison(col("score"))).alias("weakness"),
        "days",
        *CELL_KEYS,
    ]
    clusters = with_rank(
        _filter_undominated(candidates, struct(*sort_keys)).filter(col("score") > 0),
        sort_keys,
    )

    max_scores = _simulate_max_scores(
        zones, np.array(global_recent) / max(global_total, 1), settings
    )
    with_max_scores = clusters.withColumn(
        "best",
        max_scores.agg(collect_list(round_for_comparison(col("score")))).scalar(),
    )
    n_exceedances = size(
        F.filter(
            "best", lambda simulated: simulated >= round_for_comparison(col("score"))
        )
    )
    p_value = ((1 + n_exceedances) / (1 + settings.replicates)).alias("p_value")
    metrics = [
        "days",
        "observed",
        "expected",
        "score",
        p_value,
        *(["dispersion"] if settings.overdispersed else []),
    ]
    return with_max_scores.select(*CELL_KEYS, col("rank").cast("int"), *metrics)


def _wrap_longitude(lon: Column) -> Column:
    return pmod(lon + 180, lit(360)) - 180


def _aggregate_cell_cases(
    panel: DataFrame, scan_date: dt.date, settings: ScanSettings
) -> DataFrame:
    """Sum each cell's daily increases overall (``total``) and per period (``recent``), and add its ``dispersion``."""
    delta = col("confirmed") - lag("confirmed").over(date_ordered_window(CELL_KEYS))
    daily = panel.filter(col("date") <= scan_date).select(
        *CELL_KEYS,
        datediff(lit(scan_date), "date").alias("age"),
        greatest(delta, lit(0)).alias("cases")
    )
    recent_sums = (
        F.sum(when(col("age") < days, col("cases")).otherwise(0))
        for days in settings.periods
    )
    aggs = F.sum("cases").alias("total"), array(*recent_sums).alias("recent")
    if not settings.overdispersed:
        return daily.groupBy(*CELL_KEYS).agg(*aggs).withColumn("dispersion", lit(1.0))
    daily = materialize(daily, "cell-days")
    cells = (
        daily.groupBy(*CELL_KEYS)
        .agg(*aggs)
        .join(_estimate_dispersions(daily, settings.periods), list(CELL_KEYS), "left")
    )
    return cells.withColumn("dispersion", greatest("dispersion", lit(1.0)))


def _estimate_dispersions(daily: DataFrame, periods: tuple[int, ...]) -> DataFrame:
    """Estimate each cell's dispersion as Pearson's chi-squared statistic per degree of freedom.

    The baseline is split into blocks the length of the shortest period. It ends before the longest period
    starts, so a current outbreak cannot inflate its own dispersion. As in the scan, expected counts follow the
    global trend. Cells with no baseline cases are omitted, and a baseline with a single block yields null.
    """
    baseline = daily.filter((col("age") >= periods[-1]) & (col("cases") > 0))
    block = floor((col("age") - periods[-1]) / periods[0]).alias("block")
    cell_blocks = baseline.groupBy(*CELL_KEYS, block).agg(
        F.sum("cases").cast("double").alias("cases")
    )
    global_blocks = cell_blocks.groupBy("block").agg(
        F.sum("cases").alias("world_cases")
    )
    n_blocks, global_total = global_blocks.agg(
        count("*"), zeroifnull(F.sum("world_cases"))
    ).first()
    cases, cell_total = col("cases"), F.sum("cases")
    chi_squared = (
        F.sum(cases * cases / col("world_cases")) * global_total / cell_total
        - cell_total
    )
    by_cell = cell_blocks.join(broadcast(global_blocks), "block").groupBy(*CELL_KEYS)
    return by_cell.agg(try_divide(chi_squared, lit(n_blocks - 1)).alias("dispersion"))


def _build_zones(cells: DataFrame, period_indices: range) -> DataFrame:
    """Aggregate the cases and occupied ``members`` around each occupied cell. Each cell is exploded to nine zones."""
    lat, lon = map(col, CELL_KEYS)
    variance = col("dispersion") * col("total")
    offsets = itertools.product((-1, 0, 1), repeat=2)
    centres = array(
        *(
            struct((lat + dlat).alias("lat"), _wrap_longitude(lon + dlon).alias("lon"))
            for dlat, dlon in offsets
        )
    )
    by_centre = cells.select("*", inline(centres)).groupBy("lat", "lon")
    zones = by_centre.agg(
        F.sum("total").alias("total"),
        array(*(F.sum(col("recent")[i]) for i in period_indices)).alias("recent"),
        coalesce(try_divide(F.sum(variance), F.sum("total")), lit(1.0)).alias(
            "dispersion"
        ),
        collect_list(struct(*CELL_KEYS, "total", "dispersion")).alias("members"),
        bool_or((lat == col("lat")) & (lon == col("lon"))).alias("is_occupied"),
    )
    return (
        zones.filter("is_occupied")
        .drop("is_occupied")
        .toDF(*CELL_KEYS, "total", "recent", "dispersion", "members")
    )


def _filter_undominated(candidates: DataFrame, sort_key: Column) -> DataFrame:
    """Keep candidates that rank first by ``sort_key`` in all of their cells, without a pairwise self-join."""
    output_cols = [name for name in candidates.columns if name != "members"]
    exploded = candidates.select(
        *output_cols, sort_key.alias("order"), explode("members").alias("member")
    )
    flagged = exploded.withColumn(
        "is_first", col("order") == F.min("order").over(Window.partitionBy("member"))
    )
    return (
        flagged.groupBy(*output_cols)
        .agg(bool_and("is_first").alias("is_first"))
        .filter("is_first")
        .select(*output_cols)
    )


def _simulate_max_scores(
    zones: DataFrame, shares: np.ndarray, settings: ScanSettings
) -> DataFrame:
    """Simulate the maximum ``score`` of each ``replicate``, given each period's share of all cases.

    Each cell's RNG is seeded by its coordinates, so all zones and tasks generate the same samples for it and
    samples never need to be shuffled. Counts are Poisson, or gamma-Poisson (negative binomial) for overdispersed
    cells. Sums of such counts stay in the same family, so they are sampled per period rather than per day.
    """
    replicates = settings.replicates
    seed = settings.seed

    def simulate_tile(tile: pa.Table) -> pa.Table:
        @functools.cache
        def sample_cell_counts(
            cell_lat: int, cell_lon: int, total: int, dispersion: float
        ) -> np.ndarray:
            rng = np.random.default_rng([seed, cell_lat + 90, cell_lon + 180])
            means = total * np.diff(shares, prepend=0)
            shape = (replicates, len(shares))
            if dispersion > 1:
                means = rng.gamma(means / (dispersion - 1), dispersion - 1, shape)
            return rng.poisson(means, shape).cumsum(axis=1)

        max_scores = np.zeros(replicates)
        for members, dispersion in zip(
            tile["members"].to_pylist(), tile["dispersion"].to_pylist(), strict=True
        ):
            expected = sum(member["total"] for member in members) * shares
            excess = (
                sum(sample_cell_counts(**member) for member in members) - expected
            ).clip(min=0)
            scores = (expected + excess) * np.log1p(
                excess / np.where(expected > 0, expected, 1)
            ) - excess
            max_scores = np.maximum(max_scores, scores.max(axis=1) / dispersion)
        return pa.table({"replicate": np.arange(replicates), "score": max_scores})

    tile_coords = (floor(col(name) / _TILE_DEGREES) for name in CELL_KEYS)
    tiled = zones.select(xxhash64(*tile_coords).alias("tile"), "members", "dispersion")
    # An explicit partition count stops AQE from coalescing partitions that are small but slow to simulate.
    by_tile = tiled.repartition(
        get_shuffle_partitions(zones.sparkSession), "tile"
    ).groupBy("tile")
    tile_scores = by_tile.applyInArrow(simulate_tile, "replicate bigint, score double")
    return tile_scores.groupBy("replicate").agg(F.max("score").alias("score"))
