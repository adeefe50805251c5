import numpy as np
import pandas as pd
import pytest

from casetide.keys import COUNTRY_KEYS, LOCATION_KEYS
from casetide.models.hierarchy import (
    HierarchyLevel,
    build_historical_forecasts,
    reconcile,
)
from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY
from casetide.operators.sheet import parse_date_columns, sheet_to_panel
from casetide.plans.forecasts.queries import (
    reconciled_forecast,
    reconciliation_backtest,
)
from casetide.session import create_small_dataframe
from casetide.sources.tables import read_sheet
from tests.builders import day, make_sheet, totals
from tests.compare import assert_rows_equal


def make_levels(spark, locations, countries, world):
    def make_level(name, keys, base_forecasts):
        schema = ", ".join(
            [*(f"{key} string" for key in keys), "horizon int", "base double"]
        )
        return HierarchyLevel(
            name,
            keys,
            create_small_dataframe(
                spark,
                [(*key, 7, float(base)) for key, base in base_forecasts.items()],
                schema,
            ),
        )

    countries, world = {(name,): base for name, base in countries.items()}, {(): world}
    return [
        make_level("location", LOCATION_KEYS, locations),
        make_level("country", COUNTRY_KEYS, countries),
        make_level("world", (), world),
    ]


def reference_reconciliation(pdf):
    """Return the aggregation constraint matrix and the reconciled forecasts.

    Projects the base forecasts onto the matrix's null space, using each base forecast as its own variance.
    """
    level, country, base = (
        pdf[column].to_numpy() for column in ("level", "country", "base")
    )
    constraints = [1.0 * (level == "world") - (level == "country")]
    constraints += [
        (country == name) * (1.0 * (level == "country") - (level == "location"))
        for name in set(country) - {None}
    ]
    constraints = np.array(constraints)
    return constraints, base - base * (
        constraints.T
        @ np.linalg.lstsq(
            (constraints * base) @ constraints.T, constraints @ base, rcond=1e-15
        )[0]
    )


def assert_matches_reference(pdf):
    constraints, expected = reference_reconciliation(pdf)
    np.testing.assert_allclose(pdf["reconciled"], expected, rtol=1e-7, atol=1e-6)
    np.testing.assert_allclose(constraints @ pdf["reconciled"], 0, atol=1e-6)
    assert (pdf["reconciled"] >= 0).all()


def reference_forecasts(train_counts, *histories):
    """Yield recursive forecasts 7 to 14 days ahead for each history. Arrays hold one series of daily counts per row."""

    def build_features(daily_counts, end):
        ma_7, ma_14 = (
            daily_counts[:, max(end - days, 0) : end].mean(axis=1) for days in (7, 14)
        )
        return np.stack(
            [daily_counts[:, end - 1], daily_counts[:, end - 7], ma_7, ma_14], axis=1
        )

    window_ends = range(8, train_counts.shape[1])
    weights = np.linalg.lstsq(
        np.vstack([build_features(train_counts, end) for end in window_ends]),
        train_counts[:, 8:].T.ravel(),
    )[0]
    for daily_counts in histories:
        for _ in range(14):
            daily_counts = np.column_stack(
                [
                    daily_counts,
                    (
                        build_features(daily_counts, daily_counts.shape[1]) @ weights
                    ).clip(min=0),
                ]
            )
        yield daily_counts[:, -8:]


@pytest.mark.parametrize(
    ("world", "broadcast_bytes"), [(5000, "1000000"), (70, "-1"), (0, "1000000")]
)
def test_reconciliation_matches_matrix_solution_with_zeros_and_skewed_country(
    spark, configure, world, broadcast_bytes
):
    configure({BROADCAST_BYTES_CONFIG_KEY: broadcast_bytes})
    locations = {("crowded", str(n)): n % 7 for n in range(300)} | {
        ("crowded", None): 4,
        ("single", None): 10,
    }
    locations |= {("no locations", "x"): 0, ("no total", "x"): 5, ("nothing", None): 0}
    countries = {
        "crowded": 1200,
        "single": 30,
        "no locations": 9,
        "no total": 0,
        "nothing": 0,
    }
    reconciled_pdf = reconcile(
        make_levels(spark, locations, countries, world)
    ).toPandas()
    assert len(reconciled_pdf) == len(locations) + len(countries) + 1
    assert_matches_reference(reconciled_pdf)


def test_coherent_forecasts_are_unchanged(spark):
    reconciled_pdf = reconcile(
        make_levels(
            spark, {("A", None): 1, ("A", "x"): 2, ("B", "x"): 4}, {"A": 3, "B": 4}, 7
        )
    ).toPandas()
    np.testing.assert_allclose(reconciled_pdf["reconciled"], reconciled_pdf["base"])


def test_query_forecasts_every_level_and_reconciles_each_horizon(spark, small_data):
    reconciled_pdf = reconciled_forecast(spark, small_data).toPandas()
    for _, horizon_pdf in reconciled_pdf.groupby("horizon"):
        assert_matches_reference(horizon_pdf)

    sheet = read_sheet(spark, small_data).where("country <> ''")
    date_columns = list(parse_date_columns(sheet))
    sheet_pdf = sheet.toPandas()
    locations, countries = (
        np.diff(
            sheet_pdf.groupby(list(keys), dropna=False)[date_columns]
            .sum()
            .to_numpy(float)
        ).clip(min=0)
        for keys in (LOCATION_KEYS, COUNTRY_KEYS)
    )
    world = countries.sum(axis=0, keepdims=True)
    expected = (
        *reference_forecasts(locations, locations),
        *reference_forecasts(countries, countries, world),
    )
    for level, base_forecasts in zip(
        ("location", "country", "world"), expected, strict=True
    ):
        level_pdf = reconciled_pdf[reconciled_pdf["level"] == level].sort_values(
            ["country", "province", "horizon"]
        )
        np.testing.assert_allclose(
            level_pdf["base"], base_forecasts.ravel(), rtol=1e-6, atol=1e-6
        )
        assert level_pdf["horizon"].tolist() == list(range(7, 15)) * len(base_forecasts)


def test_historical_forecasts_do_not_leak_future_data(spark):
    def build_forecasts(future_counts):
        series = {
            province: totals([n * n % period for n in range(40)] + future_counts)
            for province, period in ((None, 11), ("x", 13))
        }
        sheet = make_sheet(
            spark,
            [(province, "A", 1.0, 1.0, counts) for province, counts in series.items()],
        )
        return reconcile(
            build_historical_forecasts(
                sheet_to_panel(sheet, LOCATION_KEYS),
                sheet_to_panel(sheet),
                [day(30), day(40)],
            )
        )

    truncated_df = build_forecasts([])
    surge_df = build_forecasts([900] * 14)
    assert_rows_equal(truncated_df.drop("actual"), surge_df.drop("actual"))
    assert [df.dropna(subset="actual").count() for df in (truncated_df, surge_df)] == [
        4 * 4,
        4 * 16,
    ]


def test_backtest_matches_forecasting_and_reconciling_each_origin_independently(
    spark, small_data
):
    sheet = read_sheet(spark, small_data).where("country <> ''")
    date_columns = list(parse_date_columns(sheet))
    sheet_pdf = sheet.toPandas()
    level_totals = [
        sheet_pdf.groupby(list(keys), dropna=False)[date_columns].sum()
        for keys in (LOCATION_KEYS, COUNTRY_KEYS)
    ]
    locations, countries = (
        np.diff(totals_pdf.to_numpy(float)).clip(min=0) for totals_pdf in level_totals
    )
    world = countries.sum(axis=0, keepdims=True)
    country_names = [
        *level_totals[0].index.get_level_values("country"),
        *level_totals[1].index,
        None,
    ]
    levels = ["location"] * len(locations) + ["country"] * len(countries) + ["world"]

    error_pdfs = []
    for end in (-14, -28):
        location_forecasts = reference_forecasts(locations[:, :-28], locations[:, :end])
        base_forecasts = np.vstack(
            [
                *location_forecasts,
                *reference_forecasts(
                    countries[:, :-28], countries[:, :end], world[:, :end]
                ),
            ]
        )
        for horizon, base in enumerate(base_forecasts.T, start=7):
            actual = np.vstack([locations, countries, world])[:, end + horizon - 1]
            forecast_pdf = pd.DataFrame(
                {
                    "level": levels,
                    "country": country_names,
                    "horizon": horizon,
                    "base": base,
                }
            )
            error_pdfs.append(
                forecast_pdf.assign(
                    base=abs(base - actual),
                    reconciled=abs(reference_reconciliation(forecast_pdf)[1] - actual),
                )
            )
    errors = pd.concat(error_pdfs).groupby(["level", "horizon"])

    backtest_rows = reconciliation_backtest(spark, small_data, folds=2).collect()
    assert len(backtest_rows) == len(errors) == 24
    for row in backtest_rows:
        group_errors = errors.get_group((row.level, row.horizon))[
            ["base", "reconciled"]
        ]
        error_reductions = (group_errors["base"] - group_errors["reconciled"]).round(6)
        expected = (
            len(group_errors),
            sum(error_reductions > 0),
            sum(error_reductions < 0),
            *group_errors.mean(),
            *np.sqrt((group_errors**2).mean()),
        )
        assert row[2:] == pytest.approx(expected)
