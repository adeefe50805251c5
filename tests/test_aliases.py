"""Tests for country alias resolution. All names, misspellings and coordinates are synthetic test data."""

import random

import pytest

from casetide.operators.aliases import build_alias_table, with_canonical_names
from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY
from casetide.operators.sheet import sheet_to_panel
from casetide.plans.panels.queries import country_alias_merge
from casetide.session import create_small_dataframe
from casetide.storage.table import Table
from tests.builders import moment, make_reports, make_sheet, collect_sorted
from tests.compare import assert_rows_equal, expected


def test_names_one_edit_apart_merge_only_for_nearby_locations(spark):
    locations = [
        *[("Marnia", 10, 179.9)] * 2,
        ("Marnia*", 10, -179.5),
        (" mar nia*", 50, 50),
        ("Marnja*", 51, 50),
        ("Karnia", 10, 170),
        ("Marina", 10, 179.9),
        ("Marnía", None, None),
        ("Straße", 0, 0),
        ("STRASSE\N{NO-BREAK SPACE}", 80, 0),
        ("Strasze", 0, 0),
        (" ", 30, 30),
        ("𐌰", 30, 31),
    ]
    aliases = build_alias_table(
        make_sheet(spark, [(None, *location, [0, 1]) for location in locations])
    )
    assert sorted(
        collect_sorted(
            aliases, "canonical_country", "country", "spellings", "merged_confirmed"
        )
    ) == [
        (" ", " ", 2, 2),
        (" ", "𐌰", 2, 2),
        ("Karnia", "Karnia", 1, 1),
        ("Marina", "Marina", 1, 1),
        *(
            ("Marnia", name, 4, 5)
            for name in (" mar nia*", "Marnia", "Marnia*", "Marnja*")
        ),
        ("Marnía", "Marnía", 1, 1),
        *(
            ("STRASSE\N{NO-BREAK SPACE}", name, 2, 2)
            for name in ("STRASSE\N{NO-BREAK SPACE}", "Straße")
        ),
        ("Strasze", "Strasze", 1, 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_merging_many_similar_names_matches_reference_and_preserves_totals(
    spark, tmp_path, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_CONFIG_KEY: broadcast_bytes})
    rng = random.Random(6)
    names = [
        "".join(rng.choices("abcdeÉ ", k=rng.randint(2, 4))) for _ in range(200)
    ] + ["abc"] * 100
    rows = [
        (
            None,
            name,
            rng.uniform(40, 60),
            rng.uniform(0, 40),
            [rng.randrange(9), None, 20],
        )
        for name in names
    ]
    sheet = make_sheet(spark, rows)
    sheet.toPandas().astype({"d_1_23_20": "Int64"}).to_parquet(
        tmp_path / "confirmed_wide.parquet"
    )
    aliases = country_alias_merge(spark, str(tmp_path), f"{tmp_path}/merged")
    assert_rows_equal(aliases, expected(str(tmp_path), "country_alias_merge"))
    assert len(set(collect_sorted(aliases, "spellings"))) > 4

    merged = Table(spark, f"{tmp_path}/merged/panel").read()
    assert set(collect_sorted(merged, "country")) == set(
        collect_sorted(aliases, "canonical_country")
    )
    assert collect_sorted(merged.groupBy("date").sum()) == collect_sorted(
        sheet_to_panel(sheet).groupBy("date").sum()
    )


def test_alias_table_applies_canonical_names_to_reports(spark):
    aliases = create_small_dataframe(
        spark, [("a", "A"), ("A", "A")], "country string, canonical_country string"
    )
    reports = make_reports(
        spark, [(name, None, 0, 1, moment(0)) for name in ("a", "A", "b", None)]
    )
    renamed = with_canonical_names(reports, aliases)
    assert renamed.columns == reports.columns
    assert collect_sorted(renamed, "report_id", "country") == [
        (0, "A"),
        (1, "A"),
        (2, "b"),
        (3, None),
    ]
