"""Small input tables covering edge cases. All names, numbers and malformed records are synthetic."""

import datetime as dt
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_DATE = dt.date(2023, 12, 1)
NUM_DAYS = 110

COUNTRIES = [
    "Korvenia",
    "korvenia",
    " Korvenia",
    "Kor\N{NO-BREAK SPACE}venia\t",
    " ",
    "Isle, East",
    'Vessel "Tern"',
    "Île",
    "I\N{COMBINING CIRCUMFLEX ACCENT}le",
    "Ｚ-land",
    "𐌰-land",
    "two\nlines",
    "nan",
    "x" * 320,
    *(f"Plain {letter}" for letter in "ABCDEFGH"),
]
COORDINATES = [
    (10.0, 179.6),
    (10.2, -179.7),
    (10.4, -178.6),
    (89.7, 10.0),
    (89.8, -170.0),
    (0.0, 0.0),
    (0.0, 0.5),
    (91.0, 0.5),
    (math.nan, 3.0),
    (None, None),
    (45.0, 45.0),
    (46.3, 45.0),
    (47.7, 45.0),
]

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us")


def write_tables(
    folder: Path, seed: int = 1, days: int = NUM_DAYS, keep_rows: bool = True
) -> str:
    """Write all input tables, covering ``days`` days, to ``folder``. They are empty if ``keep_rows`` is false."""
    rng = random.Random(seed)
    tables = {
        "confirmed_wide": _generate_sheet(rng, days),
        "wide_csv_lines": _generate_csv_lines(rng, min(days, 40)),
        "case_reports": _reports(rng, days),
        "case_notices": _generate_notices(rng, days),
        **_generate_order_tables(rng, days),
    }
    for name, table in tables.items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def _locations() -> list[tuple[str | None, str | None]]:
    skewed_locations = [
        ("Korvenia", province)
        for province in ("", "North", "north", 'A "B", C', "cr\rlf", *"abcdefg")
    ]
    return [
        *((country, None) for country in COUNTRIES),
        *skewed_locations,
        ("Plain A", "North"),
        (None, "North"),
        ("", None),
    ]


def _generate_series(rng: random.Random, pattern_index: int, days: int) -> list[int]:
    peak_day = rng.randrange(days + 1)
    patterns = [
        lambda day: int(
            rng.uniform(0.7, 1.3) * 900 * math.exp(-(((day - peak_day) / 6) ** 2))
        )
        + rng.randrange(9),
        lambda day: int(15 * 1.06**day),
        lambda day: 0,
        lambda day: 10,
        lambda day: int(day % 7 == 3),
        lambda day: 5000 if day == peak_day else rng.randrange(20),
        lambda day: rng.randrange(-30, 40),
        lambda day: max(0, day - peak_day) ** 2,
        lambda day: int(12 * 1.05**day) + rng.randrange(4),
    ]
    return list(
        itertools.accumulate(
            patterns[pattern_index % len(patterns)](day) for day in range(days)
        )
    )


def _generate_sheet(rng: random.Random, days: int) -> pa.Table:
    """Generate a wide table with missing and unordered dates, duplicate rows, null counts and missing countries."""
    offsets = [day for day in range(days) if day not in (31, 32, 70, 101)]
    rng.shuffle(offsets)
    rows = []
    for index, (country, province) in enumerate(
        [*_locations(), ("Korvenia", "North"), ("korvenia", None)]
    ):
        totals = _generate_series(rng, index, days)
        cells = [
            None if index % 5 == 0 and rng.random() < 0.02 else totals[day]
            for day in offsets
        ]
        rows.append((province, country, *rng.choice(COORDINATES), *cells))
    rows += [rows[1], (None, "Blank", 1.0, 1.0, *[None] * len(offsets))]
    dates = [START_DATE + dt.timedelta(days=day) for day in offsets]
    date_columns = {f"d_{date.month}_{date.day}_{date:%y}": _WHOLE for date in dates}
    return _table(
        rows, province=_TEXT, country=_TEXT, lat=_REAL, lon=_REAL, **date_columns
    )


def _generate_csv_lines(rng: random.Random, days: int) -> pa.Table:
    """Generate four releases that add, drop and restate countries. The third has no loadable files."""
    countries = [country for country in COUNTRIES if "\n" not in country]
    totals = {
        country: _generate_series(rng, index, days + 6)
        for index, country in enumerate(countries)
    }
    rows = []
    for release_index in range(4):
        dates = [
            START_DATE + dt.timedelta(days=day)
            for day in range(days + 2 * release_index)
        ]
        plain_dates = [f"{d.month}/{d.day}/{d:%y}" for d in dates]
        padded_dates = [f'"{d:%m/%d/%y}"' for d in dates]
        counts_by_country = {}
        for index, country in enumerate(countries):
            if (index + release_index) % 7:
                surge = 4000 * ((index + release_index) % 5 == 0)
                counts = [
                    str(total + surge * (day > days - 3))
                    for day, total in enumerate(totals[country])
                ]
                counts_by_country['"' + country.replace('"', '""') + '"'] = counts[
                    : len(dates)
                ]
        header = ",".join(
            ["Province/State", "Country/Region", "Lat", "Long", *plain_dates]
        )
        count_fields = ",1" * len(dates)
        valid_line = f",Korvenia,n/a,{count_fields}"
        files = {
            1: [
                header,
                *(
                    ",".join(["", name, "1", "2", *counts])
                    for name, counts in counts_by_country.items()
                ),
            ],
            2: [
                ",".join([*padded_dates[:2:-1], "Country/Region"]),
                *[",".join(["7"] * len(dates[3:]) + ["Plain A"])] * 2,
            ],
            3: [header, *_make_malformed_lines(header, valid_line, count_fields)],
            4: ["Country/Region", "Nowhere", "", '""'],
            5: [header],
            6: [header + ",2/30/24", valid_line + ",1"],
            7: [header + ",01/05/99,1/5/99", valid_line + ",1,1"],
            8: [header.replace("Lat", "Long"), valid_line],
            9: ["\N{BYTE ORDER MARK}" + header, valid_line],
            10: [header + "\r", valid_line],
            11: [None, header, valid_line],
            12: [header.replace("Country/Region", "country/region"), valid_line],
            13: [header + ",", valid_line + ","],
        }
        for file_id, lines in files.items():
            if release_index != 2 or file_id > 5:
                release_date = dt.date(2024, 3, 4) + dt.timedelta(weeks=release_index)
                rows += [
                    (file_id, release_date, line_no, text)
                    for line_no, text in enumerate(lines, start=1)
                    if text is not None
                ]
    rng.shuffle(rows)
    return _table(
        rows, file_id=_WHOLE, release_date=_DAY, line_no=_WHOLE, line_text=_TEXT
    )


def _make_malformed_lines(header: str, valid_line: str, count_fields: str) -> list[str]:
    cells = [
        '"12"',
        '""',
        "",
        "-4",
        "007",
        "n/a",
        "37.5",
        '"1,204"',
        " 1",
        "+1",
        "-",
        "1" * 16,
        '"""1"',
    ]
    cells += ["\N{ARABIC-INDIC DIGIT THREE}", "1\N{LINE SEPARATOR}"]
    return [
        valid_line,
        valid_line,
        "",
        header,
        valid_line[:-2],
        valid_line + ",1",
        f",,,{count_fields}",
        f',"",,{count_fields}',
        f',"Open,,{count_fields}',
        f',In"side,,{count_fields}',
        f',"After"wards,,{count_fields}',
        f',"two\nlines",,{count_fields}',
        f"{valid_line}\n{valid_line}",
        f",back\\slash,,{count_fields}",
        *(valid_line[:-1] + cell for cell in cells),
        "",
    ]


def _make_timestamp(day: int, hours: float = 0) -> dt.datetime:
    return dt.datetime.combine(START_DATE, dt.time()) + dt.timedelta(
        days=day, hours=hours
    )


def _reports(rng: random.Random, days: int) -> pa.Table:
    """Generate late, revised, tied and duplicate reports for series that start late, end early or have long gaps."""
    reports = []
    for index, (country, province) in enumerate(_locations()):
        totals = _generate_series(rng, index, days)
        missing_days = [
            range(0),
            range(20, 95),
            range(60, days),
            range(days - 5),
            range(40),
            range(0),
            range(0),
        ][index % 7]
        for day in range(days):
            if day in missing_days or rng.random() < 0.1:
                continue
            delay_hours = rng.choice(
                [
                    0,
                    20,
                    20.5,
                    31.000123,
                    31,
                    20,
                    22,
                    21,
                    95.9999999,
                    96,
                    300,
                    2400 * (day < 9) + 20,
                ]
            )
            date = START_DATE + dt.timedelta(days=day)
            reports.append(
                (
                    country,
                    province,
                    date,
                    totals[day],
                    _make_timestamp(day, delay_hours),
                )
            )
            if rng.random() < 0.1:
                revised_at = _make_timestamp(
                    day, delay_hours + rng.choice([0, 0, 5, 700])
                )
                reports.append(
                    (
                        country,
                        province,
                        date,
                        totals[day] + rng.randrange(-9, 50),
                        revised_at,
                    )
                )
    reports += [
        ("Korvenia", None, None, 5, _make_timestamp(3)),
        ("Korvenia", None, START_DATE, None, _make_timestamp(3)),
        (
            "Korvenia",
            None,
            START_DATE + dt.timedelta(days=400),
            None,
            _make_timestamp(3),
        ),
        (
            "Korvenia",
            None,
            START_DATE + dt.timedelta(days=4),
            5,
            _make_timestamp(3, 23.999),
        ),
        ("Always late", None, START_DATE, 5, _make_timestamp(9)),
    ]
    ids = rng.sample(range(-len(reports), len(reports)), len(reports))
    rows = [
        (report_id, *report) for report_id, report in zip(ids, reports, strict=True)
    ]
    rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return _table(
        rows,
        report_id=_WHOLE,
        country=_TEXT,
        province=_TEXT,
        report_date=_DAY,
        confirmed=_WHOLE,
        published_at=_MOMENT,
    )


def _generate_notices(rng: random.Random, days: int) -> pa.Table:
    rows = []
    for notice_id in range(400):
        day = rng.randrange(days + 1)
        confirmed_at = rng.choice(
            [
                None,
                _make_timestamp(day),
                *[_make_timestamp(day, rng.uniform(0, 24))] * 6,
            ]
        )
        received_at = _make_timestamp(day, rng.choice([-5, 30, 95.999, 96, 800]))
        rows.append((notice_id, *rng.choice(_locations()), confirmed_at, received_at))
    rows += rng.choices(rows, k=60)
    return _table(
        rows,
        notice_id=_WHOLE,
        country=_TEXT,
        province=_TEXT,
        confirmed_at=_MOMENT,
        received_at=_MOMENT,
    )


def _generate_order_tables(rng: random.Random, days: int) -> dict[str, pa.Table]:
    def random_order_date() -> dt.datetime | None:
        return (
            None
            if rng.random() < 0.05
            else _make_timestamp(rng.randrange(days + 1), rng.uniform(0, 24))
        )

    orders = [
        (key, rng.choice([None, 1, 1, *range(40)]), random_order_date())
        for key in range(1500)
    ]
    orders.append((-1, 999, _make_timestamp(days + 30)))
    customers = [(key, None if key == 5 else key % 15) for key in range(35)]
    return {
        "orders": _table(
            orders, o_orderkey=_WHOLE, o_custkey=_WHOLE, o_orderdate=_MOMENT
        ),
        "customer": _table(customers, c_custkey=_WHOLE, c_nationkey=pa.int32()),
        "nation": _table(
            [(key, f"NATION_{key}") for key in range(13)],
            n_nationkey=pa.int32(),
            n_name=_TEXT,
        ),
    }
