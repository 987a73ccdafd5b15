"""Generate a small test archive of synthetic, deliberately corrupted edge-case rows.

Values are sampled from short lists so that ties, duplicates and near-duplicates are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyway.schemas import (
    AUTHORITY,
    COUNT_COLUMNS,
    ROAD_COLUMNS,
    TOTAL_COMPONENTS,
    TOTAL_COLUMNS,
    VEHICLE_COLUMNS,
)
from tallyway.sources.archive import ARCHIVE_TABLES
from tests.rows import to_arrow_table, count, to_csv_line, report, make_revision

# U+FFFD sorts before U+1F6A7 by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x1",
    "X1 ",
    "é",
    "e\u0301",
    "\ufffd",
    "\U0001f6a7",
    "null",
    "#1",
    "\\N",
]
EDGE_CASE_TEXTS += ["a,b", 'say "hi"', '"', "back\\", '\\"', "\ttab", "w" * 5000]
MULTILINE_TEXTS = ["two\nlines", "cr\r\nlf", "cr\ronly", "\r"]

# Year boundaries, US and European DST transitions, a leap day and the Unix epoch.
DAYS = [
    datetime.fromisoformat(day)
    for day in """1969-12-31 1970-01-01 2020-02-29 2021-03-14 2021-03-28 2021-11-07 2021-12-30
    2021-12-31 2022-01-01 2022-03-14 2022-12-31 2023-01-01 2023-01-02 2023-03-14""".split()
]
DAY_WITHOUT_REPORTS = datetime(2022, 7, 1)
AUTHORITY_CODES = ["Z1", "Z2", "Z3", "Z4"]
ROADS = [
    ("X1", "TM", "Major", "P1", "P2"),
    ("P1", "PA", "Major", "X1", "P3"),
    ("P3", "PA", "Major", "P1", "P4"),
    ("P3", "TA", "Major", "P4", "P4"),
    ("P4", "PA", "Major", "P3", "Old mill"),
    ("S1", "MB", "Minor", "S2", "S1"),
    ("S2", "MB", "Minor", "S1", None),
    ("Unnumbered", "MU", "Minor", None, None),
]
DESCRIPTIONS = (
    ["Rain"] * 3 + ["Dry"] * 2 + ["rain", "Fog", "", " Dry  ", "Dry\t", "Hail\t"]
)
DESCRIPTIONS += [
    "\u00a0Fog",
    "Fog: thick",
    "Sleet: Rain",
    "Snow::",
    "\ufffd",
    "\U0001f6a7",
    'a,"b',
]

EDGE_CASE_VALUES = {
    "direction_of_travel": [None, "", "n", "N ", "E"],
    "year": [None, 0, 2020],
    "count_date": [
        None,
        DAYS[7].replace(hour=5),
        DAYS[8] + timedelta(seconds=1861.000007),
    ],
    "hour": [None, -1, 24, 25, -30, 1000],
    AUTHORITY: [None, "", "z1", "Z9", *AUTHORITY_CODES],
    **dict.fromkeys(ROAD_COLUMNS, EDGE_CASE_TEXTS + MULTILINE_TEXTS),
    **dict.fromkeys(
        ("easting", "northing"), [None, "n/a", "-5", "007", "999999999", "1234567890"]
    ),
    "link_length_km": [None, "n/a", "1,5", "0", "2.", " 3", "1e2", "0.25"],
    **dict.fromkeys(
        (*VEHICLE_COLUMNS, *TOTAL_COLUMNS), [None, -1, 0, 2**31 - 1, -(2**31)]
    ),
}

MALFORMED_LINES = [
    "",
    ":",
    ":::",
    " " * 8,
    "no colon at all",
    "a b c d Z1 f 01/01/2022 h",
]
MALFORMED_LINES += [
    f"a b c d {code} f {day} h {time}{suffix}"
    for code, day, time, suffix in [
        ("", "01/01/2022", "00:10", " : Empty code"),
        (" Z1", "01/01/2022", "00:10", " : Shifted"),
        ("Z1", "29/02/2021", "00:10", " : Dry"),
        ("Z1", "1/1/2022", "00:10", " : Dry"),
        ("Z1", "01/13/2022", "00:10", " : Dry"),
        ("Z1", "\u0660\u0661/01/2022", "00:10", " : Dry"),
        ("Z1", "01/01/2022", "24:00", " : Dry"),
        ("Z1", "01/01/2022", "8:05", " : Dry"),
        ("Z1", "01/01/2022", "08:05", ": Dry"),
        ("Z1", "01/01/2022", "08:05\u2028", " : Dry"),
        ("Z1", "01/01/2022", "08:05", ""),
        ("Z1", "01/01/2022", "08:05", " without another colon"),
        ("Z:1", "01/01/2022", "08:05", ""),
    ]
]

AUTHORITIES = [
    ("Z1", "1", "Ashmere", "R1"),
    ("Z1", "1", "Ashmere", "R1"),
    ("Z1", None, 'Ashmere, "Upper" ', "R1"),
    ("Z2", "2", "", "R2"),
    ("Z2", "2", "Bré\nfield", "R1"),
    ("Z3", "03", None, None),
    ("Z4", "4", "Dunholt", "R1"),
    ("#5", "5", "Elmsby", "R3"),
    ("", "6", "Fenwick", "r1"),
]
REGIONS = [
    ("1", "North", "R1"),
    ("1", "North", "R1"),
    ("2", "East", "R2"),
    ("3", None, "R3"),
]
REGIONS += [("4", "Nowhere", None)]


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    counts = _counts(rng)
    weather_lines = _generate_weather_lines(rng, 700)
    tables = {
        "traffic_counts": counts,
        "weather_lines": weather_lines,
        "late_weather_lines": _generate_weather_lines(rng, 80)
        + rng.sample(weather_lines, 20),
        "local_authorities": AUTHORITIES,
        "traffic_regions": REGIONS,
        "count_revisions": _generate_revisions(rng, counts),
        "count_file_lines": _generate_file_lines(rng, counts),
        "permanent_counts": _generate_permanent_counts(rng),
    }
    write_archive(output_dir, tables)


def write_archive(output_dir: Path, tables: dict[str, list]) -> None:
    """Write every archive table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in ARCHIVE_TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )


def _corrupt_row(rng: random.Random, row: dict, probability: float) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < probability
    }


def _counts(rng: random.Random) -> list[dict]:
    rows = []
    for point_id in [*range(-1, 13), 2**63 - 1]:
        base_row = count(
            AUTHORITY_CODES[point_id % len(AUTHORITY_CODES)],
            count_point_id=point_id,
            easting=str(rng.randrange(4) * 1200),
            northing=str(rng.randrange(3) * 1600),
            **dict(
                zip(
                    ROAD_COLUMNS, rng.choice(ROADS) if point_id > 7 else ROADS[point_id]
                )
            ),
        )
        for day in rng.sample([*DAYS, DAY_WITHOUT_REPORTS], 5):
            for direction in "NS":
                for hour in range(24) if point_id % 5 == 0 else range(7, 19):
                    time_fields = {"year": day.year, "count_date": day, "hour": hour}
                    rows.append(
                        base_row
                        | time_fields
                        | _generate_vehicle_counts(rng)
                        | {"direction_of_travel": direction}
                    )
    rows = [_corrupt_row(rng, row, 0.015) for row in rows]
    rows += [_corrupt_row(rng, row, 0.15) for row in rng.choices(rows, k=300)]
    rows += (
        rng.choices(rows, k=100)
        + [dict.fromkeys(COUNT_COLUMNS) | {"count_point_id": 99}] * 2
    )
    rng.shuffle(rows)
    return rows


def _generate_permanent_counts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "count_point_id": point_id,
            "count_date": datetime(2021, 1, 1) + timedelta(days=day),
        }
        | {"hours_recorded": rng.choice([24] * 9 + [None, 7])}
        | _generate_vehicle_counts(rng)
        for point_id in (0, 1, 50)
        for day in range(400)
    ]
    return [_corrupt_row(rng, row, 0.02) for row in rows + rng.choices(rows, k=100)]


def _generate_vehicle_counts(rng: random.Random) -> dict[str, int]:
    values = dict.fromkeys(VEHICLE_COLUMNS, 0) | {
        "pedal_cycles": rng.randrange(2),
        "cars_and_taxis": rng.choice([0, 20, 20, 20, 21, 23, 400]),
        "hgvs_5_articulated_axle": int(rng.random() < 0.2),
    }
    return values | {
        total: sum(map(values.get, components))
        for total, components in TOTAL_COMPONENTS.items()
    }


def _generate_weather_lines(rng: random.Random, num_reports: int) -> list[str]:
    lines = [
        report(
            rng.choice(DAYS) + timedelta(hours=rng.randrange(-24, 48), minutes=minutes),
            rng.choice(DESCRIPTIONS),
            *rng.choices(["Z1", "Z2", "Z3", "z1"], [20, 3, 1, 1]),
        )
        for minutes in rng.choices([0, 0, 30, 1, -1], k=num_reports)
    ]
    lines += (
        rng.choices(lines, k=num_reports // 10) + MALFORMED_LINES + MALFORMED_LINES[:3]
    )
    rng.shuffle(lines)
    return lines


def _generate_revisions(rng: random.Random, counts: list[dict]) -> list[dict]:
    target_rows = (
        rng.sample(counts, 120)
        + [row for row in counts if row["count_date"] is None][:8]
    )
    rows = []
    for revision_id in rng.sample(range(1000), 300):
        withdrawn = rng.random() < 0.25
        row = _corrupt_row(
            rng, rng.choice(target_rows) | _generate_vehicle_counts(rng), 0.04
        )
        if withdrawn:
            row |= dict.fromkeys((*VEHICLE_COLUMNS, *TOTAL_COLUMNS))
        rows.append(make_revision(revision_id, rng.randint(1, 3), withdrawn, **row))
    return rows + rng.choices(rows, k=30)


def _generate_file_lines(rng: random.Random, counts: list[dict]) -> list[tuple]:
    header = to_csv_line(COUNT_COLUMNS)
    valid_line = to_csv_line(count().values())
    cast_edge_cases = {
        "count_point_id": [2**63, -(2**63), "+7", "x"],
        "hour": [2**31, "1.0", " 8", "eight", "-", ""],
        "count_date": [
            "2021-02-30",
            "2021-06-15",
            "2021-6-5",
            "2021-06-15T08:00:00",
            "15/06/2021",
        ],
        "all_hgvs": ["1e3", "007"],
    }
    edge_case_lines = [
        "",
        " ",
        header,
        f"{valid_line},",
        valid_line[2:],
        valid_line.replace(",", ";"),
        "," * 29,
    ]
    edge_case_lines += [
        valid_line.replace("X1", '"X1'),
        valid_line.replace("1000", '"1000"'),
    ]
    edge_case_lines += [
        to_csv_line(count(**{name: v}).values())
        for name in cast_edge_cases
        for v in cast_edge_cases[name]
    ]

    rows = []
    for file_name in [
        "mainData.csv",
        "mainData 2+%é.csv",
        "maindata3.csv",
        "mainData4.csv.bak",
        "7",
    ]:
        lines = [to_csv_line(row.values()) for row in rng.sample(counts, 150)]
        lines = [line for line in lines if "\n" not in line and "\r" not in line]
        lines += edge_case_lines if "2" in file_name else []
        rng.shuffle(lines)
        rows += [
            (file_name, line_number, line)
            for line_number, line in enumerate([header, *lines], 1)
        ]
    rows += [
        ("mainData_headless.csv", 2, valid_line),
        ("mainData_header_only.csv", 1, valid_line),
    ]
    rng.shuffle(rows)
    return rows
