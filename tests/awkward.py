"""A small synthetic network covering the edge cases that the jobs must handle."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gaugespark import settings
from gaugespark.sources.schemas import SCHEMAS

# Thresholds low enough for this small dataset to exercise the hot-key and large-table code paths.
TINY_LIMITS = {
    settings.BLOCK_ROWS.key: 40,
    settings.ARRAY_ROWS.key: 300,
    settings.BROADCAST_ROWS.key: 1,
    settings.PUSHDOWN_KEYS.key: 1,
    settings.SALT_BUCKETS.key: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

NAN, INF = math.nan, math.inf
EXTRA_COLUMNS = {"objects": ["notes"], "points": ["unit"]}

SITES = [
    (1, "River A", " 70105\t"),
    (2, "L37/0024 bore", None),
    (3, "m35/0002 near M35/0003", "\u00a0080001\n"),
    (4, "River A, old site", "70105"),
    (5, "M35/0001 bore", " \u3000"),
    (6, None, "123A"),
    (7, "Bore K38/0005", None),
    (8, "Repeater", "RPT"),
    (9, "L37/0024 twin", "555"),
    (10, " L37/0099 padded", "٣"),
    (-11, "ō1/2 Ōhau", "0"),
    *((20 + link, f"Moved {link}", str(900 + link * 7 % 12)) for link in range(12)),
]

OBJECTS = [
    (101, 1, 12, "Flow", None, 1, 'first line\r\nsecond, "quoted"'),
    (102, 1, 11, "Water Level", "", 4, None),
    (103, 1, 13, "RAINFALL", " ", None, ""),
    (104, 2, 14, "water level", None, 1, "x" * 40_000),
    (105, 3, 13, "Rainfall", None, 1, None),
    (106, 3, 12, "FLOW", "R1 ", 2, None),
    (107, 4, 12, "Flow", None, 1, None),
    (108, 6, 15, "Rainfall Depth", None, None, None),
    (109, 6, 12, "flow", "\t", None, "left without a point"),
    (110, 8, 12, "Flow", " X9 ", 1, None),
    (111, 8, None, None, "X9", 2, None),
    (112, None, 20, "Wind Speed", "007", 1, None),
    (113, 99, 23, "Battery Voltage", "X8", 1, None),
    (114, 99, 23, "Battery  Voltage\u00a0", None, 2, None),
    (115, 9, 77, ' Débit, "rated"\r\nleft\\ ', "#1\r", 1, None),
    (116, 9, 11, "", None, 2, None),
    (117, 5, 14, "Water Level", None, 1, None),
    (118, None, 12, "Flow", "007", 1, None),
    (119, 6, 12, "FLOW", None, 7, "also left without a point"),
    (120, 20, 13, "rainfall", None, 2, None),
    (121, 21, 13, "rainfall", None, 2, None),
    *(
        (200 + link, 20 + link, 24, "Gate", str(900 + (link + 1) * 7 % 12), 1, None)
        for link in range(11)
    ),
]

POINTS = [
    (1, 101, "main", "m³/s"),
    (2, 102, "staff", "m"),
    (3, 103, None, "mm"),
    (4, 104, "bore", None),
    (5, 105, "gauge", "mm"),
    (6, 106, "main", "m³/s"),
    (7, 107, "main", "m³/s"),
    (8, 108, "depth", "mm"),
    (9, 110, "main", ""),
    (10, 110, "backup", ""),
    (11, 111, "nameless", None),
    (12, 112, "mast", "m/s"),
    (13, 113, "supply", "V"),
    (14, 114, "supply", "V"),
    (15, 115, "odd", None),
    (16, 116, "blank", None),
    (17, 117, "never used", "m"),
    (18, None, "loose", None),
    (19, 211, "of a deleted object", None),
    (20, 102, "second staff", "m"),
    (21, 118, "no site", None),
    (22, 110, "never used", None),
    (30, 120, "closed", "mm"),
    (31, 121, "closed", "mm"),
]

OBJECT_VARIANTS = [
    (11, "Stage sensor"),
    (12, "Discharge meter"),
    (13, "Tipping bucket"),
    (14, None),
    (23, "Power"),
]

ADD_REQUESTS = [
    (1, "70105", 1, "Flow Adjusted"),
    (2, "70105", 2, "FLOW ADJUSTED"),
    (3, "70105", 1, "water level"),
    (4, "70105", 4, "Stage"),
    (5, " 70105", 1, "Stage"),
    (6, None, 1, "Stage"),
    (7, "70105", None, "Stage"),
    (8, "70105", 1, None),
    (9, "123A", 8, "Flow"),
    (10, "123A", 8, "Snow"),
    (11, "M35/0002", 5, "Rain Checked"),
    (12, "080001", 5, "rain checked"),
    (13, "080001", 5, "Flow"),
    (14, "007", 12, "Gust"),
    (15, "X8", 13, ""),
    (16, "70105", 23, "From a point that does not exist yet"),
    (17, "70105", 2**63 - 1, "From a mistyped point"),
    (18, "X9", 22, "Empty"),
    (19, "L37/0024", 4, "Niveau révisé "),
    *((i * 2**40 - 5, "70105", 1, f"Flow {i}") for i in range(12)),
]

READ_REQUESTS = [
    (1, None, None, None, None, None, None, None, None, None),
    (
        2,
        ["FLOW", None, "flow", "unknown"],
        None,
        "2023-07-01",
        "2023-07-03",
        "T",
        7,
        9,
        None,
        False,
    ),
    (
        3,
        None,
        ["70105", "70105", None, " X9", "r1"],
        "2023-09-23",
        "2023-09-25",
        "H",
        5,
        0,
        2,
        False,
    ),
    (4, [], None, None, None, "D", 1, 3, None, True),
    (5, None, [], None, None, "D", 1, 3, None, True),
    (
        6,
        ["Rainfall", "flow"],
        ["70105", "080001", "M35/0002", "R1"],
        None,
        "2023-12-31",
        "W",
        2,
        1,
        1,
        True,
    ),
    (7, None, ["X9"], None, None, "M", 5, 2, None, True),
    (
        8,
        None,
        ["555", "#1", "007", "L37/0024"],
        "2023-01-01",
        None,
        "Q",
        1,
        5,
        -1,
        True,
    ),
    (9, ["flow"], ["70105"], "2023-07-02", "2023-07-02", "min", 1, 3, None, True),
    (10, ["flow"], ["70105"], "2023-07-05", "2023-07-02", "A", 1, 3, None, None),
    (11, None, ["X8", "007"], "2023-07-01", "2024-01-01", "Y", 3, 4, None, True),
    (12, None, None, "2023-02-29", None, "d", 0, 10, None, None),
    (13, None, None, None, "2023-7-1", None, None, None, None, None),
    (14, None, None, "2023-07-01\n", "", None, None, None, None, None),
    (15, None, None, None, None, " D", 0, None, None, None),
    (16, None, None, None, None, "H", -1, -1, None, True),
    (17, None, None, None, None, "H", 1, 10, None, None),
    (18, ["water level"], None, "0001-01-01", "9999-12-31", "H", 36, 3, 40, False),
]

# Handwritten upload lines, most of them deliberately malformed.
CSV_LINES = [
    "ext_site_id,mtype,ts,value",
    '"ext_site_id",mtype,ts,value',
    "70105,FLOW,2023-07-01,1.5",
    '"70105","Flow","2023-07-01 00:00:00","-2.5e0"',
    "70105,flow,2023-07-02 00:00:00,",
    '70105,flow,2023-09-24 02:30:01,""',
    "70105,flow,2025-01-01 23:59:59,+0.0000000015",
    "080001,Rainfall,2023-07-04 01:00:00,3",
    "M35/0002,rainfall,2023-07-04 01:00:00,4",
    "80001,Rainfall,2023-07-04,1",
    "X9,flow,2023-07-04,1",
    '"#1"," Débit, ""rated""\r\nleft\\ ",2023-07-04,1E3',
    None,
    "",
    "70105,flow,2023-07-01",
    "70105,flow,2023-07-01,1,checked",
    ",flow,2023-07-01,1",
    '70105,"",2023-07-01,1',
    '70105,fl"ow,2023-07-01,1',
    '"70105,flow,2023-07-01,1',
    '"70105"x,flow,2023-07-01,1',
    '70105,"' + '""' * 20_000 + '",2023-07-01,1',
    "70105,flow,2023-02-30,1",
    "70105,flow,2023-07-01 24:00:00,1",
    "70105,flow,2023-07-01T01:00:00,1",
    "70105,flow, 2023-07-01,x",
    *(
        f"70105,flow,2023-07-01,{value}"
        for value in ("NaN", "1e999", ".5", "1.", "1 ", "1\n", "1d", '"1,5"', "١")
    ),
]

STATIONS = [
    (1, -43.5, 30.0),
    (2, 78.9, 8.0),
    (3, None, 100.0),
    (4, 0.0, None),
    (6, -36.0, 5.0),
]

# Sites 1 and 3 are exactly 25 km apart, and site 1 lies on a grid node.
SITE_LOCATIONS = [
    (1, 0, 5_000),
    (3, -15_000, -15_000),
    (20, -1, 29_999),
    (21, 7, None),
    (98, 1, 1),
]

# A clockwise ring with duplicate vertices, a box on grid cell boundaries, an unknown site's polygon, and invalid ones.
OUTLINES = {
    1: [
        (-4_000, 1_000),
        (-3_100, 12_345),
        (-3_100, 12_345),
        (0, 6_000),
        (31_000, 9_999),
        (900, -777),
        (-4_000, 1_000),
    ],
    3: [(-17_500, -17_500), (-7_500, -17_500), (-7_500, -12_500), (-17_500, -12_500)],
    98: [(0, 0), (2_501, 0), (0, 3_000)],
    2: None,
    4: [],
    5: [(0, 0), (9_000, 9_000), (9_000, 0), (0, 7_000)],
    6: [(0, 0), (9_000, None), (9_000, 0)],
    8: [(0, 0), (9_000, 0), (0, 0)],
}


def _generate_record(
    point_id: int,
    start: str,
    step_minutes: float,
    num_rows: int,
    mean: float,
    stddev: float,
) -> Iterator[tuple]:
    """Generate a logger time series with outages, flatlines, spikes, fault codes, invalid values and duplicates."""
    rng = random.Random(point_id)
    ts = dt.datetime.fromisoformat(start)
    value = mean
    for i in range(num_rows):
        if not 40 <= i % 97 < 40 + 11 + i // 97 * 9:
            value = (
                round(mean + stddev * rng.gauss(0, 1), 3)
                if mean
                else max(0, rng.randint(-6, 3)) * 0.1
            )
        anomalies = [
            None,
            NAN,
            INF,
            -INF,
            -9999.0,
            value + 90 * stddev,
            value + 0.0000005,
            -0.0,
        ]
        yield point_id, ts, rng.choice(anomalies) if rng.random() < 0.05 else value
        if rng.random() < 0.05:
            yield point_id, ts, rng.choice([value, value, None, value - 1])
        ts += dt.timedelta(
            minutes=step_minutes
            * (rng.choice([3, 4, 60]) if rng.random() < 0.02 else 1)
        )


def _generate_samples() -> list[tuple]:
    parse_ts = dt.datetime.fromisoformat
    short_series_ids = (7, 8, 11, 14, 15, 16, 18, 19, 20, 21, 24)
    return [
        *_generate_record(1, "2023-06-29", 7.3001, 500, 4.0, 0.5),
        *_generate_record(1, "2023-09-23", 30, 400, 2.0, 0.1),
        *_generate_record(2, "2023-06-30", 60, 150, 1.2, 0.05),
        *_generate_record(3, "2023-12-28", 30, 400, 0, 1),
        *_generate_record(3, "2023-09-20", 360, 90, 0, 1),
        *_generate_record(4, "2022-11-01", 2880, 120, -31.0, 0.2),
        *_generate_record(5, "2023-07-01", 60, 200, 0, 1),
        *_generate_record(6, "2023-05-20", 720, 300, 1_234_567.0, 900.0),
        *_generate_record(9, "2023-09-23 20:00", 2, 300, 3.0, 0.2),
        *_generate_record(10, "2023-09-23 20:00", 5, 150, 3.1, 0.2),
        *(
            row
            for point_id in short_series_ids
            for row in _generate_record(point_id, "2023-06-30", 480, 12, 5, 1)
        ),
        (1, parse_ts("2023-07-01"), 1.0005),
        (1, parse_ts("2023-07-02"), 8.0),
        (1, parse_ts("2023-07-02 00:00:00.000001"), 9.0),
        (1, parse_ts("2024-01-01"), 2.0),
        (1, parse_ts("2024-01-01 00:30"), 3.0),
        *(
            (
                8,
                parse_ts("2023-09-23") + dt.timedelta(hours=5 * step),
                step // 3 * 7.5 % 100,
            )
            for step in range(150)
        ),
        (8, parse_ts("2023-09-30 01:00"), 900.0),
        (8, parse_ts("1899-12-31 23:59:59.5"), -1.0005),
        (12, parse_ts("2023-06-01"), 3.0005),
        (12, parse_ts("2023-07-01"), 7.0),
        (13, parse_ts("2024-01-01"), 12.5),
        (13, parse_ts("2024-02-29"), None),
        (25, parse_ts("2023-07-01"), None),
        *[(26, parse_ts("2023-07-01"), 0.1)] * 60,
    ]


def _generate_history() -> Iterator[tuple]:
    """Generate daily readings with missing days, outages, fault codes and duplicates. Point 3's overlap its samples."""
    rng = random.Random(1)
    series_specs = (
        (1, 2009, 13),
        (6, 2019, 3),
        (3, 2021, 3),
        (5, 2008, 15),
        (30, 2020, 3),
        (31, 2020, 2),
    )
    for point_id, first_year, num_years in series_specs:
        for day in range(365 * num_years):
            ts = dt.datetime(first_year, 1, 1, 9) + dt.timedelta(days=day)
            value = round(rng.lognormvariate(1, 1), 1) * (
                point_id in (1, 6) or rng.random() < 0.3
            )
            if rng.random() < 0.97 and not 400 <= day < 480:
                yield point_id, ts, (
                    rng.choice([None, NAN, -9999.0]) if rng.random() < 0.02 else value
                )
            if rng.random() < 0.02:
                yield point_id, ts, value + 1


def _generate_daily_values() -> Iterator[tuple]:
    rng = random.Random(0)
    value_ranges = {
        15: (0, 0.9),
        18: (9, 25),
        20: (-2, 10),
        28: (-1, 14),
        34: (0, 30),
        41: (0, 9),
        44: (70, 104),
    }
    value_ranges |= {45: (20, 70), 46: (40, 90), 48: (-3, 9), 52: (0, 12), 77: (0, 1)}
    start_dates = {
        1: "1999-12-20",
        2: "2004-01-15",
        3: "2010-01-01",
        4: "2010-01-01",
        5: "2010-01-01",
        6: "2015-10-20",
    }
    for station, start in start_dates.items():
        for day in range(20 if station in (3, 4, 5) else 110):
            date = dt.date.fromisoformat(start) + dt.timedelta(days=day)
            loaded_at = dt.datetime.combine(date, dt.time(23))
            for code, (low, high) in value_ranges.items():
                presence_rate = 0.99 if code in (15, 18, 20) else 0.75
                in_outage = 50 <= day < 57 + station % 2
                for _ in range(
                    0
                    if in_outage
                    else (rng.random() < presence_rate) + (rng.random() < 0.1)
                ):
                    value = round(
                        rng.uniform(low, high) + (code == 15 and day % 31 == 0) * 60, 1
                    )
                    revised_at = rng.choice(
                        [loaded_at, loaded_at, None, loaded_at + dt.timedelta(days=300)]
                    )
                    value = (
                        rng.choice([None, NAN, -INF, -5.0])
                        if rng.random() < 0.02
                        else value
                    )
                    yield station, code, date, value, rng.choice(
                        [600, 400, None]
                    ), revised_at


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert an input table's rows to Arrow, including its extra columns if the rows have values for them."""
    fields = [
        *to_arrow_schema(SCHEMAS[name]),
        *(pa.field(column, pa.string()) for column in EXTRA_COLUMNS.get(name, [])),
    ]
    schema = pa.schema(fields[: len(rows[0])] if rows else fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    received_at = dt.datetime(2023, 7, 2)
    return {
        "sites": SITES,
        "objects": OBJECTS,
        "object_variants": OBJECT_VARIANTS,
        "points": POINTS,
        "samples": _generate_samples(),
        "sample_history": list(_generate_history()),
        "site_locations": SITE_LOCATIONS,
        "catchment_outlines": list(OUTLINES.items()),
        "upload_lines": [
            (line_id, f"file {line_id % 3}.csv", received_at, line)
            for line_id, line in enumerate(CSV_LINES)
        ],
        "add_requests": ADD_REQUESTS,
        "read_requests": READ_REQUESTS,
        "stations": STATIONS,
        "daily_values": list(_generate_daily_values()),
    }


def write_input_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
