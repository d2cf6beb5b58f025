"""A small, deliberately dirty dataset. All values, including the corrupted text, are synthetic.

Location 1 is skewed in every dimension: it has the most rows, fetches and requests, one oversized
batch, one heavily duplicated row and one date with many conflicting rows.
"""

import json
import math
from pathlib import Path
from random import Random

from skyledger.schema import CATEGORIES, FEED_COLUMNS
from tests.support import day, utc_timestamp, write_dataset

SKEWED_LOCATION_ID = 1

TEMP_MAX_VALUES = (
    20.0,
    32.0,
    32.01,
    44.99,
    45.0,
    50.0,
    65.0,
    70.25,
    80.0,
    85.0,
    88.0,
    88.05,
    92.0,
    92.15,
)
TEMP_MIN_VALUES = (-30.0, 10.35, 31.99, 32.0, 40.0, 45.5, 50.0, 55.0, 60.45, 71.0)
PRECIP_PROBABILITY_VALUES = (
    0.0,
    0.0,
    10.0,
    19.0,
    20.0,
    39.0,
    40.0,
    50.0,
    52.5,
    59.0,
    60.0,
    100.0,
)
PRECIP_TOTAL_VALUES = (0.0, 0.0, 0.0, 0.01, 0.1, 0.11, 0.5, 0.51)
EDGE_CASE_NUMBERS = (
    None,
    None,
    math.nan,
    math.nan,
    -999.0,
    -0.01,
    120.0,
    120.01,
    255.0,
)
EDGE_CASE_CATEGORIES = (None, "", " Mild", "hot", "Mïld", "All", "\U0001f321", "Ｈot")
INVALID_NUMERIC_STRINGS = (
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "72F",
    "1d",
    "1_0",
    "12,5",
    "７２",
    "0x1p3",
    "--",
    "1e",
)
EDGE_CASE_NUMERIC_STRINGS = (
    " 61.5\t",
    "+3",
    "6.08e+01",
    ".5",
    "5.",
    "79.996",
    "0.125",
    "59.995",
    "-999",
)

LOCATIONS = [
    (1, 10.2, 179.5, "Crowded", "coast"),
    (2, 10.9, -179.9, ' "Padded", name ', "coast"),
    (3, 11.0, 180.0, None, "Coast"),
    (4, -90.0, -180.0, "Pole", None),
    (5, None, 3.0, "Nowhere", "unknown"),
    (6, math.nan, 3.0, "Nän", "hills"),
    (7, 91.0, 3.0, "Beyond", "hills"),
    (20, -0.5, -0.5, "Never fetched", "plain"),
]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> None:
    """Write all six tables, each in random row order."""
    rng = Random(seed)
    weather_rows = _generate_weather_rows(rng)
    tables = {
        "locations": list(LOCATIONS),
        "payloads": _generate_payloads(rng),
        "raw_weather": _generate_raw_rows(rng),
        "weather_data": weather_rows,
        "weather_fallback": _generate_fallback_rows(rng, weather_rows),
        "view_requests": _generate_requests(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_dataset(folder, **tables)


def _maybe_inject_edge_case(
    rng: Random, default: object, edge_cases: tuple, probability: float
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_stored_row(
    rng: Random, location_id: int, forecast_date: object, dirt: float = 0.08
) -> tuple:
    temp_max, temp_min, precip_probability, precip_total = (
        rng.choice(values)
        for values in (
            TEMP_MAX_VALUES,
            TEMP_MIN_VALUES,
            PRECIP_PROBABILITY_VALUES,
            PRECIP_TOTAL_VALUES,
        )
    )
    measures = (
        temp_max,
        temp_min,
        precip_probability,
        precip_total,
        round(temp_max - temp_min, 2),
    )
    category = _maybe_inject_edge_case(
        rng, rng.choice(CATEGORIES), EDGE_CASE_CATEGORIES, dirt
    )
    return (
        location_id,
        forecast_date,
        *(
            _maybe_inject_edge_case(rng, value, EDGE_CASE_NUMBERS, dirt)
            for value in measures
        ),
        category,
    )


def _generate_weather_rows(rng: Random) -> list[tuple]:
    days_by_location = {
        SKEWED_LOCATION_ID: range(-560, 14),
        2: range(-100, -20),
        3: range(-30, 20),
        8: range(-5, 9),
    }
    rows = [
        _generate_stored_row(
            rng,
            location_id,
            _maybe_inject_edge_case(rng, day(day_offset), (None,), 0.03),
        )
        for location_id, day_offsets in days_by_location.items()
        for day_offset in day_offsets
        for _ in range(_maybe_inject_edge_case(rng, 1, (0, 0, 2, 3), 0.2))
    ]
    rows += [
        _generate_stored_row(rng, SKEWED_LOCATION_ID, forecast_date)
        for forecast_date in (day(1), None)
        for _ in range(110)
    ]
    rows += [_generate_stored_row(rng, SKEWED_LOCATION_ID, day(2), dirt=0)] * 150
    rows += [
        _generate_stored_row(rng, 4, day(day_offset), dirt=0)
        for day_offset in range(-14, 14)
    ]
    rows += [
        _generate_stored_row(rng, 5, day(1), dirt=0),
        (6, *[None] * 7),
        (6, *[None] * 7),
    ]
    return [*rows, (7, day(3), 70.0, -math.inf, math.inf, math.inf, math.inf, "Mild")]


def _generate_fallback_rows(rng: Random, weather_rows: list[tuple]) -> list[tuple]:
    rows = rng.sample(weather_rows, 300)
    for _ in range(90):
        rows.append(
            _generate_stored_row(rng, rng.randint(1, 9), day(rng.randint(-9, 25)))
        )
    invalid_dates = (None, "", "2025-02-30", "2025-4-1", "soon")

    def generate_date_string(forecast_date: object) -> object:
        return _maybe_inject_edge_case(
            rng, f"{forecast_date}{rng.choice(('', ' 00:00:00'))}", invalid_dates, 0.05
        )

    return [
        (location_id, generate_date_string(forecast_date), *values)
        for location_id, forecast_date, *values in rows
    ]


def _generate_fetch_values(
    rng: Random, day_offsets: list[int], dirt: float
) -> list[tuple]:
    """Generate the time and four measures for each row of one fetch, as nullable strings."""
    all_null_measure = _maybe_inject_edge_case(
        rng, None, (TEMP_MAX_VALUES, TEMP_MIN_VALUES, PRECIP_PROBABILITY_VALUES), dirt
    )

    def generate_measure(values: tuple) -> object:
        text = _maybe_inject_edge_case(
            rng,
            str(rng.choice(values)),
            INVALID_NUMERIC_STRINGS + EDGE_CASE_NUMERIC_STRINGS,
            dirt,
        )
        return None if values is all_null_measure else text

    def generate_time(day_offset: int) -> object:
        accepted_variants = (None, "", f"{day(day_offset + 1)}T00:00")
        text = _maybe_inject_edge_case(
            rng, f"{day(day_offset)}", accepted_variants, dirt / 3
        )
        return _maybe_inject_edge_case(
            rng, text, ("2025-02-30", " 2025-04-01", "2025-4-1"), dirt / 40
        )

    return [
        (
            generate_time(day_offset),
            *map(
                generate_measure,
                (
                    TEMP_MAX_VALUES,
                    TEMP_MIN_VALUES,
                    PRECIP_TOTAL_VALUES,
                    PRECIP_PROBABILITY_VALUES,
                ),
            ),
        )
        for day_offset in day_offsets
    ]


def _fetches(rng: Random) -> list[tuple]:
    """Generate each fetch's location ID, timestamp and records. Some repeat the previous fetch's values."""
    fetches = []
    for location_id in (
        SKEWED_LOCATION_ID,
        SKEWED_LOCATION_ID,
        SKEWED_LOCATION_ID,
        2,
        3,
        4,
        9,
    ):
        for fetch_day in rng.sample(range(0, 23), 7):
            day_offsets = list(
                range(
                    fetch_day - 14,
                    fetch_day + _maybe_inject_edge_case(rng, 14, (-13, -2, 30), 0.2),
                )
            )
            records = _generate_fetch_values(rng, day_offsets, rng.choice((0, 0.15)))
            hours = _maybe_inject_edge_case(
                rng, [rng.uniform(0, 24)], ([0, 12, 23.9999],), 0.2
            )
            fetches += [
                (location_id, utc_timestamp(fetch_day, hour), records) for hour in hours
            ]
    return [
        *fetches,
        (
            SKEWED_LOCATION_ID,
            utc_timestamp(9, 1),
            _generate_fetch_values(rng, [3, 15, 15, 40] * 70, 0),
        ),
    ]


def _generate_raw_rows(rng: Random) -> list[tuple]:
    rows = [
        (location_id, fetched_at, *record)
        for location_id, fetched_at, records in _fetches(rng)
        for record in records
    ]
    rows += [
        (SKEWED_LOCATION_ID, utc_timestamp(9, 1), None, None, "n/a", "inf", "7")
    ] * 30
    return rows + rng.sample(rows, 20)


def _generate_payloads(rng: Random) -> list[tuple]:
    def maybe_cast_to_float(text: object) -> object:
        is_clean = text in {
            str(value)
            for value in TEMP_MAX_VALUES
            + TEMP_MIN_VALUES
            + PRECIP_TOTAL_VALUES
            + PRECIP_PROBABILITY_VALUES
        }
        return float(text) if is_clean and rng.random() < 0.9 else text

    rows = []
    for location_id, fetched_at, records in _fetches(rng):
        daily = {
            name: list(map(maybe_cast_to_float, array))
            for name, array in zip(FEED_COLUMNS, zip(*records))
        }
        variants = (
            None,
            {**daily, "time": "all"},
            {**daily, "precipitation_sum": [1, 2, 3]},
            {**daily, "wind": [1]},
            dict.fromkeys(daily, ()),
        )
        text = json.dumps(
            {
                "daily": _maybe_inject_edge_case(rng, daily, variants, 0.15),
                "units": "°F",
            }
        )
        text = _maybe_inject_edge_case(
            rng, text, (None, "", "<html>", "[]", text[:-1], text + "x"), 0.1
        )
        status = _maybe_inject_edge_case(rng, 200, (None, 304, 400, 503), 0.15)
        rows.append((1000 - len(rows), location_id, fetched_at, status, text))
    rows += [
        (1, 10, utc_timestamp(4), 500, "down"),
        (2, *rows[0][1:3], 200, rows[1][4]),
    ]
    return rows + rng.sample(rows, 10) + [rows[3]] * 40


def _generate_requests(rng: Random) -> list[tuple]:
    bounds = (None, None, -5, 0, 1, 27, 63, 64, 255, 256, 575, 900, 2**31 - 1)
    categories = ("All", "All", "All", *CATEGORIES, "all", "", " Mild", "Windy")
    return [
        (
            request_id,
            rng.choice(
                (
                    SKEWED_LOCATION_ID,
                    SKEWED_LOCATION_ID,
                    SKEWED_LOCATION_ID,
                    2,
                    3,
                    4,
                    5,
                    6,
                    20,
                )
            ),
            utc_timestamp(rng.randint(1, 21), rng.choice((0, 12, rng.uniform(0, 24)))),
            rng.choice(categories),
            rng.choice(bounds[:10]),
            rng.choice(bounds),
        )
        for request_id in range(120)
    ]
