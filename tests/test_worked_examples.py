"""Query tests on small synthetic datasets with hand-computed expected results."""

import math

import pytest

from skyledger.plans.catalog import all_queries
from skyledger.schema import DATE, TEMP_MAX
from tests.support import (
    assert_same_rows,
    day,
    utc_timestamp,
    make_raw_batch,
    make_stored_row,
    write_dataset,
)

SERIES = [
    make_stored_row(day(1), high=71.0, low=51.0),
    make_stored_row(day(2), high=82.0, low=62.0, rain=0.25, category="Hot"),
    make_stored_row(day(5), high=85.0, low=math.nan, category="Hot"),
    make_stored_row(None, high=90.0, low=60.0, category="Hot"),
]
REQUESTS = [
    (1, 1, utc_timestamp(3), "Hot", -4, 2),
    (2, 1, utc_timestamp(3), "All", 3, None),
    (3, 1, utc_timestamp(3), "All", 2, 1),
    (4, 9, utc_timestamp(3), "All", None, None),
]
VIEWS = {"weather_data": SERIES, "view_requests": REQUESTS}


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_dataset(tmp_path, **tables)
    )


def reading(fetch_day, day_number, high=None, rain=None, chance=None):
    return (
        1,
        utc_timestamp(fetch_day),
        day(day_number).isoformat(),
        high,
        None,
        rain,
        chance,
    )


def test_filtered_view(query):
    result_df = query("filtered_view", **VIEWS).select(
        "request_id", "pos", DATE, "temperature_min"
    )
    assert_same_rows(
        result_df, [(1, 1, day(2), 62.0), (1, 2, day(5), None), (2, 3, None, 60.0)]
    )


def test_filtered_chart_points(query):
    result_df = query("filtered_chart_points", **VIEWS)
    assert_same_rows(
        result_df.select("request_id", "label", "is_wet", "weekday_name"),
        [
            (1, "Apr 02 - Hot", True, "Wed"),
            (1, "Apr 05 - Hot", False, "Sat"),
            (2, None, False, None),
        ],
    )


def test_temperature_band(query):
    expected = [
        (1, 0, "max", day(2), 82.0),
        (1, 1, "max", day(5), 85.0),
        (1, 2, "min", day(5), None),
        (1, 3, "min", day(2), 62.0),
        (2, 0, "max", None, 90.0),
        (2, 1, "min", None, 60.0),
    ]
    assert_same_rows(query("temperature_band", **VIEWS), expected)


def test_forecast_version_history(query):
    highs = {1: "70", 2: "70.004", 3: "75", 5: "70"}
    raw_rows = [
        row
        for fetch_day, high in highs.items()
        for row in make_raw_batch(fetch_day, [9], high)
    ]
    result_df = query(
        "forecast_version_history",
        raw_weather=raw_rows + make_raw_batch(4, [9, "nope"], "99"),
    )
    assert_same_rows(
        result_df.select(
            "version_no", "valid_from", "valid_to", "batch_count", TEMP_MAX
        ),
        [
            (1, utc_timestamp(1), utc_timestamp(3), 2, 70.0),
            (2, utc_timestamp(3), utc_timestamp(5), 1, 75.0),
            (3, utc_timestamp(5), None, 1, 70.0),
        ],
    )


def test_forecast_at_request(query):
    raw_rows = (
        make_raw_batch(1, [3], "60")
        + make_raw_batch(3, [3], "85")
        + make_raw_batch(4, [3], "20")
    )
    request_times = [utc_timestamp(3, hour=5), utc_timestamp(3), utc_timestamp(2)]
    requests = [
        (request_id, 1, requested_at, "Rainy", 5, 6)
        for request_id, requested_at in enumerate(request_times)
    ]
    expected = [
        (0, 1, day(3), utc_timestamp(1), 60.0, 10.0, "Mild"),
        (1, 1, day(3), utc_timestamp(3), 85.0, 10.0, "Hot"),
        (2, 1, day(2), None, None, None, "Mild"),
    ]
    result_df = query(
        "forecast_at_request", raw_weather=raw_rows, view_requests=requests
    )
    assert_same_rows(result_df, expected)


def test_forecast_error_by_lead(query):
    forecasts = [reading(1, 3, high="73", rain="1"), reading(1, 3, high="66")]
    observations = [
        reading(4, 3, high="50"),
        reading(5, 3, "70", rain="inf"),
        reading(6, 3, "255"),
    ]
    result_df = query("forecast_error_by_lead", raw_weather=forecasts + observations)
    assert_same_rows(
        result_df, [("temperature_2m_max", 2, 2, -0.5, 3.5, math.sqrt(12.5))]
    )


def test_rain_probability_reliability_counts_infinite_rain_as_wet(query):
    forecasts = [reading(1, 2, chance="100"), reading(1, 3, chance="35")]
    observations = [
        reading(4, 2, rain="inf"),
        reading(4, 3, rain="0"),
        reading(5, 3, rain="inf"),
    ]
    result_df = query(
        "rain_probability_reliability", raw_weather=forecasts + observations
    )
    assert_same_rows(result_df, [(1, 90, 1, 100.0, 100.0), (2, 30, 1, 35.0, 100.0)])


def test_backfill_plan(query):
    stored_rows = [
        make_stored_row(day(n)) for n in range(-40, 12) if n not in (-39, -12, -11)
    ]
    expected = [(1, 1, day(-39), day(-12), 2), (1, 2, day(-11), day(16), 3)]
    assert_same_rows(query("backfill_plan", weather_data=stored_rows), expected)


def test_frost_free_season(query):
    frost_rows = [make_stored_row(day(n), low=31.99, rain=5.0) for n in (1, 6, 11)]
    frost_free_rows = [make_stored_row(day(2), low=32.0, rain=0.1)] * 2 + [
        make_stored_row(day(4), chance=40.0)
    ]
    result_df = query("frost_free_season", weather_data=frost_rows + frost_free_rows)
    assert_same_rows(result_df, [(1, day(1), day(6), 4, 2, 1, 0.2)])


def test_rolling_28_day_kpis(query):
    hot_row = make_stored_row(day(15), high=90.0, low=40.0, rain=0.01, category="Hot")
    stored_rows = [make_stored_row(day(1), rain=1.0), hot_row]
    expected = [
        (1, day(1), 1, 70.0, 50.0, 0, 0, 1, 1.0, True),
        (1, day(15), 2, 90.0, 40.0, 1, 0, 1, 1.01, False),
    ]
    assert_same_rows(query("rolling_28_day_kpis", weather_data=stored_rows), expected)


def test_store_reconcile(query):
    dates = (
        "2025-04-01",
        "2025-04-01",
        "2025-04-02",
        "2025-04-07 00:00:00",
        "2025-04-08",
        "soon",
    )
    fallback_rows = [
        make_stored_row(date_str, high=71.0, low=51.0) for date_str in dates
    ]
    result_df = query(
        "store_reconcile", weather_data=SERIES, weather_fallback=fallback_rows
    )
    assert_same_rows(result_df, [(1, 1, 2, 1, 1, 1, 1)])


def test_unusual_days_are_detected_against_seasonal_baseline(query):
    def simulate_high(day_offset):
        return (
            60.0
            if day_offset == 365
            else 60 - 30 * math.cos(2 * math.pi * day_offset / 365.25)
        )

    result_df = query(
        "unusual_days",
        weather_data=[make_stored_row(day(-n), simulate_high(n)) for n in range(730)],
    )
    [(anomaly_date, anomaly)] = result_df.select(DATE, "anomaly").collect()
    assert anomaly_date == day(-365) and anomaly == pytest.approx(30, abs=0.2)
