"""Boundary tests for rule thresholds, using a short series with hand-computed expected results."""

from datetime import date

import pytest

from skyledger.functions.rules import Rules
from skyledger.operators import advisories, charts, kpis, outdoors, quality, views
from skyledger.operators.cleaning import clean_batches
from skyledger.operators.days import with_positions
from skyledger.schema import CATEGORY, DATE, RAW_SCHEMA, STORED_COLUMNS, TEMP_RANGE
from skyledger.scratch import materialize
from tests.support import make_df, utc_timestamp, collect_sorted_rows

# Raw time, high, low, rainfall and rain probability, then expected temp range, category and score.
SERIES = [
    ("2024-12-23", "80", "60", "0.1", "59", 20.0, "Hot", 75),
    ("2024-12-24", "80", "61", "0.11", "60", 19.0, "Rainy", 74),
    ("2024-12-25", "32", "20", "0", "50", 12.0, "Freezing", 40),
    ("2024-12-26", "32.01", "31.99", "0.125", "51", 0.02, "Mild", 39),
    ("2024-12-27", None, "n/a", None, None, 25.0, "Hot", 100),
    ("2024-12-28", "88", "32", "0", "19", 56.0, "Hot", 89),
    ("2024-12-30", "90", "70", "0", "0", 20.0, "Hot", 100),
    ("2024-12-31", "92", "71", "0", "50", 21.0, "Hot", 70),
    ("2025-01-01", "92.1", "72", "0.67", "100", 20.1, "Rainy", 20),
    ("2025-01-02", "45", "35", "0", "52.5", 10.0, "Mild", 68),
    ("2025-01-03", "50", "40", "0", "20", 10.0, "Mild", 88),
    ("2025-01-04", "85", "65", "0", "40", 20.0, "Hot", 86),
    ("2025-01-05", "65", "50", "0", "39", 15.0, "Mild", 87),
]


@pytest.fixture(scope="module")
def weather(spark):
    raw_df = make_df(
        spark, [(1, utc_timestamp(1), *row[:5]) for row in reversed(SERIES)], RAW_SCHEMA
    )
    return materialize(clean_batches(raw_df).select(*STORED_COLUMNS))


def test_temperature_ranges_categories_and_outdoor_scores(weather):
    assert [
        row[1:]
        for row in collect_sorted_rows(weather.select(DATE, TEMP_RANGE, CATEGORY))
    ] == [row[5:7] for row in SERIES]
    assert [
        row[2] for row in collect_sorted_rows(outdoors.outdoor_scores(weather))
    ] == [r[7] for r in SERIES]


@pytest.mark.parametrize(("today", "category"), [(24, "Rainy"), (29, "Mild")])
def test_kpis_require_exact_date_match_for_today(weather, today, category):
    date_range = (date(2024, 12, 23), date(2025, 1, 5))
    assert collect_sorted_rows(kpis.location_kpis(weather, date(2024, 12, today))) == [
        (1, 13, *date_range, 92.1, 20.0, 0.08, 19.1, 6, 2, 4, category)
    ]


def test_categories_are_ranked_by_frequency(weather):
    ranking_df = kpis.category_mix(weather).select(
        "category_rank", CATEGORY, "day_count"
    )
    assert collect_sorted_rows(ranking_df) == [
        (1, "Hot", 6),
        (2, "Mild", 4),
        (3, "Rainy", 2),
        (4, "Freezing", 1),
    ]


def test_advisories(weather):
    best_days = "Dec 27, Dec 30, Dec 28"
    assert [
        row[1:] for row in collect_sorted_rows(advisories.build_all_advisories(weather))
    ] == [
        ("agriculture", 1, "Frost risk : protect crops", "Dec 25, Dec 26"),
        ("agriculture", 2, "Low rainfall : irrigation recommended", "1.0 inches total"),
        ("agriculture", 3, "Optimal planting window", "Dec 27, Jan 03, Jan 05"),
        ("tourism", 1, "Best days for sightseeing", f"{best_days} (score 80+)"),
        ("tourism", 2, "Parks and gardens", f"{best_days} : ideal outdoor conditions"),
        ("tourism", 3, "Airports", "Low weather delays on best days"),
        (
            "tourism",
            4,
            "Days to stay indoors",
            "Dec 26, Jan 01 : indoor activities recommended",
        ),
        (
            "tourism",
            5,
            "Longest good weather streak",
            "4 consecutive days with score 70+",
        ),
        ("traffic", 1, "High traffic risk days", "Dec 23, Dec 24, Dec 25"),
        ("traffic", 2, "Best commute days", "Dec 27, Dec 28"),
        ("traffic", 3, "Wet roads : allow extra time", "Dec 24, Dec 26, Jan 01"),
        ("traffic", 4, "Heat advisory", "3 days : check tire pressure"),
    ]


def test_thresholds_can_be_overridden(weather):
    rules = Rules(frost_below=20, good_rainfall_above=0.5)
    advisory_rows = collect_sorted_rows(
        advisories.agriculture_advisories(weather, rules)
    )
    assert advisory_rows[0][3:] == (
        "No frost risk detected",
        "All temps above 20F this period",
    )
    assert advisory_rows[1][3] == "Good rainfall this period"


def test_slider_marks(weather):
    marks_df = views.position_marks(weather).select("pos", "label")
    assert collect_sorted_rows(marks_df) == [
        (0, "Dec 23"),
        (6, "Dec 30"),
        (12, "Jan 05"),
    ]


def test_chart_filter_applies_position_range_before_category(weather):
    filtered_df = views.filter_series(
        with_positions(weather), "Hot", start_pos=2, end_pos=5
    )
    points_df = charts.scatter_points(filtered_df, keys=["pos"]).select("pos", "label")
    assert collect_sorted_rows(points_df) == [(4, "Dec 27 - Hot"), (5, "Dec 28 - Hot")]
    assert views.filter_series(with_positions(weather)).count() == len(SERIES)


def test_only_row_count_check_fails(weather):
    failed_checks_df = quality.quality_report(weather).filter("NOT passed")
    assert collect_sorted_rows(failed_checks_df) == [(1, "row_count", False, 13, False)]
