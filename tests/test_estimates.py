"""Tests comparing sketches, samples and heat events with exact or brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from random import Random

import pytest

from skyledger.operators.distributions import QUANTILES, scatter_sample
from skyledger.operators.heat_events import detect_heat_events
from skyledger.plans.climate.queries import (
    approx_temperature_quantiles,
    heat_event_regions,
)
from skyledger.plans.dashboard import queries as dashboard
from skyledger.plans.feeds.queries import approx_feed_coverage
from skyledger.schema import TEMP_MAX, LOCATION_SCHEMA, STORED_SCHEMA
from skyledger.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    collect_sorted_rows,
    collect_sql_rows,
    make_stored_row,
)


@pytest.fixture(params=["odd_data", "larger_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_rows(rows, num_key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_key_columns]].append(row[num_key_columns:])
    return groups


def test_coverage_estimates_are_within_five_percent(spark, folder):
    actual = collect_sorted_rows(approx_feed_coverage(spark, folder))
    exact = collect_sql_rows(folder, "exact_feed_coverage")
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for estimates, counts in zip(actual, exact):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    exact = group_rows(collect_sql_rows(folder, "monthly_highs"), 2)
    actual = group_rows(
        collect_sorted_rows(approx_temperature_quantiles(spark, folder)), 2
    )
    assert actual.keys() == exact.keys()
    for group_key, [(count, *estimates)] in actual.items():
        values = [value for (value,) in exact[group_key]]
        assert count == len(values)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_samples_are_weighted_subsets_matching_group_distribution(spark, folder):
    populations = group_rows(collect_sql_rows(folder, "scatter_population"), 2)
    samples = group_rows(
        collect_sorted_rows(dashboard.scatter_sample(spark, folder)), 2
    )
    assert samples.keys() == populations.keys()
    for group_key, sample in samples.items():
        population_size = len(populations[group_key])
        assert len(sample) == min(population_size, 200)
        assert {row[4:] for row in sample} == {
            (population_size, population_size / len(sample))
        }
        assert Counter(row[:4] for row in sample) <= Counter(populations[group_key])
        sample_values, population_values = (
            sorted(row[2] for row in rows) for rows in (sample, populations[group_key])
        )
        for value in population_values:
            sample_cdf = bisect_right(sample_values, value) / len(sample_values)
            assert sample_cdf == pytest.approx(
                bisect_right(population_values, value) / population_size, abs=0.2
            )


def test_duplicates_are_sampled_proportionally(spark):
    rows = [make_stored_row(day(1), high=1.0)] * 3_000 + [
        make_stored_row(day(n)) for n in range(6_000)
    ]
    sample_df = scatter_sample(
        make_df(spark, rows, STORED_SCHEMA), make_df(spark, [], LOCATION_SCHEMA)
    )
    assert sample_df.filter(f"{TEMP_MAX} = 1").count() == pytest.approx(200 / 3, abs=20)


def test_sample_is_independent_of_row_order_and_partitioning(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    original_sample, repartitioned_sample = (
        collect_sorted_rows(scatter_sample(weather_df, dataset.locations(), size=20))
        for weather_df in (
            dataset.weather(),
            dataset.weather().repartition(5, TEMP_MAX),
        )
    )
    assert original_sample == repartitioned_sample


def find_events_by_flood_fill(weather_df, locations_df):
    cell_by_location = {
        location_id: (math.floor(latitude), (math.floor(longitude) + 180) % 360 - 180)
        for location_id, latitude, longitude, *_ in collect_sorted_rows(locations_df)
        if None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    }
    hot_readings_by_node = defaultdict(list)
    for location_id, forecast_date, high, *_ in collect_sorted_rows(weather_df):
        if (
            location_id in cell_by_location
            and forecast_date
            and high
            and 88 < high <= 120
        ):
            hot_readings_by_node[
                (forecast_date, *cell_by_location[location_id])
            ].append((location_id, high))
    neighbor_offsets = [(-1, 0, 0), (1, 0, 0), *product([0], (-1, 0, 1), (-1, 0, 1))]
    unvisited = set(hot_readings_by_node)
    while unvisited:
        component = [unvisited.pop()]
        for forecast_date, latitude, longitude in component:
            neighbors = {
                (
                    forecast_date + timedelta(day_offset),
                    latitude + lat_offset,
                    (longitude + lon_offset + 180) % 360 - 180,
                )
                for day_offset, lat_offset, lon_offset in neighbor_offsets
            }
            component += neighbors & unvisited
            unvisited -= neighbors
        location_ids, highs = zip(
            *(reading for node in component for reading in hot_readings_by_node[node])
        )
        yield (
            *min(component),
            max(component)[0],
            len(component),
            len(set(location_ids)),
            max(highs),
        )


def test_heat_events_match_flood_fill(spark, folder):
    dataset = Dataset(spark, folder)
    expected = find_events_by_flood_fill(dataset.weather(), dataset.locations())
    assert_same_rows(heat_event_regions(spark, folder), expected)


def test_heat_events_merge_across_decades_and_antimeridian(spark):
    rng = Random(3)
    grid_points = enumerate(
        product((88.5, 89.5, 90.0), (177.5, 178.5, 179.5, 180.0, -178.5, -177.5))
    )
    locations = [
        (location_id, *coordinates, None, None)
        for location_id, coordinates in grid_points
    ]
    rows = [
        make_stored_row(day(day_offset - 22_000), high=90.0, location=location_id)
        for location_id, *_ in locations
        for day_offset in range(4_300)
        if rng.random() < 0.3
    ]
    # Two grid cells stay hot for twelve years and connect only on the last day, through a third cell.
    locations += [
        (100 + longitude, 0.0, float(longitude), None, None) for longitude in range(3)
    ]
    rows += [
        make_stored_row(day(-n), high=95.0, location=location_id)
        for location_id in (100, 102)
        for n in range(4_400)
    ]
    rows += [make_stored_row(day(0), high=120.0, location=101)]
    inputs = make_df(spark, rows, STORED_SCHEMA), make_df(
        spark, locations, LOCATION_SCHEMA
    )
    assert_same_rows(detect_heat_events(*inputs), find_events_by_flood_fill(*inputs))


def test_heat_events_merge_across_tile_boundaries(spark):
    rng = Random(5)
    latitudes = (5.5, 6.5, 36.5, 37.5, 38.5, 39.5)
    longitudes = range(-180, 180)
    grid_points = enumerate(product(latitudes, map(float, longitudes)))
    locations = [
        (location_id, *coordinates, None, None)
        for location_id, coordinates in grid_points
    ]
    rows = [
        make_stored_row(day(day_offset), high=90.0, location=location_id)
        for location_id, *_ in locations
        for day_offset in (0, 63, 64)
        if rng.random() < 0.45
    ]
    inputs = make_df(spark, rows, STORED_SCHEMA), make_df(
        spark, locations, LOCATION_SCHEMA
    )
    assert_same_rows(detect_heat_events(*inputs), find_events_by_flood_fill(*inputs))
