"""Tests for model accuracy on holdout data, model persistence and behaviour on sparse input."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.functions.dates import parse_date, utc_date
from skyledger.jobs import training
from skyledger.models import climate
from skyledger.models.bias import BiasModel
from skyledger.models.climate import assign_climate_clusters
from skyledger.models.high_fill import HighFillModel, compute_batch_statistics
from skyledger.models.seasonal import fit_seasonal_curves
from skyledger.models.wet_roads import WetRoadModel
from skyledger.operators.verification import get_forecasts
from skyledger.plans.defaults import HOLDOUT_START_DATE
from skyledger.plans.forecasts import queries
from skyledger.schema import CATEGORIES, TEMP_MAX, RAW_SCHEMA, STORED_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.sources.versions import VersionedFolder
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_raw_batch,
    collect_sorted_rows,
    collect_sql_rows,
    make_stored_row,
)


@pytest.fixture
def models(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "models"))


@pytest.fixture
def raw(spark, larger_data):
    return Dataset(spark, larger_data).raw()


@pytest.fixture
def new_batch(spark):
    """Return a raw batch for an unseen location, with a long lead time and one missing high."""
    rows = make_raw_batch(1, [2, 400], location=-1) + make_raw_batch(
        1, [3], high=None, location=-1
    )
    return make_df(spark, rows, RAW_SCHEMA)


@pytest.mark.usefixtures("small_groups")
@pytest.mark.parametrize(
    ("query", "known_columns"),
    [
        (queries.forecast_bias_correction, "held_out_highs"),
        (queries.rain_probability_model, "held_out_rain"),
        (queries.learned_temperature_fill, "missing_highs"),
    ],
    ids=["bias", "wet_roads", "high_fill"],
)
def test_predictions_are_finite_for_edge_case_rows(
    spark, odd_data, query, known_columns
):
    result_rows = collect_sorted_rows(query(spark, odd_data))
    assert_same_rows(
        [row[:-1] for row in result_rows], collect_sql_rows(odd_data, known_columns)
    )
    assert result_rows and all(math.isfinite(row[-1]) for row in result_rows)


def test_bias_correction_reduces_holdout_rmse(raw, models, new_batch):
    predictions_df, metrics = training.train_bias_correction(
        raw, HOLDOUT_START_DATE, models
    )
    forecast, observed, corrected = np.array(
        [row[-3:] for row in collect_sorted_rows(predictions_df)]
    ).T
    rmse_before, rmse_after = (
        np.sqrt(np.mean((highs - observed) ** 2)) for highs in (forecast, corrected)
    )
    assert rmse_after < 0.9 * rmse_before
    assert (metrics["rmse_before"], metrics["rmse_after"]) == pytest.approx(
        (rmse_before, rmse_after)
    )
    corrected_df = (
        BiasModel.load(models.current())
        .correct(get_forecasts(new_batch))
        .dropna(subset=[TEMP_MAX])
    )
    assert [60 < row.corrected_max < 70 for row in corrected_df.collect()] == [
        True,
        True,
    ]


def test_wet_road_model_outperforms_base_rate(raw, models, new_batch):
    predictions_df, metrics = training.train_wet_road_chance(
        raw, HOLDOUT_START_DATE, models
    )
    model = WetRoadModel.load(models.current())
    labels, probabilities = np.array(
        [row[-2:] for row in collect_sorted_rows(predictions_df)]
    ).T
    assert metrics["brier_score"] == pytest.approx(
        np.mean((labels - probabilities) ** 2)
    )
    assert metrics["brier_score"] < 0.85 * np.mean((labels - model.base_rate) ** 2)
    scored_df = model.predict(get_forecasts(new_batch))
    assert all(0 <= row.wet_road_chance < 0.2 for row in scored_df.collect())


def test_imputed_highs_outperform_batch_median(raw, models, new_batch):
    predictions_df, _ = training.train_high_fill(raw, models)
    median, observed, estimate = np.array(
        [row[-3:] for row in collect_sorted_rows(predictions_df.dropna())]
    ).T
    assert np.abs(estimate - observed).mean() < 0.7 * np.abs(median - observed).mean()
    model = HighFillModel.load(models.current())
    [imputed_row] = model.estimate(
        new_batch, compute_batch_statistics(new_batch)
    ).collect()
    assert imputed_row.estimated_max == pytest.approx(70, abs=2)


@pytest.mark.parametrize(
    "train", [training.train_bias_correction, training.train_wet_road_chance]
)
def test_holdout_observations_do_not_leak_into_predictions(
    spark, sample_data, models, train
):
    def predict_with_holdout_value(value):
        date_col = parse_date(col("time"))
        is_holdout_observation = (date_col >= HOLDOUT_START_DATE) & (
            date_col < utc_date(col("fetched_at"))
        )
        measure_columns = ("temperature_2m_max", "precipitation_sum")
        overrides = {
            name: when(is_holdout_observation, value).otherwise(col(name))
            for name in measure_columns
        }
        raw_df = Dataset(spark, sample_data).raw().withColumns(overrides)
        return [
            row[:5] + row[6:]
            for row in collect_sorted_rows(
                train(raw_df, HOLDOUT_START_DATE, models).predictions
            )
        ]

    assert_same_rows(predict_with_holdout_value("0"), predict_with_holdout_value("99"))


def test_seasonal_curve_matches_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    day_numbers = np.concatenate([np.arange(400), rng.integers(0, 60, 300)])
    angle = 2 * np.pi * (day_numbers + (day(0).toordinal() - 719_163)) / 365.25
    highs = 60 - 25 * np.cos(angle) + 8 * np.sin(angle) + rng.normal(0, 4, len(angle))
    rows = [
        make_stored_row(day(int(day_number)), high=high)
        for day_number, high in zip(day_numbers, highs)
    ]
    rows += [make_stored_row(day(1), high=high) for high in (None, math.nan, 255.0)]
    rows += [
        make_stored_row(day(day_number), location=2) for day_number in range(364)
    ] * 2
    design_matrix = np.column_stack([np.ones(len(angle)), np.cos(angle), np.sin(angle)])
    coefficients, [rss], *_ = np.linalg.lstsq(design_matrix, highs)
    expected = (
        1,
        len(highs),
        *coefficients,
        math.sqrt(rss / len(highs)),
        design_matrix[1] @ coefficients,
    )
    assert_same_rows(
        fit_seasonal_curves(make_df(spark, rows, STORED_SCHEMA), day(1)), [expected]
    )


def test_climate_profiles_count_only_valid_categories(spark, odd_data):
    result_df = assign_climate_clusters(Dataset(spark, odd_data).weather())
    assert_same_rows(
        result_df.drop("cluster_id"), collect_sql_rows(odd_data, "category_shares")
    )


def test_climate_clusters_are_converged_compact_and_deterministic(
    spark, larger_data, table
):
    weather_df = Dataset(spark, larger_data).weather()
    result_rows = collect_sorted_rows(
        training.train_climate_clusters(weather_df, table)
    )
    profiles = np.array([row[1:5] for row in result_rows])
    cluster_ids = np.array([row[5] for row in result_rows])
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert ((profiles - centroids[cluster_ids]) ** 2).mean() <= 0.35 * profiles.var(
        axis=0
    ).mean()
    assert_same_rows(
        table.read(), [(n, (cluster_ids == n).sum(), *centroids[n]) for n in range(5)]
    )
    assert (
        collect_sorted_rows(
            assign_climate_clusters(weather_df.repartition(3, TEMP_MAX))
        )
        == result_rows
    )


@pytest.mark.parametrize(
    ("hot_days", "clusters"),
    [([], 0), ([9, 9, 9], 1), ([0, 0, 1, 500], 3), ([1, 2, 3, 4, 5, 6, 7, 7], 5)],
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, hot_days, clusters):
    rows = [
        make_stored_row(
            None, category=CATEGORIES[i >= hot_day_count], location=location
        )
        for location, hot_day_count in enumerate(hot_days)
        for i in range(500)
    ]
    rows += [make_stored_row(None, location=99)] * 27 + [
        make_stored_row(None, category="hot", location=99)
    ]
    result_rows = collect_sorted_rows(
        assign_climate_clusters(make_df(spark, rows, STORED_SCHEMA))
    )
    assert len(result_rows) == len(hot_days)
    assert {row[5] for row in result_rows} == set(range(clusters))
    assert len({row[1:] for row in result_rows}) == len(set(hot_days))


def test_clustering_raises_if_not_converged(spark, odd_data, monkeypatch):
    monkeypatch.setattr(climate, "_MAX_PASSES", 1)
    with pytest.raises(climate.ClusterConvergenceError):
        assign_climate_clusters(Dataset(spark, odd_data).weather())
