"""Queries over the forecast versions for each day in the raw feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import training
from skyledger.operators import revisions, verification
from skyledger.operators.cleaning import clean_batches, on_all_cores
from skyledger.plans.defaults import HOLDOUT_START_DATE
from skyledger.scratch import new_scratch_dir
from skyledger.sources.dataset import Dataset
from skyledger.sources.versions import VersionedFolder


def forecast_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each day's values, with its validity interval."""
    return revisions.version_history(Dataset(spark, folder).raw())


def stale_forecast_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored forecasts, which are never updated, with the latest values per location."""
    dataset = Dataset(spark, folder)
    return revisions.stale_forecast_audit(
        dataset.weather(), clean_batches(dataset.raw())
    )


def forecast_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather for the day of each dashboard request, as of the request time."""
    dataset = Dataset(spark, folder)
    return revisions.weather_at_requests(dataset.requests(), dataset.raw())


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias and error of each forecast measure by lead time in days."""
    return verification.errors_by_lead_time(Dataset(spark, folder).raw())


def rain_probability_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Check the calibration of forecast rain probabilities against observed frequencies."""
    return verification.rain_reliability(Dataset(spark, folder).raw())


def advisory_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report hits, misses and false alarms of frost, heat and wet-road advisories by lead time."""
    return verification.advisory_hit_rates(Dataset(spark, folder).raw())


def forecast_bias_correction(
    spark: SparkSession, folder: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a bias correction model for forecast highs and apply it to the holdout set."""
    raw = Dataset(spark, folder).raw()
    return training.train_bias_correction(
        raw, held_out_from, _create_model_store(spark)
    ).predictions


def rain_probability_model(
    spark: SparkSession, folder: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a wet-road probability model and return its predictions for the holdout set."""
    raw = Dataset(spark, folder).raw()
    return training.train_wet_road_chance(
        raw, held_out_from, _create_model_store(spark)
    ).predictions


def learned_temperature_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing highs from their batch, alongside the batch median and the observed high."""
    raw = on_all_cores(Dataset(spark, folder).raw())
    return training.train_high_fill(raw, _create_model_store(spark)).predictions


def _create_model_store(spark: SparkSession) -> VersionedFolder:
    return VersionedFolder(spark, new_scratch_dir(spark, "model"))
