"""Climate analysis queries over stored daily weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.training import train_climate_clusters
from skyledger.models import seasonal
from skyledger.operators.distributions import temperature_quantiles
from skyledger.operators.heat_events import detect_heat_events
from skyledger.plans.defaults import TODAY
from skyledger.scratch import new_scratch_dir
from skyledger.sources.dataset import Dataset
from skyledger.sources.parquet import ParquetTable


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of daily highs per area and month of the year."""
    dataset = Dataset(spark, folder)
    return temperature_quantiles(dataset.weather(), dataset.locations())


def heat_event_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group heat-advisory days adjacent in space and time into events, with extent and peak."""
    dataset = Dataset(spark, folder)
    return detect_heat_events(dataset.weather(), dataset.locations())


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster locations into five climates by their mix of hot, mild, rainy and freezing days."""
    summary_table = ParquetTable(spark, new_scratch_dir(spark, "climates"))
    return train_climate_clusters(Dataset(spark, folder).weather(), summary_table)


def seasonal_temperature_model(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Fit a seasonal curve of highs, and today's normal high, per location with enough data."""
    return seasonal.fit_seasonal_curves(Dataset(spark, folder).weather(), today)


def unusual_days(
    spark: SparkSession, folder: str, deviations: float = 2.5
) -> DataFrame:
    """Return the days that were anomalously warm or cold for their location and season."""
    curves = seasonal_temperature_model(spark, folder)
    return seasonal.unusual_days(Dataset(spark, folder).weather(), curves, deviations)
