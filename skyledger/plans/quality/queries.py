"""Queries that validate the primary store and report failures."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.validate import validate
from skyledger.operators import quality
from skyledger.sources.dataset import Dataset


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six data quality checks and return the results per location."""
    return validate(Dataset(spark, folder).stores()["primary"]).report


def quality_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the six checks by area to show where the data is not ready for dashboards."""
    dataset = Dataset(spark, folder)
    return quality.quality_by_area(dataset.weather(), dataset.locations())


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Check the exact and minimum row count rules per location, including empty locations."""
    dataset = Dataset(spark, folder)
    return quality.row_counts(dataset.weather(), dataset.locations())


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns that contain missing values, with counts per location."""
    return quality.null_counts(Dataset(spark, folder).weather())


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows with a duplicate (location, date) key."""
    return quality.duplicate_rows(Dataset(spark, folder).weather())


def check_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with physically implausible temperatures."""
    return quality.find_invalid_temperatures(Dataset(spark, folder).weather())


def check_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with an invalid precipitation probability or total."""
    return quality.find_invalid_precipitation(Dataset(spark, folder).weather())


def derived_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose temperature range or category is inconsistent with their measures."""
    return quality.find_inconsistent_days(Dataset(spark, folder).weather())
