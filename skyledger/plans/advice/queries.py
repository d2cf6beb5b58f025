"""Queries that derive advisories from stored daily weather."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import advisories, matches, outdoors, seasons
from skyledger.sources.dataset import Dataset


def traffic_advisories(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic advisories per location: risky days, best days, wet roads and heat."""
    return advisories.traffic_advisories(Dataset(spark, folder).weather())


def agriculture_advisories(spark: SparkSession, folder: str) -> DataFrame:
    """Return farming advisories per location: frost, rainfall, irrigation and planting days."""
    return advisories.agriculture_advisories(Dataset(spark, folder).weather())


def tourism_advisories(spark: SparkSession, folder: str) -> DataFrame:
    """Return tourism advisories per location: best days, indoor days and longest good streak."""
    return advisories.tourism_advisories(Dataset(spark, folder).weather())


def rule_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days matching each traffic and farming rule, flagging those in an advisory."""
    return matches.rule_days(Dataset(spark, folder).weather())


def rule_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days matching each rule and sum the rainfall, per location."""
    return matches.rule_match_counts(Dataset(spark, folder).weather())


def outdoor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each day for outdoor activities, flagging ideal days and days to avoid."""
    return outdoors.outdoor_scores(Dataset(spark, folder).weather())


def top_outdoor_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three outdoor days for each location."""
    return outdoors.top_outdoor_days(Dataset(spark, folder).weather())


def longest_good_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest streak of good outdoor days for each location."""
    return outdoors.longest_good_streaks(Dataset(spark, folder).weather())


def best_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three locations with the best outdoor weather per area and day."""
    dataset = Dataset(spark, folder)
    return outdoors.best_destinations(dataset.weather(), dataset.locations())


def weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find heat waves, frost spells, wet spells and planting windows as runs of calendar days."""
    return seasons.weather_spells(Dataset(spark, folder).weather())


def frost_free_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's longest period between two frosts, with planting days and rainfall."""
    return seasons.frost_free_seasons(Dataset(spark, folder).weather())
