"""Queries that produce dashboard data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.daily import publish_run
from skyledger.jobs.dashboard import Dashboard
from skyledger.jobs.etl import run_etl
from skyledger.jobs.maintenance import write_ordered_series
from skyledger.jobs.quarantine import Quarantine
from skyledger.operators import charts, distributions, kpis, views
from skyledger.plans.defaults import LAST_FETCH_DAY, TODAY
from skyledger.scratch import new_scratch_dir
from skyledger.sources.dataset import Dataset


def dashboard_refresh(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Publish all dashboard tables and return one overview row per location."""
    dashboard = Dashboard(spark, new_scratch_dir(spark, "dashboard"))
    dashboard.refresh(Dataset(spark, folder).stores(), today)
    return dashboard.overview()


def feed_to_dashboard(
    spark: SparkSession,
    folder: str,
    published_on: date = TODAY,
    today: date = LAST_FETCH_DAY,
) -> DataFrame:
    """Load the payloads into a copy of the store, update its dashboard and report the changes."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_dir(spark, "daily")
    table = dataset.copy_of_store(work_dir / "weather")
    dashboard = Dashboard(spark, work_dir / "dashboard")
    dashboard.refresh({"primary": table}, published_on)
    run = run_etl(
        dataset.payloads,
        table,
        Quarantine(spark, work_dir / "quarantine"),
        work_dir / "runs",
    )
    return publish_run(run, table, dashboard, today)


def published_dashboard_filter(
    spark: SparkSession,
    folder: str,
    category: str = "Mild",
    start_pos: int = 7,
    end_pos: int = 365,
) -> DataFrame:
    """Publish the dashboard, then query it with the same filter for every location."""
    dashboard = Dashboard(spark, new_scratch_dir(spark, "dashboard"))
    dashboard.refresh(Dataset(spark, folder).stores(), TODAY)
    return dashboard.filtered_charts(category, start_pos, end_pos)


def dashboard_header(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each listed location's name, date range, category for today and update date."""
    dataset = Dataset(spark, folder)
    return kpis.dashboard_headers(dataset.locations(), dataset.weather(), today)


def kpi_summary(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return extremes, mean rain and temp range, day counts and today's category per location."""
    return kpis.location_kpis(Dataset(spark, folder).weather(), today)


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return day counts and percentages per location and category, ranked by frequency."""
    return kpis.category_mix(Dataset(spark, folder).weather())


def area_kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the KPIs by area and month, by area, and overall."""
    dataset = Dataset(spark, folder)
    return kpis.area_rollup(dataset.weather(), dataset.locations())


def rolling_28_day_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute extremes, day counts and rainfall over a rolling 28-day window around each day."""
    return kpis.rolling_kpis(Dataset(spark, folder).weather())


def ordered_series(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store as date-ordered series with row positions, and return the export."""
    return write_ordered_series(
        Dataset(spark, folder).weather(), new_scratch_dir(spark, "series")
    )


def position_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first, middle and last position of each location's range slider, with dates."""
    return views.position_marks(Dataset(spark, folder).weather())


def filtered_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows matching each request, filtered by slider position and then by category."""
    dataset = Dataset(spark, folder)
    return views.filtered_views(dataset.requests(), dataset.weather())


def filtered_chart_points(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the temperature, rain, scatter and temperature range chart points per request."""
    return charts.with_chart_columns(filtered_view(spark, folder), today)


def temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of the shaded band between highs and lows for each filter request."""
    dataset = Dataset(spark, folder)
    return views.temperature_bands(dataset.requests(), dataset.weather())


def temperature_trend(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return daily highs and lows, with a marker for today."""
    return charts.temperature_trend(Dataset(spark, folder).weather(), today)


def precipitation_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily precipitation totals, with wet days flagged."""
    return charts.precipitation_series(Dataset(spark, folder).weather())


def temp_vs_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled scatter points of daily high against precipitation probability."""
    return charts.scatter_points(Dataset(spark, folder).weather())


def scatter_sample(spark: SparkSession, folder: str, size: int = 200) -> DataFrame:
    """Return a weighted sample of scatter points per area and category, small enough to plot."""
    dataset = Dataset(spark, folder)
    return distributions.scatter_sample(dataset.weather(), dataset.locations(), size)


def range_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily temperature ranges indexed by ISO week and weekday."""
    return charts.temp_range_calendar(Dataset(spark, folder).weather())


def weekly_range_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return a week-by-weekday grid of temperature ranges for each location."""
    return charts.weekly_range_grid(Dataset(spark, folder).weather())
