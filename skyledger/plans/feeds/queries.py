"""Queries over the payload and raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.extract import fetch_forecasts, build_fetch_report
from skyledger.jobs.quarantine import Quarantine, quarantine_payloads
from skyledger.operators import cleaning, feeds, payloads
from skyledger.operators.cleaning import on_all_cores
from skyledger.plans.defaults import FIRST_FETCH_DAY, LAST_FETCH_DAY
from skyledger.scratch import new_scratch_dir
from skyledger.sources.dataset import Dataset
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.service import RecordedService


def forecast_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch and land every location's forecast, using recorded responses instead of the service."""
    dataset = Dataset(spark, folder)
    landing_table = ParquetTable(spark, new_scratch_dir(spark, "landing"))
    landed = fetch_forecasts(
        dataset.locations(), RecordedService(dataset.payloads()), landing_table
    )
    return build_fetch_report(dataset.locations(), landed)


def payload_to_rows(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Explode valid payloads into daily rows. With `strict`, an invalid payload fails the query."""
    validated = payloads.deduplicate_and_validate(Dataset(spark, folder).payloads())
    return payloads.explode_payloads(payloads.accepted_payloads(validated, strict))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid payloads and return them with their rejection reasons."""
    validated = payloads.validate_payloads(
        on_all_cores(Dataset(spark, folder).payloads())
    )
    quarantine = Quarantine(spark, new_scratch_dir(spark, "quarantine"))
    return quarantine_payloads(validated, quarantine).drop("http_status", "body")


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report imputed value counts, the medians used and the remaining nulls per batch."""
    return cleaning.imputation_audit(on_all_cores(Dataset(spark, folder).raw()))


def feed_freshness(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_FETCH_DAY,
    last_day: date = LAST_FETCH_DAY,
) -> DataFrame:
    """Report which locations have missing or failing daily fetches, and since when."""
    dataset = Dataset(spark, folder)
    payloads_df = on_all_cores(dataset.payloads())
    return feeds.feed_freshness(dataset.locations(), payloads_df, first_day, last_day)


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct locations and location-days delivered, per fetch day and cumulatively."""
    return feeds.approximate_coverage(on_all_cores(Dataset(spark, folder).raw()))


def latest_forecast_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's upcoming forecast directly from its latest valid payload."""
    return feeds.latest_outlook(on_all_cores(Dataset(spark, folder).payloads()))
