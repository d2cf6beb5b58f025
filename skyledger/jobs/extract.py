"""Fetch the forecast for each location and write the responses to the landing table."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64

from skyledger.functions.logic import names_if_true
from skyledger.functions.rules import has_valid_coordinates
from skyledger.operators.payloads import transport_error_conditions
from skyledger.schema import FETCHED_AT, LOCATION_ID, PAYLOAD_ID, PAYLOAD_COLUMNS
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.service import Service


def fetch_forecasts(
    locations_df: DataFrame,
    service: Service,
    landing_table: ParquetTable,
    fetched_at: datetime | None = None,
    label: str | None = None,
) -> DataFrame:
    """Request one forecast per location with valid coordinates and return the landed payloads.

    Timeouts and error responses are landed too. Downstream steps read the landed files, so
    recomputation never calls the service again. If `label` has been used before, only locations
    not yet landed under it are fetched, and all payloads for that label are returned.
    """
    landed_dfs: list[DataFrame] = []
    while (
        label
        and (landed_df := landing_table.labelled_load(f"{label}.{len(landed_dfs)}"))
        is not None
    ):
        landed_dfs.append(landed_df)
    pending_df = locations_df.filter(has_valid_coordinates())
    for landed_df in landed_dfs:
        pending_df = pending_df.join(landed_df, LOCATION_ID, "left_anti")
    if not (landed_dfs and pending_df.isEmpty()):
        payloads_df = (
            service(pending_df)
            .withColumn(FETCHED_AT, lit(fetched_at or datetime.now(timezone.utc)))
            .withColumn(PAYLOAD_ID, xxhash64(FETCHED_AT, LOCATION_ID))
            .select(*PAYLOAD_COLUMNS)
        )
        landed_dfs.append(
            landing_table.append(payloads_df, label and f"{label}.{len(landed_dfs)}")
        )
    return reduce(DataFrame.unionByName, landed_dfs)


def build_fetch_report(locations_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return each location's outcome for one fetch: ok, http_error, no_response or bad_location."""
    failure_conditions = {
        "bad_location": ~has_valid_coordinates(),
        **transport_error_conditions(),
    }
    outcome = coalesce(*names_if_true(failure_conditions), lit("ok"))
    return locations_df.join(landed_df.hint("merge"), LOCATION_ID, "left").select(
        LOCATION_ID, outcome.alias("outcome"), "http_status", "body"
    )
