"""Access to a directory that holds the input tables under their standard names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.files import SharedPath
from skyledger.operators.days import stored_days
from skyledger.schema import (
    LOCATION_SCHEMA,
    RAW_COLUMNS,
    REQUEST_SCHEMA,
    select_required,
)
from skyledger.sources.landing import read_payloads
from skyledger.sources.parquet import ParquetTable


@dataclass(frozen=True)
class Dataset:
    """Read-only input tables, each a Parquet file or directory at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the URI of the named table."""
        return (SharedPath(self.spark, str(self.folder)) / f"{name}.parquet").uri

    def table(self, name: str, schema: str | None = None) -> ParquetTable:
        """Return the named table."""
        return ParquetTable(self.spark, self.path(name), schema)

    def locations(self) -> DataFrame:
        """Read the locations to fetch forecasts for."""
        return self.table("locations", LOCATION_SCHEMA).read()

    def payloads(self) -> DataFrame:
        """Read the landed responses from the forecast service."""
        return read_payloads(self.spark, self.path("payloads"))

    def raw(self) -> DataFrame:
        """Read the raw feed of flat text rows. Raises if a required column is missing."""
        return select_required(self.table("raw_weather").read(), RAW_COLUMNS)

    def weather(self) -> DataFrame:
        """Read cleaned daily weather from the primary store. Raises if a column is missing."""
        return stored_days(self.table("weather_data").read())

    def fallback(self) -> DataFrame:
        """Read the secondary store as is, with dates as strings."""
        return self.table("weather_fallback").read()

    def requests(self) -> DataFrame:
        """Read the filter requests sent by dashboard users."""
        return self.table("view_requests", REQUEST_SCHEMA).read()

    def stores(self) -> dict[str, ParquetTable]:
        """Return the primary and fallback stores in priority order."""
        return {
            "primary": self.table("weather_data"),
            "fallback": self.table("weather_fallback"),
        }

    def copy_of_store(self, path: str | SharedPath) -> ParquetTable:
        """Copy the primary store to a new table that a job can safely modify."""
        target = ParquetTable(self.spark, path)
        target.replace(self.weather())
        return target
