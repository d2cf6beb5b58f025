"""CLI option definitions and helpers that resolve them to tables and services."""

import json
from argparse import Namespace
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.rules import Limits, Rules
from skyledger.jobs.maintenance import ROWS_PER_FILE
from skyledger.jobs.quarantine import Quarantine
from skyledger.operators.views import ALL_CATEGORIES
from skyledger.plans.catalog import all_queries
from skyledger.schema import LOCATION_SCHEMA
from skyledger.sources.jdbc import JdbcTable
from skyledger.sources.landing import FILE_FORMATS, stream_payloads
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.service import HttpService
from skyledger.sources.table import SingleSiteTable, Table
from skyledger.streaming.progress import FILES_PER_BATCH, Progress

SINGLE_SITE_ID = 1


def json_file(path: str) -> dict:
    """Load an object from a local JSON file."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise ValueError(error) from error


OPTIONS = {
    "table": {"help": "the stored table: a Parquet path or a JDBC URL"},
    "fallback": {"help": "the secondary store: a Parquet path or a JDBC URL"},
    "jdbc-table": {"default": "weather_data", "help": "the table's name in a database"},
    "jdbc-properties": {
        "type": json_file,
        "help": "JSON file with user, password and the like",
    },
    "single-site": {
        "action": "store_true",
        "help": "one place per store, without location_id",
    },
    "locations": {"help": "Parquet table of the places to fetch"},
    "at": {
        "nargs": 2,
        "type": float,
        "metavar": ("LAT", "LON"),
        "help": "fetch this one place",
    },
    "endpoint": {"help": "URL of the forecast service"},
    "tasks": {"type": int, "help": "how many tasks may call the service at once"},
    "payloads": {"help": "folder in which payloads land"},
    "format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "format of landed payloads",
    },
    "raw": {"help": "Parquet table of raw text rows"},
    "requests": {"help": "folder in which filter requests land"},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "run-log": {"help": "folder with one entry per run"},
    "output": {"help": "folder for the results"},
    "dashboard": {"help": "folder of the published dashboard"},
    "category": {"default": ALL_CATEGORIES, "help": "the weather category to show"},
    "start-pos": {"type": int, "help": "the first row position to show, from 0"},
    "end-pos": {"type": int, "help": "the last row position to show"},
    "refresh": {
        "action": "store_true",
        "help": "take a new snapshot of the table first",
    },
    "label": {
        "help": "a name for this fetch; a rerun under it asks only for places it lacks"
    },
    "rules": {
        "type": json_file,
        "help": "JSON file with thresholds that replace the defaults",
    },
    "expected-rows": {
        "type": int,
        "default": Limits.expected_rows,
        "help": "rows per location",
    },
    "exact-rows": {
        "action": "store_true",
        "help": "more rows than expected fail the check too",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on an unusable payload (etl) or on a failed check (validate)",
    },
    "today": {"type": date.fromisoformat, "help": "the date to show as today"},
    "held-out-from": {
        "type": date.fromisoformat,
        "help": "the first day not to train on",
    },
    "rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the largest file to write",
    },
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "files per micro-batch",
    },
    "data": {"help": "folder with the input tables under their usual names"},
    "name": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "set": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "a parameter of the query",
    },
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for one command."""

    spark: SparkSession
    options: Namespace

    def parquet(self, path: str, schema: str | None = None) -> ParquetTable:
        """Return the Parquet table at the given path."""
        return ParquetTable(self.spark, path, schema)

    def store(self, uri: str) -> Table:
        """Return the table for a Parquet path or JDBC URL."""
        options = self.options
        if uri.startswith("jdbc:"):
            table = JdbcTable(
                self.spark, uri, options.jdbc_table, options.jdbc_properties
            )
        else:
            table = self.parquet(uri)
        return SingleSiteTable(table, SINGLE_SITE_ID) if options.single_site else table

    def quarantine(self) -> Quarantine:
        """Return the quarantine for rejected rows."""
        return Quarantine(self.spark, self.options.quarantine)

    def locations(self) -> DataFrame:
        """Return the locations to fetch, from either --locations or --at."""
        if bool(self.options.locations) == bool(self.options.at):
            raise ValueError("give either --locations or --at")
        if self.options.locations:
            return self.parquet(self.options.locations).read()
        location_row = (SINGLE_SITE_ID, *self.options.at, None, None)
        return self.spark.createDataFrame([location_row], LOCATION_SCHEMA)

    def service(self) -> HttpService:
        """Return an HTTP client for the live forecast service."""
        return HttpService(self.options.endpoint, tasks=self.options.tasks)

    def payload_stream(self) -> DataFrame:
        """Return a streaming DataFrame of payloads from the landing directory."""
        options = self.options
        return stream_payloads(
            self.spark, options.payloads, options.format, options.files_per_batch
        )

    def progress(self) -> Progress:
        """Return the stream's checkpoint and trigger settings."""
        return Progress(self.options.checkpoint, self.options.every)

    def rules(self) -> Rules:
        """Return the rule thresholds with any --rules overrides applied."""
        return Rules(**(self.options.rules or {}))

    def limits(self) -> Limits:
        """Return the thresholds for the data quality checks."""
        return Limits(self.options.expected_rows, self.options.exact_rows)
