"""Queries that read a table as a stream and return the final published output."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.files import OwnFolder
from skyledger.functions.dates import utc_date
from skyledger.jobs.quarantine import Quarantine
from skyledger.operators.days import replace_nan_with_null
from skyledger.plans.defaults import SECOND_RUN_FROM
from skyledger.schema import FETCHED_AT, REQUEST_SCHEMA, STORED_SCHEMA
from skyledger.scratch import new_scratch_dir
from skyledger.sources.dataset import Dataset
from skyledger.sources.landing import replay_payloads, stream_payloads
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.service import RecordedService
from skyledger.streaming.forecasts import raise_alerts, track_latest_forecasts
from skyledger.streaming.monitors import FeedMonitor, QualityMonitor, track_kpis
from skyledger.streaming.polling import poll_forecasts
from skyledger.streaming.serving import serve_views


def _primary_store(spark: SparkSession, folder: str) -> ParquetTable:
    return Dataset(spark, folder).stores()["primary"]
