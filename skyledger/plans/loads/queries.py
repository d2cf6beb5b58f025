"""Queries that run a load in a scratch directory or preview it as a dry run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from skyledger.jobs.etl import run_etl
from skyledger.jobs.quarantine import Quarantine
from skyledger.operators.cleaning import on_all_cores
from skyledger.operators.days import replace_nan_with_null
from skyledger.plans.defaults import SECOND_RUN_FROM
from skyledger.schema import FETCHED_AT
from skyledger.scratch import new_scratch_dir
from skyledger.sources.dataset import Dataset
from skyledger.sources.parquet import ParquetTable


def etl_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on a copy of the store and report counts and check results per location."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_dir(spark, "etl")
    table = dataset.copy_of_store(work_dir / "weather")
    quarantine = Quarantine(spark, work_dir / "quarantine")
    return run_etl(dataset.payloads, table, quarantine, work_dir / "runs").summary
