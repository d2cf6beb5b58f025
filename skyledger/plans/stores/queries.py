"""Queries over the primary and secondary stores."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from skyledger.jobs.maintenance import ROWS_PER_FILE, compact_by_month, repair_table
from skyledger.jobs.quarantine import Quarantine
from skyledger.operators import seasons, stores
from skyledger.operators.days import replace_nan_with_null
from skyledger.plans.defaults import STORE_HORIZON
from skyledger.scratch import new_scratch_dir
from skyledger.sources.dataset import Dataset
from skyledger.sources.failover import read_first_available
from skyledger.sources.parquet import ParquetTable


def fallback_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failover and return the rows served with and without the primary store."""
    default_stores = Dataset(spark, folder).stores()
    missing_table = ParquetTable(spark, new_scratch_dir(spark, "absent"))
    scenarios = {
        "primary_up": default_stores,
        "primary_down": {**default_stores, "primary": missing_table},
    }
    results = []
    for scenario, candidates in scenarios.items():
        store_name, weather = read_first_available(candidates)
        source_cols = [
            lit(scenario).alias("scenario"),
            lit(store_name).alias("store_name"),
        ]
        results.append(weather.select(*source_cols, "*"))
    return reduce(DataFrame.unionByName, results)


def store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dates that a failover would lose, gain or change, per location."""
    dataset = Dataset(spark, folder)
    return stores.reconcile(dataset.weather(), dataset.fallback())


def stored_table_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the store with incomplete, out-of-range and duplicate rows removed."""
    work_dir = new_scratch_dir(spark, "repair")
    table = Dataset(spark, folder).copy_of_store(work_dir / "weather")
    repair_table(table, Quarantine(spark, work_dir / "quarantine"))
    return table.read()


def stored_table_compaction(
    spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the store into monthly partitions, verify the result and summarize each partition."""
    target = ParquetTable(spark, new_scratch_dir(spark, "compacted"))
    return compact_by_month(
        Dataset(spark, folder).stores()["primary"], target, rows_per_file
    )


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing date ranges within each stored series."""
    return seasons.calendar_gaps(Dataset(spark, folder).weather())


def backfill_plan(
    spark: SparkSession, folder: str, through: date = STORE_HORIZON
) -> DataFrame:
    """Plan the fewest 28-day fetches needed to backfill each location's missing days."""
    return seasons.backfill_plan(Dataset(spark, folder).weather(), through)
