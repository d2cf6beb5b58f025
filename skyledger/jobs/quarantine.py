"""Quarantine invalid input with its rejection reason, so one bad fetch does not fail a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.files import SharedPath, rebalance_for_write
from skyledger.operators.groups import join_aggregate, anti_join
from skyledger.operators.payloads import FETCH_KEYS, rejected_payloads
from skyledger.schema import BATCH_KEYS, RAW_COLUMNS
from skyledger.scratch import materialize
from skyledger.sources.parquet import ParquetTable


class Quarantine:
    """A directory with one quarantine table per record type, since each has its own schema."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.root = SharedPath(spark, str(path))
        self.payloads, self.batches, self.stored_days, self.fallback_days = (
            ParquetTable(spark, self.root / table_name, month_of=None)
            for table_name in ("payloads", "batches", "stored_days", "fallback_days")
        )

    def __str__(self) -> str:
        return self.root.uri


def quarantine_rows(
    df: DataFrame, table: ParquetTable, keys: Sequence[str]
) -> DataFrame:
    """Append and return the rows whose keys are not yet in the table, so reruns are idempotent."""
    if table.exists():
        df = anti_join(df, table.read(), keys)
    return table.append(rebalance_for_write(df, keys))


def quarantine_payloads(screened_df: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Quarantine each rejected payload once, preserving its original body."""
    return quarantine_rows(
        rejected_payloads(screened_df), quarantine.payloads, FETCH_KEYS
    )


def quarantine_batches(
    raw_df: DataFrame, reasons_df: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Quarantine all raw rows of the batches in `reasons_df`, which has one row per batch."""
    # Materialize the reasons so Spark knows they are small and can avoid shuffling the raw rows.
    rejected_df = join_aggregate(
        raw_df.select(*RAW_COLUMNS), materialize(reasons_df), BATCH_KEYS
    )
    return quarantine_rows(rejected_df, quarantine.batches, BATCH_KEYS)
