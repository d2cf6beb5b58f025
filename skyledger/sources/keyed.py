"""Keyed tables for results that a stream maintains through upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from skyledger.files import SharedPath, rebalance_for_write
from skyledger.operators.groups import (
    sum_counts_by_key,
    first_row_per_group,
    prefilter_by_keys,
)
from skyledger.schema import DATE
from skyledger.scratch import cached
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.table import read_overlapping_rows


class KeyedTable:
    """A Parquet change log, deduplicated on read to the latest row per key.

    An upsert appends only the changed rows, so a small batch never rewrites a large table. Every
    `compact_every` upserts, the log is compacted to remove superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        keys: Sequence[str],
        compact_every: int = 100,
    ):
        self.keys = keys
        self.compact_every = compact_every
        self._changes = ParquetTable(spark, path)

    def exists(self) -> bool:
        """Return whether an upsert has created the table."""
        return self._changes.exists()

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the scan."""
        return self._latest(self._changes.read())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return the latest rows for at least the keys in `df`.

        Most other keys are filtered out before any shuffle. If the table does not exist yet, return
        an empty DataFrame with the schema of `df`.
        """
        if not self.exists():
            return df.limit(0)
        if DATE in self.keys:
            return self._latest(read_overlapping_rows(self._changes, df))
        return self._latest(prefilter_by_keys(self._changes.read(), df, self.keys))

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df`, which must have at most one row per key. See `Table.append` for `label`."""
        changes = df.withColumn("revision", lit(self._changes.loads()))
        output_df = (
            changes if DATE in self.keys else rebalance_for_write(changes, self.keys)
        )
        self._changes.append(output_df, label)
        if self._changes.loads() > self.compact_every * (self._changes.rewrites() + 1):
            self._changes.replace(self.read().withColumn("revision", lit(0)))

    def add(self, increments: DataFrame, label: str) -> None:
        """Increment the stored counts by key. Idempotent for a given `label`."""
        with cached(increments):
            flagged_df = increments.withColumn("touched", lit(1))
            totals = sum_counts_by_key(
                self.keys, flagged_df, self.read_near(increments)
            )
            self.upsert(totals.filter(col("touched") > 0).drop("touched"), label)

    def _latest(self, changes: DataFrame) -> DataFrame:
        if self._changes.loads() > 1:
            changes = first_row_per_group(changes, self.keys, [desc("revision")])
        return changes.drop("revision")
