"""Streaming metrics: KPIs and data quality counters for a growing table, and feed health.

Detecting duplicates requires every previously seen key. The quality and feed monitors store these
in a narrow `seen` table alongside their `totals`. Totals are committed first and both writes use
the batch label as an idempotency key, so a failure between them does not cause double counting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from skyledger.files import SharedPath
from skyledger.functions.dates import utc_date
from skyledger.functions.logic import all_of
from skyledger.functions.rules import LIMITS, Limits
from skyledger.operators.feeds import fetch_outcomes, hourly_health
from skyledger.operators.groups import join_aggregate
from skyledger.operators.kpis import history_kpis
from skyledger.operators.payloads import FETCH_KEYS
from skyledger.operators.quality import duplicate_row_count, count_violations_by_date
from skyledger.schema import DATE, FETCHED_AT, LOCATION_ID
from skyledger.scratch import cached
from skyledger.sources.keyed import KeyedTable
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.table import read_overlapping_rows
from skyledger.streaming.progress import Progress, unless_rewritten


def track_kpis(
    source: ParquetTable,
    path: str | SharedPath,
    progress: Progress,
    files_per_batch: int | None = None,
) -> KeyedTable:
    """Incrementally update each location's KPIs. Raises if `source` has been rewritten.

    The streaming state holds one small row per location.
    """
    table = KeyedTable(source.spark, path, [LOCATION_ID])
    # Omit the label: a replayed batch must run to advance the state, and the upsert is idempotent.
    handler = unless_rewritten(
        source, progress, lambda updates, _: table.upsert(updates)
    )
    progress.run(history_kpis(source.stream(files_per_batch)), handler, mode="update")
    return table


class QualityMonitor:
    """Maintains data quality counters per location as rows are appended."""

    def __init__(
        self, spark: SparkSession, path: str | SharedPath, limits: Limits = LIMITS
    ):
        root = SharedPath(spark, str(path))
        self.totals = KeyedTable(spark, root / "totals", [LOCATION_ID])
        self.seen = ParquetTable(spark, root / "seen")
        self.limits = limits

    def follow(
        self,
        source: ParquetTable,
        progress: Progress,
        files_per_batch: int | None = None,
    ) -> None:
        """Stream rows from `source` into the counters. Raises if `source` has been rewritten."""
        handler = unless_rewritten(source, progress, self.update)
        progress.run(source.stream(files_per_batch), handler)

    def update(self, batch: DataFrame, label: str) -> None:
        """Update the counters from one micro-batch.

        All rows that share a location and date count as duplicates, including the first.
        """
        keys = [DATE, LOCATION_ID]
        with cached(
            count_violations_by_date(batch, [LOCATION_ID], self.limits)
        ) as daily_counts:
            seen = read_overlapping_rows(self.seen, daily_counts)
            prior_counts = seen.groupBy(*keys).agg(F.sum("row_count").alias("earlier"))
            count_before = zeroifnull("earlier")
            count_after = count_before + col("row_count")
            new_duplicates = duplicate_row_count(count_after) - duplicate_row_count(
                count_before
            )
            increments = (
                join_aggregate(daily_counts, prior_counts, keys, "left")
                .groupBy(LOCATION_ID)
                .agg(
                    F.sum("row_count").alias("row_count"),
                    F.sum("nulls").alias("null_cells"),
                    F.sum(new_duplicates).alias("duplicate_rows"),
                    F.sum("temperature").alias("temperature_rows"),
                    F.sum("precipitation").alias("precipitation_rows"),
                )
            )
            self.totals.add(increments, label)
            self.seen.append(daily_counts.select(*keys, "row_count"), label)

    def read(self) -> DataFrame:
        """Return the current counters with an `all_passed` flag."""
        violation_cols = (
            "null_cells",
            "duplicate_rows",
            "temperature_rows",
            "precipitation_rows",
        )
        no_violations = all_of(col(name) == 0 for name in violation_cols)
        passed = no_violations & self.limits.enough_rows(col("row_count"))
        return self.totals.read().withColumn("all_passed", passed)


class FeedMonitor:
    """Counts feed deliveries, fetches and failures by UTC fetch hour."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        root = SharedPath(spark, str(path))
        self.totals = KeyedTable(spark, root / "totals", ["hour_start"])
        self.seen = ParquetTable(spark, root / "seen", month_of="fetch_date")

    def follow(self, payloads: DataFrame, progress: Progress) -> None:
        """Update the counters from a stream of payloads."""
        progress.run(payloads, self.update)

    def update(self, payloads: DataFrame, label: str) -> None:
        """Update the counters from one micro-batch. Duplicate payloads count only as deliveries."""
        with_date = fetch_outcomes(payloads).withColumn(
            "fetch_date", utc_date(col(FETCHED_AT))
        )
        with cached(with_date) as outcomes:
            seen = read_overlapping_rows(self.seen, outcomes, "fetch_date").select(
                *FETCH_KEYS
            )
            new_fetches = outcomes.join(seen, list(FETCH_KEYS), "left_anti")
            self.totals.add(hourly_health(outcomes, new_fetches), label)
            self.seen.append(new_fetches.select("fetch_date", *FETCH_KEYS), label)

    def read(self) -> DataFrame:
        """Return the current hourly counters."""
        return self.totals.read()
