"""Storage-independent table interfaces used by jobs."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, isnull, last_day, lit, trunc

from skyledger.operators.days import cast_to_stored_types
from skyledger.operators.groups import prefilter_by_keys
from skyledger.schema import DATE, LOCATION_ID, MONTH

# One row per loaded fetch. Raw batches have no payload ID.
LEDGER_SCHEMA = "location_id BIGINT, fetched_micros BIGINT, payload_id BIGINT"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table while a job is writing to it."""


class Readable(Protocol):
    """A data source that can be read as a DataFrame."""

    def exists(self) -> bool:
        """Return whether the source exists. Errors other than "not found" are propagated."""

    def read(self) -> DataFrame:
        """Read all rows."""


class Table(Readable, Protocol):
    """A table that supports appends from one writer at a time."""

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """Read all rows or, if `months` is given, at least the rows in those months.

        Each month is identified by its first day. A None entry selects rows with a null date.
        """

    def count(self) -> int:
        """Return the row count without fetching the rows."""

    def loaded_fetches(self) -> DataFrame | None:
        """Return the `fetches` recorded by all previous appends, or None if there are none."""

    def append(
        self, df: DataFrame, label: str | None = None, fetches: DataFrame | None = None
    ) -> DataFrame:
        """Append `df` atomically, creating the table if needed, and return the rows written.

        Table columns missing from `df` are set to null. `fetches`, in `LEDGER_SCHEMA`, are recorded
        in the same commit. If `df` is empty, an existing table is left unchanged.

        `label` is an idempotency key that identifies one micro-batch of a stream. If it has already
        been committed, the append is treated as a replay and nothing is written.
        """


@dataclass(frozen=True)
class SingleSiteTable:
    """An adapter for a `Table` that stores one location's daily rows without a location column."""

    table: Table
    location_id: int

    def __str__(self) -> str:
        return str(self.table)

    def exists(self) -> bool:
        """See `Table`."""
        return self.table.exists()

    def count(self) -> int:
        """See `Table`."""
        return self.table.count()

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """See `Table`. Adds the location ID column."""
        return self._located(self.table.read(months))

    def loaded_fetches(self) -> DataFrame | None:
        """See `Table`."""
        return self.table.loaded_fetches()

    def append(
        self, df: DataFrame, label: str | None = None, fetches: DataFrame | None = None
    ) -> DataFrame:
        """See `Table`. Fails if any row belongs to another location."""
        check = assert_true(
            col(LOCATION_ID) == self.location_id, "table holds one location only"
        )
        validated_df = df.filter(check.isNull()).drop(LOCATION_ID)
        return self._located(self.table.append(validated_df, label, fetches))

    def _located(self, df: DataFrame) -> DataFrame:
        return df.select(lit(self.location_id).cast("long").alias(LOCATION_ID), "*")


def read_overlapping_rows(
    table: Table, df: DataFrame, date_col: str = DATE
) -> DataFrame:
    """Read the rows of `table` that may match `df` on location and date.

    Only the months in `df` are read, and other locations are filtered out in the scan, so a small
    load does not scan years of history even if it contains an old row. The result is empty if the
    table does not exist.
    """
    if not table.exists():
        return df.limit(0)
    month_col = trunc(date_col, "month")
    keys_df = df.select(LOCATION_ID, month_col.alias(MONTH)).distinct()
    key_counts = dict(keys_df.groupBy(MONTH).count().collect())
    stored = cast_to_stored_types(table.read(key_counts.keys())).withColumn(
        MONTH, month_col
    )
    return prefilter_by_keys(
        stored, keys_df, [LOCATION_ID, MONTH], sum(key_counts.values())
    ).drop(MONTH)


def filter_to_month_range(
    df: DataFrame, months: Collection[date | None], date_col: str = DATE
) -> DataFrame:
    """Filter to the date range spanned by `months`, using a predicate that can be pushed down."""
    month_starts = [month for month in months if month]
    first, last = (
        lit(bound(month_starts, default=None)).cast("date") for bound in (min, max)
    )
    in_range = col(date_col).between(first, last_day(last))
    return cast_to_stored_types(df).filter(
        in_range | isnull(date_col) if None in months else in_range
    )
