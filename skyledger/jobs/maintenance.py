"""Table maintenance jobs: repair, compaction and export."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    spark_partition_id,
    trunc,
)

from skyledger.files import SharedPath, write_and_read
from skyledger.functions.rules import LIMITS, Limits
from skyledger.jobs.quarantine import Quarantine
from skyledger.jobs.validate import ValidationResult, validate
from skyledger.operators.days import with_positions, cast_to_stored_types
from skyledger.operators.groups import GroupSkew
from skyledger.operators.stores import fingerprint, with_removal_reason
from skyledger.schema import DATE, LOCATION_ID, MONTH, STORED_COLUMNS
from skyledger.scratch import materialize, short_lived_results
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.table import Readable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 20_000_000


class RewriteMismatchError(RuntimeError):
    """Raised when the rows of a rewritten table do not match its source."""


def repair_table(
    table: ParquetTable, quarantine: Quarantine, limits: Limits = LIMITS
) -> ValidationResult:
    """Rewrite the table without incomplete, out-of-range and duplicate rows, then validate it.

    Removed rows are quarantined with their removal reason before the rewrite is published.
    """
    with table.rewrite() as rewrite, short_lived_results():
        flagged_df = materialize(
            with_removal_reason(cast_to_stored_types(table.read()), limits)
        )
        rewrite.write(flagged_df.filter(isnull("reason")).drop("reason"), arranged=True)
        removed_df = flagged_df.filter(isnotnull("reason")).select(
            *STORED_COLUMNS, "reason"
        )
        quarantine.stored_days.append(removed_df, f"repair-{table.state_id()}")
    return validate(table, limits)


def compact_by_month(
    source: Readable, target: ParquetTable, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite a table's rows, unchanged, into one partition per month plus one for null dates.

    Files hold up to `rows_per_file` rows, sorted to enable data skipping on date and location
    filters. The output is verified against the source before it is published, and `target` may be
    the source itself. Returns one summary row per partition.
    """
    with target.rewrite() as rewrite:
        weather_df = cast_to_stored_types(source.read())
        expected = fingerprint(weather_df).first()
        partitioned_df = _sort_for_write(weather_df, expected.row_count / rows_per_file)
        actual = fingerprint(rewrite.write(partitioned_df, True, rows_per_file)).first()
        if actual != expected:
            raise RewriteMismatchError(f"expected {expected} but wrote {actual}")
    log.info("compacted %d rows into %s", expected.row_count, target)
    return _summarize_month_partitions(
        target.root, weather_df.withColumn(MONTH, col(DATE))
    )


def write_ordered_series(
    weather_df: DataFrame, output_dir: str | SharedPath
) -> DataFrame:
    """Write the rows with their positions to a new directory, sorted by location and position.

    The sort order holds both within and across files. Returns the rows read back from the output.
    """
    skew = GroupSkew.of(weather_df, [LOCATION_ID])
    if skew.condition is not None:
        return write_and_read(
            with_positions(weather_df, skew).orderBy(LOCATION_ID, "pos"), output_dir
        )
    # Each location fits in one file, so a single shuffle covers both row numbering and sorting.
    series_df = with_positions(weather_df.repartitionByRange(LOCATION_ID), skew)
    return write_and_read(
        series_df.sortWithinPartitions(LOCATION_ID, "pos"), output_dir
    )


def _sort_for_write(weather_df: DataFrame, estimated_files: float) -> DataFrame:
    """Range-partition the rows by month, location and date.

    The input partition ID breaks ties, so duplicates of one row can spread across several tasks.
    """
    # Range bounds are estimates. The 10% headroom keeps a task from overflowing into a tiny file.
    num_partitions = max(
        math.ceil(1.1 * estimated_files),
        weather_df.sparkSession.sparkContext.defaultParallelism,
    )
    salted_df = weather_df.withColumn("origin", spark_partition_id())
    range_keys = [trunc(DATE, "month"), LOCATION_ID, DATE, "origin"]
    return salted_df.repartitionByRange(num_partitions, *range_keys).drop("origin")


def _summarize_month_partitions(
    table_dir: SharedPath, template_df: DataFrame
) -> DataFrame:
    df = table_dir.spark.read.schema(template_df.schema).parquet(table_dir.uri)
    file_stats_df = df.groupBy(
        MONTH, LOCATION_ID, col("_metadata.file_name").alias("file")
    ).agg(
        count("*").alias("rows"), F.min(DATE).alias("first"), F.max(DATE).alias("last")
    )
    return file_stats_df.groupBy(MONTH).agg(
        F.sum("rows").alias("row_count"),
        count_distinct(LOCATION_ID).alias("location_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        count_distinct("file").alias("file_count"),
    )
