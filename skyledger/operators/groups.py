"""Per-group operations that stay parallel under data skew.

A window processes each group in a single task. That is the cheapest plan for small groups, such as
a location's days or a fetch's rows, but a bottleneck for skewed ones. Operators therefore measure
`GroupSkew` first, use a plain window for non-skewed groups and split the skewed ones. Both paths
give the same result; the row count only selects the plan. It also sets the number of partitions, so
that a larger table produces more tasks rather than larger ones.

The library's other windows run over aggregates with one row per date or category, so duplicate rows
do not increase their partition sizes.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.logic import all_of
from skyledger.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.skyledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
ROWS_PER_TASK_SETTING = "spark.skyledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MAX_LISTED_GROUPS = 1_000
MAX_BROADCAST_KEYS = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with at most one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A plain join would reuse the aggregate's partitioning and prevent that; null-safe keys allow it.
    """
    right_keys = {key: f"_key_{key}" for key in keys}
    join_condition = all_of(col(key).eqNullSafe(col(right_keys[key])) for key in keys)
    return rows.join(
        aggregated.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other`. Either side may contain duplicate keys."""
    return join_aggregate(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other`, the complement of `semi_join`."""
    return join_aggregate(rows, other.select(*keys).distinct(), keys, "left_anti")


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Prefilter `rows` to the fixed-width keys in `other`, without shuffling `rows`.

    Up to `MAX_BROADCAST_KEYS` distinct keys are broadcast. Above that, all rows are returned.
    """
    distinct_keys = other.select(*keys).distinct()
    if (distinct_keys.count() if key_count is None else key_count) > MAX_BROADCAST_KEYS:
        return rows
    return join_aggregate(rows, broadcast(distinct_keys), keys, "left_semi")


def deduplicate_wide_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates from wide rows whose fixed-width keys are mostly unique.

    Duplicate keys are found from the key columns alone, and only their rows are shuffled. Falls
    back to a full `distinct` if there are more than `MAX_BROADCAST_KEYS` duplicate keys.
    """
    duplicate_keys = materialize(
        rows.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    if duplicate_keys.count() > MAX_BROADCAST_KEYS:
        return rows.distinct()
    unique_rows, duplicate_rows = (
        join_aggregate(rows, broadcast(duplicate_keys), keys, how)
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(duplicate_rows.distinct())


def build_key_prefilter(other: DataFrame, key: str) -> Column:
    """Build a predicate that keeps at least the rows whose non-null key occurs in `other`.

    A small key set becomes an IN list, which unlike a join can be pushed down to the scan. With
    more than `MAX_LISTED_GROUPS` keys, the predicate keeps every row.
    """
    keys = other.select(key).distinct().orderBy(key).take(MAX_LISTED_GROUPS + 1)
    if len(keys) > MAX_LISTED_GROUPS:
        return lit(True)
    return col(key).isin([row[key] for row in keys])


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per group,
    regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def nulls_last(names: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the named columns."""
    return [asc_nulls_last(name) for name in names]


def sum_counts_by_key(
    keys: Sequence[str], counts: DataFrame, *others: DataFrame
) -> DataFrame:
    """Union the count tables and sum each count column by key, treating missing counts as 0."""
    for other in others:
        counts = counts.unionByName(other, allowMissingColumns=True)
    count_cols = [name for name in counts.columns if name not in keys]
    return counts.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for a sort or aggregation, or None if one task is enough.

    The count is rounded up to a multiple of the default parallelism. Spark sizes tasks by
    compressed bytes and caps their number at the shuffle partition count. Weather rows compress so
    well that such a task would hold millions of them in memory.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(row_count / (rows_per_task * cores))
        if row_count > rows_per_task
        else None
    )


@dataclass(frozen=True)
class GroupSkew:
    """Identifies skewed groups: those too large for a single task.

    `condition` selects their rows, or is None if there is no skew. It applies to any table with the
    same key columns, so skew can be measured on a cheap input and reused on an expensive derived
    table. `ordinary_rows` and `crowded_rows` are that input's non-skewed and skewed row counts.
    """

    condition: Column | None
    keys: Sequence[str] = ()
    ordinary_rows: int = 0
    crowded_rows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        threshold: int | None = None,
        size: str | None = None,
    ) -> Self:
        """Detect groups above `threshold` rows (default `max_group_rows`), reading only the keys.

        `size` names a weight column with the number of rows that each input row represents. If more
        than `MAX_LISTED_GROUPS` groups are skewed, every group is treated as skewed.
        """
        threshold = threshold or max_group_rows(rows.sparkSession)
        # An unhashed key allows predicate pushdown. A hash collision only causes extra splitting.
        group_key = xxhash64(*keys) if keys[1:] else col(keys[0])
        group_sizes = rows.groupBy(group_key.alias("group")).agg(
            F.sum(size or lit(1)).alias("count")
        )
        # All non-skewed groups aggregate into one null-keyed row, which sorts first.
        skewed_key = when(col("count") > threshold, struct("group")).alias("crowded")
        totals = group_sizes.groupBy(skewed_key).agg(F.sum("count").alias("rows"))
        collected_totals = totals.orderBy("crowded").take(MAX_LISTED_GROUPS + 2)
        skewed_sizes = {
            row.crowded.group: row.rows
            for row in collected_totals
            if row.crowded is not None
        }
        if len(skewed_sizes) > MAX_LISTED_GROUPS:
            return cls(lit(True), keys, 0, group_sizes.agg(F.sum("count")).first()[0])
        non_skewed_count = sum(
            row.rows for row in collected_totals if row.crowded is None
        )
        if not skewed_sizes:
            return cls(None, keys, non_skewed_count)
        is_skewed = group_key.isin([key for key in skewed_sizes if key is not None])
        return cls(
            group_key.isNull() | is_skewed,
            keys,
            non_skewed_count,
            sum(skewed_sizes.values()),
        )

    def narrowed(self, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Measure skew for finer-grained keys. Only the already skewed groups need recounting."""
        if self.condition is None:
            return self
        subgroup_skew = self.of(rows.filter(self.condition), keys)
        return replace(
            subgroup_skew,
            ordinary_rows=self.ordinary_rows + subgroup_skew.ordinary_rows,
        )

    def split_by(self, key: str) -> Self:
        """Return a copy with an extra partition key, for a transform that also groups by it."""
        return replace(self, keys=[*self.keys, key])

    def spread(self, ordinary: DataFrame) -> DataFrame:
        """Repartition non-skewed groups by key, sized by row count. Small inputs are unchanged.

        Windows and aggregates within these groups then need no further shuffle.
        """
        num_partitions = estimate_num_partitions(
            ordinary.sparkSession, self.ordinary_rows
        )
        return (
            ordinary.repartition(num_partitions, *self.keys)
            if num_partitions
            else ordinary
        )

    def summarize(self, rows: DataFrame, transform: Transform) -> DataFrame:
        """Apply a transform that reduces each group to a few rows.

        Non-skewed groups are first repartitioned with `spread`. Skewed groups are not, so that the
        transform reduces them before the shuffle.
        """
        if not estimate_num_partitions(rows.sparkSession, self.ordinary_rows):
            return transform(rows)
        return self.route(
            rows, lambda ordinary: transform(self.spread(ordinary)), transform
        )

    def route(
        self, rows: DataFrame, ordinary: Transform, crowded: Transform
    ) -> DataFrame:
        """Apply `ordinary` to non-skewed groups and `crowded` to skewed ones; union the results."""
        if self.condition is None:
            return ordinary(rows)
        return ordinary(rows.filter(~self.condition)).unionByName(
            crowded(rows.filter(self.condition))
        )
