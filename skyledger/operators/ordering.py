"""Running totals, row numbers and neighbouring values in ordered groups of any size.

A non-skewed group uses a single window. A skewed group is range-partitioned into consecutive
slices, each with its own window. The contribution of the other slices is computed from one summary
row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lead, lit, spark_partition_id

from skyledger.operators.groups import (
    GroupSkew,
    join_aggregate,
    nulls_last,
    estimate_num_partitions,
)
from skyledger.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedWindow:
    """Window functions over ordered groups, passed to the `transform_ordered_groups` callback."""

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    def sum_before(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""
        return self._look(
            rows,
            output_col,
            value,
            look=lambda col, window: coalesce(
                F.sum(col).over(_preceding_rows_window(window)), lit(0)
            ),
            summary=F.sum,
            combine=lambda within_slice, across_slices: within_slice + across_slices,
        )

    def max_before(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum of `value` over the group's preceding rows.

        For a struct that starts with the sort columns, this is the last preceding non-null value.
        """
        return self._look(
            rows,
            output_col,
            value,
            look=lambda col, window: F.max(col).over(_preceding_rows_window(window)),
            summary=F.max,
            combine=greatest,
        )

    def next_value(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's `value`, which must be non-null and ascending in the window order."""
        return self._look(
            rows,
            output_col,
            value,
            look=lambda col, window: lead(col).over(window),
            summary=F.min,
            combine=coalesce,
        )

    def _look(
        self,
        rows: DataFrame,
        output_col: str,
        value: Column,
        look: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if not self.sliced:
            return rows.withColumn(
                output_col, look(value, _ordered_window(self.keys, self.order))
            )
        # Materialize because the rows are read twice and each evaluation resamples the range bounds.
        rows = materialize(rows)
        slice_keys = [*self.keys, _SLICE]
        across_slices = look(F.col("_summary"), _ordered_window(self.keys, [_SLICE]))
        cross_slice_values = (
            rows.groupBy(*slice_keys)
            .agg(summary(value).alias("_summary"))
            .select(*slice_keys, across_slices.alias("_far"))
        )
        within_slice = look(value, _ordered_window(slice_keys, self.order))
        return (
            join_aggregate(rows, materialize(cross_slice_values), slice_keys)
            .withColumn(output_col, combine(within_slice, F.col("_far")))
            .drop("_far")
        )


def transform_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
    skew: GroupSkew,
) -> DataFrame:
    """Apply a window transform to each group, ordered by `order_by` (ascending, nulls last)."""

    def transform_non_skewed(non_skewed_rows: DataFrame) -> DataFrame:
        return transform(
            skew.spread(non_skewed_rows), OrderedWindow(keys, order_by, sliced=False)
        )

    def transform_skewed(skewed_rows: DataFrame) -> DataFrame:
        num_partitions = estimate_num_partitions(
            skewed_rows.sparkSession, skew.crowded_rows
        )
        # Break ties by input partition ID so that even duplicate rows are spread across slices.
        range_cols = (*keys, *nulls_last(order_by), _SLICE)
        repartition_args = (
            (num_partitions, *range_cols) if num_partitions else range_cols
        )
        slices = (
            skewed_rows.withColumn(_SLICE, spark_partition_id())
            .repartitionByRange(*repartition_args)
            .withColumn(_SLICE, spark_partition_id())
        )
        return transform(slices, OrderedWindow(keys, order_by, sliced=True)).drop(
            _SLICE
        )

    return skew.route(rows, transform_non_skewed, transform_skewed)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    skew: GroupSkew,
) -> DataFrame:
    """Add a zero-based row number within each group. Tied rows get consecutive numbers."""
    return transform_ordered_groups(
        rows,
        keys,
        order_by,
        lambda df, window: window.sum_before(df, output_col, lit(1)),
        skew,
    )


def _ordered_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*nulls_last(order_by))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
