"""Exact medians for groups of any size. An even count gives the mean of the middle two values.

`median_cols` maps each input column to the output column for its median. `extra_aggs` maps output
column names to additional aggregates that are computed in the same pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, median, sort_array, when

from skyledger.functions.numbers import midpoint, sorted_median
from skyledger.operators.groups import GroupSkew, join_aggregate
from skyledger.operators.ordering import OrderedWindow, transform_ordered_groups
from skyledger.scratch import materialize


def group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    median_cols: Mapping[str, str],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group with its medians and extra aggregates."""
    median_aggs = {
        output_col: sorted_median(sort_array(collect_list(input_col)))
        for input_col, output_col in median_cols.items()
    }
    return GroupSkew.of(rows, keys).route(
        rows,
        ordinary=lambda df: _aggregate(df, keys, {**extra_aggs, **median_aggs}),
        crowded=lambda df: _compute_medians_by_rank(df, keys, median_cols, extra_aggs),
    )


def with_group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    median_cols: Mapping[str, str],
    extra_aggs: Mapping[str, Column],
    skew: GroupSkew,
) -> DataFrame:
    """Add each group's medians and extra aggregates to all of its rows."""

    def add_via_window(non_skewed_rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        aggregates = {
            **extra_aggs,
            **{
                output_col: median(input_col)
                for input_col, output_col in median_cols.items()
            },
        }
        columns = {name: expr.over(window) for name, expr in aggregates.items()}
        return skew.spread(non_skewed_rows).withColumns(columns)

    def add_via_join(skewed_rows: DataFrame) -> DataFrame:
        return join_aggregate(
            skewed_rows,
            materialize(
                _compute_medians_by_rank(skewed_rows, keys, median_cols, extra_aggs)
            ),
            keys,
        )

    return skew.route(rows, add_via_window, add_via_join)


def _aggregate(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _compute_medians_by_rank(
    rows: DataFrame,
    keys: Sequence[str],
    median_cols: Mapping[str, str],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute medians by locating the middle ranks in the cumulative counts of distinct values."""
    measure_keys = [*keys, "measure"]
    values = rows.unpivot(list(keys), list(median_cols), "measure", "value").filter(
        isnotnull("value")
    )
    value_counts = materialize(values.groupBy(*measure_keys, "value").count())

    def add_rank(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.sum_before(df, "rank", col("count"))

    ranked = transform_ordered_groups(
        value_counts,
        measure_keys,
        ["value"],
        add_rank,
        GroupSkew.of(value_counts, keys),
    )
    group_sizes = value_counts.groupBy(*measure_keys).agg(F.sum("count").alias("size"))
    rank = col("rank")
    is_middle_value = (col("size") / 2).between(rank, rank + col("count"))

    def build_median_agg(input_col: str) -> Column:
        value = when(col("measure") == input_col, col("value"))
        return midpoint(F.min(value), F.max(value))

    median_aggs = {
        output_col: build_median_agg(input_col)
        for input_col, output_col in median_cols.items()
    }
    medians = _aggregate(
        join_aggregate(ranked, group_sizes, measure_keys).filter(is_middle_value),
        keys,
        median_aggs,
    )
    return join_aggregate(_aggregate(rows, keys, extra_aggs), medians, keys, "left")
