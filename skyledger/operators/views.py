"""Batch evaluation of dashboard filter requests.

A request selects a range of row positions for a location, optionally filtered by category. Joining
on location alone would compare every request for a hot location with its full history in a single
task. To avoid this skew, each series is split into blocks of positions, and a request is joined
only to the blocks that it overlaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.dates import day_label
from skyledger.functions.logic import holds
from skyledger.functions.rules import is_wet
from skyledger.operators.days import shuffled_once, with_positions
from skyledger.operators.groups import (
    GroupSkew,
    join_aggregate,
    max_group_rows,
    build_key_prefilter,
    semi_join,
)
from skyledger.operators.ordering import number_rows
from skyledger.schema import (
    CATEGORY,
    DATE,
    DAY_COLUMNS,
    TEMP_MAX,
    LOCATION_ID,
    TEMP_MIN,
)
from skyledger.scratch import materialize

REQUEST_ID = "request_id"
ALL_CATEGORIES = "All"

# Block k starts at position (_BLOCK_STEP * k) ** 2. Blocks grow along a series, so both block count
# and block size scale with the square root of the series length.
_BLOCK_STEP = 8
_BLOCK_KEYS = (LOCATION_ID, "block")

# Estimated number of rows that one request selects from one block.
_TYPICAL_VIEW_ROWS = 100

# Maps each view metric to the function that merges its partial aggregates.
_METRIC_AGGREGATORS = {
    "points": F.sum,
    "first_date": F.min,
    "last_date": F.max,
    "highest_temp": F.max,
    "lowest_temp": F.min,
    "wet_days": F.sum,
}


@shuffled_once
def position_marks(weather: DataFrame) -> DataFrame:
    """Return each location's range slider marks: the first, middle and last position.

    Rows with the same date have consecutive positions, so counts per date are enough to place them.
    """
    window = Window.partitionBy(LOCATION_ID)
    total = col("total")
    next_pos = col("following")
    marks = array(lit(0), shiftright(total, 1), total - 1)
    return (
        weather.groupBy(LOCATION_ID, DATE)
        .count()
        .withColumn(
            "following", F.sum("count").over(window.orderBy(asc_nulls_last(DATE)))
        )
        .withColumn("total", F.sum("count").over(window))
        .withColumn("pos", explode(array_distinct(marks)))
        .filter(col("pos").between(next_pos - col("count"), next_pos - 1))
        .select(LOCATION_ID, "pos", DATE, day_label(col(DATE)).alias("label"))
    )


def filter_series(
    series: DataFrame,
    category: str = ALL_CATEGORIES,
    start_pos: int | None = None,
    end_pos: int | None = None,
) -> DataFrame:
    """Filter `with_positions` output by category and inclusive range. A None bound is open."""
    after_start = lit(True) if start_pos is None else col("pos") >= start_pos
    before_end = lit(True) if end_pos is None else col("pos") <= end_pos
    return series.filter(after_start & before_end & _matches_category(lit(category)))


def filtered_views(requests: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per request and matching weather row.

    Positions are assigned before the category filter. Only requested locations are sorted.
    """
    weather = weather.filter(build_key_prefilter(requests, LOCATION_ID))
    series = _requested_series(requests, weather, GroupSkew.of(weather, [LOCATION_ID]))
    request_blocks = _explode_request_blocks(
        _with_series_sizes(requests, series_sizes(weather))
    )
    matched = _SaltedBlockJoin.of(requests, request_blocks).kept(request_blocks, series)
    return matched.select(REQUEST_ID, "pos", LOCATION_ID, *DAY_COLUMNS)


def temperature_bands(requests: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the vertices of each view's shaded band: forward along the highs, back along the lows.

    A view's rows are consecutive within their series or category, so vertex indexes can be derived
    from its first rank and row count without sorting or shuffling the views themselves.
    """
    weather = weather.filter(build_key_prefilter(requests, LOCATION_ID))
    skew = GroupSkew.of(weather, [LOCATION_ID])
    points = _requested_series(requests, weather, skew).select(
        *_BLOCK_KEYS, "pos", DATE, TEMP_MAX, TEMP_MIN, CATEGORY
    )
    series = materialize(
        number_rows(points, [LOCATION_ID, CATEGORY], ["pos"], "rank", skew)
    )
    sized_requests = _with_series_sizes(requests, series_sizes(weather))
    request_blocks = _explode_request_blocks(sized_requests)
    join = _SaltedBlockJoin.of(requests, request_blocks)
    rank = when(col("category") == ALL_CATEGORIES, col("pos")).otherwise(col("rank"))
    view_stats = (
        join.kept(request_blocks, series)
        .groupBy(*sized_requests.columns)
        .agg(F.min(rank).alias("first_rank"), count("*").alias("points"))
    )

    def build_vertex(index: Column, edge: str, temp_col: str) -> Column:
        return struct(
            index.alias("vertex"),
            lit(edge).alias("edge"),
            DATE,
            col(temp_col).alias("temperature"),
        )

    offset = rank - col("first_rank")
    vertices = array(
        build_vertex(offset, "max", TEMP_MAX),
        build_vertex(2 * col("points") - 1 - offset, "min", TEMP_MIN),
    )
    return join.kept(_explode_request_blocks(view_stats), series).select(
        REQUEST_ID, inline(vertices)
    )


def series_sizes(weather: DataFrame) -> DataFrame:
    """Count the rows for each location."""
    return weather.groupBy(LOCATION_ID).agg(count("*").alias("total_days"))


def preaggregate_view_metrics(weather: DataFrame) -> DataFrame:
    """Compute row-level metrics, plus block-level aggregates per category flagged as `whole`.

    A view consists of consecutive whole blocks plus individual rows at either end, so
    `view_summaries` can summarize it without visiting most of its rows.
    """
    row_metrics = _with_block_index(with_positions(weather)).select(
        *_BLOCK_KEYS,
        "pos",
        CATEGORY,
        lit(1).alias("points"),
        col(DATE).alias("first_date"),
        col(DATE).alias("last_date"),
        col(TEMP_MAX).alias("highest_temp"),
        col(TEMP_MIN).alias("lowest_temp"),
        holds(is_wet()).cast("int").alias("wet_days"),
    )
    block_metrics = row_metrics.groupBy(*_BLOCK_KEYS, CATEGORY).agg(*_merge_metrics())
    return row_metrics.unionByName(block_metrics, allowMissingColumns=True).withColumn(
        "whole", isnull("pos")
    )


def view_summaries(
    requests: DataFrame, partial_aggs: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return one row of metrics per request, including requests that match no rows.

    `partial_aggs` and `sizes` must come from `preaggregate_view_metrics` and `series_sizes` on the
    same snapshot. Only the requested locations are shuffled.
    """
    block = col("block")
    covers_block = (col("first_pos") <= _block_start(block)) & (
        col("last_pos") + 1 >= least(_block_start(block + 1), "total_days")
    )
    location_filter = build_key_prefilter(requests, LOCATION_ID)
    partial_aggs = semi_join(
        partial_aggs.filter(location_filter), requests, [LOCATION_ID]
    )
    sized_requests = _with_series_sizes(requests, sizes.filter(location_filter))
    request_blocks = _explode_request_blocks(sized_requests).withColumn(
        "whole", covers_block
    )
    matched = _SaltedBlockJoin.of(
        requests, request_blocks, (*_BLOCK_KEYS, "whole")
    ).kept(request_blocks, partial_aggs)
    group_keys = [REQUEST_ID, LOCATION_ID, "total_days"]
    return (
        matched.select(*group_keys, *_METRIC_AGGREGATORS)
        .unionByName(sized_requests.select(*group_keys), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*_merge_metrics())
        .fillna(0, ["points", "wet_days"])
        .select(REQUEST_ID, LOCATION_ID, *_METRIC_AGGREGATORS, "total_days")
    )


def _merge_metrics() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _METRIC_AGGREGATORS.items()
    ]


def _block_index(pos: Column | str) -> Column:
    return floor(sqrt(pos) / _BLOCK_STEP)


def _block_start(block: Column) -> Column:
    return block * block * _BLOCK_STEP**2


def _with_block_index(series: DataFrame) -> DataFrame:
    return series.withColumn("block", _block_index("pos"))


def _with_series_sizes(requests: DataFrame, sizes: DataFrame) -> DataFrame:
    return join_aggregate(requests, sizes, [LOCATION_ID], "left").fillna(
        0, ["total_days"]
    )


def _requested_series(
    requests: DataFrame, weather: DataFrame, skew: GroupSkew
) -> DataFrame:
    return _with_block_index(
        with_positions(semi_join(weather, requests, [LOCATION_ID]), skew)
    )


def _explode_request_blocks(sized_requests: DataFrame) -> DataFrame:
    """Clamp each request's range to its series and emit one row per overlapping block."""
    bounds = {
        "first_pos": greatest("start_pos", lit(0)),
        "last_pos": least("end_pos", col("total_days") - 1),
    }
    return (
        sized_requests.withColumns(bounds)
        .filter(col("first_pos") <= col("last_pos"))
        .withColumn(
            "block",
            explode(sequence(_block_index("first_pos"), _block_index("last_pos"))),
        )
    )


@dataclass(frozen=True)
class _SaltedBlockJoin:
    """Joins requests to blocks, salting heavily requested blocks to reduce skew.

    `busy` holds the number of salt buckets (`lanes`) for each hot block. Each request is hashed to
    one bucket, and the block is replicated across all of them.
    """

    keys: Sequence[str]
    busy: DataFrame | None

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        request_blocks: DataFrame,
        keys: Sequence[str] = _BLOCK_KEYS,
    ) -> Self:
        requests_per_bucket = max(
            1, max_group_rows(requests.sparkSession) // _TYPICAL_VIEW_ROWS
        )
        is_hot_location = GroupSkew.of(
            requests, [LOCATION_ID], requests_per_bucket
        ).condition
        if is_hot_location is None:
            return cls(keys, None)
        num_buckets = ceil(count("*") / requests_per_bucket).alias("lanes")
        bucket_counts = (
            request_blocks.filter(is_hot_location).groupBy(*keys).agg(num_buckets)
        )
        return cls(keys, materialize(bucket_counts.filter(col("lanes") > 1)))

    def kept(self, request_blocks: DataFrame, blocks: DataFrame) -> DataFrame:
        """Join each request to its matching rows. A null `pos` marks a block-level aggregate."""
        join_keys = list(self.keys)
        if self.busy is not None:
            num_buckets = coalesce("lanes", lit(1))
            request_blocks = self._in_lane(
                request_blocks, pmod(xxhash64(REQUEST_ID), num_buckets)
            )
            blocks = self._in_lane(blocks, explode(sequence(lit(0), num_buckets - 1)))
            join_keys.append("lane")
        in_range = isnull("pos") | col("pos").between(col("first_pos"), col("last_pos"))
        # This join fans out, so use sort-merge to partition it by block even if one side is small.
        joined = request_blocks.join(blocks.hint("merge"), join_keys)
        return joined.filter(in_range & _matches_category(col("category")))

    def _in_lane(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_aggregate(df, self.busy, self.keys, "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )


def _matches_category(category: Column) -> Column:
    return (category == ALL_CATEGORIES) | (category == col(CATEGORY))
