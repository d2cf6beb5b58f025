"""Distributed suffix array construction and repeat detection over symbol sequences.

The input has one row per position: a document's `KEY`, the position `pos` and its `symbol`.
Positions may be missing. Gaps split a document into contiguous runs, and no suffix extends past
the end of its run.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    zip_with,
)

from skyledger.llm.documents import KEY
from skyledger.llm.tables import add_row_numbers
from skyledger.scratch import materialize

_POSITION_COLUMNS = [*KEY, "pos"]
_ENTRY_COLUMNS = ["symbol", "slot", "common", *_POSITION_COLUMNS]


def rank_values(df: DataFrame, columns: list[str], output_column: str) -> DataFrame:
    """Assign order-preserving ranks to distinct rows, with gaps at range partition boundaries."""
    return df.orderBy(*columns).withColumn(output_column, monotonically_increasing_id())


def build_suffix_array(positions: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling.

    Adds `slot`, the suffix's index in sorted order; `remaining`, its length; and `ranks`, the ranks
    of its first 1, 2, 4, ... symbols. Each iteration ranks the distinct pairs of ranks at `pos` and
    `pos + width`, so a frequent pair is sorted only once. A run is finished as soon as the width
    reaches its length, so most iterations process few rows.
    """
    by_position = Window.partitionBy(*KEY).orderBy("pos")
    by_run = Window.partitionBy(*KEY, "stretch")

    def add_rank_pairs(suffixes: DataFrame, width: int) -> DataFrame:
        rank = element_at("ranks", -1)
        next_rank = when(col("remaining") > width, lead(rank, width).over(by_position))
        pair = {"left": rank, "right": coalesce(next_rank, lit(-1))}
        return materialize(suffixes.withColumns(pair))

    width, finished = 1, []
    suffixes = add_rank_pairs(
        positions.withColumn(
            "stretch", col("pos") - row_number().over(by_position)
        ).select(
            *_POSITION_COLUMNS,
            (F.max("pos").over(by_run) - col("pos") + 1).alias("remaining"),
            count("*").over(by_run).alias("stretch_length"),
            array("symbol").alias("ranks"),
        ),
        width,
    )
    max_run_length = suffixes.agg(F.max("stretch_length")).first()[0] or 0
    while width < max_run_length:
        finished.append(suffixes.filter(col("stretch_length") <= width))
        active = suffixes.filter(col("stretch_length") > width)
        keys = ["left", "right"]
        ranked = active.join(
            rank_values(active.select(*keys).distinct(), keys, "rank"), keys
        )
        width *= 2
        suffixes = add_rank_pairs(
            ranked.withColumn("ranks", array_append("ranks", col("rank"))).drop("rank"),
            width,
        )
    all_suffixes = reduce(DataFrame.unionByName, finished, suffixes).select(
        *_POSITION_COLUMNS, col("ranks")[0].alias("symbol"), "remaining", "ranks"
    )
    return add_row_numbers(
        all_suffixes, ["symbol", "ranks", *_POSITION_COLUMNS], "slot"
    )


def compute_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Compute `common`, each suffix's longest common prefix (LCP) length with its predecessor.

    Where two runs match, consecutive suffixes have consecutive predecessors and their matches end
    at the same position. Only the first suffix of such a chain is compared, and only between the
    bounds implied by the ranks, for O(n log n) comparisons in total.
    """
    pos = col("pos")
    by_position = Window.partitionBy(*KEY).orderBy("pos")
    predecessors = suffixes.select(
        (col("slot") + 1).alias("slot"),
        struct(*_POSITION_COLUMNS, "remaining", "ranks").alias("before"),
    )
    same_ranks = zip_with("ranks", "before.ranks", lambda left, right: left == right)
    matching_levels = coalesce(
        array_size(F.filter(same_ranks, lambda same: same)), lit(0)
    )
    mismatch_width = F.pow(lit(2), matching_levels).cast("long")
    shift = (col("before.pos") - pos).alias("shift")
    alignment = struct(*(f"before.{name}" for name in KEY), shift)
    lcp_bounds = suffixes.join(predecessors, "slot", "left").select(
        *_POSITION_COLUMNS,
        "symbol",
        "slot",
        when(matching_levels > 0, alignment).alias("track"),
        least("remaining", shiftright(mismatch_width, 1)).alias("at_least"),
        least("remaining", "before.remaining", mismatch_width - 1).alias("at_most"),
    )
    continues_chain = (lag("track").over(by_position) == col("track")) & (
        lag(pos).over(by_position) == pos - 1
    )
    chained = materialize(
        lcp_bounds.withColumn("leads", ~continues_chain.eqNullSafe(True))
    )

    symbols = suffixes.select(*KEY, pos.alias("at"), col("symbol").alias("own"))
    other_symbols = suffixes.select(
        struct(*_POSITION_COLUMNS).alias("there"), col("symbol").alias("other")
    )
    compare_pos = col("at")
    other_pos = struct(
        *(f"track.{name}" for name in KEY),
        (compare_pos + col("track.shift")).alias("pos"),
    )
    compare_range = sequence(pos + col("at_least"), pos + col("at_most") - 1)
    mismatches = (
        chained.filter("leads AND at_least < at_most")
        .select(
            *_POSITION_COLUMNS,
            "track",
            explode(compare_range.cast("array<int>")).alias("at"),
        )
        .withColumn("there", other_pos)
        .join(other_symbols, "there")
        .join(symbols, [*KEY, "at"])
        .filter("own != other")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min(compare_pos).alias("mismatch"))
    )
    match_end = when(col("leads"), coalesce("mismatch", pos + col("at_most")))
    return (
        chained.join(mismatches, _POSITION_COLUMNS, "left")
        .withColumn("common", last(match_end, ignorenulls=True).over(by_position) - pos)
        .select(*_ENTRY_COLUMNS)
    )


def find_longest_previous_matches(entries: DataFrame) -> DataFrame:
    """Find each position that repeats earlier content, given the output of `compute_lcp_array`.

    Returns `KEY`, `pos` and the `length` of the longest match at an earlier position. Suffixes that
    share a prefix form an LCP interval, in which all but the earliest occurrence are duplicates.
    Each range partition resolves its own intervals. An interval that crosses a partition boundary
    forwards only its earliest occurrence, so a frequent symbol's suffixes are never all in one task.
    """
    schema = ", ".join(f"{name} long" for name in _ENTRY_COLUMNS) + ", closed boolean"
    within_partitions = materialize(
        materialize(entries)
        .orderBy("slot")
        .mapInArrow(
            lambda batches: _merge_lcp_intervals(batches, is_whole=False), schema
        )
    )
    across_partitions = (
        within_partitions.filter("NOT closed")
        .repartition("symbol")
        .sortWithinPartitions("slot")
        .mapInArrow(
            lambda batches: _merge_lcp_intervals(batches, is_whole=True), schema
        )
    )
    return (
        within_partitions.unionByName(across_partitions)
        .filter("closed")
        .select(*KEY, col("pos").cast("int"), col("common").cast("int").alias("length"))
    )


class _LcpInterval(NamedTuple):
    """An interval starting at `slot`, its LCP with the prior suffix, and its earliest position."""

    symbol: int
    slot: int
    common: int
    earliest: tuple[int, ...]


def _merge_lcp_intervals(
    batches: Iterable[pa.RecordBatch], is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent intervals, deepest first, emitting the later `earliest` as a duplicate."""
    stack: list[_LcpInterval] = []

    def merge_to_depth(depth: int) -> Iterator[tuple]:
        while len(stack) > 1 and stack[-1].common >= max(depth, stack[-2].common):
            right, left = stack.pop(), stack.pop()
            if not right.common:
                stack.append(right)
                continue
            earlier, later = sorted((left.earliest, right.earliest))
            stack.append(left._replace(earliest=earlier))
            yield (*right[:3], *later, True)

    def emit_batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows))), names=[*_ENTRY_COLUMNS, "closed"]
            )

    for batch in batches:
        duplicates = []
        for symbol, slot, lcp, *position in zip(
            *batch.select(_ENTRY_COLUMNS).to_pydict().values()
        ):
            duplicates.extend(merge_to_depth(lcp))
            stack.append(_LcpInterval(symbol, slot, lcp, tuple(position)))
        yield from emit_batch(duplicates)
    if is_whole:
        yield from emit_batch(list(merge_to_depth(0)))
    else:
        yield from emit_batch(
            [(*interval[:3], *interval.earliest, False) for interval in stack]
        )
