"""Heat event detection: clusters of heat-advisory days that are adjacent in space and time.

The globe is divided into one-degree grid cells. Each hot cell-day is a graph node, with edges to
its hot neighbours on the same date and to the same cell on the next date. An event is a connected
component of that graph.

An event can last for months, and label propagation would need one shuffle per hop. Instead,
components are computed locally in tiles of 64 days by 32 degrees. Only edges between components of
different tiles carry over to the next, larger tiles; three passes cover five years of global data.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    unix_date,
    when,
)

from skyledger.functions.rules import (
    LIMITS,
    RULES,
    Limits,
    Rules,
    has_valid_coordinates,
)
from skyledger.operators.days import filter_days
from skyledger.schema import DATE, TEMP_MAX, LOCATION_ID
from skyledger.scratch import materialize
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

_ROWS, _COLUMNS = 181, 360
_NUM_CELLS = _ROWS * _COLUMNS

# Neighbour offsets as (day, row, column). Edges are undirected, so only half are needed.
_NEIGHBOR_OFFSETS = ((0, 0, 1), (0, 1, -1), (0, 1, 0), (0, 1, 1), (1, 0, 0))


def detect_heat_events(
    weather: DataFrame,
    locations: DataFrame,
    rules: Rules = RULES,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Return one row per event with its date range, origin cell, extent and highest temperature."""
    cells = locations.filter(has_valid_coordinates()).select(
        LOCATION_ID,
        (floor("latitude") + 90).alias("row"),
        (floor("longitude") + 180).alias("column"),
    )
    is_hot = isnotnull(DATE) & rules.heat() & (col(TEMP_MAX) <= limits.hottest)
    node = _encode_node(unix_date(DATE), col("row"), col("column"))
    hot_days = materialize(
        filter_days(weather, is_hot)
        .join(cells, LOCATION_ID)
        .select(node.alias("node"), LOCATION_ID, TEMP_MAX)
    )
    day, row, column = _decode_node(col("event"))
    return (
        hot_days.join(_assign_event_ids(hot_days.select("node").distinct()), "node")
        .groupBy("event")
        .agg(
            date_from_unix_date(_decode_day(F.max("node"))).alias("end_date"),
            count_distinct("node").alias("cell_days"),
            count_distinct(LOCATION_ID).alias("location_count"),
            F.max(TEMP_MAX).alias("highest_temp"),
        )
        .select(
            date_from_unix_date(day).alias("start_date"),
            (row - 90).alias("origin_lat"),
            (column - 180).alias("origin_lon"),
            "end_date",
            "cell_days",
            "location_count",
            "highest_temp",
        )
    )


def _encode_node(day: Column, row: Column, column: Column) -> Column:
    """Encode a cell-day as an ID that sorts by date, latitude and longitude. Longitude wraps."""
    return day.cast("long") * _NUM_CELLS + row * _COLUMNS + pmod(column, lit(_COLUMNS))


def _decode_day(node: Column) -> Column:
    return floor(node / _NUM_CELLS).cast("int")


def _decode_node(node: Column) -> tuple[Column, Column, Column]:
    cell = pmod(node, lit(_NUM_CELLS)).cast("int")
    return _decode_day(node), (cell / _COLUMNS).cast("int"), cell % _COLUMNS


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Return the edges from each `root` to every adjacent `node` on the same or the next day."""
    day, row, column = _decode_node(col("node"))
    neighbours = [
        when(
            row + row_offset < _ROWS,
            _encode_node(day + day_offset, row + row_offset, column + column_offset),
        )
        for day_offset, row_offset, column_offset in _NEIGHBOR_OFFSETS
    ]
    candidates = nodes.select(
        col("node").alias("root"), explode(array(*neighbours)).alias("node")
    )
    return candidates.join(nodes, "node", "left_semi")


def _tile_sizes() -> Iterator[tuple[int, int]]:
    """Yield increasing tile sizes as (days, degrees), each a multiple of the previous size."""
    yield from ((64, 32), (256, 128))
    yield from ((2048 * 32**level, 512) for level in count())


def _tile_key(
    node_col: str, first_day: int, tile_days: int, tile_degrees: int
) -> Column:
    day, row, column = _decode_node(col(node_col))
    return array(
        *map(
            floor,
            ((day - first_day) / tile_days, row / tile_degrees, column / tile_degrees),
        )
    )


def _assign_event_ids(nodes: DataFrame) -> DataFrame:
    """Label each node with its `event`: the minimum node ID in its connected component."""
    first_day, last_day = (
        nodes.agg(_decode_day(F.min("node")), _decode_day(F.max("node")))
        .fillna(0)
        .first()
    )
    labels = nodes.withColumn("event", col("node"))
    links = _build_edges(nodes)
    for tile_days, tile_degrees in _tile_sizes():
        links = materialize(links)
        src_tile, dst_tile = (
            _tile_key(endpoint, first_day, tile_days, tile_degrees)
            for endpoint in ("root", "node")
        )
        components = materialize(
            links.filter(src_tile == dst_tile)
            .withColumn("tile", src_tile)
            .groupBy("tile")
            .applyInArrow(_find_connected_components, "node long, root long")
        )
        labels = _replace_with_roots(labels, "event", components)
        if tile_degrees >= _COLUMNS and tile_days > last_day - first_day:
            return labels
        cross_tile_links = links.filter(src_tile != dst_tile)
        links = _replace_with_roots(
            _replace_with_roots(cross_tile_links, "root", components),
            "node",
            components,
        ).distinct()


def _replace_with_roots(
    rows: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with the root (minimum node ID) of its component."""
    joined = rows.join(components.toDF(node_col, "least"), node_col, "left")
    return joined.withColumn(node_col, coalesce("least", node_col)).drop("least")


def _find_connected_components(links: pa.Table) -> pa.Table:
    """Map each node in one tile's edges to its component's minimum node ID, using union-find."""
    endpoints = np.concatenate([links["root"].to_numpy(), links["node"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    left, right = indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.table({"node": nodes, "root": nodes[parent]})
