"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from skyledger.scratch import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each `node` to `root`, the minimum ID in its component.

    Roots themselves are omitted. Each step is a per-node minimum with map-side aggregation plus one
    join, so adjacency lists are never collected. Each iteration is materialized to shared storage.
    """
    edges_df = materialize(_orient_edges(raw_edges_df))
    while not _is_star_forest(edges_df):
        bidirectional_df = edges_df.union(edges_df.select("other", "node"))
        large_star_df = _join_min_neighbour(bidirectional_df).filter("other > node")
        edges_df = materialize(
            _orient_edges(large_star_df.select(col("least").alias("node"), "other"))
        )
        small_star_df = _join_min_neighbour(edges_df).select(
            explode(array("node", "other")).alias("node"), col("least").alias("other")
        )
        edges_df = materialize(_orient_edges(small_star_df))
    return edges_df.withColumnRenamed("other", "root")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges_df.filter("node != other").select(*endpoints).distinct()


def _join_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return edges_df.join(materialize(min_neighbour_df), "node")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller ID has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("other", "node")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("n")
    )
    return degrees_df.filter("down = 1 AND n > 1").isEmpty()
