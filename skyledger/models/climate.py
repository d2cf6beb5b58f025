"""Cluster locations by their share of hot, mild, rainy and freezing days using k-means.

Spark first bins the profiles on a coarse grid. That summary has at most a few thousand cells
regardless of the number of locations, so random restarts on it are cheap. Exact passes over all
profiles then refine the best initialization, which takes a few passes instead of dozens.
Unlike a seeded run of MLlib's k-means, the result does not depend on row order or partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    transform,
)

from skyledger.schema import CATEGORIES, CATEGORY, LOCATION_ID
from skyledger.scratch import materialize

SHARE_COLUMNS = tuple(f"{category.lower()}_share" for category in CATEGORIES)

_GRID_STEPS = 25
_RANDOM_STARTS = 20
_MAX_ITERATIONS_PER_START = 100
_MAX_PASSES = 1_000

# Refinement stops once at most this fraction of the locations would change cluster.
_CONVERGENCE_TOLERANCE = 0.005


class ClusterConvergenceError(RuntimeError):
    """Raised when k-means does not converge."""


def assign_climate_clusters(
    weather: DataFrame, num_clusters: int = 5, min_days: int = 28, seed: int = 0
) -> DataFrame:
    """Return the profile and `cluster_id` of each location with at least `min_days` classified rows.

    Produces `num_clusters` clusters, or one per distinct profile if there are fewer profiles.
    """
    profiles = materialize(build_climate_profiles(weather, min_days))
    cells = _summarize_grid_cells(profiles)
    if not cells:
        return profiles.withColumn("cluster_id", lit(0))
    centroids = _refine_centroids(
        profiles, _select_initial_centroids(cells, num_clusters, seed), num_clusters
    )
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids))


def build_climate_profiles(weather: DataFrame, min_days: int = 28) -> DataFrame:
    """Compute each category's share of a location's rows, ignoring rows outside `CATEGORIES`."""
    shares = [
        (count_if(col(CATEGORY) == category) / count("*")).alias(name)
        for name, category in zip(SHARE_COLUMNS, CATEGORIES)
    ]
    return (
        weather.filter(col(CATEGORY).isin(*CATEGORIES))
        .groupBy(LOCATION_ID)
        .agg(count("*").alias("days"), *shares)
        .filter(col("days") >= min_days)
        .drop("days")
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean profile."""
    means = [avg(name).alias(name) for name in SHARE_COLUMNS]
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("location_count"), *means
    )


def _size_and_mean() -> list[Column]:
    """Build the row count and mean profile aggregates, using decimals to be order-independent."""
    means = [
        avg(col(name).cast("decimal(18,15)")).cast("double") for name in SHARE_COLUMNS
    ]
    return [count("*").alias("size"), array(*means).alias("mean")]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to a profile, breaking ties by lowest index."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (col(name) - centroid[axis]) ** 2 for axis, name in enumerate(SHARE_COLUMNS)
        )

    distances = transform(lit(centroids), squared_distance)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _summarize_grid_cells(profiles: DataFrame) -> list[Row]:
    """Collect the size and mean profile of each occupied grid cell.

    Shares sum to 1, so fewer than 4 * (_GRID_STEPS + 3) ** 3 / 6 cells can be occupied.
    """
    cell_keys = [floor(col(name) * _GRID_STEPS) for name in SHARE_COLUMNS]
    return sorted(profiles.groupBy(*cell_keys).agg(*_size_and_mean()).collect())


def _select_initial_centroids(
    cells: list[Row], num_clusters: int, seed: int
) -> list[list[float]]:
    points = np.array([cell.mean for cell in cells])
    weights = np.array([cell.size for cell in cells], dtype=float)
    rng = np.random.default_rng(seed)
    k = min(num_clusters, len(points))
    trials = [_weighted_k_means(points, weights, k, rng) for _ in range(_RANDOM_STARTS)]
    return sorted(min(trials)[1])


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm once with k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    initial_indices, sampling_weights = [], weights
    for _ in range(k):
        initial_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[initial_indices]).min(
            axis=1
        )
    centroids = points[initial_indices]
    for _ in range(_MAX_ITERATIONS_PER_START):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = weights * (labels == np.unique(labels)[:, None])
        prev_centroids, centroids = (
            centroids,
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids.tolist()


def _refine_centroids(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm over all profiles. Each pass collects one row per cluster."""
    profile = array(*SHARE_COLUMNS)
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        is_reassigned = (
            col("cluster") != _nearest_centroid(prev_centroids)
            if prev_centroids
            else lit(True)
        )
        stats = sorted(
            profiles.withColumn("cluster", _nearest_centroid(centroids))
            .groupBy("cluster")
            .agg(
                *_size_and_mean(),
                count_if(is_reassigned).alias("moved"),
                F.min(profile).alias("least"),
                F.max(profile).alias("greatest"),
            )
            .collect()
        )
        if sum(row.moved for row in stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.size for row in stats
        ):
            return prev_centroids
        prev_centroids = centroids
        centroids = [row.mean for row in stats]
        splittable = [row for row in stats if row.least != row.greatest]
        if len(stats) < num_clusters and splittable:
            # A cluster is empty, so split the largest one that contains distinct profiles.
            largest = max(splittable, key=lambda row: row.size)
            centroids.remove(largest.mean)
            prev_centroids = None
            centroids = [*centroids, largest.least, largest.greatest]
    raise ClusterConvergenceError(
        f"locations still change cluster after {_MAX_PASSES} passes"
    )
