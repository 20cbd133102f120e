"""Iterative k-means clustering of coordinates over a whole table, using Euclidean distance in degrees."""

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    get,
    lit,
    max_by,
    width_bucket,
)

from millrace.functions.geo import Grid, Point
from millrace.session import materialize

Centroid = tuple[float, float]

_HISTOGRAM_BINS_PER_AXIS = 100
_SEEDING_RESTARTS = 4
_SEEDING_MAX_ITERATIONS = 100


def find_clusters(
    df: DataFrame, point: Point, area: Grid, k: int, tolerance: float
) -> DataFrame:
    """Group the points of ``df`` within ``area`` into ``k`` clusters, or one per distinct point if there are fewer.

    Iterates until each centroid is within ``tolerance`` of the mean of its assigned points. Centroids are initialised
    by clustering a coarse histogram, so only a few passes over the data are needed.

    Returns:
        ``cluster_no`` (from 0, west to east), ``center_lon``, ``center_lat`` and ``point_cnt``, which is never 0.
    """
    in_area = df.filter(area.contains(point))
    points = materialize(
        in_area.groupBy(point.lon.alias("lon"), point.lat.alias("lat")).agg(
            count("*").alias("weight")
        )
    )

    centroids, updated = [], _init_centroids(points, area, k)
    while updated != centroids:
        centroids, updated = updated, _update_centroids(
            updated, _summarise_clusters(points, updated), k, tolerance
        )

    sizes = (
        _assign_nearest_centroid(points, centroids)
        .groupBy("cluster_no")
        .agg(F.sum("weight").alias("point_cnt"))
    )
    lons, lats = (
        lit([centroid[axis] for centroid in centroids]).cast("array<double>")
        for axis in (0, 1)
    )
    return sizes.select(
        "cluster_no",
        get(lons, "cluster_no").alias("center_lon"),
        get(lats, "cluster_no").alias("center_lat"),
        "point_cnt",
    )


def _assign_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add each point's ``cluster_no`` and squared ``distance`` to that centroid. Ties go to the lowest number."""
    offsets = [(col("lon") - lon, col("lat") - lat) for lon, lat in centroids]
    with_distances = points.withColumn(
        "distances", array(*(x * x + y * y for x, y in offsets)).cast("array<double>")
    )
    nearest = with_distances.withColumn("distance", array_min("distances"))
    return nearest.withColumn(
        "cluster_no", array_position("distances", col("distance")).cast("int") - 1
    )


def _summarise_clusters(points: DataFrame, centroids: list[Centroid]) -> list[Row]:
    """Collect one row of summary statistics for each non-empty cluster."""
    weight = col("weight")
    clusters = _assign_nearest_centroid(points, centroids).groupBy("cluster_no")
    return clusters.agg(
        (F.sum(weight * col("lon")) / F.sum(weight)).alias("lon"),
        (F.sum(weight * col("lat")) / F.sum(weight)).alias("lat"),
        F.sum(weight * col("distance")).alias("spread"),
        count("*").alias("distinct_points"),
        max_by("lon", "distance").alias("far_lon"),
        max_by("lat", "distance").alias("far_lat"),
    ).collect()


def _update_centroids(
    centroids: list[Centroid], clusters: list[Row], k: int, tolerance: float
) -> list[Centroid]:
    """Return the centroids for the next iteration, or the current ones if they have converged."""
    means = [(cluster.lon, cluster.lat) for cluster in clusters]
    splittable = sorted(
        (c for c in clusters if c.distinct_points > 1),
        key=lambda cluster: -cluster.spread,
    )
    added = [
        (cluster.far_lon, cluster.far_lat) for cluster in splittable[: k - len(means)]
    ]
    max_shift = max(
        math.dist(centroids[cluster.cluster_no], (cluster.lon, cluster.lat))
        for cluster in clusters
    )
    has_converged = (
        not added and len(means) == len(centroids) and max_shift <= tolerance
    )
    return centroids if has_converged else sorted(means + added)


def _init_centroids(points: DataFrame, area: Grid, k: int) -> list[Centroid]:
    """Choose initial centroids from the best of several k-means runs on a fixed-size histogram of the points."""
    weight = col("weight")
    bins = points.groupBy(
        width_bucket("lon", lit(area.west), lit(area.east), _HISTOGRAM_BINS_PER_AXIS),
        width_bucket("lat", lit(area.south), lit(area.north), _HISTOGRAM_BINS_PER_AXIS),
    ).agg(
        F.sum(weight * col("lon")) / F.sum(weight),
        F.sum(weight * col("lat")) / F.sum(weight),
        F.sum(weight),
    )
    histogram = np.array(sorted(bins.collect())).reshape(-1, 5)
    positions, weights = histogram[:, 2:4], histogram[:, 4]
    if len(positions) > k:
        runs = (
            _cluster_histogram(positions, weights, k, seed)
            for seed in range(_SEEDING_RESTARTS)
        )
        positions, _ = min(
            runs, key=lambda centroids_and_inertia: centroids_and_inertia[1]
        )
    return sorted(map(tuple, positions.tolist()))


def _cluster_histogram(
    positions: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, float]:
    """Run weighted k-means with k-means++ initialisation. Return the centroids and inertia (sum of squared errors)."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (positions[:, :1] - centroids[:, 0]) ** 2 + (
            positions[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids, sampling_weights = np.empty((0, 2)), weights
    for _ in range(k):
        centroids = np.vstack(
            [
                centroids,
                rng.choice(positions, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    for _ in range(_SEEDING_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        masks = [labels == label for label in np.unique(labels)]
        previous, centroids = centroids, np.array(
            [np.average(positions[m], axis=0, weights=weights[m]) for m in masks]
        )
        if np.array_equal(previous, centroids):
            break
    return centroids, float(weights @ squared_distances(centroids).min(axis=1))
