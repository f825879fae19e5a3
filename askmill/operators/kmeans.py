"""K-means on low-dimensional dense vectors, initialised from a given cluster assignment.

MLlib's k-means only supports random initialisation; starting from an assignment makes the result exactly
reproducible. Points have a ``vector`` array and a ``weight``. Only the centroids are collected to the driver.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
# Floating-point sums across partitions vary slightly, so centroid shifts within this tolerance are ignored.
TOLERANCE = 1e-12

Centroids = dict[int, list[float]]


def compute_centroids(points: DataFrame, dimensions: int) -> Centroids:
    """Compute the weighted mean vector of each non-empty ``cluster_id``."""
    means = ", ".join(
        f"sum(vector[{axis}] * weight) / sum(weight)" for axis in range(dimensions)
    )
    return dict(points.groupBy("cluster_id").agg(F.expr(f"array({means})")).collect())


def _squared_distance(centroid: list[float]) -> str:
    return " + ".join(
        f"pow(vector[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centroid)
    )


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Set each point's ``cluster_id`` to that of the nearest centroid, breaking ties by lowest id."""
    candidates = [
        f"struct({_squared_distance(centroid)}, {cluster} AS id)"
        for cluster, centroid in centroids.items()
    ]
    nearest = F.expr(
        f"array_min(array({', '.join(candidates)})).id" if candidates else "int(null)"
    )
    return points.withColumn("cluster_id", nearest)


def with_distance(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each point's Euclidean ``distance`` to the centroid of its ``cluster_id``."""
    cases = " ".join(
        f"WHEN {cluster} THEN {_squared_distance(centroid)}"
        for cluster, centroid in centroids.items()
    )
    return points.withColumn(
        "distance", F.sqrt(F.expr(f"CASE cluster_id {cases} END" if cases else "null"))
    )


def refine_centroids(
    points: DataFrame, centroids: Centroids, dimensions: int, iterations: int
) -> Centroids:
    """Return the centroids after up to ``iterations`` steps of Lloyd's algorithm. Empty clusters are dropped."""
    for _ in range(iterations):
        previous = centroids
        centroids = compute_centroids(assign_clusters(points, centroids), dimensions)
        if _has_converged(previous, centroids):
            break
    return centroids


def refine_until_converged(
    points: DataFrame, centroids: Centroids, dimensions: int
) -> Centroids:
    """Refine the centroids until they converge, logging a warning if they have not after ``MAX_ITERATIONS``."""
    for _ in range(MAX_ITERATIONS):
        previous = centroids
        centroids = refine_centroids(points, centroids, dimensions, 1)
        if _has_converged(previous, centroids):
            return centroids
    log.warning("k-means has not converged after %d iterations", MAX_ITERATIONS)
    return centroids


def _has_converged(previous: Centroids, current: Centroids) -> bool:
    return previous.keys() == current.keys() and all(
        math.dist(previous[key], current[key]) <= TOLERANCE for key in current
    )
