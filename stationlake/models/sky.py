"""Classify sky conditions by k-means clustering of daylight hours across all stations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row

from stationlake.functions.sql import add_columns, named_columns
from stationlake.functions.times import hour_start
from stationlake.operators.radiation import MAX_IRRADIANCE
from stationlake.operators.readings import deduplicate_readings
from stationlake.scaling.checkpoints import freeze

MIN_GLOBAL_IRRADIANCE = 50
MIN_READINGS_PER_HOUR = 30

# K-means has converged when every cluster mean is within this distance of its current centroid.
CONVERGENCE_TOLERANCE = 0.002

# The features are at most 30 and 300, so this logarithmic grid has at most 21,000 cells.
_CELLS_PER_UNIT = 32
_INIT_TRIALS = 8
_INIT_ITERATIONS = 50

Point = tuple[float, float]


def build_hourly_sky_features(solar_base: DataFrame) -> DataFrame:
    """Compute the diffuse fraction and irradiance variability per station and hour.

    Hours with too few valid daylight readings are dropped.
    """
    is_daylight = f"""
        glo_avg BETWEEN {MIN_GLOBAL_IRRADIANCE} AND {MAX_IRRADIANCE}
        AND dif_avg BETWEEN 0 AND {MAX_IRRADIANCE} AND glo_std BETWEEN 0 AND {MAX_IRRADIANCE}"""
    return (
        deduplicate_readings(solar_base, "glo_avg", "dif_avg", "glo_std")
        .filter(is_daylight)
        .groupBy("acronym", *named_columns(hour_start=hour_start("ts")))
        .agg(
            *named_columns(
                n="count(*)",
                diffuse_share="sum(dif_avg) / sum(glo_avg)",
                variability="10 * sum(glo_std) / sum(glo_avg)",
            )
        )
        .filter(f"n >= {MIN_READINGS_PER_HOUR}")
        .drop("n")
    )


def _init_centroids(hourly_features: DataFrame, n_clusters: int) -> list[Point]:
    """Return initial centroids from the best of several k-means++ runs.

    The runs use a bounded grid summary to reduce the number of passes over the full dataset.
    """
    summary = hourly_features.groupBy(
        *named_columns(
            across=f"int({_CELLS_PER_UNIT} * log1p(diffuse_share))",
            up=f"int({_CELLS_PER_UNIT} * log1p(variability))",
        )
    ).agg(*named_columns(x="avg(diffuse_share)", y="avg(variability)", n="count(*)"))
    cells = sorted(summary.collect())
    if len(cells) <= n_clusters:
        return [(cell.x, cell.y) for cell in cells]
    points = np.array([(cell.x, cell.y) for cell in cells])
    weights = np.array([cell.n for cell in cells], dtype=float)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans(rng: np.random.Generator) -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in range(n_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_INIT_ITERATIONS):
            membership = (
                squared_distances(centroids).argmin(axis=1)
                == np.arange(n_clusters)[:, None]
            ) * weights
            sizes = membership.sum(axis=1, keepdims=True)
            centroids = np.divide(
                membership @ points, sizes, out=centroids, where=sizes > 0
            )
        return centroids

    trials = (run_kmeans(np.random.default_rng(seed)) for seed in range(_INIT_TRIALS))
    best = min(
        trials, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return [tuple(centroid) for centroid in best.tolist()]


def _nearest_centroid_expr(centroids: list[Point]) -> str:
    """Return a SQL expression for the index of the row's nearest centroid."""
    distance_exprs = (
        f"struct(pow(diffuse_share - {x!r}D, 2) + pow(variability - {y!r}D, 2), {index} AS index)"
        for index, (x, y) in enumerate(centroids)
    )
    return f"array_min(array({', '.join(distance_exprs)})).index"


def _compute_cluster_stats(
    hourly_features: DataFrame, centroids: list[Point]
) -> list[Row]:
    """Compute each non-empty cluster's mean and lexicographic min and max points in one pass."""
    point = "struct(diffuse_share, variability)"
    stats = hourly_features.groupBy(
        *named_columns(centre=_nearest_centroid_expr(centroids))
    ).agg(
        *named_columns(
            mean="struct(avg(diffuse_share), avg(variability))",
            least=f"min({point})",
            greatest=f"max({point})",
        )
    )
    return sorted(stats.collect(), key=lambda cluster: cluster.mean)


def classify_hours(hourly_features: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Add a ``sky_class`` cluster label to the output of ``build_hourly_sky_features``.

    Labels start at 0 and are ordered by ascending mean diffuse fraction.
    """
    hourly_features = freeze(hourly_features)
    centroids = _init_centroids(hourly_features, n_clusters)
    if not centroids:
        return add_columns(hourly_features, sky_class="0")
    while True:
        clusters = _compute_cluster_stats(hourly_features, centroids)
        splittable = [
            cluster for cluster in clusters if cluster.least != cluster.greatest
        ]
        if len(clusters) < n_clusters and splittable:
            widest = max(
                splittable,
                key=lambda cluster: math.dist(cluster.least, cluster.greatest),
            )
            other_centroids = (
                centroids[cluster.centre]
                for cluster in clusters
                if cluster is not widest
            )
            centroids = [*other_centroids, tuple(widest.least), tuple(widest.greatest)]
        elif all(
            math.dist(c.mean, centroids[c.centre]) <= CONVERGENCE_TOLERANCE
            for c in clusters
        ):
            ranks = ", ".join(
                f"{cluster.centre}, {rank}" for rank, cluster in enumerate(clusters)
            )
            return add_columns(
                hourly_features,
                sky_class=f"map({ranks})[{_nearest_centroid_expr(centroids)}]",
            )
        else:
            centroids = [tuple(cluster.mean) for cluster in clusters]
