"""Cluster the track catalogue by audio features using k-means.

A single initialization often converges to a poor local optimum, so several are tried on a weighted coreset (Bachem,
Lucic and Krause, "Scalable k-Means Clustering via Lightweight Coresets", KDD 2018). The best centroids are then refined
over all tracks in Spark. That step is implemented here because Spark ML's KMeans does not accept initial centroids.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    stddev_pop,
    xxhash64,
)

from sluicework.plans.recommender import FEATURES, deduplicate_tracks
from sluicework.storage import materialize

CORESET_SIZE = 4096
NUM_INITIALIZATIONS = 10
# The clustering has converged when at most this fraction of the tracks would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.005

_MAX_ITERATIONS = 300
# Round costs so that floating-point noise between runs cannot change which initialization is selected.
_DIGITS = 9


def cluster_tracks(
    tracks: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster distinct tracks on their standardized features and return ``id, cluster, squared_distance``.

    Fewer than ``num_clusters`` clusters are returned only if there are fewer distinct feature vectors. The distance
    is measured to the mean of the track's cluster.
    """
    catalogue = materialize(
        deduplicate_tracks(tracks).select("id", *FEATURES), "catalogue"
    )
    points = catalogue.withColumns(_compute_z_scores(catalogue, FEATURES))
    sample, weights = _build_coreset(points, max(CORESET_SIZE, num_clusters), seed)
    if not len(sample):
        return points.select(
            "id", lit(0).alias("cluster"), lit(0.0).alias("squared_distance")
        )

    rng = np.random.default_rng(seed)
    trials = [
        _fit_weighted_kmeans(sample, weights, min(num_clusters, len(sample)), rng)
        for _ in range(NUM_INITIALIZATIONS)
    ]
    centroids, means = _refine_centroids(
        points, min(trials, key=lambda trial: trial[0])[1]
    )
    distance = get(_squared_distances(means), "cluster").alias("squared_distance")
    return points.withColumn("cluster", _nearest_centroid(centroids)).select(
        "id", "cluster", distance
    )


def _compute_z_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression per column, using the population standard deviation. Constant columns map to 0."""
    moments = df.agg(*(array(avg(name), stddev_pop(name)) for name in columns)).first()
    return {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, moments, strict=True)
    }


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of the squared distances from a point to each centroid."""
    diffs = (
        [
            f"({name} - {value!r}D)"
            for name, value in zip(FEATURES, centroid, strict=True)
        ]
        for centroid in centroids.tolist()
    )
    return array(
        *(
            expr(" + ".join(f"{diff} * {diff}" for diff in feature_diffs))
            for feature_diffs in diffs
        )
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _build_coreset(
    points: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``size`` distinct points with weights, favouring frequent points and those far from the mean."""
    distinct = points.groupBy(*FEATURES).agg(
        count("*").alias("count"), F.min("id").alias("id")
    )
    importance = col("count") * (
        len(FEATURES) + sum(col(name) ** 2 for name in FEATURES)
    )
    priority = (xxhash64("id", lit(seed)) / 2.0**64 + 0.5) / importance
    sampled = (
        distinct.select(priority.alias("lot"), importance, "count", *FEATURES)
        .orderBy("lot")
        .limit(size + 1)
        .collect()
    )
    priorities, importances, counts, *feature_values = (
        np.array(sampled).reshape(-1, 3 + len(FEATURES)).T
    )
    inclusion_probs = (
        np.minimum(importances * priorities[size], 1) if len(priorities) > size else 1
    )
    return np.column_stack(feature_values)[:size], (counts / inclusion_probs)[:size]


def _fit_weighted_kmeans(
    sample: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the cost and centroids of one weighted k-means++ run, stopping before any cluster becomes empty."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = sample[:0], weights
    while len(centroids) < num_clusters:
        centroids = np.vstack(
            [
                centroids,
                sample[
                    rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    labels = squared_distances(centroids).argmin(axis=1)
    for _ in range(_MAX_ITERATIONS):
        member_weights = (labels == np.arange(num_clusters)[:, None]) * weights
        means = member_weights @ sample / member_weights.sum(axis=1)[:, None]
        labels, prev_labels = squared_distances(means).argmin(axis=1), labels
        if len(np.unique(labels)) < num_clusters:
            break
        centroids = means
        if np.array_equal(labels, prev_labels):
            break
    return (
        round(
            np.average(squared_distances(centroids).min(axis=1), weights=weights),
            _DIGITS,
        ),
        centroids,
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points. Return the centroids used for assignment and the resulting cluster means."""
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else col("cluster") != _nearest_centroid(prev_centroids)
        )
        clusters = points.withColumn("cluster", _nearest_centroid(centroids)).groupBy(
            "cluster"
        )
        stats = np.array(
            sorted(
                clusters.agg(
                    count("*"), count_if(is_reassigned), *map(avg, FEATURES)
                ).collect()
            )
        )
        if len(stats) < len(centroids):
            farthest = (
                points.orderBy(array_min(_squared_distances(centroids)).desc(), "id")
                .select(*FEATURES)
                .first()
            )
            (
                centroids[np.setdiff1d(range(len(centroids)), stats[:, 0])[0]],
                prev_centroids,
            ) = (farthest, None)
        elif stats[:, 2].sum() <= CONVERGENCE_TOLERANCE * stats[:, 1].sum():
            return prev_centroids, centroids
        else:
            prev_centroids = centroids
            centroids = stats[:, 3:]
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} steps")
