"""Detect cliques of near-duplicate vectors without pairwise comparison.

Angles satisfy the triangle inequality, so all vectors within half the threshold angle of a centroid are mutually linked.
This holds for any centroid. Sampling only selects the centroids; every vector is then compared against them exactly.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, lit, sort_array

from sluicework.llm.batches import make_chunked_udf, unnest
from sluicework.llm.sampling import lot, get_most_frequent
from sluicework.storage import materialize

NO_CLIQUE = -1
MAX_CENTROIDS = 1024

_SAMPLE_SIZE = 128
# Well above the floating-point rounding error of a cosine similarity.
_SAFETY_MARGIN = 1e-9


def rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert same-dimension vectors to float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = unnest(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as L2-normalized rows. They must be non-zero and have the same dimension."""
    matrix = rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def find_cliques(
    nodes_df: DataFrame, bucket: Column, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Return the ``node``, ``label``, ``copies`` and ``clique`` of each ``vector`` near a dense cluster's centroid.

    Any two vectors in a clique have a cosine similarity of at least ``threshold``. Centroids come from the
    ``MAX_CENTROIDS`` largest buckets with more than ``max_bucket_size`` vectors, which bounds the data collected and
    broadcast. Vectors in a bucket must have the same dimension, and their ``digest`` determines which are sampled.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + _SAFETY_MARGIN
    centroids = _select_centroids(
        nodes_df.select(bucket.alias("bucket"), "digest", "vector"),
        threshold,
        min_cosine,
        max_bucket_size,
    )
    if not centroids:
        return nodes_df.select(
            "node", "label", "copies", lit(NO_CLIQUE).alias("clique")
        ).filter(lit(False))
    centroids_bc = nodes_df.sparkSession.sparkContext.broadcast(centroids)
    clique = make_chunked_udf(
        partial(_assign_first_matching_centroid, centroids_bc, min_cosine), "int"
    )("vector")
    assigned_df = materialize(
        nodes_df.select("node", "label", "copies", clique.alias("clique")), "cliques"
    )
    return assigned_df.filter(col("clique") != NO_CLIQUE)


def _select_centroids(
    vectors_df: DataFrame, threshold: float, min_cosine: float, max_bucket_size: int
) -> dict[int, tuple]:
    """Map each vector dimension to its centroid ids and centroid matrix, ordered by descending bucket size."""
    oversized_df = materialize(
        vectors_df.groupBy("bucket").count().filter(col("count") > max_bucket_size),
        "crowded",
    )
    if oversized_df.isEmpty():
        return {}
    top_buckets_df = vectors_df.sparkSession.createDataFrame(
        get_most_frequent(oversized_df, "bucket", "count", MAX_CENTROIDS)
    )
    sampled_rows_df = vectors_df.join(broadcast(top_buckets_df), "bucket").filter(
        lot("digest") * col("count") <= _SAMPLE_SIZE
    )
    samples_df = sampled_rows_df.groupBy("bucket", "count").agg(
        sort_array(collect_list("vector")).alias("sample")
    )
    centroid = make_chunked_udf(
        partial(_find_dense_centroids, threshold, min_cosine), "array<double>"
    )("sample")
    table = samples_df.select("count", "bucket", centroid.alias("centre")).toArrow()
    centroids = (
        table.sort_by([("count", "descending"), ("bucket", "ascending")])["centre"]
        .drop_null()
        .combine_chunks()
    )
    dims = centroids.value_lengths().to_numpy()
    return {
        dim: (
            np.flatnonzero(dims == dim),
            normalize_vectors(centroids.filter(dims == dim)),
        )
        for dim in np.unique(dims).tolist()
    }


def _find_dense_centroids(
    threshold: float, min_cosine: float, samples: pa.ListArray
) -> pa.ListArray:
    """Return the mean of each sample's largest neighborhood, or null if fewer than two vectors are close to it."""

    def find_centroid(unit_vectors: np.ndarray) -> np.ndarray | None:
        adjacency = (unit_vectors @ unit_vectors.T >= threshold) | np.eye(
            len(unit_vectors), dtype=bool
        )
        centroid = unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].mean(axis=0)
        return (
            centroid
            if (unit_vectors @ centroid > min_cosine * np.linalg.norm(centroid)).sum()
            > 1
            else None
        )

    return pa.array(
        [find_centroid(normalize_vectors(sample.values)) for sample in samples],
        pa.list_(pa.float64()),
    )


def _assign_first_matching_centroid(
    centroids_bc: Broadcast, min_cosine: float, vectors: pa.ListArray
) -> pa.Array:
    """Assign the first matching centroid, not the nearest, so a cluster spanning several buckets stays one clique."""
    dims = vectors.value_lengths().to_numpy()
    cliques = np.full(len(vectors), NO_CLIQUE, np.int32)
    for dim in centroids_bc.value.keys() & set(dims.tolist()):
        centroid_ids, centroids = centroids_bc.value[dim]
        is_match = (
            normalize_vectors(vectors.filter(dims == dim)) @ centroids.T >= min_cosine
        )
        cliques[dims == dim] = np.where(
            is_match.any(axis=1), centroid_ids[is_match.argmax(axis=1)], NO_CLIQUE
        )
    return pa.array(cliques)
