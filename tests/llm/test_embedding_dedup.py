import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sluicework.llm import binary_codes, queries
from sluicework.llm.cliques import NO_CLIQUE, find_cliques
from sluicework.llm.embedding_dedup import replicate_to_tiles, group_similar_vectors
from sluicework.operators.frames import create_small_dataframe
from tests.llm.corpus import brute_force_component_ids, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


def embeddings(spark, records):
    return create_small_dataframe(
        spark, records, "vec_id bigint, embedding array<double>, label int"
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(records) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*records, strict=True))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = brute_force_component_ids(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (n, degree, component_ids[n], n == component_ids[n])
        for n, degree in zip(component_ids, degrees, strict=True)
    ]


@pytest.mark.parametrize(("dimensions", "shard_size"), [(64, 1024), (100, 16)])
def test_clusters_chains_and_duplicates_match_brute_force(
    spark, many_tasks, dimensions, shard_size
):
    rng = np.random.default_rng(7)
    base_vectors = normalize_vectors(rng.normal(size=(300, dimensions)))
    cluster = random_vectors_at_cosine(
        np.tile(base_vectors[0], (120, 1)), rng.uniform(0.985, 0.999, (120, 1)), rng
    )
    chain = [base_vectors[1]]
    for _ in range(20):
        chain.append(random_vectors_at_cosine(chain[-1], 0.981, rng))
    near_threshold = [
        random_vectors_at_cosine(base_vectors[10:40], cosine, rng)
        for cosine in (0.98 + 1e-9, 0.98 - 1e-9)
    ]
    vectors = np.vstack(
        [base_vectors, cluster, cluster[:9], 3 * cluster[:9], chain, *near_threshold]
    ).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    records = [
        (n, vector, int(n % 25 == 0)) for n, vector in zip(ids, vectors, strict=True)
    ]
    assert_rows_equal(
        group_similar_vectors(embeddings(spark, records), shard_size=shard_size),
        brute_force_dedup(records),
    )


def test_overlapping_dense_clusters_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(11)
    centroid = normalize_vectors(rng.normal(size=64))
    centroids = np.repeat(
        [centroid, random_vectors_at_cosine(centroid, 0.984, rng), -centroid],
        [300, 150, 100],
        axis=0,
    )
    clusters = random_vectors_at_cosine(
        centroids, rng.uniform(0.994, 0.9999, (len(centroids), 1)), rng
    )
    vectors = np.vstack([clusters, clusters[::40], rng.normal(size=(100, 64))]).tolist()
    records = [(n, vector, int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    assert_rows_equal(
        group_similar_vectors(embeddings(spark, records), shard_size=32),
        brute_force_dedup(records),
    )


def test_cliques_span_buckets_and_all_pairs_meet_similarity_threshold(spark):
    rng = np.random.default_rng(12)
    centroids = np.tile(normalize_vectors(rng.normal(size=32)), (400, 1))
    vectors = random_vectors_at_cosine(
        centroids, np.linspace(0.9999, 0.99, 400)[:, None], rng
    )
    nodes = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    nodes = nodes.selectExpr(
        "vec_id AS node",
        "vec_id AS digest",
        "embedding AS vector",
        "label",
        "1 AS copies",
    )
    cliques = dict(
        collect_rows(find_cliques(nodes, col("node") % 3, 0.98, 50), "node", "clique")
    )
    assert len({cliques[node] for node in range(150)}) == 1
    for clique in set(cliques.values()):
        members = vectors[[node for node in cliques if cliques[node] == clique]]
        assert (members @ members.T).min() >= 0.98


def test_tile_replication_scales_linearly_with_clique_size(spark):
    clique = when(col("id") < 10_000, 0).otherwise(NO_CLIQUE).alias("clique")
    entries = spark.range(10_005).select(
        col("id").alias("node"), clique, lit(0).alias("bucket")
    )
    replicated_df = replicate_to_tiles(entries, ["bucket"], shard_size=100)
    assert_rows_equal(
        replicated_df.groupBy("clique").count(), [(0, 10_000), (NO_CLIQUE, 5 * 101)]
    )
    assert replicate_to_tiles(
        entries.filter("clique = 0"), ["bucket"], shard_size=100
    ).isEmpty()


def test_invalid_vectors_and_null_labels_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    records = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    assert_rows_equal(
        group_similar_vectors(embeddings(spark, records)),
        [(n, 0, n, True) for n, _, _ in records],
    )
    assert group_similar_vectors(embeddings(spark, [])).isEmpty()


def test_handles_threshold_ties_extreme_values_mixed_dimensions_and_null_or_duplicate_ids(
    spark,
):
    cases = [
        ((1, [7.0, 1.0, 0.0], 1), (1, 1, 1, True)),
        ((2, [7.0, 0.0, 1.0], 2), (2, 1, 1, False)),
        ((3, [7.0, 1.0], 1), (3, 0, 3, True)),
        ((4, [1e300, -1e300], 1), (4, 3, 4, True)),
        ((5, [1e-300, -1e-300], 1), (5, 3, 4, False)),
        ((5, [1e-300, -1e-300], 1), (5, 3, 4, False)),
        ((None, [1.0, -1.0], None), (None, 3, 4, False)),
        ((1, [5.0], 1), (1, 0, 1, True)),
    ]
    df = with_conflicting_columns(embeddings(spark, [row for row, _ in cases]))
    assert_rows_equal(
        group_similar_vectors(df, label=None), [expected for _, expected in cases]
    )


@pytest.mark.parametrize("cosine", [0.0, 0.98])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    vectors = np.vstack(
        [
            np.eye(80)[:2],
            normalize_vectors(np.random.default_rng(8).normal(size=(8, 80))),
        ]
    )
    paired_vectors = random_vectors_at_cosine(vectors, cosine, np.random.default_rng(9))
    errors, deviations = [], []
    for seed in range(300):
        packed_codes = (
            binary_codes.encode(side, np.random.default_rng(seed))
            for side in (vectors, paired_vectors)
        )
        left_codes, right_codes = map(binary_codes.Codes.unpack, packed_codes)
        errors.append(left_codes.estimates(right_codes).diagonal() - cosine)
        deviations.append(left_codes.deviations(right_codes, cosine).diagonal())
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(np.size(errors))
    assert (
        np.std(errors) < 1.05 * np.mean(deviations)
        and (np.abs(errors) < 4 * np.array(deviations)).all()
    )


def test_sample_embedding_groups_match_brute_force(spark, data_dir):
    records = collect_rows(
        queries.read_corpus_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        "label",
    )
    assert_rows_equal(
        queries.embedding_groups(spark, data_dir), brute_force_dedup(records)
    )
