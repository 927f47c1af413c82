import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from sluicework.learning import tastes
from sluicework.learning.clusters import cluster_tracks
from sluicework.learning.lead_scoring import build_lead_features, score_leads
from sluicework.learning.popularity import FEATURE_COLUMNS, predict_popularity
from sluicework.operators.frames import create_small_dataframe
from sluicework.plans.recommender import FEATURES, deduplicate_tracks
from sluicework.schemas import OPPORTUNITIES, TRACKS
from sluicework.sources.tables import read_table
from tests.samples import catalogue, random_tracks
from tests.support import assert_rows_equal, collect_column, collect_rows, table

NEW_YEAR = date(2012, 1, 1)
CUTOFF = datetime(2025, 5, 14)
BEFORE = datetime(2025, 5, 13, 23, tzinfo=UTC)
AFTER = CUTOFF.replace(tzinfo=UTC)
PLAYS_SCHEMA = "user_id string, track_id string, timestamp timestamp"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_lead_scores_beat_segment_baseline_without_label_leakage(spark, data_dir):
    opportunities = read_table(spark, data_dir, "opportunities")
    result = score_leads(opportunities, NEW_YEAR)
    scored = result.leads.toPandas()
    leads = build_lead_features(opportunities).toPandas()
    train = leads[leads.lead_date < NEW_YEAR]
    holdout = leads[leads.lead_date >= NEW_YEAR]
    baseline_scores = holdout.segment.map(
        train.groupby("segment").closed.mean()
    ).fillna(train.closed.mean())

    assert sorted(scored.lead_name) == sorted(holdout.lead_name)
    assert result.area_under_roc == pytest.approx(
        area_under_roc(scored.closed, scored.close_probability)
    )
    assert result.area_under_roc > area_under_roc(holdout.closed, baseline_scores)

    masked_label = col("lead_name").isin(list(holdout.lead_name)) | col(
        "closed_opportunity"
    )
    masked_result = score_leads(
        opportunities.withColumn("closed_opportunity", masked_label), NEW_YEAR
    )
    assert_rows_equal(masked_result.leads.drop("closed"), result.leads.drop("closed"))
    assert masked_result.area_under_roc is None


def test_leads_are_scored_without_training_data(spark):
    entries = [
        {"lead_name": "new", "opportunity_stage": "Lead", "entry_date": NEW_YEAR},
        {"lead_name": "new", "opportunity_stage": "Won", "closed_opportunity": True},
        {"lead_name": "undated", "opportunity_stage": "Lead"},
        {"opportunity_stage": "Lead", "entry_date": NEW_YEAR},
    ]
    assert collect_rows(
        score_leads(table(spark, OPPORTUNITIES, *entries), NEW_YEAR).leads
    ) == [("new", True, 0.5)]


def test_popularity_rmse_matches_least_squares_without_label_leakage(spark, data_dir):
    tracks = read_table(spark, data_dir, "tracks")
    labeled = tracks.toPandas().dropna(subset=[*FEATURE_COLUMNS, "popularity"])
    design_matrix = np.c_[np.ones(len(labeled)), labeled[list(FEATURE_COLUMNS)]]
    train_mask = labeled.year < 2015
    weights = np.linalg.lstsq(
        design_matrix[train_mask], labeled.popularity[train_mask]
    )[0]
    baseline_rmse = np.sqrt(
        np.mean(
            (design_matrix[~train_mask] @ weights - labeled.popularity[~train_mask])
            ** 2
        )
    )

    result = predict_popularity(tracks, 2015)
    assert result.root_mean_squared_error <= 1.01 * baseline_rmse
    masked_result = predict_popularity(
        tracks.withColumn("popularity", when(col("year") < 2015, col("popularity"))),
        2015,
    )
    assert_rows_equal(
        masked_result.tracks.drop("popularity"), result.tracks.drop("popularity")
    )


@pytest.mark.parametrize(
    ("history", "expected"), [([], 50), ([30, 30], 30), ([10, 50, 90], 100)]
)
def test_popularity_stays_in_range_with_minimal_training_data(spark, history, expected):
    track = dict.fromkeys(FEATURE_COLUMNS, 1)
    train_rows = [
        track | {"year": 2000 + i, "popularity": popularity}
        for i, popularity in enumerate(history)
    ]
    tracks = table(
        spark,
        TRACKS,
        *train_rows,
        track | {"year": 2020},
        track | {"year": 2020, "tempo": float("nan")},
    )
    assert collect_column(
        predict_popularity(tracks, 2015).tracks, "predicted_popularity"
    ) == [expected]


def test_clustering_converges_and_is_independent_of_row_order_and_partitioning(spark):
    tracks = (
        random_tracks(600)
        + [(f"copy{n}", 0.5, 0.5, 120.0, 0.5) for n in range(300)]
        + [("far", 0, 0, 5000, 0)]
    )
    clustered = cluster_tracks(catalogue(spark, *tracks))
    assignments = (
        clustered.toPandas().set_index("id").loc[[track[0] for track in tracks]]
    )

    points = np.array([track[1:] for track in tracks])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[assignments.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(assignments.squared_distance) == pytest.approx(
        distances[np.arange(len(points)), assignments.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == assignments.cluster) >= 0.99
    assert_rows_equal(
        cluster_tracks(catalogue(spark, *tracks[::-1]).repartition(5)), clustered
    )


def k_means_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 8:
        weights = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
        )
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        new_centroids = np.array(
            [
                points[distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(8)
            ]
        )
        if np.array_equal(new_centroids, centroids):
            return distances.min(axis=1).sum()
        centroids = new_centroids


def test_clustering_cost_is_near_best_of_ten_restarts_with_bounded_job_count(
    spark, data_root
):
    tracks = read_table(spark, str(data_root / "sf0.1"), "tracks")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "clustering")
    cost = sum(collect_column(cluster_tracks(tracks), "squared_distance"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("clustering")) < 50

    points = np.array(collect_rows(deduplicate_tracks(tracks), *FEATURES))
    points, rng = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), np.random.default_rng(0)
    assert cost <= 1.05 * min(k_means_cost(points, rng) for _ in range(10))


@pytest.mark.parametrize("seed", range(3))
def test_clustering_recovers_synthetic_clusters(spark, seed):
    rng = random.Random(11)
    centroids = [(a, b, c, a ^ b) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    tracks = [
        (f"{n % 8}-{n}", *(rng.gauss(mean, 0.12) for mean in centroids[n % 8]))
        for n in range(800)
    ]
    assignments = collect_rows(
        cluster_tracks(catalogue(spark, *tracks), seed=seed), "id", "cluster"
    )
    assert len({(track_id[0], cluster) for track_id, cluster in assignments}) == 8


def test_no_cluster_is_empty_with_k_plus_one_vectors(spark):
    tracks = catalogue(spark, *((f"t{n}", 0.5, 0.5, 4.0**n, 0.5) for n in range(9)))
    assert set(collect_column(cluster_tracks(tracks), "cluster")) == set(range(8))


def test_fewer_than_k_distinct_vectors_get_one_cluster_each(spark):
    tracks = catalogue(
        spark,
        ("a", 0.1, 0.1, 90, 0.1),
        ("b", 0.1, 0.1, 90, 0.1),
        ("c", 0.1, 0.1, 99, 0.1),
        ("d", None, 0, 0, 0),
    )
    assert_rows_equal(
        cluster_tracks(tracks), [("a", 0, 0.0), ("b", 0, 0.0), ("c", 1, 0.0)]
    )
    assert cluster_tracks(catalogue(spark)).count() == 0


def test_taste_recommendations_beat_popularity_baseline(spark):
    rng = random.Random(8)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for i in range(500):
        genre_tracks = [f"genre{i % 6}-{rank}" for rank in range(80)]
        sampled_tracks = rng.choices(
            genre_tracks, [1 / (rank + 3) for rank in range(80)], k=22
        )
        train[f"u{i}"], holdout[f"u{i}"] = {"hit", *sampled_tracks[:18]}, {
            "release",
            *sampled_tracks[18:],
        }
    listener_counts = Counter(track for tracks in train.values() for track in tracks)
    train["omnivore"] = set(sorted(listener_counts)[3:])
    listener_counts.update(train["omnivore"])

    plays = [(user, track, BEFORE) for user in train for track in sorted(train[user])]
    plays += [
        (user, track, AFTER) for user in holdout for track in sorted(holdout[user])
    ]
    result = tastes.recommend_by_taste(
        create_small_dataframe(
            spark, [*plays, ("newcomer", "hit", AFTER)], PLAYS_SCHEMA
        ),
        CUTOFF,
    )

    recommendations = defaultdict(list)
    for user, *entry in sorted(collect_rows(result.tracks)):
        recommendations[user].append(entry)
    assert recommendations.keys() == train.keys()
    for user, entries in recommendations.items():
        ranks, tracks, scores = zip(*entries, strict=True)
        assert ranks == tuple(range(1, 4 if user == "omnivore" else 11))
        assert len(set(tracks) & (listener_counts.keys() - train[user])) == len(tracks)
        assert list(scores) == sorted(scores, reverse=True)

    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = sum(
        len(
            holdout[user].intersection(
                [t for t in popular_tracks if t not in train[user]][:10]
            )
        )
        for user in train
    )
    assert result.baseline_hits == baseline
    assert result.held_out_hits == sum(
        track in holdout[user]
        for user in recommendations
        for _, track, _ in recommendations[user]
    )
    assert result.held_out_hits >= 2 * baseline


@pytest.mark.parametrize(
    ("plays", "expected"),
    [
        ([("u", "a", AFTER)], []),
        ([("u", "a", BEFORE), ("v", "b", BEFORE)], [("u", "b"), ("v", "a")]),
    ],
)
def test_taste_recommendations_handle_minimal_training_data(spark, plays, expected):
    result = tastes.recommend_by_taste(
        create_small_dataframe(spark, plays, PLAYS_SCHEMA), CUTOFF
    )
    assert_rows_equal(result.tracks.select("user_id", "track_id"), expected)
