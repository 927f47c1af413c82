"""Recommend unplayed tracks based on the plays of users with similar taste.

Alternating least squares learns a low-dimensional embedding for each user, k-means clusters the embeddings into taste
groups, and each user is recommended the tracks with the most listeners in their group. This avoids scoring every user
against every track, as ``recommendForAllUsers`` does.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    log2,
    sequence,
    when,
)

from sluicework.functions.times import timestamp_ntz_literal, to_utc_ntz
from sluicework.learning.factorization import factorize
from sluicework.operators.numbering import number_rows
from sluicework.operators.ranking import get_top_n_per_group
from sluicework.operators.skew import join_lookup
from sluicework.storage import materialize

log = logging.getLogger(__name__)

GLOBAL_GROUP_ID = -1


@dataclass(frozen=True)
class TasteSettings:
    """Hyperparameters for ALS and k-means."""

    factors: int = 8
    iterations: int = 6
    groups: int = 16
    confidence: float = 10.0
    regularization: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class TasteRecommendations:
    """Recommendations, and how many of them users played in the held-out period."""

    tracks: DataFrame
    """Columns: ``user_id, rank, track_id, score``."""
    held_out_hits: int
    baseline_hits: int
    """Hits for a popularity baseline that recommends each user's unplayed tracks with the most listeners overall."""


def recommend_by_taste(
    plays: DataFrame,
    holdout_start: datetime,
    top_k: int = 10,
    settings: TasteSettings = TasteSettings(),
) -> TasteRecommendations:
    """Train on the ``plays`` before ``holdout_start`` (UTC) and evaluate the recommendations on the rest."""
    is_train = to_utc_ntz(col("timestamp")) < timestamp_ntz_literal(holdout_start)
    pairs = materialize(
        plays.groupBy("user_id", "track_id").agg(bool_or(is_train).alias("heard")),
        "pairs",
    )
    train_pairs = pairs.filter("heard").drop("heard")

    groups = _assign_taste_groups(train_pairs, settings)
    memberships = groups.select(
        "user_id", explode(array("taste", lit(GLOBAL_GROUP_ID))).alias("chart")
    )
    candidates = materialize(
        _get_top_unplayed_tracks(train_pairs, memberships, top_k), "offers"
    )

    # The global chart only breaks ties and acts as a fallback for users who have exhausted their group's chart.
    best_scores = candidates.groupBy("user_id", "track_id").agg(
        F.max("score").alias("score")
    )
    tracks = get_top_n_per_group(
        best_scores, ["user_id"], [desc("score"), "track_id"], top_k
    )
    tracks = materialize(
        tracks.select("user_id", "rank", "track_id", "score"), "recommendations"
    )

    hits, baseline_hits = (
        recommended.join(
            pairs.filter(~col("heard")), ["user_id", "track_id"], "left_semi"
        ).count()
        for recommended in (tracks, candidates.filter(col("chart") == GLOBAL_GROUP_ID))
    )
    log.info(
        "Held-out hits: %d, against %d for the most played tracks", hits, baseline_hits
    )
    return TasteRecommendations(tracks, hits, baseline_hits)


def _assign_taste_groups(train_pairs: DataFrame, settings: TasteSettings) -> DataFrame:
    """Cluster users by their normalized ALS factors and return each ``user_id`` with its ``taste`` group id."""
    if train_pairs.isEmpty():
        return train_pairs.select("user_id", lit(0).alias("taste"))

    user_factors = factorize(
        train_pairs,
        "user_id",
        "track_id",
        rank=settings.factors,
        iterations=settings.iterations,
        confidence=settings.confidence,
        penalty=settings.regularization,
        seed=settings.seed,
    )
    embeddings = user_factors.withColumn("factors", array_to_vector(col("factors")))
    embeddings = materialize(
        Normalizer(inputCol="factors", outputCol="features").transform(embeddings),
        "listeners",
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=settings.groups,
        predictionCol="taste",
        solver="row",
        tol=1e-2,
        seed=settings.seed,
    )
    return kmeans.fit(embeddings).transform(embeddings).select("user_id", "taste")


def _rank_chart_tracks(chart_plays: DataFrame) -> DataFrame:
    """Rank each chart's tracks by score. ``place`` is a consecutive row number that does not reset between charts."""
    counts = chart_plays.groupBy("chart", "track_id").agg(count("*").alias("listeners"))
    global_counts = counts.filter(col("chart") == GLOBAL_GROUP_ID).select(
        "track_id", col("listeners").alias("overall")
    )
    scored = counts.join(global_counts, "track_id").select(
        "chart", "track_id", _chart_score().alias("score")
    )
    return number_rows(scored, ["chart", desc("score"), "track_id"], "place")


def _chart_score() -> Column:
    """Score a track by its listener count in the taste group, plus a fractional tiebreaker for global popularity."""
    group_listeners = when(col("chart") == GLOBAL_GROUP_ID, 0).otherwise(
        col("listeners")
    )
    return group_listeners + log2(col("overall") + 1) / 64


def _get_top_unplayed_tracks(
    train_pairs: DataFrame, memberships: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` highest-ranked unplayed tracks from each of their charts.

    Each such track is at most ``top_k`` positions after the start of the chart or after a track the user has
    played. Searching only those positions is exact and costs a fixed number of rows per play.
    """
    chart_plays = join_lookup(train_pairs, memberships, "user_id")
    charts = _rank_chart_tracks(chart_plays)
    chart_offsets = charts.groupBy("chart").agg((F.min("place") - 1).alias("place"))

    key_cols = ["user_id", "chart"]
    user_charts = join_lookup(
        chart_plays.groupBy(*key_cols).count(), chart_offsets, "chart"
    )
    max_positions = user_charts.select(
        *key_cols, (col("place") + col("count") + top_k).alias("horizon")
    )
    played = join_lookup(
        join_lookup(chart_plays, charts, ["chart", "track_id"]), max_positions, key_cols
    )
    search_starts = played.filter(col("place") <= col("horizon")).unionByName(
        user_charts, allowMissingColumns=True
    )

    exploded = search_starts.select(
        *key_cols, "place", explode(sequence(lit(0), lit(top_k))).alias("ahead")
    )
    position = (col("place") + col("ahead")).alias("place")
    candidate_positions = exploded.groupBy(*key_cols, position).agg(
        F.min("ahead").alias("ahead")
    )
    unplayed = get_top_n_per_group(
        candidate_positions.filter(col("ahead") > 0), key_cols, ["place"], top_k
    )
    return join_lookup(unplayed, charts, ["chart", "place"]).select(
        *key_cols, "track_id", "score"
    )
