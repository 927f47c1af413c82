"""Profiles, charts, recommendations and models built from the track catalogue and play events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicework.learning.clusters import cluster_tracks
from sluicework.learning.popularity import predict_popularity
from sluicework.learning.tastes import recommend_by_taste
from sluicework.operators.frames import create_small_dataframe
from sluicework.plans import listening, music_profiles, recommender
from sluicework.sources.catalog import Dataset
from sluicework.sources.messages import PLAY_TOPIC, decode_plays
from sluicework.sources.tables import read_table

RECENT_TRACKS_START_YEAR = 2015
HOLDOUT_START_TIME = datetime(2025, 5, 14)


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")


def _read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "topic_messages").filter(
        col("topic") == PLAY_TOPIC
    )
    return listening.get_distinct_plays(decode_plays(messages))


def recommender_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven metadata and feature columns that the recommender needs."""
    return _read_tracks(spark, data_dir).select(
        *recommender.METADATA_COLUMNS, *recommender.FEATURES
    )


def similar_to_first_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks most similar to the first valid track in the catalogue."""
    tracks = _read_tracks(spark, data_dir)
    seed_track = (
        recommender.filter_valid_tracks(tracks).orderBy("row_no").select("id").first()
    )
    if seed_track is None:
        return create_small_dataframe(
            spark,
            [],
            "rank int, row_no bigint, id string, name string, artists string, score double",
        )
    return recommender.find_similar_tracks(tracks, seed_track.id)


def answered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar tracks for each recommendation request."""
    return recommender.answer_requests(
        _read_tracks(spark, data_dir), read_table(spark, data_dir, "recommend_requests")
    )


def track_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each track's five nearest neighbours."""
    return recommender.Catalogue(_read_tracks(spark, data_dir)).store_neighbours(
        Dataset.scratch(spark)
    )


def requested_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a playlist of five additional tracks from each requested seed track."""
    seed_track_ids = read_table(spark, data_dir, "recommend_requests").select(
        "track_id"
    )
    return recommender.Catalogue(_read_tracks(spark, data_dir)).playlists(
        seed_track_ids
    )


def listener_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five unplayed tracks most similar to each listener's mean feature vector."""
    return recommender.Catalogue(_read_tracks(spark, data_dir)).for_listeners(
        _read_plays(spark, data_dir)
    )


def taste_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed tracks per listener, using a model trained on all plays before the holdout period."""
    return recommend_by_taste(_read_plays(spark, data_dir), HOLDOUT_START_TIME).tracks


def daily_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks per day."""
    return listening.build_daily_chart(
        _read_plays(spark, data_dir), _read_tracks(spark, data_dir)
    )


def profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audio features by release year."""
    return music_profiles.build_year_profiles(_read_tracks(spark, data_dir))


def profile_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audio features by credited artist."""
    return music_profiles.build_artist_profiles(_read_tracks(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of artists linked by shared track credits."""
    return music_profiles.find_collaboration_groups(_read_tracks(spark, data_dir))


def sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tracks into eight clusters by audio features."""
    return cluster_tracks(_read_tracks(spark, data_dir))


def predicted_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the popularity of tracks released since 2015, using a model trained on older tracks."""
    return predict_popularity(
        _read_tracks(spark, data_dir), RECENT_TRACKS_START_YEAR
    ).tracks
