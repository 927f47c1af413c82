"""Audio feature profiles per year, artist and genre, and artist collaboration groups, from the track catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, avg, col, count, explode, mode

from sluicework.functions.numbers import finite_or_null
from sluicework.functions.text import quoted_names
from sluicework.operators.components import connected_components
from sluicework.operators.skew import join_lookup
from sluicework.plans.music_tables import MUSIC_TABLE_SCHEMAS

MEASURE_COLUMNS = tuple(
    name
    for name, sql_type in MUSIC_TABLE_SCHEMAS["data_by_year"].items()
    if sql_type == "double"
)
CATEGORICAL_COLUMNS = ("mode", "key")


def build_year_profiles(tracks: DataFrame) -> DataFrame:
    """Build a profile per year, in the schema of the supplier's ``data_by_year``."""
    return _aggregate_profile(tracks, "year").select(
        *MUSIC_TABLE_SCHEMAS["data_by_year"]
    )


def build_artist_profiles(tracks: DataFrame) -> DataFrame:
    """Build a profile per credited artist, in the schema of the supplier's ``data_by_artist``."""
    return _aggregate_profile(_explode_artists(tracks), "artists").select(
        *MUSIC_TABLE_SCHEMAS["data_by_artist"]
    )


def build_genre_profiles(tracks: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Build a profile per genre from the tracks that credit any of its artists, counting each track once.

    ``artist_genres`` has a single unquoted name in ``artists`` and a list of quoted names in ``genres``.
    """
    genre_lookup = artist_genres.select(
        "artists", explode(quoted_names(col("genres"))).alias("genres")
    ).distinct()
    genre_tracks = (
        join_lookup(_explode_artists(tracks), genre_lookup, "artists")
        .select("genres", "row_no")
        .distinct()
    )
    profiles = _aggregate_profile(genre_tracks.join(tracks, "row_no"), "genres")
    return profiles.select(
        "genres",
        col("count").alias("track_count"),
        *MEASURE_COLUMNS,
        *CATEGORICAL_COLUMNS,
    )


def find_collaboration_groups(tracks: DataFrame) -> DataFrame:
    """Group artists into connected components by shared track credits, each named after the artist that sorts first."""
    track_artists = tracks.select(quoted_names(col("artists")).alias("names"))
    # Linking a track's artists to one hub artist gives the same components as linking all pairs.
    edges = track_artists.withColumn("hub", array_min("names")).select(
        "hub", explode("names").alias("artist")
    )
    members = connected_components(edges, "hub", "artist").toDF("artist", "group_name")
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return join_lookup(members, group_sizes, "group_name").select(
        "artist", "group_name", "group_size"
    )


def _explode_artists(tracks: DataFrame) -> DataFrame:
    """Explode the ``artists`` list into one row per track and credited artist."""
    return tracks.withColumn("artists", explode(quoted_names(col("artists"))))


def _aggregate_profile(tracks: DataFrame, group_by: str) -> DataFrame:
    """Compute each group's row count, mean of finite values per measure, and most frequent mode and key (lowest on ties).

    ``F.mode`` keeps a counter per distinct value, which is cheap with only two musical modes and twelve keys.
    """
    return tracks.groupBy(group_by).agg(
        count("*").alias("count"),
        *(
            avg(finite_or_null(col(name).cast("double"))).alias(name)
            for name in MEASURE_COLUMNS
        ),
        *(mode(name, deterministic=True).alias(name) for name in CATEGORICAL_COLUMNS),
    )
