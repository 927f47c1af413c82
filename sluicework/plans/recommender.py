"""Track recommendations based on the cosine similarity of four audio features.

Features are not scaled. Results are exact and ranked by descending score, with ties broken by the lower
``row_no``. A track is excluded from its own recommendations.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    bit_xor,
    col,
    collect_list,
    desc,
    get,
    lit,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from sluicework.errors import UnknownTrackError
from sluicework.functions.numbers import all_finite
from sluicework.functions.vectors import cosine, normalized
from sluicework.operators.frames import union_by_name
from sluicework.operators.neighbours import NeighbourIndex
from sluicework.operators.numbering import number_runs
from sluicework.operators.ranking import get_first_row_per_key, get_top_n
from sluicework.operators.skew import join_lookup
from sluicework.sources.catalog import Dataset
from sluicework.storage import exists, join_path, materialize, replacing

FEATURES = ("danceability", "energy", "tempo", "valence")
METADATA_COLUMNS = ("id", "name", "artists")
DEFAULT_TOP_K = 5
NEIGHBOURS_TABLE = "track_neighbours"


def add_row_numbers(tracks: DataFrame) -> DataFrame:
    """Add a ``row_no`` column in storage order, unless the catalogue already has one."""
    return (
        tracks
        if "row_no" in tracks.columns
        else number_runs(tracks, spark_partition_id(), "row_no")
    )


def filter_valid_tracks(tracks: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and four finite features. Ids are not deduplicated."""
    return tracks.filter(col("id").isNotNull() & all_finite(FEATURES)).select(
        "row_no", *METADATA_COLUMNS, *FEATURES
    )


def deduplicate_tracks(tracks: DataFrame) -> DataFrame:
    """Return the first valid row for each track id."""
    return get_first_row_per_key(filter_valid_tracks(tracks), "id", "row_no")


def find_similar_tracks(
    tracks: DataFrame, track_id: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``top_k`` rows most similar to a track, scoring candidates in a single scan without a shuffle."""
    valid_tracks = normalized(filter_valid_tracks(tracks), FEATURES)
    query_vector = (
        valid_tracks.filter(col("id") == track_id)
        .orderBy("row_no")
        .select(*FEATURES)
        .first()
    )
    if query_vector is None:
        raise UnknownTrackError(f"No usable track has the id {track_id!r}")
    score = cosine([*map(lit, query_vector)], [*map(col, FEATURES)])
    scored = valid_tracks.filter(col("id") != track_id).select(
        "row_no", *METADATA_COLUMNS, score.alias("score")
    )
    top_matches = get_top_n(scored, [desc("score"), "row_no"], max(top_k, 0))
    return top_matches.select(
        col("position").cast("int").alias("rank"), *scored.columns
    )


def _index(items: DataFrame, index_folder: str | None) -> NeighbourIndex:
    """Build or load the index. ``index_folder`` caches it by content hash, so a changed catalogue gets a new index."""
    if index_folder is None:
        return NeighbourIndex.build(items, FEATURES)
    count, digest = items.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("item", *FEATURES)))
    ).first()
    spark = items.sparkSession
    folder = join_path(index_folder, f"tracks_{count}_{digest}")
    if not exists(spark, folder):
        with replacing(spark, folder) as staging_path:
            NeighbourIndex.build(items, FEATURES).save(staging_path)
    return NeighbourIndex.load(spark, folder, FEATURES)


def answer_requests(
    tracks: DataFrame, requests: DataFrame, index_folder: str | None = None
) -> DataFrame:
    """Return the results of :func:`find_similar_tracks` for a batch of ``request_id, track_id, top_k`` rows.

    Each distinct track is searched only once. An unknown track produces a ``not_found`` row. If
    ``index_folder`` is set, later calls reuse the index as long as the catalogue is unchanged.
    """
    valid_tracks = filter_valid_tracks(tracks).withColumn("item", col("row_no"))
    requests = requests.select("request_id", "track_id", "top_k").fillna(
        {"top_k": DEFAULT_TOP_K}
    )
    distinct_queries = requests.select("track_id", "top_k").distinct()

    max_top_k = distinct_queries.groupBy("track_id").agg(F.max("top_k").alias("depth"))
    query_tracks = join_lookup(
        valid_tracks.select(col("id").alias("track_id"), "item", *FEATURES),
        max_top_k,
        "track_id",
    )
    query_tracks = materialize(query_tracks, "requested")
    query_vectors = query_tracks.groupBy("track_id", "depth").agg(
        *(min_by(name, "item").alias(name) for name in FEATURES)
    )
    index = _index(valid_tracks, index_folder)
    top_matches = index.nearest(
        query_vectors,
        ["track_id"],
        "depth",
        excluded=query_tracks.select("track_id", "item"),
    )

    enriched_matches = join_lookup(
        top_matches, valid_tracks.select("item", "row_no", *METADATA_COLUMNS), "item"
    )
    recommendations = enriched_matches.join(distinct_queries, "track_id").filter(
        col("rank") <= col("top_k")
    )
    matched = join_lookup(
        requests, recommendations, distinct_queries.columns
    ).withColumn("status", lit("ok"))
    unmatched = join_lookup(
        requests, query_vectors.select("track_id"), "track_id", "left_anti"
    )
    unmatched = unmatched.withColumns({"rank": lit(0), "status": lit("not_found")})
    return union_by_name([matched, unmatched]).select(
        "request_id", "rank", "status", "row_no", *METADATA_COLUMNS, "score"
    )


class Catalogue:
    """Deduplicated tracks, indexed once for batch recommendations. Set ``index_folder`` to persist the index."""

    def __init__(self, tracks: DataFrame, index_folder: str | None = None):
        self.index_folder = index_folder
        self.tracks = materialize(
            deduplicate_tracks(tracks).withColumnRenamed("row_no", "item"), "catalogue"
        )

    @cached_property
    def _index(self) -> NeighbourIndex:
        return _index(self.tracks, self.index_folder)

    def neighbours(self, top_k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each track's ``top_k`` nearest neighbours, excluding itself, as ``id, rank, neighbour_id, score``."""
        top_matches = self._index.nearest(
            self.tracks, ["id"], top_k, excluded=self.tracks.select("id", "item")
        )
        id_lookup = self.tracks.select("item", col("id").alias("neighbour_id"))
        return join_lookup(top_matches, id_lookup, "item").select(
            "id", "rank", "neighbour_id", "score"
        )

    def store_neighbours(
        self, dataset: Dataset, top_k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Rebuild the ``track_neighbours`` table. Files are sorted so that lookups by id benefit from data skipping."""
        return dataset.replace(
            NEIGHBOURS_TABLE, self.neighbours(top_k).sortWithinPartitions("id", "rank")
        )

    def playlists(self, requests: DataFrame, steps: int = 5) -> DataFrame:
        """Build a playlist of similar tracks for each known ``track_id``, as ``start_id, step, id, score`` rows."""
        requested_ids = requests.select(col("track_id").alias("id")).distinct()
        start_ids = requested_ids.join(self.tracks, "id", "left_semi").toDF("start_id")
        return build_playlists(self.neighbours(steps), start_ids, steps)

    def for_listeners(self, plays: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
        """For each ``user_id``, recommend the unplayed tracks nearest to the mean feature vector of their ``plays``."""
        play_counts = plays.groupBy("user_id", col("track_id").alias("id")).agg(
            F.count("*").alias("plays")
        )
        played_tracks = join_lookup(play_counts, self.tracks, "id").select(
            "user_id", "item", "plays", *FEATURES
        )
        played_tracks = materialize(played_tracks, "heard")
        weighted_means = (
            (F.sum(col(name) * col("plays")) / F.sum("plays")).alias(name)
            for name in FEATURES
        )
        user_vectors = played_tracks.groupBy("user_id").agg(*weighted_means)
        top_matches = self._index.nearest(
            user_vectors,
            ["user_id"],
            top_k,
            excluded=played_tracks.select("user_id", "item"),
        )
        return join_lookup(top_matches, self.tracks, "item").select(
            "user_id", "rank", *METADATA_COLUMNS, "score"
        )


def build_playlists(
    neighbours: DataFrame, start_ids: DataFrame, steps: int
) -> DataFrame:
    """Build a playlist from each ``start_id`` by greedily appending the last track's nearest unvisited neighbour.

    ``neighbours`` must list ``steps`` tracks per id, since up to ``steps - 1`` of them may already be in the playlist.
    """
    ranked_neighbours = sort_array(
        collect_list(struct("rank", "neighbour_id", "score"))
    )
    candidates = materialize(
        neighbours.groupBy(col("id").alias("last_id")).agg(
            ranked_neighbours.alias("options")
        ),
        "options",
    )

    playlists = start_ids.select(
        "start_id",
        col("start_id").alias("last_id"),
        array("start_id").alias("ids"),
        array(lit(None).cast("double")).alias("scores"),
    )
    nearest_unvisited = get(
        F.filter(
            "options",
            lambda candidate: ~array_contains("ids", candidate["neighbour_id"]),
        ),
        0,
    )
    for _ in range(steps):
        with_next_track = join_lookup(
            playlists, candidates, "last_id", "left"
        ).withColumn("next", nearest_unvisited)
        playlists = with_next_track.select(
            "start_id",
            col("next.neighbour_id").alias("last_id"),
            array_append("ids", col("next.neighbour_id")).alias("ids"),
            array_append("scores", col("next.score")).alias("scores"),
        )
    entries = playlists.select(
        "start_id", "scores", posexplode("ids").alias("step", "id")
    ).dropna(subset="id")
    return entries.select(
        "start_id", "step", "id", get("scores", "step").alias("score")
    )
