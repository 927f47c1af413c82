import math
import random
from datetime import UTC, datetime

import pytest

from sluicework.errors import UnknownTrackError
from sluicework.operators.frames import create_small_dataframe
from sluicework.plans import listening, recommender
from tests.samples import catalogue
from tests.support import assert_rows_equal, collect_column, physical_plan, collect_rows

COS_45_DEGREES = math.sqrt(0.5)


@pytest.fixture(scope="module")
def tracks(spark):
    return catalogue(
        spark,
        ("a", 1, 0, 0, 0),
        ("b", None, 0, 0, 0),
        ("b", 1, 0, 0, 0),
        ("c", 1, 1, 0, 0),
        ("b", 1, 1, 0, 0),
        ("d", 0, 1, 0, 0),
        ("e", 0, 0, 0, 0),
        (None, 1, 0, 0, 0),
        ("broken", 1, math.nan, 0, math.inf),
    )


@pytest.fixture(scope="module")
def indexed(tracks):
    return recommender.Catalogue(tracks)


def test_similar_tracks_exclude_query_track(tracks):
    similar_df = recommender.find_similar_tracks(tracks, "b", top_k=9)
    assert_rows_equal(
        similar_df.select("rank", "id", "score"),
        [(1, "a", 1.0), (2, "c", COS_45_DEGREES), (3, "d", 0.0), (4, "e", 0.0)],
    )
    assert "Exchange" not in physical_plan(
        recommender.find_similar_tracks(tracks, "b", top_k=2)
    )


@pytest.mark.parametrize("track_id", ["A", "broken"])
def test_unknown_track_raises(tracks, track_id):
    with pytest.raises(UnknownTrackError):
        recommender.find_similar_tracks(tracks, track_id)


def test_batch_results_match_individual_requests(spark, tracks):
    known_requests = [
        (1, "b", None),
        (2, "b", None),
        (3, "b", 1),
        (4, "d", 100),
        (5, "e", 3),
        (6, "a", 0),
        (7, "a", -1),
    ]
    requests_df = create_small_dataframe(
        spark,
        [*known_requests, (8, "A", 0), (9, "broken", 2)],
        "request_id bigint, track_id string, top_k int",
    )
    expected = [(request_id, 0, "not_found", *[None] * 5) for request_id in (8, 9)]
    for request_id, track_id, top_k in known_requests:
        similar_df = recommender.find_similar_tracks(
            tracks, track_id, 5 if top_k is None else top_k
        )
        expected += [
            (request_id, rank, "ok", *rest) for rank, *rest in collect_rows(similar_df)
        ]
    assert_rows_equal(recommender.answer_requests(tracks, requests_df), expected)


def test_large_top_k_batch_on_dirty_catalogue_matches_individual_requests(
    spark, many_tasks
):
    rng = random.Random(3)
    random_tracks = [
        (f"t{n % 400}", *(rng.random() for _ in range(4))) for n in range(600)
    ]
    tied_tracks = [(f"copy{n}", 0.5, 0.5, 0.5, 0.5) for n in range(200)]
    base_df = catalogue(
        spark,
        *random_tracks,
        *tied_tracks,
        ("", 1, 0, 0, 0),
        ("silent", 0, 0, 0, 0),
        (None, 1, 1, 1, 1),
    )
    dirty_df = base_df.union(base_df.filter("row_no % 7 = 0"))

    known_requests = [
        (1, "t0", 20),
        (2, "t1", 100),
        (2, "t1", 100),
        (3, "copy5", 250),
        (4, "", 70),
        (5, "silent", 70),
    ]
    known_requests += [(6, "t2", None), (7, "t3", 5000)]
    requests_df = create_small_dataframe(
        spark,
        [*known_requests, (8, None, 100)],
        "request_id bigint, track_id string, top_k int",
    )
    expected = [(8, 0, "not_found", *[None] * 5)]
    for request_id, track_id, top_k in known_requests:
        similar_df = recommender.find_similar_tracks(dirty_df, track_id, top_k or 5)
        expected += [
            (request_id, rank, "ok", *rest) for rank, *rest in collect_rows(similar_df)
        ]
    # A row duplicated with the same row_no appears twice at each of its ranks.
    expected += [row for row in expected if row[3] is not None and row[3] % 7 == 0]
    assert_rows_equal(recommender.answer_requests(dirty_df, requests_df), expected)


def test_playlist_has_no_duplicates_and_stops_when_tracks_are_exhausted(spark, indexed):
    playlists_df = indexed.playlists(
        create_small_dataframe(spark, [("b",), ("b",), ("unknown",)], "track_id string")
    )
    steps = [
        (0, "b", None),
        (1, "a", 1.0),
        (2, "c", COS_45_DEGREES),
        (3, "d", COS_45_DEGREES),
        (4, "e", 0.0),
    ]
    assert_rows_equal(playlists_df, [("b", *step) for step in steps])


def test_recommends_unplayed_tracks_nearest_to_listener_centroid(spark, indexed):
    plays = (
        [("fan", track) for track in "aaad?"]
        + [("stranger", "?")]
        + [("sated", track) for track in "abcde"]
    )
    recommendations_df = indexed.for_listeners(
        create_small_dataframe(spark, plays, "user_id string, track_id string")
    )
    expected = [(1, "b", 3 / math.sqrt(10)), (2, "c", 4 / math.sqrt(20)), (3, "e", 0.0)]
    assert_rows_equal(
        recommendations_df.select("user_id", "rank", "id", "score"),
        [("fan", *row) for row in expected],
    )


def test_daily_chart_counts_distinct_plays_by_utc_day(spark, tracks):
    def make_play(user, track, hour):
        return user, track, datetime(2025, 5, 8, hour, tzinfo=UTC)

    events = [
        make_play("u", "?", 0),
        make_play("u", "?", 23),
        make_play("u", "c", 1),
        make_play("v", "b", 1),
        make_play(None, "c", 2),
    ]
    plays_df = create_small_dataframe(
        spark,
        events + events[2:3] * 5,
        "user_id string, track_id string, timestamp timestamp",
    )
    chart_df = listening.build_daily_chart(
        listening.get_distinct_plays(plays_df), tracks, size=2
    )
    assert_rows_equal(
        chart_df.select("rank", "track_id", "plays", "listeners"),
        [(1, "?", 2, 1), (2, "b", 1, 1)],
    )
    assert {play_date.day for play_date in collect_column(chart_df, "play_date")} == {8}


def test_reuses_persisted_index_until_catalogue_changes(tracks, tmp_path):
    def find_nearest_to_a(tracks_df):
        return collect_column(
            recommender.Catalogue(tracks_df, str(tmp_path))
            .neighbours(1)
            .filter("id = 'a'"),
            "neighbour_id",
        )

    assert (
        find_nearest_to_a(tracks) == find_nearest_to_a(tracks.repartition(3)) == ["b"]
    )
    assert len(list(tmp_path.iterdir())) == 1
    assert find_nearest_to_a(tracks.filter("id != 'b'")) == ["c"]
