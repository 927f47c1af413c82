import math

import pytest

from sluicework.operators.frames import create_small_dataframe
from sluicework.plans import music_profiles
from sluicework.schemas import TRACKS
from tests.support import assert_rows_equal, table


@pytest.fixture
def tracks(spark):
    rows = [
        {"artists": "['Ann', \"D'Bo\", 'Ann']", "year": 2000, "tempo": 100.0, "key": 7},
        {"artists": "[\"D'Bo\", 'Cy']", "year": 2000, "tempo": 120.0, "key": 2},
        {"artists": "['Cy']", "year": 2000, "tempo": math.nan},
        {"artists": "['ann']", "tempo": math.inf},
        {"artists": "[]"},
        {},
    ]
    return table(
        spark, TRACKS, *(row | {"row_no": row_no} for row_no, row in enumerate(rows))
    )


def test_means_ignore_non_finite_values_and_ties_resolve_to_lowest_key(tracks):
    assert_rows_equal(
        music_profiles.build_year_profiles(tracks).select("year", "tempo", "key"),
        [(2000, 110.0, 2), (None,) * 3],
    )
    assert_rows_equal(
        music_profiles.build_artist_profiles(tracks).select(
            "artists", "count", "tempo", "key"
        ),
        [
            ("Ann", 1, 100.0, 7),
            ("D'Bo", 2, 110.0, 2),
            ("Cy", 2, 120.0, 2),
            ("ann", 1, None, None),
        ],
    )


def test_counts_each_track_once_per_genre(spark, tracks):
    artist_genres = [
        ("Ann", "['pop']"),
        ("Ann", "['pop', 'folk']"),
        ("D'Bo", "['pop']"),
        (None, "['x']"),
        ("Nobody", "['y']"),
    ]
    profiles_df = music_profiles.build_genre_profiles(
        tracks,
        create_small_dataframe(spark, artist_genres, "artists string, genres string"),
    )
    assert_rows_equal(
        profiles_df.select("genres", "track_count", "tempo"),
        [("pop", 2, 110.0), ("folk", 1, 100.0)],
    )


def test_collaboration_groups_are_transitive(tracks):
    expected = [
        ("Ann", "Ann", 3),
        ("D'Bo", "Ann", 3),
        ("Cy", "Ann", 3),
        ("ann", "ann", 1),
    ]
    assert_rows_equal(music_profiles.find_collaboration_groups(tracks), expected)
