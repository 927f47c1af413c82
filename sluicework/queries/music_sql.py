"""DuckDB SQL equivalents of the queries in :mod:`sluicework.queries.music`, using brute-force similarity search."""

from sluicework.plans.music_profiles import MEASURE_COLUMNS
from sluicework.plans.music_tables import MUSIC_TABLE_SCHEMAS
from sluicework.queries.messages_sql import DISTINCT_PLAYS_IN_UTC

_VALID_TRACKS = """
SELECT row_no, id, name, artists, [danceability, energy, tempo, valence] AS vector FROM tracks
WHERE id NOTNULL AND isfinite(danceability) AND isfinite(energy) AND isfinite(tempo) AND isfinite(valence)
"""

_CATALOGUE = (
    f"FROM ({_VALID_TRACKS}) QUALIFY row_no = min(row_no) OVER (PARTITION BY id)"
)

_COSINE_SIMILARITY = """
coalesce(list_dot_product(a.vector, b.vector)
         / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0)
"""


def parse_quoted_names_sql(column: str) -> str:
    """Build a SQL expression that extracts the distinct names from a list of quoted names."""
    return f"""list_distinct([quoted[2:-2] FOR quoted IN regexp_extract_all({column}, '''[^'']*''|"[^"]*"')])"""


def profile(tracks_sql: str, group_column: str) -> str:
    """Build a query for the track count, feature means, and most frequent musical mode and key per group."""
    means_sql = ", ".join(
        f"avg({name}) FILTER (isfinite({name}::DOUBLE)) AS {name}"
        for name in MEASURE_COLUMNS
    )
    most_frequent_sql = ", ".join(
        f"-list_max([[e.value::BIGINT, -e.key] FOR e IN map_entries(histogram({name}))])[2] AS {name}"
        for name in ("mode", "key")
    )
    return f"SELECT {group_column}, count(*) AS count, {means_sql}, {most_frequent_sql} FROM ({tracks_sql}) GROUP BY {group_column}"


CREDITS = f"SELECT * EXCLUDE (artists), unnest({parse_quoted_names_sql('artists')}) AS artists FROM tracks"

RECOMMENDER_COLUMNS = (
    "SELECT id, name, artists, danceability, energy, tempo, valence FROM tracks"
)

SIMILAR_TO_FIRST_TRACK = f"""
SELECT row_number() OVER (ORDER BY score DESC, row_no)::INT AS rank, *
FROM (SELECT b.* EXCLUDE (vector), {_COSINE_SIMILARITY} AS score
      FROM ({_VALID_TRACKS} ORDER BY row_no LIMIT 1) a JOIN ({_VALID_TRACKS}) b ON a.id <> b.id)
QUALIFY rank <= 5
"""

ANSWERED_REQUESTS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, row_no)::INT AS rank,
       'ok' AS status, row_no, id, name, artists, score
FROM (SELECT request_id, top_k, b.*, {_COSINE_SIMILARITY} AS score
      FROM recommend_requests JOIN ({_CATALOGUE}) a ON a.id = track_id JOIN ({_VALID_TRACKS}) b ON a.id <> b.id)
QUALIFY rank <= coalesce(top_k, 5)
UNION ALL BY NAME
SELECT request_id, 0 AS rank, 'not_found' AS status FROM recommend_requests ANTI JOIN ({_VALID_TRACKS}) a ON a.id = track_id
"""

TRACK_NEIGHBOURS = f"""
SELECT id, generate_subscripts(best, 1)::INT AS rank, unnest(best).neighbour_id AS neighbour_id,
       -unnest(best).remoteness AS score
FROM (SELECT a.id, min(struct_pack(remoteness := -{_COSINE_SIMILARITY}, row_no := b.row_no, neighbour_id := b.id), 5) AS best
      FROM ({_CATALOGUE}) a JOIN ({_CATALOGUE}) b ON a.id <> b.id GROUP BY a.id)
"""

REQUESTED_PLAYLISTS = f"""
WITH RECURSIVE catalogue AS ({_CATALOGUE}),
playlists AS (
    SELECT id AS start_id, 0 AS step, id, NULL::DOUBLE AS score, vector, [id] AS taken
    FROM catalogue WHERE id IN (SELECT track_id FROM recommend_requests)
    UNION ALL
    SELECT start_id, step + 1, b.id, {_COSINE_SIMILARITY}, b.vector, list_append(taken, b.id)
    FROM playlists a JOIN catalogue b ON NOT list_contains(taken, b.id)
    WHERE step < 5
    QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY {_COSINE_SIMILARITY} DESC, b.row_no) = 1
)
SELECT start_id, step, id, score FROM playlists
"""

LISTENER_RECOMMENDATIONS = f"""
WITH catalogue AS ({_CATALOGUE}),
tastes AS (
    SELECT user_id, [avg(vector[1]), avg(vector[2]), avg(vector[3]), avg(vector[4])] AS vector, list(id) AS heard
    FROM ({DISTINCT_PLAYS_IN_UTC}) JOIN catalogue ON id = track_id GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, row_no)::INT AS rank,
       id, name, artists, score
FROM (SELECT user_id, b.*, {_COSINE_SIMILARITY} AS score FROM tastes a JOIN catalogue b ON NOT list_contains(heard, b.id))
QUALIFY rank <= 5
"""

DAILY_CHART = f"""
SELECT play_date, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, track_id)::INT AS rank,
       track_id, name, artists, plays, listeners
FROM (SELECT played_at::DATE AS play_date, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM ({DISTINCT_PLAYS_IN_UTC}) GROUP BY ALL)
LEFT JOIN (FROM tracks QUALIFY row_no = min(row_no) OVER (PARTITION BY id)) ON id = track_id
QUALIFY rank <= 10
"""

PROFILE_BY_YEAR = f"SELECT {', '.join(MUSIC_TABLE_SCHEMAS['data_by_year'])} FROM ({profile('FROM tracks', 'year')})"

PROFILE_BY_ARTIST = f"SELECT {', '.join(MUSIC_TABLE_SCHEMAS['data_by_artist'])} FROM ({profile(CREDITS, 'artists')})"

COLLABORATION_GROUPS = f"""
WITH RECURSIVE credits AS ({CREDITS}),
links AS (SELECT DISTINCT a.artists AS artist, b.artists AS partner FROM credits a JOIN credits b USING (row_no)),
reachable AS (
    FROM links
    UNION
    SELECT r.artist, l.partner FROM reachable r JOIN links l ON l.artist = r.partner
)
SELECT artist, min(partner) AS group_name, count(*) AS group_size FROM reachable GROUP BY artist
"""
