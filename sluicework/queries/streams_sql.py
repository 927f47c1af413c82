"""DuckDB SQL equivalents of the final outputs of :mod:`sluicework.queries.streams`."""

from sluicework.queries.messages_sql import (
    CLICKS,
    DISTINCT_PLAYS_IN_UTC,
    PLAYS_IN_UTC,
    SENSOR_MESSAGES,
    SENSOR_READINGS,
)
from sluicework.queries.music_sql import TRACK_NEIGHBOURS

_COLUMNS_WITH_TIMESTAMPTZ = (
    "* EXCLUDE (played_at), (played_at::VARCHAR || '+00')::TIMESTAMPTZ AS timestamp"
)

DECODED_CLICKS = CLICKS

DECODED_PLAYS = f"SELECT {_COLUMNS_WITH_TIMESTAMPTZ} FROM ({PLAYS_IN_UTC})"

DISTINCT_PLAYS = f"SELECT {_COLUMNS_WITH_TIMESTAMPTZ} FROM ({DISTINCT_PLAYS_IN_UTC})"

DECODED_SENSOR_MESSAGES = f"SELECT * EXCLUDE (appended_at) FROM ({SENSOR_MESSAGES})"

RUNNING_AVERAGES = f"""
SELECT partition_no, offset_no, sensor_id,
       avg(reading) OVER (PARTITION BY sensor_id ORDER BY appended_at, partition_no, offset_no) AS avg
FROM ({SENSOR_READINGS})
"""

HOURLY_SENSOR_STATISTICS = f"""
SELECT sensor_id, TIMESTAMP '1970-01-01' + to_hours(floor(m.timestamp / 3600)::BIGINT) AS window_start,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure
FROM ({SENSOR_MESSAGES}) m
WHERE sensor_id NOTNULL AND m.timestamp BETWEEN 0 AND 4e9 AND epoch(appended_at) - m.timestamp <= 7200
GROUP BY ALL
"""

LATE_SENSOR_MESSAGES = f"""
SELECT partition_no, offset_no, appended_at, sensor_id, m.timestamp, temperature, humidity, pressure, value
FROM ({SENSOR_MESSAGES}) m
WHERE sensor_id NOTNULL AND m.timestamp BETWEEN 0 AND 4e9 AND epoch(appended_at) - m.timestamp > 7200
"""

CLICK_SESSIONS = f"""
WITH marked AS (
    SELECT user_id, timestamp_dt,
           timestamp_dt > lag(timestamp_dt) OVER (PARTITION BY user_id ORDER BY timestamp_dt) + INTERVAL 30 MINUTE
           AS opens
    FROM ({CLICKS}) WHERE user_id NOTNULL AND timestamp_dt NOTNULL
)
SELECT user_id, min(timestamp_dt) AS session_start, max(timestamp_dt) AS session_end, count(*) AS click_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp_dt) AS visit FROM marked)
GROUP BY user_id, visit
"""

NEXT_TRACK_SUGGESTIONS = f"""
SELECT partition_no, offset_no, user_id, track_id, neighbour_id AS next_track_id, score
FROM ({PLAYS_IN_UTC}) LEFT JOIN ({TRACK_NEIGHBOURS}) ON id = track_id AND rank = 1
WHERE user_id NOTNULL AND track_id NOTNULL
"""

SUBSCRIBER_DELIVERIES = """
SELECT start_mode, topic, partition_no, count(*) AS message_count, min(offset_no) AS first_offset,
       max(offset_no) AS last_offset, count(*) - count(value) AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM topic_messages, (VALUES ('earliest'), ('latest')) subscribers(start_mode)
WHERE start_mode = 'earliest' OR appended_at >= TIMESTAMP '2025-05-12'
GROUP BY ALL
"""
