"""DuckDB SQL equivalents of the decoders in :mod:`sluicework.sources.messages`, shared by the other SQL modules."""


def _build_json_messages_sql(topic: str) -> str:
    return f"""
    SELECT partition_no, offset_no, appended_at, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM topic_messages WHERE topic = '{topic}')
    """


def _json_number_sql(name: str) -> str:
    return f"if(json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.{name}', NULL)::DOUBLE"


_ISO_TIMESTAMP_PARTS = r"""
regexp_extract(doc ->> '$.timestamp', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
               ['clock', 'sign', 'hours', 'minutes'])
"""

CLICKS = f"""
SELECT partition_no, offset_no, doc ->> '$.user_id' AS user_id, doc ->> '$.timestamp' AS timestamp,
       doc ->> '$.url' AS url, doc ->> '$.event_type' AS event_type, try_cast(iso.clock AS TIMESTAMP) AS timestamp_dt
FROM (SELECT *, {_ISO_TIMESTAMP_PARTS} AS iso FROM ({_build_json_messages_sql("clickstream_topic")}))
"""

PLAYS_IN_UTC = f"""
SELECT partition_no, offset_no, doc ->> '$.user_id' AS user_id, doc ->> '$.track_id' AS track_id,
       try_cast(iso.clock AS TIMESTAMP)
       - to_hours(coalesce(try_cast(iso.sign || iso.hours AS INT), 0))
       - to_minutes(coalesce(try_cast(iso.sign || iso.minutes AS INT), 0)) AS played_at
FROM (SELECT *, {_ISO_TIMESTAMP_PARTS} AS iso FROM ({_build_json_messages_sql("user_events")}))
"""

DISTINCT_PLAYS_IN_UTC = f"""
SELECT DISTINCT user_id, track_id, played_at FROM ({PLAYS_IN_UTC})
WHERE user_id NOTNULL AND track_id NOTNULL AND played_at NOTNULL
"""

SENSOR_MESSAGES = f"""
SELECT appended_at, partition_no, offset_no, doc NOTNULL AS decoded, doc ->> '$.sensor_id' AS sensor_id,
       {_json_number_sql("timestamp")} AS timestamp, {_json_number_sql("temperature")} AS temperature, {_json_number_sql("humidity")} AS humidity,
       {_json_number_sql("pressure")} AS pressure, {_json_number_sql("value")} AS value
FROM ({_build_json_messages_sql("sensor-data")})
"""

SENSOR_READINGS = f"""
SELECT appended_at, partition_no, offset_no, doc ->> '$.sensor_id' AS sensor_id, {_json_number_sql("value")} AS reading
FROM ({_build_json_messages_sql("sensor-data")})
WHERE reading NOTNULL AND json_type(doc, '$.sensor_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
"""
