"""Queries that run a streaming job over all available messages and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, json_object_keys, size

from sluicework.operators.frames import prepend_literal_columns, union_by_name
from sluicework.plans.recommender import Catalogue
from sluicework.schemas import SHOP_ORDERS, to_ddl
from sluicework.sources import messages
from sluicework.sources.tables import read_table, stream_table, get_table_path
from sluicework.storage import make_scratch_path
from sluicework.streaming import clicks, plays, sensors, topics
from sluicework.streaming.consumers import Decoder, consume, decoded
from sluicework.streaming.runner import Stream, read_output

SUBSCRIPTION_START_TIME = datetime(2025, 5, 12)
ORDER_TOPIC = "orders"


def _get_message_log(data_dir: str) -> topics.FolderLog:
    return topics.FolderLog(
        get_table_path(data_dir, "topic_messages"),
        bytes_per_batch=topics.BYTES_PER_BATCH,
    )


def _create_subscriber(spark: SparkSession, data_dir: str, topic: str) -> Stream:
    return topics.subscribe(
        spark,
        _get_message_log(data_dir),
        [topic],
        make_scratch_path(spark, "checkpoint"),
    )


def _consume_topic(
    spark: SparkSession, data_dir: str, topic: str, decoder: Decoder
) -> DataFrame:
    subscriber = _create_subscriber(spark, data_dir, topic)
    output_path = make_scratch_path(spark, "decoded")
    consume(subscriber, decoder, output_path).awaitTermination()
    return read_output(spark, output_path, decoded(subscriber, decoder).rows.schema)


def decoded_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each click message into a row with a parsed timestamp."""
    return _consume_topic(spark, data_dir, messages.CLICK_TOPIC, messages.decode_clicks)


def decoded_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each play message into a typed row."""
    return _consume_topic(spark, data_dir, messages.PLAY_TOPIC, messages.decode_plays)


def decoded_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sensor message into a row, accepting both payload schemas."""
    return _consume_topic(
        spark, data_dir, messages.SENSOR_TOPIC, messages.decode_sensor_messages
    )


def running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the running average for each reading, then read back and decode the output topic."""
    message_log = topics.FolderLog(make_scratch_path(spark, "topics"))
    sensors.publish_running_averages(
        _create_subscriber(spark, data_dir, messages.SENSOR_TOPIC), message_log
    ).awaitTermination()
    return messages.decode_averages(
        message_log.read(spark, messages.AVERAGE_TOPIC).select(
            *messages.POSITION, "value"
        )
    )


def hourly_sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate climate statistics by sensor and hour, excluding readings more than two hours late."""
    subscriber = _create_subscriber(spark, data_dir, messages.SENSOR_TOPIC)
    output_path = make_scratch_path(spark, "hours")
    sensors.aggregate_hourly_statistics(
        subscriber, output_path, make_scratch_path(spark, "late")
    ).awaitTermination()
    return sensors.read_hourly_statistics(spark, output_path)


def late_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings excluded from the hourly statistics for arriving more than two hours late."""
    subscriber = _create_subscriber(spark, data_dir, messages.SENSOR_TOPIC)
    late_output_path = make_scratch_path(spark, "late")
    sensors.aggregate_hourly_statistics(
        subscriber, make_scratch_path(spark, "hours"), late_output_path
    ).awaitTermination()
    return sensors.read_late_messages(spark, late_output_path)


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize clicks by user, starting a new session after more than 30 minutes of inactivity."""
    output_path = make_scratch_path(spark, "sessions")
    clicks.sessionize_clicks(
        _create_subscriber(spark, data_dir, messages.CLICK_TOPIC), output_path
    ).awaitTermination()
    return clicks.read_sessions(spark, output_path)


def distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated play events."""
    subscriber = _create_subscriber(spark, data_dir, messages.PLAY_TOPIC)
    output_path = make_scratch_path(spark, "plays")
    plays.deduplicate_plays(
        subscriber, output_path, make_scratch_path(spark, "unusable")
    ).awaitTermination()
    return read_output(spark, output_path, plays.PLAY_SCHEMA)


def next_track_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested next track for each play."""
    neighbours = Catalogue(read_table(spark, data_dir, "tracks")).neighbours(top_k=1)
    subscriber = _create_subscriber(spark, data_dir, messages.PLAY_TOPIC)
    output_path = make_scratch_path(spark, "suggestions")
    plays.suggest_next_tracks(subscriber, neighbours, output_path).awaitTermination()
    return read_output(spark, output_path, plays.SUGGESTION_SCHEMA)


def subscriber_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery statistics across all topics for subscribers starting at the earliest and latest offsets."""
    output_paths = {
        start_mode: make_scratch_path(spark, start_mode)
        for start_mode in topics.START_POSITIONS
    }
    message_log = _get_message_log(data_dir)
    active_queries = []
    for start_mode, output_path in output_paths.items():
        checkpoint_path = make_scratch_path(spark, "checkpoint")
        subscriber = topics.subscribe(
            spark,
            message_log,
            [],
            checkpoint_path,
            start_mode,
            joined_at=SUBSCRIPTION_START_TIME,
        )
        active_queries.append(topics.record_deliveries(subscriber, output_path))
    for query in active_queries:
        query.awaitTermination()
    return union_by_name(
        prepend_literal_columns(
            topics.read_deliveries(spark, output_path), start_mode=start_mode
        )
        for start_mode, output_path in output_paths.items()
    )


def published_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each order as a JSON message, then read back and decode the messages."""
    message_log = topics.FolderLog(make_scratch_path(spark, "topics"))
    orders = Stream(
        stream_table(spark, data_dir, "shop_orders"),
        make_scratch_path(spark, "checkpoint"),
    )
    topics.publish_rows(orders, message_log, ORDER_TOPIC).awaitTermination()
    message = col("value").cast("string")
    return message_log.read(spark, ORDER_TOPIC).select(
        col("key").cast("string").alias("message_key"),
        message.alias("message"),
        size(json_object_keys(message)).alias("field_count"),
        inline(array(from_json(message, to_ddl(SHOP_ORDERS)))),
    )
