"""Running averages and hourly statistics for the sensor topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, try_divide
from pyspark.sql.streaming import StreamingQuery

from sluicework.errors import DataQualityError
from sluicework.functions.json_values import to_json_bytes
from sluicework.functions.times import SECONDS_PER_HOUR, epoch_seconds, from_epoch
from sluicework.operators.frames import union_by_name
from sluicework.operators.running import compute_running_totals
from sluicework.sources.messages import (
    AVERAGE_TOPIC,
    POSITION,
    SENSOR_MEASURES,
    decode_sensor_messages,
    decode_sensor_values,
)
from sluicework.storage import (
    VersionRetention,
    join_path,
    list_published_names,
    write_if_absent,
)
from sluicework.streaming.runner import MicroBatch, Stream, read_output
from sluicework.streaming.topics import MESSAGES_PER_BATCH, MessageLog

ALLOWED_LATENESS = timedelta(hours=2)
VALID_EPOCH_SECONDS_RANGE = (0, 4e9)
CLIMATE_COLUMNS = ("temperature", "humidity", "pressure")

_ARRIVAL_ORDER = ("appended_at", *POSITION)
_TOTALS_SCHEMA = (
    "sensor_id string, total double, count bigint, "
    "last struct<appended_at: timestamp_ntz, partition_no: bigint, offset_no: bigint>"
)
_LATE_MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, appended_at timestamp_ntz, sensor_id string, "
    + ", ".join(f"{name} double" for name in SENSOR_MEASURES)
)
_PARTIAL_AGGREGATE_SCHEMA = (
    "sensor_id string, window_start timestamp_ntz, readings bigint, min_temperature double, "
    "max_temperature double, "
    + ", ".join(f"{name}_sum double, {name}_count bigint" for name in CLIMATE_COLUMNS)
)


def publish_running_averages(
    messages: Stream,
    message_log: MessageLog,
    topic: str = AVERAGE_TOPIC,
    readings_per_batch: int = MESSAGES_PER_BATCH,
    allow_late: bool = False,
) -> StreamingQuery:
    """Start publishing the sensor's running average for each reading, computed in arrival order.

    Per-sensor sums and counts are stored in a table under the checkpoint and rewritten on every batch. Spark's keyed
    state would send all of a sensor's readings to one task, whereas :func:`compute_running_totals` distributes them.

    Batches are consecutive ranges in arrival order, so batch size does not affect the averages. A reading seen after a
    later one from the same sensor was published does affect them, so it fails the job unless ``allow_late`` is set,
    in which case it is included from that point on.
    """
    totals_folder = _get_totals_folder(messages.checkpoint)
    retention = VersionRetention(messages.spark)

    def publish_batch_averages(batch: MicroBatch) -> None:
        spark = batch.rows.sparkSession
        if max(list_published_names(spark, totals_folder), default="") >= batch.name:
            return
        previous_totals_df = _read_latest_totals(spark, totals_folder)
        arrival_key = struct(*_ARRIVAL_ORDER)
        arrival_bounds_df = batch.rows.groupBy("sensor_id").agg(
            F.min(arrival_key).alias("first"), F.max(arrival_key).alias("last")
        )
        if not allow_late and list_published_names(spark, totals_folder):
            _validate_reading_order(arrival_bounds_df.drop("last"), previous_totals_df)

        totals = compute_running_totals(
            batch.rows, "sensor_id", _ARRIVAL_ORDER, "value", previous_totals_df
        )
        averages_df = totals.per_row.withColumn("avg", col("total") / col("count"))
        message_log.publish(
            batch,
            topic,
            averages_df.select(
                *POSITION, to_json_bytes(["sensor_id", "avg"]).alias("value")
            ),
        )
        combined_df = union_by_name(
            [
                totals.closing,
                arrival_bounds_df.drop("first"),
                previous_totals_df.select("sensor_id", "last"),
            ]
        )
        updated_totals_df = combined_df.groupBy("sensor_id").agg(
            *(F.max(name).alias(name) for name in ("total", "count", "last"))
        )
        with retention.adding(join_path(totals_folder, batch.name)):
            write_if_absent(updated_totals_df, totals_folder, batch.name)

    readings = messages.transform(
        lambda df: decode_sensor_values(df.select(*_ARRIVAL_ORDER, "value"))
    )
    return readings.for_each_range(
        publish_batch_averages, _ARRIVAL_ORDER, readings_per_batch
    )


def read_sensor_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the latest ``sensor_id, total, count`` saved by :func:`publish_running_averages`."""
    return _read_latest_totals(spark, _get_totals_folder(checkpoint)).drop("last")


def aggregate_hourly_statistics(
    messages: Stream,
    output_path: str,
    late_output_path: str,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start aggregating climate statistics per sensor and event-time hour; see :func:`read_hourly_statistics`.

    Messages that arrive more than ``allowed_lateness`` after their event time go to ``late_output_path``. A
    watermark would make lateness depend on batch sizes and other sensors' clocks. Each batch appends its
    partial aggregates, so the job is stateless.
    """
    is_late = (
        epoch_seconds(col("appended_at")).cast("double") - col("timestamp")
        > allowed_lateness.total_seconds()
    )

    def decode_valid_readings(df: DataFrame) -> DataFrame:
        readings_df = decode_sensor_messages(df.select(*_ARRIVAL_ORDER, "value")).drop(
            "decoded"
        )
        return readings_df.filter(
            col("sensor_id").isNotNull()
            & col("timestamp").between(*VALID_EPOCH_SECONDS_RANGE)
        )

    def write_partial_aggregates(batch: MicroBatch) -> None:
        window_start = from_epoch(
            floor(floor("timestamp") / SECONDS_PER_HOUR), "HOUR"
        ).alias("window_start")
        partial_aggregates_df = (
            batch.rows.filter(~is_late)
            .groupBy("sensor_id", window_start)
            .agg(
                count("*").alias("readings"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                *(F.sum(name).alias(f"{name}_sum") for name in CLIMATE_COLUMNS),
                *(count(name).alias(f"{name}_count") for name in CLIMATE_COLUMNS),
            )
        )
        batch.append(partial_aggregates_df, output_path)
        batch.append(batch.rows.filter(is_late), late_output_path)

    return messages.transform(decode_valid_readings).for_each_batch(
        write_partial_aggregates, cache=True
    )


def read_hourly_statistics(spark: SparkSession, output_path: str) -> DataFrame:
    """Return reading count, min/max temperature and mean temperature, humidity and pressure per sensor and UTC hour."""
    avg_columns = (
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in CLIMATE_COLUMNS
    )
    return (
        read_output(spark, output_path, _PARTIAL_AGGREGATE_SCHEMA)
        .groupBy("sensor_id", "window_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            *avg_columns,
        )
    )


def read_late_messages(spark: SparkSession, late_output_path: str) -> DataFrame:
    """Read the decoded messages that :func:`aggregate_hourly_statistics` excluded as late."""
    return read_output(spark, late_output_path, _LATE_MESSAGE_SCHEMA)


def _get_totals_folder(checkpoint: str) -> str:
    return join_path(checkpoint, "sensor_totals")


def _read_latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_output(
        spark,
        join_path(folder, max(list_published_names(spark, folder), default="none")),
        _TOTALS_SCHEMA,
    )


def _validate_reading_order(arrival_bounds_df: DataFrame, totals_df: DataFrame) -> None:
    if (
        violation := arrival_bounds_df.join(totals_df, "sensor_id")
        .filter(col("first") <= col("last"))
        .first()
    ):
        raise DataQualityError(
            f"Sensor {violation.sensor_id!r} has a reading at {violation.first}, before {violation.last}"
        )
