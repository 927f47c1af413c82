"""Subscribe and publish to topics backed by Kafka or a directory of Parquet files.

Both backends use the same message schema: ``topic, partition_no, offset_no, appended_at, value, key``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from sluicework.functions.json_values import to_json_bytes
from sluicework.functions.times import (
    as_utc,
    timestamp_ntz_literal,
    utc_now,
    to_utc_ntz,
)
from sluicework.schemas import TOPIC_MESSAGES, to_ddl
from sluicework.sources.tables import stream_parquet
from sluicework.storage import join_path, list_published_names, get_or_create_marker
from sluicework.streaming.runner import MicroBatch, Stream, read_output

MESSAGE_SCHEMA = {**TOPIC_MESSAGES, "key": "binary"}
START_POSITIONS = ("earliest", "latest")
KAFKA_BATCH_LIMIT_OPTION = "maxOffsetsPerTrigger"
# Batch sizes large enough to keep a cluster busy, but small enough to keep retries cheap.
BYTES_PER_BATCH = 4 << 30
MESSAGES_PER_BATCH = 100_000_000

_DELIVERY_COLUMNS = (
    "topic string, partition_no bigint, message_count bigint, first_offset bigint, last_offset bigint, "
    "null_values bigint, value_bytes bigint"
)
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_PARTITIONS_PER_PUBLISHER = 10_000_000


class MessageLog(Protocol):
    """Interface for a backend that stores messages by topic."""

    def stream(
        self, spark: SparkSession, topics: Sequence[str], since: datetime | None
    ) -> DataFrame:
        """Stream messages from the topics, starting at ``since`` (UTC) or from the beginning if it is None."""

    def unbounded(self) -> Self:
        """Return a copy without batch size limits, so all available messages are read in one batch."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    def publish(self, batch: MicroBatch, topic: str, messages: DataFrame) -> None:
        """Publish each row's ``value`` to the topic without a key, as the output of ``batch``."""


@dataclass(frozen=True)
class FolderLog:
    """Message log backed by Parquet files under ``path``, with exactly-once publishing."""

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    """Either limit caps the batch size, but a batch always includes at least one file."""

    def stream(
        self, spark: SparkSession, topics: Sequence[str], since: datetime | None
    ) -> DataFrame:
        messages = stream_parquet(
            spark,
            self.path,
            to_ddl(MESSAGE_SCHEMA),
            self.files_per_batch,
            True,
            self.bytes_per_batch,
        )
        messages = (
            messages.filter(col("topic").isin(list(topics))) if topics else messages
        )
        return (
            messages
            if since is None
            else messages.filter(col("appended_at") >= timestamp_ntz_literal(since))
        )

    def unbounded(self) -> Self:
        return replace(self, files_per_batch=None, bytes_per_batch=None)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return read_output(spark, self.path, to_ddl(MESSAGE_SCHEMA)).filter(
            col("topic") == topic
        )

    def publish(self, batch: MicroBatch, topic: str, messages: DataFrame) -> None:
        """Append messages to the partition range reserved for this publisher.

        Rows that already have a partition and offset, such as responses, keep them within that range.
        """
        topic_dir = join_path(self.path, topic)
        spark = messages.sparkSession
        publishers_dir = join_path(topic_dir, "_publishers")
        publisher_no = int(
            get_or_create_marker(
                spark,
                publishers_dir,
                batch.stream_id,
                str(len(list_published_names(spark, publishers_dir))),
            )
        )
        if "offset_no" not in messages.columns:
            row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
            position_columns = {
                "partition_no": spark_partition_id(),
                "offset_no": row_index + (batch.number << _ROW_BITS),
            }
            messages = messages.withColumns(position_columns)
        output_df = messages.withColumns(
            {
                "topic": lit(topic),
                "partition_no": col("partition_no").cast("bigint")
                + publisher_no * _PARTITIONS_PER_PUBLISHER,
                "appended_at": timestamp_ntz_literal(utc_now()),
                "key": lit(None).cast("binary"),
            }
        )
        batch.append(output_df.select(*MESSAGE_SCHEMA), topic_dir)


@dataclass(frozen=True)
class KafkaLog:
    """Message log backed by Spark's Kafka connector.

    Publishing is at-least-once: a retried batch publishes its messages again.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Additional connector options, such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``."""

    def source_options(
        self, topics: Sequence[str], since: datetime | None
    ) -> dict[str, str]:
        """Build the Kafka source options. An empty ``topics`` subscribes to all topics."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        options |= (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        if since is None:
            return options | {"startingOffsets": "earliest"}
        millis = int(as_utc(since).timestamp() * 1000)
        return options | {
            "startingTimestamp": str(millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def stream(
        self, spark: SparkSession, topics: Sequence[str], since: datetime | None
    ) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.source_options(topics, since))
        )

    def unbounded(self) -> Self:
        return replace(
            self,
            options={
                name: value
                for name, value in self.options.items()
                if name != KAFKA_BATCH_LIMIT_OPTION
            },
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return from_kafka(
            spark.read.load(format="kafka", **self.source_options([topic], None))
        )

    def publish(self, batch: MicroBatch, topic: str, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            **self.options,
            "topic": topic,
        }
        messages.select("value").write.save(format="kafka", **options)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        to_utc_ntz(col("timestamp")).alias("appended_at"),
        "value",
        "key",
    )


def subscribe(
    spark: SparkSession,
    log: MessageLog,
    topics: Sequence[str],
    checkpoint: str,
    start: str = "earliest",
    every: str | None = None,
    joined_at: datetime | None = None,
) -> Stream:
    """Return a stream subscribed to ``topics``, or to all topics if it is empty.

    Progress is stored in ``checkpoint``, so ``start`` only applies to a new subscriber: ``earliest`` reads
    from the beginning, and ``latest`` reads messages appended at or after ``joined_at`` (default: now).
    """
    if start not in START_POSITIONS:
        raise ValueError(
            f"Unknown start position {start!r}; choose from {START_POSITIONS}"
        )
    requested_position = (
        (joined_at or utc_now()).isoformat() if start == "latest" else start
    )
    position = get_or_create_marker(
        spark, checkpoint, "start_position", requested_position
    )
    since = None if position == "earliest" else datetime.fromisoformat(position)
    return Stream(
        log.stream(spark, topics, since),
        checkpoint,
        every,
        log.unbounded().stream(spark, topics, since),
    )


def publish_rows(stream: Stream, log: MessageLog, topic: str) -> StreamingQuery:
    """Start publishing each row as an unkeyed UTF-8 JSON object with a field per column."""

    def publish_batch(batch: MicroBatch) -> None:
        log.publish(
            batch,
            topic,
            batch.rows.select(to_json_bytes(batch.rows.columns).alias("value")),
        )

    return stream.for_each_batch(publish_batch)


def record_deliveries(messages: Stream, output_path: str) -> StreamingQuery:
    """Start recording a subscriber's delivery metrics without decoding payloads; see :func:`read_deliveries`."""

    def to_delivery_metrics(df: DataFrame) -> DataFrame:
        return df.select(
            "topic",
            "partition_no",
            lit(1).alias("message_count"),
            col("offset_no").alias("first_offset"),
            col("offset_no").alias("last_offset"),
            isnull("value").cast("int").alias("null_values"),
            zeroifnull(octet_length("value")).alias("value_bytes"),
        )

    return messages.transform(to_delivery_metrics).for_each_batch(
        lambda batch: batch.append(_aggregate_deliveries(batch.rows), output_path)
    )


def read_deliveries(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the cumulative message count, offset range, null count and payload bytes per topic partition."""
    return _aggregate_deliveries(read_output(spark, output_path, _DELIVERY_COLUMNS))


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("topic", "partition_no").agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("null_values").alias("null_values"),
        F.sum("value_bytes").alias("value_bytes"),
    )
