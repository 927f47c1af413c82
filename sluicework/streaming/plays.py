"""Streaming jobs for track play events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from sluicework.operators.frames import union_by_name
from sluicework.plans.listening import PLAY_KEY_COLUMNS
from sluicework.session import session_settings
from sluicework.sources.messages import POSITION, decode_plays
from sluicework.storage import materialize
from sluicework.streaming.consumers import decoded
from sluicework.streaming.runner import MicroBatch, Stream

PLAY_SCHEMA = "user_id string, track_id string, timestamp timestamp"
SUGGESTION_SCHEMA = "partition_no bigint, offset_no bigint, user_id string, track_id string, next_track_id string, score double"

_NUM_BUCKETS = 1024
# Keep state on disk instead of on the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_plays(
    messages: Stream, output_path: str, dead_letter_path: str
) -> StreamingQuery:
    """Start appending deduplicated plays to ``output_path`` and incomplete messages to ``dead_letter_path``.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state retains every play key. To avoid
    skew, plays are first deduplicated within salted buckets, so all copies of a hot key are not shuffled to one task.
    """

    def decode_and_deduplicate(df: DataFrame) -> DataFrame:
        plays_df = decode_plays(
            df.select("value", struct("topic", *POSITION, "value").alias("message"))
        )
        is_incomplete = isnull("user_id") | isnull("track_id") | isnull("timestamp")
        salt = pmod(
            F.hash("message.partition_no", "message.offset_no"), lit(_NUM_BUCKETS)
        ).alias("slice")
        deduplicated_df = (
            plays_df.filter(~is_incomplete)
            .select(*PLAY_KEY_COLUMNS, salt)
            .dropDuplicates()
            .drop("slice")
            .dropDuplicates()
        )
        return union_by_name(
            [deduplicated_df, plays_df.filter(is_incomplete).select("message")]
        )

    def write_batch(batch: MicroBatch) -> None:
        batch.append(
            batch.rows.filter(isnull("message")).select(*PLAY_KEY_COLUMNS), output_path
        )
        batch.append(
            batch.rows.filter(isnotnull("message")).select("message.*"),
            dead_letter_path,
        )

    with session_settings(messages.spark, _ROCKSDB_STATE_SETTINGS):
        return messages.transform(decode_and_deduplicate).for_each_batch(
            write_batch, cache=True
        )


def suggest_next_tracks(
    messages: Stream, neighbours_df: DataFrame, output_path: str
) -> StreamingQuery:
    """Start appending each play with its track's top-ranked neighbour, or null for an unknown track."""
    top_neighbours_df = neighbours_df.filter(col("rank") == 1)
    top_neighbours_df = materialize(
        top_neighbours_df.selectExpr(
            "id AS track_id", "neighbour_id AS next_track_id", "score"
        ),
        "next_tracks",
    )

    def write_suggestions(batch: MicroBatch) -> None:
        suggestions_df = batch.rows.dropna(subset=["user_id", "track_id"]).join(
            top_neighbours_df, "track_id", "left"
        )
        batch.append(
            suggestions_df.select(
                *POSITION, "user_id", "track_id", "next_track_id", "score"
            ),
            output_path,
        )

    return decoded(messages, decode_plays).for_each_batch(write_suggestions)
