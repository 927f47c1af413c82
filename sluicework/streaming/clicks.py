"""Incremental clickstream sessionization that handles arbitrarily late events.

The output is an append-only changelog partitioned by day. Each batch appends new sessions with weight 1 and retracts
the sessions they replace with weight -1. It therefore writes only changes, reads only the partitions for its own
clicks, and needs no watermark, which would drop late clicks. A session that spans midnight is split across days.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from sluicework.operators.sessions import merge_session_intervals
from sluicework.sources.messages import decode_clicks
from sluicework.storage import exists, join_path, publish, working_folder
from sluicework.streaming.runner import MicroBatch, Stream, read_output

SESSION_TIMEOUT = timedelta(minutes=30)

_SESSION_COLUMNS = ("user_id", "session_start", "session_end", "click_count")
_CHANGELOG_SCHEMA = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, click_count bigint, weight bigint"


def sessionize_clicks(
    messages: Stream, output_path: str, session_timeout: timedelta = SESSION_TIMEOUT
) -> StreamingQuery:
    """Start grouping each user's clicks into sessions that end after more than ``session_timeout`` of inactivity."""
    day = to_date("session_start").cast("string").alias("day")

    def update_changelog(batch: MicroBatch) -> None:
        spark = batch.rows.sparkSession
        partition_paths = {
            date: join_path(output_path, f"day={date}")
            for (date,) in batch.rows.select(day).distinct().collect()
        }
        # Daily partitions are independent, so a retried batch skips those it has already written.
        pending_partitions = {
            date: folder
            for date, folder in partition_paths.items()
            if not exists(spark, join_path(folder, batch.name))
        }
        clicks_df = batch.rows.filter(day.isin(list(pending_partitions)))
        changelog_df = read_output(
            spark, list(pending_partitions.values()), _CHANGELOG_SCHEMA
        )
        affected_df = _consolidate_changelog(
            changelog_df.join(
                clicks_df.select("user_id").distinct(), "user_id", "left_semi"
            )
        ).drop("weight")

        intervals_df = affected_df.unionByName(clicks_df).withColumn(
            "user_day", struct("user_id", day)
        )
        merged_df = merge_session_intervals(
            intervals_df, "user_day", "click_count", session_timeout
        ).select("user_day.user_id", *_SESSION_COLUMNS[1:])
        changes_df = merged_df.withColumn("weight", lit(1)).unionByName(
            affected_df.withColumn("weight", lit(-1))
        )
        with working_folder(spark, output_path) as staging_folder:
            _consolidate_changelog(changes_df).select("*", day).write.partitionBy(
                "day"
            ).parquet(staging_path := join_path(staging_folder, "entries"))
            for date, folder in pending_partitions.items():
                publish(
                    spark,
                    join_path(staging_path, f"day={date}"),
                    join_path(folder, batch.name),
                )

    return messages.transform(_to_click_intervals).for_each_batch(
        update_changelog, cache=True
    )


def read_sessions(
    spark: SparkSession, output_path: str, session_timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return ``user_id, session_start, session_end, click_count`` for all sessions, including open ones."""
    daily_sessions_df = _consolidate_changelog(
        read_output(spark, output_path, _CHANGELOG_SCHEMA)
    ).drop("weight")
    return merge_session_intervals(
        daily_sessions_df, "user_id", "click_count", session_timeout
    )


def _to_click_intervals(messages_df: DataFrame) -> DataFrame:
    clicks_df = decode_clicks(messages_df.select("value")).dropna(
        subset=["user_id", "timestamp_dt"]
    )
    return clicks_df.select(
        "user_id", "timestamp_dt", "timestamp_dt", lit(1).cast("bigint")
    ).toDF(*_SESSION_COLUMNS)


def _consolidate_changelog(changelog_df: DataFrame) -> DataFrame:
    return (
        changelog_df.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") != 0)
    )
