"""Gap-based sessionization of time intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from sluicework.functions.times import epoch_seconds


def merge_session_intervals(
    intervals: DataFrame, key: str, count_column: str, max_gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing ``count_column``.

    An interval runs from ``session_start`` to ``session_end``, so single events and existing sessions merge
    the same way. Intervals that start in the same ``max_gap``-wide time bucket always share a session.
    Pre-aggregating them leaves the window one row per bucket, even for a hot key.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(count_column).alias(count_column),
    ]
    time_bucket = floor(
        epoch_seconds(col("session_start")) / lit(max_gap).cast("decimal(18,6)")
    )
    bucketed = intervals.groupBy(key, time_bucket.alias("slot")).agg(*aggregations)

    window = Window.partitionBy(key).orderBy("slot")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_ids = bucketed.withColumn(
        "opens", col("session_start") > previous_end + max_gap
    ).withColumn(
        "session",
        count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return with_session_ids.groupBy(key, "session").agg(*aggregations).drop("session")
