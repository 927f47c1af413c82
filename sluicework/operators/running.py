"""Running totals per key, computed so that no task has to process all rows of a key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from sluicework.storage import materialize

_BUCKET_COLUMN = "_slice"


class RunningTotals(NamedTuple):
    """Per-row and closing totals. Both DataFrames have ``total`` and ``count`` columns."""

    per_row: DataFrame
    """Every input row, with the totals up to and including it."""

    closing: DataFrame
    """One row per key, with the totals after all rows."""


def compute_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    opening_totals: DataFrame | None = None,
) -> RunningTotals:
    """Compute the running sum and count of ``value_column`` per ``key``, starting from ``opening_totals``.

    Rows are range-partitioned by ``key`` and ``order_by`` into even buckets, so a hot key spans many of them.
    Each bucket is summed independently and offset by the subtotals of the key's preceding buckets.
    """
    bucketed = df.repartitionByRange(key, *order_by).withColumn(
        _BUCKET_COLUMN, spark_partition_id()
    )
    bucketed = materialize(bucketed, "slices")

    subtotals = bucketed.groupBy(key, _BUCKET_COLUMN).agg(
        F.sum(value_column).alias("total"), count(value_column).alias("count")
    )
    if opening_totals is not None:
        subtotals = subtotals.unionByName(
            opening_totals.select(key, lit(-1).alias(_BUCKET_COLUMN), "total", "count")
        )

    preceding_window = (
        Window.partitionBy(key)
        .orderBy(_BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A struct join key is null-safe, and lets the join and the window share one shuffle.
    join_key = struct(key, _BUCKET_COLUMN).alias("_part")
    bucket_offsets = subtotals.select(
        join_key,
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in ("total", "count")
        ),
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.select("*", join_key).join(bucket_offsets, "_part")
    per_row = with_offsets.select(
        *df.columns,
        (col("total") + zeroifnull(F.sum(value_column).over(running_window))).alias(
            "total"
        ),
        (col("count") + count(value_column).over(running_window)).alias("count"),
    )
    closing_totals = subtotals.groupBy(key).agg(
        F.sum("total").alias("total"), F.sum("count").alias("count")
    )
    return RunningTotals(per_row, closing_totals)
