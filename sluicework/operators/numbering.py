"""Global row numbering without moving all rows to a single task.

``monotonically_increasing_id`` numbers the rows of each run (a sorted partition or a file) consecutively.
Offsetting each run by the row count of the preceding runs closes the gaps between them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from sluicework.operators.frames import create_small_dataframe
from sluicework.storage import checkpoint, materialize

_RUN_COLUMN = "_run"
_ROW_COLUMN = "_row"
_OFFSET_COLUMN = "_shift"


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    start: int = 1,
    keep_order: bool = False,
) -> DataFrame:
    """Prepend ``output_column`` with consecutive row numbers from ``start`` in the given order.

    The numbers are materialized, so they never change afterwards. With ``keep_order`` the result is also
    returned in that order, without a second sort.
    """
    return number_runs(
        rows.orderBy(*order_by), spark_partition_id(), output_column, start, keep_order
    )


def number_runs(
    rows: DataFrame,
    run_key: Column,
    output_column: str,
    start: int = 1,
    keep_order: bool = False,
) -> DataFrame:
    """Number rows already arranged in runs (contiguous, sorted ranges of a partition), ordering runs by ``run_key``."""
    materialize_fn: Callable[[DataFrame], DataFrame] = (
        checkpoint if keep_order else _materialize_numbered_rows
    )
    with_ids = materialize_fn(
        rows.withColumns(
            {
                _RUN_COLUMN: run_key.cast("bigint"),
                _ROW_COLUMN: monotonically_increasing_id(),
            }
        )
    )

    # There is one row per partition or file, which bounds the size of both the collect and the broadcast.
    offsets = []
    for run_id, first_row_id, row_count in sorted(
        with_ids.groupBy(_RUN_COLUMN).agg(F.min(_ROW_COLUMN), count("*")).collect()
    ):
        offsets.append((run_id, start - first_row_id))
        start += row_count
    offsets_df = create_small_dataframe(
        rows.sparkSession, offsets, f"{_RUN_COLUMN} bigint, {_OFFSET_COLUMN} bigint"
    )

    with_offsets = with_ids.join(broadcast(offsets_df), _RUN_COLUMN)
    return with_offsets.select(
        (col(_ROW_COLUMN) + col(_OFFSET_COLUMN)).alias(output_column), "*"
    ).drop(_RUN_COLUMN, _ROW_COLUMN, _OFFSET_COLUMN)


def _materialize_numbered_rows(rows: DataFrame) -> DataFrame:
    return materialize(rows, "numbered")
