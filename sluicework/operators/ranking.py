"""Top-N queries and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    monotonically_increasing_id,
    row_number,
)

from sluicework.operators.numbering import number_rows
from sluicework.schemas import quote_name
from sluicework.storage import materialize

# Spark merges the top rows of every partition in a single task. Above this limit, use a distributed sort instead.
MAX_MERGED_ROWS = 10_000
# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1

# Null sorts as the largest value, as it does in PostgreSQL.
SORT_DIRECTIONS = {"asc": asc_nulls_last, "desc": desc_nulls_first}


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(quote_name(name)) for name in columns]


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, offset: int = 0
) -> DataFrame:
    """Return ``limit`` rows after skipping ``offset``, each with its 1-based ``position`` in the sort order."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    if "position" in df.columns:
        raise ValueError("The rows have a column 'position' already; rename it first")
    end = offset + limit
    if end > MAX_MERGED_ROWS:
        candidates = materialize(
            get_top_n_per_partition(df, order_by, end), "contenders"
        )
        numbered = number_rows(
            candidates, order_by, "position", keep_order=True
        ).filter(col("position") <= end)
    else:
        position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered = (
            df.orderBy(*order_by).limit(end).select(position.alias("position"), "*")
        )
    return numbered.filter(col("position") > offset)


def get_top_n_per_partition(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each partition without a shuffle. They include the global top ``limit``."""
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return df.sortWithinPartitions(*order_by).filter(row_index < limit)


def page(
    df: DataFrame,
    key: str,
    sort_by: str,
    direction: str = "asc",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Return one page sorted by ``sort_by``. Ties are broken by ascending ``key``, so pages never overlap."""
    if sort_by not in df.columns:
        raise ValueError(f"Unknown sort column {sort_by!r}; choose from {df.columns}")
    if direction.lower() not in SORT_DIRECTIONS:
        raise ValueError(
            f"Unknown sort direction {direction!r}; choose from {list(SORT_DIRECTIONS)}"
        )
    order_by = [
        SORT_DIRECTIONS[direction.lower()](quote_name(sort_by)),
        *ascending(key),
    ]
    return get_top_n(df, order_by, limit, offset)


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_column``.

    For limits up to 1000, Spark applies the group limit in each task before the shuffle, so a skewed group
    costs no more than any other.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def get_first_row_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts first by ``order_by``."""
    return get_top_n_per_group(df, [key], [order_by], 1, "_rank").drop("_rank")
