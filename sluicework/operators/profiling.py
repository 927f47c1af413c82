"""Data profiling for loaded tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sluicework.schemas import quote_name


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, row_count`` for each column in one scan. Null counts as a distinct value."""
    string_df = df.select(
        *(col(quote_name(name)).cast("string").alias(name) for name in columns)
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))
