"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, preserving duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns to identify each row's source after :func:`union_by_name`."""
    return rows.select(
        *(lit(value).alias(name) for name, value in literals.items()), "*"
    )


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Spark inlines a column's expression into every filter on it, but does not inline generator output.
    """
    return rows.withColumn(col_name, explode(array(expr)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions than that.

    Use on a stored table before a step that costs far more than the scan.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
