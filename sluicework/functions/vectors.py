"""Cosine similarity of low-dimensional vectors, unrolled per dimension to stay within whole-stage codegen."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, hypot, lit, try_divide, when


def normalized(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """L2-normalize the feature columns of each row. Zero vectors are unchanged."""
    norm = reduce(hypot, feature_cols, lit(0.0))
    scaled = {
        name: coalesce(try_divide(name, "_length"), lit(0.0)) for name in feature_cols
    }
    return df.withColumn("_length", norm).withColumns(scaled).drop("_length")


def is_zero(vector: Iterable[Column]) -> Column:
    """Check whether every component is zero."""
    return reduce(and_, (component == 0 for component in vector))


def cosine_from_differences(diffs: Iterable[Column]) -> Column:
    """Compute the cosine similarity of two unit vectors from their element-wise differences.

    This equals their dot product, but is exactly 1 for identical directions and avoids precision loss near them.
    """
    return 1 - reduce(add, (diff**2 for diff in diffs)) * 0.5


def cosine(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the cosine similarity of two :func:`normalized` vectors, or 0 if either is a zero vector."""
    score = cosine_from_differences(a - b for a, b in zip(left, right, strict=True))
    return when(is_zero(left) | is_zero(right), 0.0).otherwise(score)
