"""Numeric expressions with well-defined results for edge cases."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, nullifzero, when


def is_finite(value: Column) -> Column:
    """Check whether a value is finite; null input returns null. NaN fails because Spark orders it above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all the columns contain finite numbers."""
    return reduce(and_, (is_finite(col(name)) for name in columns))


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for two counts, rounded half up to two decimals; null if ``total`` is 0.

    Rounding uses integer arithmetic because a double cannot always represent the midpoint exactly.
    """
    basis_points = call_function("div", count * 20_000 + total, nullifzero(total * 2))
    return basis_points / 100.0
