"""A lookup join that stays parallel when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COLUMN = "_key_hash"


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to a ``lookup`` that has few rows per key.

    Spark broadcasts the lookup if it is small enough; otherwise adaptive query execution (AQE) splits the skewed
    partitions. AQE skips the split when the join shares its shuffle with an aggregation on the same key,
    which is how lookups are usually built. Also joining on the key's hash forces a separate shuffle
    without changing the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Equal values of different types hash differently.
    hash_keys = [
        key
        for key in join_keys
        if df.schema[key].dataType == lookup.schema[key].dataType
    ]
    if not hash_keys:
        return df.join(lookup, join_keys, how)
    left, right = (
        side.withColumn(_KEY_HASH_COLUMN, F.hash(*hash_keys)) for side in (df, lookup)
    )
    return left.join(right, [*join_keys, _KEY_HASH_COLUMN], how).drop(_KEY_HASH_COLUMN)
