"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, ICDM 2008).

A key's normal equations are sums over its interactions, which Spark partially aggregates before the shuffle. Even a
heavily skewed user or item is solved exactly without collecting its rows in one task, and keys need no numeric ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count, expr, lit, xxhash64

from sluicework.storage import materialize


def factorize(
    pairs: DataFrame,
    user_col: str,
    item_col: str,
    rank: int,
    iterations: int,
    confidence: float,
    penalty: float,
    seed: int,
) -> DataFrame:
    """Return the latent ``factors`` of each user, given distinct user-item ``pairs``.

    An observed pair has ``1 + confidence`` times the weight of an unobserved one. The L2 ``penalty`` on a key's factors
    is scaled by its number of pairs.
    """
    rows, columns = np.triu_indices(rank)
    factor_sums = _build_sum_array(f"factors[{axis}]" for axis in range(rank)).alias(
        "total"
    )
    products = _build_sum_array(
        f"factors[{i}] * factors[{j}]" for i, j in zip(rows, columns, strict=True)
    ).alias("products")

    def solve_factors(key: str, fixed_key: str, fixed_factors: DataFrame) -> DataFrame:
        observation = Observation()
        fixed_factors = materialize(
            fixed_factors.observe(observation, products), "factors"
        )
        global_gram = np.array(observation.get["products"])

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums, key_gram = (
                    batch[name].flatten().to_numpy().reshape(len(batch), -1)
                    for name in ("total", "products")
                )
                matrix = np.empty((len(batch), rank, rank))
                matrix[:, rows, columns] = matrix[:, columns, rows] = (
                    global_gram + confidence * key_gram
                )
                matrix += (
                    penalty * batch["count"].to_numpy()[:, None, None] * np.eye(rank)
                )
                factors = np.linalg.solve(
                    matrix, (1 + confidence) * sums[:, :, None]
                ).ravel()
                factor_lists = pa.FixedSizeListArray.from_arrays(factors, rank).cast(
                    pa.list_(pa.float64())
                )
                yield pa.record_batch({key: batch[key], "factors": factor_lists})

        equations = (
            pairs.join(fixed_factors, fixed_key)
            .groupBy(key)
            .agg(count("*").alias("count"), factor_sums, products)
        )
        return equations.mapInArrow(
            solve, equations.select(key, col("total").alias("factors")).schema
        )

    initial_factors = array(
        *(xxhash64(item_col, lit(seed), lit(axis)) / 2.0**63 for axis in range(rank))
    )
    user_factors = solve_factors(
        user_col,
        item_col,
        pairs.select(item_col).distinct().withColumn("factors", initial_factors),
    )
    for _ in range(iterations - 1):
        user_factors = solve_factors(
            user_col, item_col, solve_factors(item_col, user_col, user_factors)
        )
    return user_factors


def _build_sum_array(terms: Iterator[str]) -> Column:
    return expr(f"array({', '.join(f'sum({term})' for term in terms)})")
