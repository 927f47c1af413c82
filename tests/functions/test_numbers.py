import math

from pyspark.sql.functions import col, lit

from sluicework.functions.numbers import finite_or_null, percentage
from sluicework.functions.vectors import cosine, normalized
from sluicework.operators.frames import create_small_dataframe
from tests.support import assert_rows_equal, evaluate, collect_rows


def test_non_finite_values_become_null(spark):
    actual = evaluate(
        spark, finite_or_null, [1e308, math.inf, -math.inf, math.nan, None], "double"
    )
    assert list(actual.values()) == [1e308, None, None, None, None]


def test_percentage_rounds_half_up(spark):
    expected = [
        (201, 20_000, 1.01),
        (1, 3, 33.33),
        (2, 3, 66.67),
        (1, 32, 3.13),
        (5, 5, 100.0),
        (0, 0, None),
    ]
    counts = create_small_dataframe(
        spark, [row[:2] for row in expected], "part bigint, whole bigint"
    )
    assert (
        collect_rows(counts.withColumn("rate", percentage(col("part"), col("whole"))))
        == expected
    )


def test_cosine_handles_zero_vectors_and_extreme_magnitudes(spark):
    vectors = [
        ("same", 2.0, 0.0),
        ("huge", 3e300, 4e300),
        ("tiny", -3e-300, 4e-300),
        ("zero", 0.0, -0.0),
    ]
    normalized_df = normalized(
        create_small_dataframe(spark, vectors, "name string, x double, y double"),
        ["x", "y"],
    )
    scores = normalized_df.select(
        "name", cosine([lit(1.0), lit(0.0)], [col("x"), col("y")])
    )
    assert_rows_equal(
        scores, [("same", 1.0), ("huge", 0.6), ("tiny", -0.6), ("zero", 0.0)]
    )
