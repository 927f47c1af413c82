import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sluicework.operators.frames import create_small_dataframe
from sluicework.operators.skew import join_lookup
from sluicework.session import session_settings
from tests.support import assert_rows_equal, physical_plan

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_splits_skewed_partition_between_aggregations_on_join_key(spark, many_tasks):
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 999)
    )
    counts_df = df.groupBy("key").count()
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
            for joined_df in (
                df.join(counts_df, "key"),
                join_lookup(df, counts_df, "key"),
            )
        )
        assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in physical_plan(skew_join_df)
    assert "skew=true" not in physical_plan(plain_join_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, how):
    df = create_small_dataframe(
        spark,
        [(key, 1) for key in (None, -0.0, 1.0, 1.0, 2.0, float("nan"))],
        "key double, a int",
    )
    lookup_df = create_small_dataframe(
        spark, [(key, 2) for key in (None, 0.0, 1.0, float("nan"))], "key double, b int"
    )
    assert_rows_equal(
        join_lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_matches_join_keys_of_different_types(spark):
    int_keys_df = spark.range(5).select(col("id").cast("int"))
    assert join_lookup(int_keys_df, spark.range(3), "id").count() == 3
