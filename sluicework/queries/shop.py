"""Shop data models and order statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from sluicework.operators.profiling import value_counts
from sluicework.plans import shop
from sluicework.sources.catalog import Dataset
from sluicework.sources.tables import read_table


def _create_shop_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Create a scratch dataset that exposes the customers and orders tables in ``data_dir`` by name."""
    return Dataset.scratch(spark, data_dir, [shop.CUSTOMERS_TABLE, shop.ORDERS_TABLE])


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer order model and register it as the ``transformed_orders`` temporary view."""
    model = shop.build_order_model(_create_shop_dataset(spark, data_dir))
    model.createOrReplaceTempView(shop.ORDER_MODEL_TABLE)
    return model


def order_model_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer order model and run the fourteen data tests on it and its sources."""
    return shop.build_and_test_order_model(
        _create_shop_dataset(spark, data_dir), raise_on_failure=False
    )


def customer_ref_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of customer id references and a view over it, then run data tests on both by name."""
    dataset = _create_shop_dataset(spark, data_dir)
    shop.build_customer_refs(dataset)
    results = shop.run_data_tests(
        dataset, shop.CUSTOMER_REF_TESTS, raise_on_failure=False
    )
    materialization = when(col("table_name").isin(dataset.views()), "view").otherwise(
        "table"
    )
    return results.join(
        dataset.table_status(list(shop.CUSTOMER_REF_TESTS)), "table_name"
    ).select(
        col("table_name").alias("model"),
        "check_name",
        materialization.alias("materialized"),
        "row_count",
        "failures",
        "passed",
    )


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the orders table."""
    return read_table(spark, data_dir, shop.ORDERS_TABLE).agg(
        count("*").alias("row_count")
    )


def counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status is neither cancelled nor null."""
    return shop.exclude_cancelled_orders(read_table(spark, data_dir, shop.ORDERS_TABLE))


def order_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the status and customer id columns of the orders table."""
    return value_counts(
        read_table(spark, data_dir, shop.ORDERS_TABLE), ["status", "customer_id"]
    )


def monthly_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of order value per month."""
    return shop.estimate_monthly_order_quantiles(
        read_table(spark, data_dir, shop.ORDERS_TABLE)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and spend by monthly cohort and months since first order."""
    return shop.compute_cohort_retention(
        read_table(spark, data_dir, shop.CUSTOMERS_TABLE),
        read_table(spark, data_dir, shop.ORDERS_TABLE),
    )
