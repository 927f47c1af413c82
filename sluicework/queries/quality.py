"""Queries for rows that fail data quality tests, plus a post-load table check."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicework.operators.quality import DataQualitySuite, relationships
from sluicework.plans.shop import (
    CUSTOM_TESTS,
    CUSTOMERS_TABLE,
    ORDER_MODEL_TABLE,
    ORDERS_TABLE,
    build_order_model,
)
from sluicework.schemas import SHOP_CUSTOMERS, SHOP_ORDERS
from sluicework.sources.catalog import Dataset
from sluicework.sources.tables import read_table

LOADED_TABLES = ("tokens", "opportunities", "tracks", "shop_orders")
EXPECTED_TABLES = (*LOADED_TABLES, "tokens_archive")


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids, customer emails and order ids with their counts."""
    suite = DataQualitySuite(
        {
            CUSTOMERS_TABLE: {"customer_id": ["unique"], "email": ["unique"]},
            ORDERS_TABLE: {"order_id": ["unique"]},
        }
    )
    duplicates = suite.offenders(partial(read_table, spark, data_dir))
    return duplicates.select(
        "table_name",
        "column_name",
        col("offending_value").alias("value"),
        "occurrences",
    )


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and orders with nulls in required columns, one row per violation."""
    suite = DataQualitySuite(
        {
            CUSTOMERS_TABLE: dict.fromkeys(SHOP_CUSTOMERS, ["not_null"]),
            ORDERS_TABLE: {"order_id": ["not_null"]},
        }
    )
    violations = suite.offenders(partial(read_table, spark, data_dir))
    return violations.select(
        "table_name", "column_name", *{**SHOP_CUSTOMERS, **SHOP_ORDERS}
    )


def negative_customer_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the customer order model with a negative total spend or order count."""
    dataset = Dataset.scratch(spark, data_dir, [CUSTOMERS_TABLE, ORDERS_TABLE])
    build_order_model(dataset)
    suite = DataQualitySuite(
        {
            ORDER_MODEL_TABLE: dict.fromkeys(
                ["total_spent", "order_count"], ["positive_values"]
            )
        },
        CUSTOM_TESTS,
    )
    violations = suite.offenders(dataset.read)
    return violations.select(
        "column_name", *SHOP_CUSTOMERS, "order_count", "total_spent"
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that reference a nonexistent customer."""
    customers = read_table(spark, data_dir, CUSTOMERS_TABLE)
    return relationships(
        read_table(spark, data_dir, ORDERS_TABLE),
        "customer_id",
        to=customers,
        field="customer_id",
    )


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the custom ``positive_values`` test in the monetary columns of three tables."""
    test_config = {
        ORDERS_TABLE: {"amount": ["positive_values"]},
        "opportunities": {
            "forecasted_monthly_revenue": ["positive_values"],
            "weighted_revenue": ["positive_values"],
        },
        "tokens": {"price": ["positive_values"]},
    }
    violations = DataQualitySuite(test_config, CUSTOM_TESTS).offenders(
        partial(read_table, spark, data_dir), "double"
    )
    return violations.select(
        "check_name", "table_name", "column_name", col("offending_value").alias("value")
    )


def expected_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each expected table exists, along with its row count."""
    return Dataset.scratch(spark, data_dir, LOADED_TABLES).table_status(EXPECTED_TABLES)
