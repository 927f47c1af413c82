"""Derived tables, data quality tests and order statistics for the shop dataset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    percentile_approx,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from sluicework.operators.quality import (
    SuiteConfig,
    RowTest,
    DataQualitySuite,
    require_passed,
)
from sluicework.operators.skew import join_lookup
from sluicework.sources.catalog import Dataset
from sluicework.storage import materialize

CUSTOMERS_TABLE = "shop_customers"
ORDERS_TABLE = "shop_orders"
ORDER_MODEL_TABLE = "transformed_orders"
CUSTOMER_REFS_TABLE = "customer_refs"
SINGLE_CUSTOMER_VIEW = "customer_one"
TEST_RESULTS_TABLE = "data_test_results"

# Despite its name, this test allows zero.
CUSTOM_TESTS = {"positive_values": RowTest(lambda value: value < 0)}

ORDER_MODEL_TESTS: SuiteConfig = {
    ORDER_MODEL_TABLE: {
        "customer_id": ["unique", "not_null"],
        "name": ["not_null"],
        "email": ["not_null", "unique"],
        "total_spent": ["not_null", "positive_values"],
        "order_count": ["not_null", "positive_values"],
    },
    CUSTOMERS_TABLE: {"customer_id": ["unique", "not_null"]},
    ORDERS_TABLE: {
        "order_id": ["unique", "not_null"],
        "customer_id": [
            {"relationships": {"to": CUSTOMERS_TABLE, "field": "customer_id"}}
        ],
    },
}
CUSTOMER_REF_TESTS: SuiteConfig = {
    CUSTOMER_REFS_TABLE: {"id": ["unique", "not_null"]},
    SINGLE_CUSTOMER_VIEW: {"id": ["unique", "not_null"]},
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Spark's quantile sketch stores doubles, which can lose cent precision for amounts at or above this limit.
_DOUBLE_PRECISION_LIMIT = 10**13


def exclude_cancelled_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null status other than ``cancelled``."""
    return orders.filter(col("status") != "cancelled")


def summarize_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every customer row with the count, total, average and date range of their non-cancelled orders."""
    order_stats = (
        exclude_cancelled_orders(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("amount").alias("total_spent"),
            try_divide(F.sum("amount").cast("double"), count("amount")).alias(
                "avg_order_value"
            ),
            F.min("created_at").alias("first_order_date"),
            F.max("created_at").alias("most_recent_order"),
        )
    )
    summary = join_lookup(
        customers.select("customer_id", "name", "email"),
        order_stats,
        "customer_id",
        "left",
    )
    return summary.withColumns(
        {name: zeroifnull(name) for name in ("order_count", "total_spent")}
    )


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and spend for known customers by first-order month and months since that month.

    Orders are pre-aggregated to one row per customer and month to avoid skew from high-volume customers.
    """
    valid_orders = exclude_cancelled_orders(orders).dropna(
        subset=["customer_id", "created_at"]
    )
    customer_months = valid_orders.groupBy(
        "customer_id", trunc(to_date("created_at"), "month").alias("month")
    ).agg(count("*").alias("orders"), F.sum("amount").alias("spent"))
    known_customer_months = customer_months.join(
        customers.select("customer_id").distinct(), "customer_id"
    )
    with_cohort = known_customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    cohort_stats = with_cohort.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        zeroifnull(F.sum("spent")).cast("decimal(28,2)").alias("total_spent"),
    )
    with_cohort_size = cohort_stats.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return with_cohort_size.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "order_count",
        "total_spent",
    )


def build_order_model(dataset: Dataset) -> DataFrame:
    """Rebuild and return the ``transformed_orders`` table from the dataset's customers and orders."""
    return dataset.replace(
        ORDER_MODEL_TABLE,
        summarize_customers(dataset.read(CUSTOMERS_TABLE), dataset.read(ORDERS_TABLE)),
    )


def build_customer_refs(dataset: Dataset, customer_id: int = 1) -> None:
    """Rebuild the table of all customer id references and define a view filtered to ``customer_id``."""
    customers, orders = (
        dataset.read(table).select(col("customer_id").alias("id"))
        for table in (CUSTOMERS_TABLE, ORDERS_TABLE)
    )
    dataset.replace(CUSTOMER_REFS_TABLE, customers.union(orders))
    dataset.define_view(
        SINGLE_CUSTOMER_VIEW,
        f"SELECT id FROM {dataset.qualified(CUSTOMER_REFS_TABLE)} WHERE id = {customer_id:d}",
    )


def run_data_tests(
    dataset: Dataset, suite_config: SuiteConfig, raise_on_failure: bool = True
) -> DataFrame:
    """Run the configured tests and write the results to ``data_test_results``, then optionally raise if any failed."""
    results = dataset.replace(
        TEST_RESULTS_TABLE,
        DataQualitySuite(suite_config, CUSTOM_TESTS).results(dataset.read),
    )
    if raise_on_failure:
        require_passed(results)
    return results


def build_and_test_order_model(
    dataset: Dataset, raise_on_failure: bool = True
) -> DataFrame:
    """Build the customer order model, then test it and its two source tables; see :func:`run_data_tests`."""
    build_order_model(dataset)
    return run_data_tests(dataset, ORDER_MODEL_TESTS, raise_on_failure)


def estimate_monthly_order_quantiles(
    orders: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the monthly count of non-cancelled orders and approximate quantiles of their amounts.

    Each estimate is an actual amount from that month, with a rank error of at most ``order_count / accuracy``.
    """
    month = trunc(col("created_at").cast("date"), "month").alias("order_month")
    amounts = (
        exclude_cancelled_orders(orders)
        .dropna(subset=["amount", "created_at"])
        .select(month, "amount")
    )
    estimates = percentile_approx(
        col("amount").cast("double"), list(quantiles.values()), accuracy
    )
    monthly_stats = amounts.groupBy("order_month").agg(
        count("*").alias("order_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
    monthly_stats = materialize(monthly_stats, "months")

    # Only very large amounts lose precision as doubles. The lookup of their exact values skips row groups without any.
    amount = col("amount")
    large_amounts = amounts.filter(
        (amount >= _DOUBLE_PRECISION_LIMIT) | (amount <= -_DOUBLE_PRECISION_LIMIT)
    )
    exact_exprs = (
        F.min(when(amount.cast("double") == col(name), amount)).alias(name)
        for name in quantiles
    )
    exact_amounts = (
        join_lookup(large_amounts, monthly_stats, "order_month")
        .groupBy("order_month")
        .agg(struct(*exact_exprs).alias("exact"))
    )
    amount_type = orders.schema["amount"].dataType
    quantile_columns = {
        name: coalesce(col("exact")[name], col(name).try_cast(amount_type))
        for name in quantiles
    }
    return (
        monthly_stats.join(exact_amounts, "order_month", "left")
        .withColumns(quantile_columns)
        .drop("exact")
    )
