from datetime import date, datetime
from decimal import Decimal

import pytest

from sluicework.errors import DataQualityError
from sluicework.operators.frames import create_small_dataframe
from sluicework.plans import shop
from sluicework.schemas import SHOP_CUSTOMERS, SHOP_ORDERS, to_ddl
from tests.support import assert_rows_equal, collect_rows

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
CUSTOMERS = [
    (1, "Ann", "a@example.com"),
    (2, "Bo", ""),
    (3, None, ""),
    (3, None, ""),
    (None, "Cy", None),
]
ORDERS = [
    (10, 1, Decimal(100), "completed", JAN),
    (11, 1, Decimal(50), "Cancelled", None),
    (12, 1, None, "completed", MAR),
    (13, 2, Decimal(70), "cancelled", JAN),
    (14, 2, Decimal(30), None, JAN),
    (15, 3, Decimal(-5), "", FEB),
    (16, 9, Decimal(20), "completed", JAN),
    (16, None, Decimal(10), "completed", JAN),
]


@pytest.fixture
def dataset(spark, dataset):
    dataset.append(
        shop.CUSTOMERS_TABLE,
        create_small_dataframe(spark, CUSTOMERS, to_ddl(SHOP_CUSTOMERS)),
    )
    dataset.append(
        shop.ORDERS_TABLE, create_small_dataframe(spark, ORDERS, to_ddl(SHOP_ORDERS))
    )
    return dataset


def test_order_model_keeps_all_customer_rows_and_is_idempotent(dataset):
    shop.build_order_model(dataset)
    shop.build_order_model(dataset)
    empty_metrics = (0, 0, None, None, None)
    refund_metrics = (1, -5, -5.0, FEB, FEB)
    assert_rows_equal(
        dataset.read("transformed_orders").drop("name", "email"),
        [
            (1, 3, 150, 75.0, JAN, MAR),
            (2, *empty_metrics),
            (3, *refund_metrics),
            (3, *refund_metrics),
            (None, *empty_metrics),
        ],
    )


def test_runs_all_data_quality_checks_and_stores_results_before_raising(dataset):
    with pytest.raises(
        DataQualityError, match="relationships on shop_orders.customer_id"
    ):
        shop.build_and_test_order_model(dataset)
    results = {
        row[:3]: row[3] for row in collect_rows(dataset.read(shop.TEST_RESULTS_TABLE))
    }
    assert len(results) == 14
    assert results["transformed_orders", "total_spent", "positive_values"] == 2
    assert results["transformed_orders", "email", "unique"] == 1
    assert results["shop_orders", "customer_id", "relationships"] == 1
    assert results["shop_orders", "order_id", "not_null"] == 0


def test_view_reflects_rebuilt_table(spark, dataset):
    shop.build_customer_refs(dataset)
    assert (
        dataset.read(shop.CUSTOMER_REFS_TABLE).count(),
        dataset.read(shop.SINGLE_CUSTOMER_VIEW).count(),
    ) == (13, 4)
    dataset.replace(shop.CUSTOMER_REFS_TABLE, spark.range(3))
    assert dataset.read(shop.SINGLE_CUSTOMER_VIEW).count() == 1


@pytest.mark.parametrize(
    "largest", [Decimal("1234567.89"), Decimal("9999999999999999.99")]
)
def test_quantiles_return_exact_input_amounts_at_any_magnitude(spark, largest):
    amounts = [Decimal("-0.10"), Decimal("0.07"), largest]
    orders = [
        (1, 1, amount, "shipped", datetime(2024, 2, 29, 23, 59)) for amount in amounts
    ] + ORDERS[1:5]
    quantiles_df = shop.estimate_monthly_order_quantiles(
        create_small_dataframe(spark, orders, to_ddl(SHOP_ORDERS))
    )
    assert collect_rows(quantiles_df) == [
        (date(2024, 2, 1), 3, amounts[1], largest, largest)
    ]
    assert dict(quantiles_df.dtypes)["p99"] == "decimal(18,2)"


def test_monthly_quantiles_preserve_cents_across_double_precision_limit(spark):
    amounts = list(
        map(
            Decimal,
            ["0.07", "9999999999999.99", "10000000000000.00", "-9999999999999999.99"],
        )
    )
    orders = [
        (1, 1, amount, "shipped", datetime(2024, month, 5))
        for month, amount in enumerate(amounts, 1)
    ]
    quantiles_df = shop.estimate_monthly_order_quantiles(
        create_small_dataframe(spark, orders, to_ddl(SHOP_ORDERS))
    )
    assert_rows_equal(
        quantiles_df,
        [
            (date(2024, month, 1), 1, *[amount] * 3)
            for month, amount in enumerate(amounts, 1)
        ],
    )
