import json
from bisect import bisect_left, bisect_right

import pytest

from sluicework.queries import (
    sales,
    shop,
    shop_sql,
    streams,
    workforce,
)
from tests.support import (
    assert_matches_sql,
    collect_column,
    physical_plan,
    collect_rows,
    collect_sql_rows,
    table,
)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (workforce.focus_department_staff, ["department", "last_name"]),
        (workforce.hires_of_2024, ["hire_date"]),
        (workforce.any_case_search, ["last_name", "first_name"]),
        (workforce.roster, ["position"]),
        (workforce.department_names, ["name"]),
        (workforce.headcounts, ["department"]),
        (workforce.employee_report, ["id"]),
        (workforce.department_report, ["id"]),
        (workforce.hiring_summary, ["department_name"]),
        (
            workforce.staff_with_department_figures,
            ["department_name", "last_name", "first_name"],
        ),
    ],
)
def test_listings_sort_ascending_with_nulls_last(
    spark, data_dir, many_tasks, query, columns
):
    sort_keys = [
        [(row[name] is None, row[name] or "") for name in columns]
        for row in query(spark, data_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (workforce.largest_departments, "employee_count"),
        (workforce.headcounts_by_name, "employee_count"),
        (sales.revenue_by_region_and_segment, "total_forecasted_revenue"),
        (sales.conversion_rates, "conversion_rate_percent"),
        (sales.revenue_in_period, "total_weighted_revenue"),
    ],
)
def test_rankings_sort_descending_with_nulls_last(
    spark, data_dir, many_tasks, query, column
):
    sort_keys = [
        (row[column] is not None, row[column] or 0)
        for row in query(spark, data_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = physical_plan(workforce.first_department_staff(spark, data_dir))
    assert "EqualTo(department_id,1)" in plan and "hire_date" not in plan


def test_staff_report_shuffles_employees_only_for_sorting(spark, data_dir):
    plan = physical_plan(workforce.staff_with_department_figures(spark, data_dir))
    assert "hashpartitioning" not in plan and plan.count("rangepartitioning") == 1


def test_order_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sorted_amounts_sql = f"""
        SELECT date_trunc('month', created_at)::DATE, list(amount ORDER BY amount) FROM ({shop_sql.COUNTED_ORDERS})
        WHERE amount NOTNULL AND created_at NOTNULL GROUP BY ALL
    """
    amounts_by_month = dict(collect_sql_rows(data_dir, sorted_amounts_sql))
    for month, count, *estimates in collect_rows(
        shop.monthly_order_quantiles(spark, data_dir)
    ):
        amounts = amounts_by_month.pop(month)
        rank_tolerance = 0.001 * count + 1
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
    assert not amounts_by_month


def test_published_orders_decode_to_source_rows(spark, data_dir):
    published_df = streams.published_orders(spark, data_dir)
    assert_matches_sql(
        published_df.drop("message_key", "message", "field_count"),
        data_dir,
        "FROM shop_orders",
    )
    assert set(collect_rows(published_df, "message_key", "field_count")) == {(None, 5)}
    assert {
        len(json.loads(message)) for message in collect_column(published_df, "message")
    } == {5}
