"""DuckDB SQL equivalents of the queries in :mod:`sluicework.queries.shop`."""

_FAILURE_COUNT_TEMPLATES = {
    "unique": "SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1)",
    "not_null": "SELECT count(*) FROM {table} WHERE {column} ISNULL",
    "positive_values": "SELECT count(*) FROM {table} WHERE {column} < 0",
    "relationships": "SELECT count({column}) FROM {table} ANTI JOIN shop_customers USING ({column})",
}


def _build_test_results_sql(*checks: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
               failures, failures = 0 AS passed
        FROM ({_FAILURE_COUNT_TEMPLATES[check_name].format(table=table, column=column)}) counted(failures)
        """ for table, column, check_name in checks)


ORDER_COUNT = "SELECT count(*) AS row_count FROM shop_orders"

COUNTED_ORDERS = "SELECT * FROM shop_orders WHERE status <> 'cancelled'"

CUSTOMER_ORDER_SUMMARY = f"""
SELECT c.*, figures.*
FROM shop_customers c, LATERAL (
    SELECT count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spent,
           avg(amount) AS avg_order_value, min(created_at) AS first_order_date, max(created_at) AS most_recent_order
    FROM ({COUNTED_ORDERS}) o WHERE o.customer_id = c.customer_id
) figures
"""

ORDER_MODEL_TEST_RESULTS = (
    f"WITH transformed_orders AS ({CUSTOMER_ORDER_SUMMARY})"
    + _build_test_results_sql(
        ("transformed_orders", "customer_id", "unique"),
        ("transformed_orders", "email", "unique"),
        ("transformed_orders", "customer_id", "not_null"),
        ("transformed_orders", "name", "not_null"),
        ("transformed_orders", "email", "not_null"),
        ("transformed_orders", "total_spent", "not_null"),
        ("transformed_orders", "order_count", "not_null"),
        ("transformed_orders", "total_spent", "positive_values"),
        ("transformed_orders", "order_count", "positive_values"),
        ("shop_customers", "customer_id", "unique"),
        ("shop_customers", "customer_id", "not_null"),
        ("shop_orders", "order_id", "unique"),
        ("shop_orders", "order_id", "not_null"),
        ("shop_orders", "customer_id", "relationships"),
    )
)

_CUSTOMER_REF_RESULTS = _build_test_results_sql(
    *(
        (model, "id", check_name)
        for model in ("customer_refs", "customer_one")
        for check_name in ("unique", "not_null")
    )
)

CUSTOMER_REF_TEST_RESULTS = f"""
WITH customer_refs AS (SELECT customer_id AS id FROM shop_customers UNION ALL SELECT customer_id FROM shop_orders),
customer_one AS (FROM customer_refs WHERE id = 1),
models AS (
    SELECT 'customer_refs' AS model, 'table' AS materialized, count(*) AS row_count FROM customer_refs
    UNION ALL
    SELECT 'customer_one', 'view', count(*) FROM customer_one
)
SELECT model, check_name, materialized, row_count, failures, passed
FROM ({_CUSTOMER_REF_RESULTS}) JOIN models ON model = table_name
"""

ORDER_VALUE_COUNTS = """
SELECT 'status' AS column_name, status AS value, count(*) AS row_count FROM shop_orders GROUP BY ALL
UNION ALL
SELECT 'customer_id', customer_id::VARCHAR, count(*) FROM shop_orders GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({COUNTED_ORDERS}) WHERE created_at NOTNULL AND customer_id IN (SELECT customer_id FROM shop_customers)
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, created_at)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spent
FROM placed JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""
