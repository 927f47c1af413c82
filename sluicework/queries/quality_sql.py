"""DuckDB SQL equivalents of the queries in :mod:`sluicework.queries.quality`."""

from sluicework.queries.shop_sql import CUSTOMER_ORDER_SUMMARY

REPEATED_KEYS = """
SELECT table_name, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, customer_id::VARCHAR AS value
    FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'email', email FROM shop_customers
    UNION ALL SELECT 'shop_orders', 'order_id', order_id::VARCHAR FROM shop_orders
)
GROUP BY ALL HAVING count(value) > 1
"""

INCOMPLETE_ROWS = """
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, * FROM shop_customers WHERE customer_id ISNULL
UNION ALL BY NAME
SELECT 'shop_customers' AS table_name, 'name' AS column_name, * FROM shop_customers WHERE name ISNULL
UNION ALL BY NAME
SELECT 'shop_customers' AS table_name, 'email' AS column_name, * FROM shop_customers WHERE email ISNULL
UNION ALL BY NAME
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, * FROM shop_orders WHERE order_id ISNULL
"""

NEGATIVE_CUSTOMER_FIGURES = f"""
SELECT 'total_spent' AS column_name, customer_id, name, email, order_count, total_spent
FROM ({CUSTOMER_ORDER_SUMMARY}) WHERE total_spent < 0
"""

ORPHAN_ORDERS = "SELECT * FROM shop_orders ANTI JOIN shop_customers USING (customer_id) WHERE customer_id NOTNULL"

NEGATIVE_AMOUNTS = """
SELECT 'positive_values' AS check_name, *
FROM (
    SELECT 'shop_orders' AS table_name, 'amount' AS column_name, amount::DOUBLE AS value FROM shop_orders
    UNION ALL SELECT 'opportunities', 'forecasted_monthly_revenue', forecasted_monthly_revenue FROM opportunities
    UNION ALL SELECT 'opportunities', 'weighted_revenue', weighted_revenue FROM opportunities
    UNION ALL SELECT 'tokens', 'price', price FROM tokens
)
WHERE value < 0
"""

EXPECTED_TABLE_STATUS = """
SELECT 'tokens' AS table_name, true AS table_exists, count(*) AS row_count FROM tokens
UNION ALL SELECT 'opportunities', true, count(*) FROM opportunities
UNION ALL SELECT 'tracks', true, count(*) FROM tracks
UNION ALL SELECT 'shop_orders', true, count(*) FROM shop_orders
UNION ALL SELECT 'tokens_archive', false, NULL
"""
