"""DuckDB SQL reference queries that compute exact results for :mod:`sluicework.queries.clickstream`."""

from sluicework.queries.messages_sql import CLICKS

_DATED_CLICKS = f"""
SELECT user_id, url, timestamp_dt, timestamp_dt::DATE AS click_date FROM ({CLICKS})
WHERE user_id NOTNULL AND timestamp_dt NOTNULL
"""


def _build_funnel_step_sql(previous_step: str, url: str) -> str:
    return f"""
    SELECT click_date, user_id, min(timestamp_dt) AS reached
    FROM clicks JOIN {previous_step} USING (click_date, user_id)
    WHERE url = '{url}' AND timestamp_dt > {previous_step}.reached GROUP BY ALL
    """


DAILY_FUNNEL = f"""
WITH clicks AS ({_DATED_CLICKS}),
visits AS (SELECT DISTINCT click_date, user_id, TIMESTAMP '-infinity' AS reached FROM clicks),
home AS ({_build_funnel_step_sql("visits", "/home")}),
products AS ({_build_funnel_step_sql("home", "/products")}),
cart AS ({_build_funnel_step_sql("products", "/cart")}),
checkout AS ({_build_funnel_step_sql("cart", "/checkout")})
SELECT click_date, count(*) AS users, count(home.reached) AS reached_home, count(products.reached) AS reached_products,
       count(cart.reached) AS reached_cart, count(checkout.reached) AS reached_checkout
FROM visits
LEFT JOIN home USING (click_date, user_id) LEFT JOIN products USING (click_date, user_id)
LEFT JOIN cart USING (click_date, user_id) LEFT JOIN checkout USING (click_date, user_id)
GROUP BY click_date
"""

EXACT_DAILY_VISITORS = f"""
SELECT click_date, url, count(*) AS click_count, count(DISTINCT user_id) AS visitors
FROM ({_DATED_CLICKS}) WHERE url NOTNULL GROUP BY ALL
"""
