"""DuckDB SQL equivalents of the queries in :mod:`sluicework.queries.sales`."""

REVENUE_BY_REGION_AND_SEGMENT = """
SELECT region, segment, count(*) AS total_opportunities,
       sum(forecasted_monthly_revenue)::DECIMAL(28, 2) AS total_forecasted_revenue,
       sum(weighted_revenue)::DECIMAL(28, 2) AS total_weighted_revenue
FROM opportunities GROUP BY ALL
"""

CONVERSION_RATES = """
SELECT salesperson, count(*) AS total_leads, count(*) FILTER (closed_opportunity) AS closed_leads,
       floor(10000 * sum(closed_opportunity::INT) / count(*) + 0.5) / 100 AS conversion_rate_percent
FROM opportunities GROUP BY ALL
"""

PARTITIONED_SALES = """
SELECT entry_date AS created_date, * EXCLUDE (entry_date, target_close), target_close AS target_close_date
FROM opportunities
"""

REVENUE_IN_PERIOD = """
SELECT region, count(*) AS total_opportunities, sum(weighted_revenue)::DECIMAL(28, 2) AS total_weighted_revenue
FROM opportunities WHERE year(target_close) = 2011 AND month(target_close) <= 6 GROUP BY ALL
"""

STAGE_FLOW = """
WITH reached AS (
    SELECT lead_name, opportunity_stage AS stage, min(entry_date) AS day,
           list_position(['Lead', 'Qualified', 'Proposal', 'Negotiation', 'Won', 'Lost'], opportunity_stage) AS place
    FROM opportunities WHERE lead_name NOTNULL AND entry_date NOTNULL AND place NOTNULL GROUP BY ALL
), moves AS (
    SELECT stage AS from_stage, lead(stage) OVER path AS to_stage, lead(day) OVER path - day AS days
    FROM reached WINDOW path AS (PARTITION BY lead_name ORDER BY day, place)
)
SELECT from_stage, to_stage, count(*) AS leads,
       count(*) / (SELECT count(*) FROM reached WHERE stage = from_stage) AS share, avg(days) AS avg_days
FROM moves GROUP BY from_stage, to_stage
"""
