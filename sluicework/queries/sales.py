"""Sales reports and lead scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sluicework.learning.lead_scoring import score_leads
from sluicework.plans import sales
from sluicework.sources.catalog import Dataset
from sluicework.sources.tables import read_table

REPORTING_PERIOD = (date(2011, 1, 1), date(2011, 6, 30))
RECENT_LEADS_START_DATE = date(2012, 1, 1)


def revenue_by_region_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opportunity count, forecast revenue and weighted revenue per region and segment."""
    return sales.aggregate_revenue_by_region_and_segment(
        read_table(spark, data_dir, "opportunities")
    )


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead count, closed lead count and conversion rate per salesperson."""
    return sales.conversion_rates(read_table(spark, data_dir, "opportunities"))


def partitioned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales table, partitioned by target close date."""
    return sales.build_partitioned_table(
        Dataset.scratch(spark), read_table(spark, data_dir, "opportunities")
    )


def revenue_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opportunity count and weighted revenue per region for H1 2011, from the partitioned table."""
    return sales.aggregate_revenue_closing_between(
        partitioned_sales(spark, data_dir), *REPORTING_PERIOD
    )


def lead_close_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the close probability of each lead since 2012, using a model trained on earlier leads."""
    return score_leads(
        read_table(spark, data_dir, "opportunities"), RECENT_LEADS_START_DATE
    ).leads


def stage_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead counts by stage transition and by last stage reached, with each transition's average duration."""
    return sales.compute_stage_transitions(read_table(spark, data_dir, "opportunities"))
