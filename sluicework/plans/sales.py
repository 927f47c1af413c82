"""Reports over the sales table, which has one row per lead status entry."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    date_diff,
    desc_nulls_last,
    lead,
    lit,
    when,
)

from sluicework.functions.numbers import percentage
from sluicework.sources.catalog import Dataset

PARTITIONED_TABLE = "sales_partitioned"
PARTITION_COLUMN = "target_close_date"
STAGES = ("Lead", "Qualified", "Proposal", "Negotiation", "Won", "Lost")


def aggregate_revenue_by_region_and_segment(opportunities: DataFrame) -> DataFrame:
    """Return the row count, forecast revenue and weighted revenue per region and segment, highest forecast first."""
    totals = opportunities.groupBy("region", "segment").agg(
        count("*").alias("total_opportunities"),
        F.sum("forecasted_monthly_revenue").alias("total_forecasted_revenue"),
        F.sum("weighted_revenue").alias("total_weighted_revenue"),
    )
    return totals.orderBy(desc_nulls_last("total_forecasted_revenue"))


def conversion_rates(opportunities: DataFrame) -> DataFrame:
    """Return each salesperson's percentage of closed entries, highest first; null if all closed flags are null."""
    total_count = count("*")
    closed_count = count_if("closed_opportunity")
    rates = opportunities.groupBy("salesperson").agg(
        total_count.alias("total_leads"),
        closed_count.alias("closed_leads"),
        when(
            count("closed_opportunity") > 0, percentage(closed_count, total_count)
        ).alias("conversion_rate_percent"),
    )
    return rates.orderBy(desc_nulls_last("conversion_rate_percent"), "salesperson")


def build_partitioned_table(dataset: Dataset, opportunities: DataFrame) -> DataFrame:
    """Rebuild and return ``sales_partitioned``, partitioned by target close date."""
    renamed = opportunities.withColumnsRenamed(
        {"entry_date": "created_date", "target_close": PARTITION_COLUMN}
    )
    return dataset.replace(PARTITIONED_TABLE, renamed, partition_by=[PARTITION_COLUMN])


def aggregate_revenue_closing_between(
    partitioned_sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the row count and weighted revenue per region, highest revenue first, pruning partitions by date range."""
    sales_in_range = partitioned_sales.filter(
        col(PARTITION_COLUMN).between(start_date, end_date)
    )
    totals = sales_in_range.groupBy("region").agg(
        count("*").alias("total_opportunities"),
        F.sum("weighted_revenue").alias("total_weighted_revenue"),
    )
    return totals.orderBy(desc_nulls_last("total_weighted_revenue"))


def compute_stage_transitions(opportunities: DataFrame) -> DataFrame:
    """Return the lead count, share of the source stage's leads and average days for each stage transition.

    A lead enters a stage on its earliest entry date for that stage. Same-day ties follow the order of ``STAGES``.
    Rows with a null ``to_stage`` count the leads that have no subsequent stage.
    """
    entries = opportunities.dropna(
        subset=["lead_name", "entry_date"]
    ).withColumnRenamed("opportunity_stage", "stage")
    valid_entries = entries.filter(col("stage").isin(*STAGES))
    first_entries = valid_entries.groupBy("lead_name", "stage").agg(
        F.min("entry_date").alias("day")
    )
    stage_window = Window.partitionBy("lead_name").orderBy(
        "day", array_position(lit(list(STAGES)), col("stage"))
    )
    transitions = first_entries.select(
        col("stage").alias("from_stage"),
        lead("stage").over(stage_window).alias("to_stage"),
        date_diff(lead("day").over(stage_window), "day").alias("days"),
    )
    transition_stats = transitions.groupBy("from_stage", "to_stage").agg(
        count("*").alias("leads"), avg("days").alias("avg_days")
    )
    share = col("leads") / F.sum("leads").over(Window.partitionBy("from_stage"))
    return transition_stats.select(
        "from_stage", "to_stage", "leads", share.alias("share"), "avg_days"
    )
