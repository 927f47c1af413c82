"""Dry run of the sales and music loads that reports file validation errors for suppliers without modifying tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicework.operators.frames import prepend_literal_columns, union_by_name
from sluicework.plans.landing import read_objects
from sluicework.plans.music_tables import read_music_files
from sluicework.plans.sales_files import SALES_FILES, SALES_LAYOUT
from sluicework.sources.csv_types import vet_files
from sluicework.sources.stores import Stores

SALES_JOB = "object_to_table"
MUSIC_JOB = "music_tables_load"


def rejected_files(sales_stores: Stores, music_stores: Stores) -> DataFrame:
    """Return each file a ``job`` would reject, with the ``reason`` and any invalid record's number and column."""
    sales_results = vet_files(
        read_objects(sales_stores, [SALES_FILES]), SALES_LAYOUT
    ).verdicts
    music_results = union_by_name(
        validated.verdicts for validated in read_music_files(music_stores).values()
    )
    rejected = union_by_name(
        [
            prepend_literal_columns(sales_results, job=SALES_JOB),
            prepend_literal_columns(music_results, job=MUSIC_JOB),
        ]
    ).dropna(subset="fault")
    return rejected.select(
        "job", "store", "path", col("fault").alias("reason"), "record_no", "column_name"
    )
