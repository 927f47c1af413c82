import re
from datetime import date
from decimal import Decimal

import pytest

from sluicework.plans import sales
from sluicework.schemas import OPPORTUNITIES
from tests.support import physical_plan, collect_rows, table

COLUMNS = (
    "salesperson",
    "region",
    "target_close",
    "weighted_revenue",
    "closed_opportunity",
)
ENTRIES = [
    ("a", "East", date(2011, 1, 1), Decimal(10), True),
    ("a", "East", date(2011, 6, 30), Decimal(20), False),
    ("a", "West", date(2011, 7, 1), Decimal(40), None),
    ("b", "West", None, Decimal(80), None),
    (None, None, date(2011, 3, 1), None, False),
]


@pytest.fixture
def opportunities(spark):
    return table(
        spark,
        OPPORTUNITIES,
        *(dict(zip(COLUMNS, entry, strict=True)) for entry in ENTRIES)
    )


def test_conversion_rate_is_null_only_when_all_closed_flags_are_null(opportunities):
    assert collect_rows(sales.conversion_rates(opportunities)) == [
        ("a", 3, 1, 33.33),
        (None, 1, 0, 0.0),
        ("b", 1, 0, None),
    ]


def test_period_report_uses_partition_pruning(dataset, opportunities):
    partitioned_df = sales.build_partitioned_table(dataset, opportunities)
    assert (partitioned_df.count(), len(partitioned_df.columns)) == (5, 12)
    report_df = sales.aggregate_revenue_closing_between(
        partitioned_df, date(2011, 1, 1), date(2011, 6, 30)
    )
    assert collect_rows(report_df) == [("East", 2, 30), (None, 1, None)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*target_close_date#\d+ >= 2011-01-01",
        physical_plan(report_df),
    )
