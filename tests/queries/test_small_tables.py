"""Test the simplest queries on small synthetic tables against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from sluicework.queries import feeds, music, sales, shop, workforce
from sluicework.schemas import TABLE_SCHEMAS
from sluicework.sources.tables import get_table_path
from tests.samples import make_token_requests
from tests.support import assert_rows_equal, collect_rows, table

EARLY = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
LATE = date(2024, 6, 1)
# Table name -> (columns relevant to these tests, rows).
ROWS = {
    "departments": (
        "id name",
        [(1, "Engineering"), (2, "Marketing"), (3, "Legal"), (4, "Legal"), (5, None)],
    ),
    "employees": (
        "id first_name last_name email department_id hire_date",
        [
            (1, "Al", "Roe", "al@example.com", 1, EARLY),
            (2, "Bo", "Doe", None, 1, NEW_YEAR),
            (3, "Cy", "Poe", "cy@example.com", 2, None),
            (4, "Di", "Moe", "di@example.com", 99, LATE),
        ],
    ),
    "shop_customers": (
        "customer_id email",
        [(1, "al@example.com"), (1, "al@example.com"), (2, None)],
    ),
    "shop_orders": (
        "customer_id amount status created_at",
        [
            (1, Decimal(10), "completed", datetime(2023, 12, 31, 23, 59)),
            (1, Decimal(-4), "Cancelled", datetime(2024, 2, 1)),
            (1, Decimal(-4), "Cancelled", datetime(2024, 2, 1)),
            (2, Decimal(7), "cancelled", datetime(2023, 1, 1)),
            (2, None, "pending", datetime(2023, 12, 1)),
            (404, Decimal(1), "pending", datetime(2023, 12, 1)),
            (None, None, None, None),
        ],
    ),
    "opportunities": (
        "lead_name opportunity_stage entry_date",
        [
            ("a", "Won", NEW_YEAR),
            ("a", "Qualified", NEW_YEAR),
            ("a", "Lead", EARLY),
            ("a", "Lead", LATE),
            ("b", "Lead", EARLY),
            ("b", "won", LATE),
            (None, "Lead", EARLY),
        ],
    ),
    "tracks": (
        "row_no id name artists danceability energy tempo year",
        [(1, "t", "n", "[]", 0.1, 0.2, 90.0, 1999)],
    ),
}
EXPECTED = {
    workforce.first_department_staff: [
        ("Al", "Roe", "al@example.com"),
        ("Bo", "Doe", None),
    ],
    workforce.focus_department_hires: [("Bo", "Doe", "Engineering")],
    workforce.staff_directory: [
        ("Bo", "Doe", "Engineering"),
        ("Al", "Roe", "Engineering"),
        ("Cy", "Poe", "Marketing"),
    ],
    workforce.staffing: [
        (1, "Engineering", 1, "Al", "Roe"),
        (1, "Engineering", 2, "Bo", "Doe"),
        (2, "Marketing", 3, "Cy", "Poe"),
        *(
            (id, name, None, None, None)
            for id, name in [(3, "Legal"), (4, "Legal"), (5, None)]
        ),
    ],
    workforce.hire_date_range: [(EARLY, LATE)],
    workforce.largest_departments: [
        ("Engineering", 2, EARLY, NEW_YEAR),
        ("Marketing", 1, None, None),
        *((name, 0, None, None) for name in ("Legal", "Legal", None)),
    ],
    workforce.department_names: [("Engineering",), ("Legal",), ("Marketing",), (None,)],
    workforce.contact_list: [
        *(
            ("employees", id, email, hire_date)
            for id, _, _, email, _, hire_date in ROWS["employees"][1]
        ),
        *(
            ("shop_customers", id, email, None)
            for id, email in ROWS["shop_customers"][1]
        ),
    ],
    music.recommender_columns: [("t", "n", "[]", 0.1, 0.2, 90.0, None)],
    shop.order_count: [(7,)],
    shop.cohort_retention: [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 2, 10),
        (date(2023, 12, 1), 2, 2, 1, 0.5, 2, -8),
    ],
    sales.stage_flow: [
        ("Lead", "Qualified", 1, 0.5, 1.0),
        ("Lead", None, 1, 0.5, None),
        ("Qualified", "Won", 1, 1.0, 0.0),
        ("Won", None, 1, 1.0, None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, (columns, rows) in ROWS.items():
        records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        table(spark, TABLE_SCHEMAS[name], *records).write.parquet(
            get_table_path(tables_dir, name)
        )
    token = {
        "address": "A",
        "initPrice": 1.5e-07,
        "lastBuy": 10**30,
        "isMigratedToDex": False,
    }
    token["links"] = {"z": 1, "a": 2.0}
    requests_df = make_token_requests(spark, (8, [token])).withColumn(
        "feed", lit("tokens")
    )
    requests_df.write.parquet(get_table_path(tables_dir, "api_responses"))
    return tables_dir


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED[query])


def test_token_backup_preserves_raw_field_values(spark, folder):
    columns = (
        "filename",
        "address",
        "name",
        "initPrice",
        "lastBuy",
        "isMigratedToDex",
        "other_fields",
    )
    other_fields = r'{"links":"{\"z\":1,\"a\":2.0}"}'
    assert collect_rows(feeds.backed_up_tokens(spark, folder), *columns) == [
        (
            "token_data_20250501_080000.csv",
            "A",
            None,
            "1.5e-07",
            str(10**30),
            "false",
            other_fields,
        )
    ]
