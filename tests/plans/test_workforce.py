from datetime import date, datetime

import pytest
from pyspark.sql.functions import raise_error

from sluicework.plans.workforce import Workforce
from sluicework.plans.workforce_exports import export_reports, export_workforce_reports
from sluicework.schemas import DEPARTMENTS, EMPLOYEES
from tests.support import collect_column, physical_plan, collect_rows, table

DEPARTMENT_NAMES = {
    1: "Engineering",
    2: "Marketing",
    3: "Legal",
    4: "Legal",
    5: None,
    6: "legal",
}
STAFF = [
    (1, "John", "Doe", "jd@example.com", 1, date(2023, 6, 30)),
    (2, "Ann", "Johnson", "ann@example.com", 1, date(2024, 1, 1)),
    (3, "Bo", None, "bo_li@example.com", 2, date(2024, 5, 30)),
    (4, 'Cy "C",\n', "de Ng", None, 2, None),
    (5, "Di", "", "john@example.com", None, date(2024, 12, 31)),
    (6, None, "Doe", "x@example.com", 99, date(2020, 1, 1)),
    (7, "Ed", "Zhu", "ed@example.com", 5, date(2030, 1, 1)),
]


@pytest.fixture(scope="module")
def workforce(spark):
    return Workforce(
        table(
            spark,
            EMPLOYEES,
            *(dict(zip(EMPLOYEES, row, strict=False)) for row in STAFF)
        ),
        table(
            spark,
            DEPARTMENTS,
            *({"id": id, "name": name} for id, name in DEPARTMENT_NAMES.items())
        ),
    )


def test_headcounts_group_by_department_id_or_name(workforce):
    by_id = [
        ("Engineering", 2),
        ("Legal", 0),
        ("Legal", 0),
        ("Marketing", 2),
        ("legal", 0),
        (None, 1),
    ]
    assert collect_rows(workforce.headcounts()) == by_id
    assert collect_rows(workforce.headcounts_by_name()) == [
        by_id[0],
        by_id[3],
        (None, 1),
        ("Legal", 0),
        ("legal", 0),
    ]


def test_searches_differ_in_case_sensitivity_and_scope(workforce):
    assert collect_column(workforce.search("john"), "first_name") == ["Di"]
    assert collect_column(workforce.search_assigned("john"), "id") == [1, 2]


def test_lookups_exclude_unassigned_employees(workforce):
    assert [workforce.employee(id).count() for id in (1, 5, 6, 7, 404)] == [
        1,
        0,
        0,
        1,
        0,
    ]
    assert collect_column(
        workforce.in_departments(["Marketing", "Marketing"]), "last_name"
    ) == ["de Ng", None]
    assert workforce.in_departments([]).count() == 0
    assert collect_column(
        workforce.hired_between(date(2024, 1, 1), date(2024, 12, 31)), "first_name"
    ) == ["Ann", "Bo", "Di"]


def test_roster_sorts_by_code_point_with_nulls_last(workforce):
    assert collect_column(workforce.roster(), "last_name") == [
        "",
        "Doe",
        "Doe",
        "Johnson",
        "Zhu",
        "de Ng",
        None,
    ]
    assert collect_rows(workforce.roster(), "position", "first_name")[1:3] == [
        (2, "John"),
        (3, None),
    ]


def test_newest_hires_ranks_null_hire_date_first(workforce):
    newest_hires_df = workforce.newest_hires(3)
    assert collect_rows(newest_hires_df, "position", "id") == [(1, 4), (2, 7), (3, 3)]
    assert "TakeOrderedAndProject" in physical_plan(newest_hires_df)
    assert collect_column(workforce.newest_hires(5, "Engineering"), "id") == [2, 1]


@pytest.mark.parametrize(
    ("as_of", "engineering", "marketing"),
    [
        (datetime(2024, 6, 30), (2, 0), (1, 1)),
        (datetime(2024, 6, 30, 12), (1, 0), (1, 0)),
    ],
)
def test_recent_hire_counts_use_timestamp_cutoff_and_include_future_hires(
    workforce, as_of, engineering, marketing
):
    summary_df = workforce.hiring_summary(as_of).filter("total_employees > 0")
    assert collect_rows(summary_df, "hired_last_year", "hired_last_month") == [
        engineering,
        marketing,
        (1, 1),
    ]


def test_department_aggregates_do_not_use_window_operator(workforce):
    report_df = workforce.staff_with_department_figures()
    assert collect_rows(report_df, "employee_id", "dept_employee_count") == [
        (1, 2),
        (2, 2),
        (4, 2),
        (3, 2),
        (7, 1),
    ]
    assert "Window" not in physical_plan(report_df)


def test_export_continues_after_failed_or_empty_report(spark, tmp_path):
    reports = {
        "invalid": lambda: spark.table("no_such_table"),
        "failing": lambda: spark.range(1).select(
            raise_error("lost").cast("string").alias("text")
        ),
        "empty": lambda: spark.range(0),
        "fine": lambda: spark.range(2),
    }
    results = collect_rows(
        export_reports(spark, reports, tmp_path, datetime(2025, 5, 31, 12))
    )
    assert results[:3] == [
        (report, False, None, 0, 0) for report in ("invalid", "failing", "empty")
    ]
    assert results[3] == ("fine", True, "fine_20250531_120000.csv", 2, 1)
