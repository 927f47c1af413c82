"""Workforce lookups, reports and exports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluicework.operators.frames import prepend_literal_columns, union_by_name
from sluicework.operators.statements import run_query
from sluicework.plans.workforce import Workforce
from sluicework.plans.workforce_exports import export_table, export_workforce_reports
from sluicework.sources.csv_exports import read_export_in_order
from sluicework.sources.tables import read_table
from sluicework.storage import join_path, make_scratch_path

REPORTING_TIME = datetime(2025, 5, 31, 12)
FOCUS_DEPARTMENTS = ("Engineering", "Marketing")
SEARCH_TERM = "john"

DEPARTMENT_HIRES_SQL = """
    SELECT e.id, e.first_name, e.last_name, d.name AS department_name, e.hire_date
    FROM employees e JOIN departments d ON d.id = e.department_id
    WHERE d.name = :department AND e.hire_date >= :hired_from
"""


def _load_workforce(spark: SparkSession, data_dir: str) -> Workforce:
    return Workforce(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "departments"),
    )


def first_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details of employee 1."""
    return _load_workforce(spark, data_dir).employee(1)


def first_department_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees in department 1."""
    return _load_workforce(spark, data_dir).in_department(1)


def focus_department_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees in Engineering and Marketing."""
    return _load_workforce(spark, data_dir).in_departments(FOCUS_DEPARTMENTS)


def focus_department_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees in Engineering and Marketing hired in 2024 or later."""
    return _load_workforce(spark, data_dir).hired_into(
        FOCUS_DEPARTMENTS, date(2024, 1, 1)
    )


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who have a department, sorted by department and last name, with display column names."""
    return _load_workforce(spark, data_dir).directory()


def staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department with its employees, including departments with no employees."""
    return _load_workforce(spark, data_dir).staffing()


def hires_of_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees hired in 2024, sorted by hire date."""
    return _load_workforce(spark, data_dir).hired_between(
        date(2024, 1, 1), date(2024, 12, 31)
    )


def exact_case_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose name or email contains 'john' (case-sensitive)."""
    return _load_workforce(spark, data_dir).search(SEARCH_TERM)


def any_case_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who have a department and whose name or email contains 'john' (case-insensitive)."""
    return _load_workforce(spark, data_dir).search_assigned(SEARCH_TERM)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees with row numbers ordered by last and first name."""
    return _load_workforce(spark, data_dir).roster()


def newest_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest hires overall and the five latest in Engineering."""
    workforce = _load_workforce(spark, data_dir)
    hires_by_scope = {
        "all": workforce.newest_hires(10),
        "Engineering": workforce.newest_hires(5, "Engineering"),
    }
    combined_df = union_by_name(
        prepend_literal_columns(hires, scope=scope)
        for scope, hires in hires_by_scope.items()
    )
    return combined_df.withColumn("position", col("position").cast("int"))


def hires_by_bound_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query with three parameter sets, the last of which is a SQL injection attempt."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("employees", "departments")
    }
    param_sets = [
        {"department": "Engineering", "hired_from": date(2024, 1, 1)},
        {"department": "Research, Applied", "hired_from": date(2005, 1, 1)},
        {"department": "x' OR '1'='1", "hired_from": date(2005, 1, 1)},
    ]
    return union_by_name(
        prepend_literal_columns(
            run_query(spark, DEPARTMENT_HIRES_SQL, params, tables), call_no=call_no
        )
        for call_no, params in enumerate(param_sets, 1)
    )


def hire_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest hire dates."""
    return _load_workforce(spark, data_dir).hire_date_range()


def department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct department names in sorted order."""
    return _load_workforce(spark, data_dir).department_names()


def headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount per department, counting departments with the same name separately."""
    return _load_workforce(spark, data_dir).headcounts()


def headcounts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount per department name, combining departments with the same name."""
    return _load_workforce(spark, data_dir).headcounts_by_name()


def largest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments ranked by headcount, with their hire date range."""
    return _load_workforce(spark, data_dir).largest_departments()


def employee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with their department name, excluding those without a department."""
    return _load_workforce(spark, data_dir).employee_report()


def department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department with its headcount, hire date range and audit timestamps."""
    return _load_workforce(spark, data_dir).department_report()


def staff_with_department_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who have a department, enriched with its headcount and hire date range."""
    return _load_workforce(spark, data_dir).staff_with_department_figures()


def hiring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hire counts per department for the trailing year and month as of the reporting time."""
    return _load_workforce(spark, data_dir).hiring_summary(REPORTING_TIME)


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of employee and shop customer emails. ``hire_date`` is null for customers."""
    employees = read_table(spark, data_dir, "employees").select(
        "id", "email", "hire_date"
    )
    customers = read_table(spark, data_dir, "shop_customers").select(
        col("customer_id").alias("id"), "email"
    )
    return union_by_name(
        [
            prepend_literal_columns(employees, source="employees"),
            prepend_literal_columns(customers, source="shop_customers"),
        ]
    )


def exported_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export employees to CSV sorted by id, then read back the export."""
    employees = read_table(spark, data_dir, "employees")
    output_dir = make_scratch_path(spark, "exports")
    file_name = "employees.csv"
    if export_table(employees, output_dir, file_name):
        return read_export_in_order(
            spark, join_path(output_dir, file_name), employees.schema
        )
    if employees.isEmpty():
        return employees.select(lit(0).cast("bigint").alias("position"), "*")
    raise OSError(f"Could not export the employees to {output_dir}")


def exported_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four workforce reports to timestamped CSVs and return the status of each export."""
    return export_workforce_reports(
        _load_workforce(spark, data_dir),
        make_scratch_path(spark, "exports"),
        REPORTING_TIME,
    )
