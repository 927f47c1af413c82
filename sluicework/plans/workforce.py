"""Lookups and reports over employees and their departments.

Strings sort by code point with nulls last. Employee id is the final sort key, which makes the order
deterministic and lets Spark split rows with the same name across multiple tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    make_ym_interval,
)

from sluicework.functions.text import matches_term
from sluicework.functions.times import timestamp_ntz_literal
from sluicework.operators.frames import union_by_name
from sluicework.operators.numbering import number_rows
from sluicework.operators.ranking import ascending, get_top_n
from sluicework.storage import materialize

CONTACT_COLUMNS = ("first_name", "last_name", "email")
AUDIT_COLUMNS = ("created_at", "updated_at")
HIRE_RANGE_COLUMNS = ("earliest_hire", "latest_hire")
EMPLOYEE_DETAIL_COLUMNS = (
    "id",
    *CONTACT_COLUMNS,
    "department_name",
    "hire_date",
    *AUDIT_COLUMNS,
)


def _build_hire_range_aggregates() -> list[Column]:
    return [
        F.min("hire_date").alias("earliest_hire"),
        F.max("hire_date").alias("latest_hire"),
    ]


def _sort_by_department(employees: DataFrame) -> DataFrame:
    return employees.orderBy(ascending("department_name", "last_name", "id"))


def _select_name_and_department(employees: DataFrame) -> DataFrame:
    return employees.select(
        "first_name", "last_name", col("department_name").alias("department")
    )


@dataclass(frozen=True)
class Workforce:
    """Queries over the employees and departments tables."""

    employees: DataFrame
    departments: DataFrame

    def assigned(self) -> DataFrame:
        """Return employees that have a matching department, with its ``department_name``."""
        department_lookup = self.departments.select(
            col("id").alias("department_id"), col("name").alias("department_name")
        )
        return self.employees.join(department_lookup, "department_id")

    def employee(self, employee_id: int) -> DataFrame:
        """Return one employee's details, or no rows if the id is unknown or has no matching department."""
        return (
            self.assigned()
            .filter(col("id") == employee_id)
            .select(*EMPLOYEE_DETAIL_COLUMNS)
        )

    def in_department(self, department_id: int) -> DataFrame:
        """Return the names and emails of employees with the given department id."""
        return self.employees.filter(col("department_id") == department_id).select(
            *CONTACT_COLUMNS
        )

    def in_departments(self, names: Sequence[str]) -> DataFrame:
        """Return employees in the named departments, sorted by department and last name."""
        return _select_name_and_department(
            _sort_by_department(
                self.assigned().filter(col("department_name").isin(list(names)))
            )
        )

    def directory(self) -> DataFrame:
        """Return the employee directory with display column names, sorted by department and last name."""
        return _select_name_and_department(_sort_by_department(self.assigned())).toDF(
            "First Name", "Last Name", "Department"
        )

    def staffing(self) -> DataFrame:
        """Return one row per department and employee. Empty departments get one row with null employee columns."""
        departments = self.departments.selectExpr(
            "id AS department_id", "name AS department_name"
        )
        employees = self.employees.selectExpr(
            "department_id", "id AS employee_id", "first_name", "last_name"
        )
        # A left join would prevent Spark from broadcasting departments or splitting skewed employee partitions.
        empty_departments = departments.join(
            employees.select("department_id").distinct(), "department_id", "left_anti"
        )
        return union_by_name(
            [departments.join(employees, "department_id"), empty_departments]
        )

    def hired_into(self, names: Sequence[str], start_date: date) -> DataFrame:
        """Return employees in the named departments who were hired on or after ``start_date``."""
        condition = col("department_name").isin(list(names)) & (
            col("hire_date") >= start_date
        )
        return _select_name_and_department(self.assigned().filter(condition))

    def hired_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return employees hired within the inclusive date range, earliest first."""
        hires = self.employees.filter(col("hire_date").between(start_date, end_date))
        return hires.orderBy("hire_date", "id").select(
            "first_name", "last_name", "hire_date"
        )

    def search(self, term: str) -> DataFrame:
        """Search employee names and emails for ``term``, case-sensitively. ``%`` and ``_`` are wildcards."""
        return self.employees.filter(matches_term(CONTACT_COLUMNS, term)).select(
            *CONTACT_COLUMNS
        )

    def search_assigned(self, term: str) -> DataFrame:
        """Run a case-insensitive :meth:`search` over employees with a department, sorted by last and first name."""
        matches = self.assigned().filter(
            matches_term(CONTACT_COLUMNS, term, ignore_case=True)
        )
        return matches.select("id", *CONTACT_COLUMNS, "department_name").orderBy(
            ascending("last_name", "first_name", "id")
        )

    def roster(self) -> DataFrame:
        """Return all employees sorted by last and first name, with the row number as ``position``."""
        sort_keys = ascending("last_name", "first_name", "id")
        return number_rows(
            self.employees.select("id", *CONTACT_COLUMNS),
            sort_keys,
            "position",
            keep_order=True,
        ).drop("id")

    def newest_hires(
        self, limit: int = 10, department_name: str | None = None
    ) -> DataFrame:
        """Return the most recent hires with their ``position``. Null hire dates sort first."""
        employees = self.assigned().select(
            "id", *CONTACT_COLUMNS, "department_name", "hire_date"
        )
        if department_name is not None:
            employees = employees.filter(col("department_name") == department_name)
        return get_top_n(employees, [desc_nulls_first("hire_date"), "id"], limit)

    def hire_date_range(self) -> DataFrame:
        """Return one row with the earliest and latest hire dates across all employees."""
        return self.employees.agg(*_build_hire_range_aggregates())

    def department_names(self) -> DataFrame:
        """Return the distinct department names in ascending order."""
        return self.departments.select("name").distinct().orderBy(ascending("name"))

    def headcounts(self) -> DataFrame:
        """Return the headcount per department, sorted by name. Departments sharing a name are counted separately."""
        counts = self._departments_with().select(
            col("name").alias("department"), "employee_count"
        )
        return counts.orderBy(ascending("department"))

    def headcounts_by_name(self) -> DataFrame:
        """Return the headcount per department name, largest first. Departments sharing a name are combined."""
        counts = (
            self._departments_with()
            .groupBy("name")
            .agg(F.sum("employee_count").alias("employee_count"))
        )
        return counts.orderBy(desc("employee_count"), *ascending("name"))

    def largest_departments(self) -> DataFrame:
        """Return the headcount and hire date range per department, largest first."""
        ranked = self._departments_with().orderBy(desc("employee_count"), "id")
        return ranked.select(
            col("name").alias("department_name"), "employee_count", *HIRE_RANGE_COLUMNS
        )

    def employee_report(self) -> DataFrame:
        """Return the details of every employee with a department, sorted by id."""
        return self.assigned().select(*EMPLOYEE_DETAIL_COLUMNS).orderBy("id")

    def department_report(self) -> DataFrame:
        """Return every department with its headcount, hire date range and audit timestamps, sorted by id."""
        columns = ("id", "name", "employee_count", *HIRE_RANGE_COLUMNS, *AUDIT_COLUMNS)
        return self._departments_with().select(*columns).orderBy("id")

    def staff_with_department_figures(self) -> DataFrame:
        """Join employees to their department's statistics, sorted by department and name.

        The statistics are aggregated and joined back because a window would shuffle each department to a single task.
        """
        departments = self._departments_with().select(
            *(
                col(name).alias(f"department_{name}")
                for name in ("id", "name", *AUDIT_COLUMNS)
            ),
            *(
                col(name).alias(f"dept_{name}")
                for name in ("employee_count", *HIRE_RANGE_COLUMNS)
            ),
        )
        employees = self.employees.withColumnsRenamed(
            {name: f"employee_{name}" for name in ("id", *AUDIT_COLUMNS)}
        )
        # Materializing gives Spark an accurate size estimate, so it broadcasts departments without shuffling employees.
        report = employees.join(
            materialize(departments, "departments"), "department_id"
        ).select(
            "employee_id",
            *CONTACT_COLUMNS,
            "hire_date",
            "department_id",
            "department_name",
            *(f"dept_{name}" for name in ("employee_count", *HIRE_RANGE_COLUMNS)),
            *(
                f"{prefix}_{name}"
                for prefix in ("employee", "department")
                for name in AUDIT_COLUMNS
            ),
        )
        return report.orderBy(
            ascending("department_name", "last_name", "first_name", "employee_id")
        )

    def hiring_summary(self, as_of: datetime) -> DataFrame:
        """Summarize departments with hires since a calendar year and month before ``as_of``, including future hires."""

        def hired_within(months: int) -> Column:
            cutoff = timestamp_ntz_literal(as_of) - make_ym_interval(months=lit(months))
            return col("hire_date").cast("timestamp_ntz") >= cutoff

        summary = self._departments_with(
            hired_last_year=hired_within(12), hired_last_month=hired_within(1)
        )
        return summary.orderBy(ascending("name", "id")).select(
            col("id").alias("department_id"),
            col("name").alias("department_name"),
            col("employee_count").alias("total_employees"),
            *HIRE_RANGE_COLUMNS,
            "hired_last_year",
            "hired_last_month",
            *AUDIT_COLUMNS,
        )

    def _departments_with(self, **conditions: Column) -> DataFrame:
        """Return departments with their headcount, hire date range and count of employees matching each condition."""
        conditions = {"employee_count": lit(True), **conditions}
        department_stats = self.employees.groupBy(col("department_id").alias("id")).agg(
            *_build_hire_range_aggregates(),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        return self.departments.join(department_stats, "id", "left").fillna(
            0, list(conditions)
        )
