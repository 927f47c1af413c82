"""Queries that apply the employee change log to a scratch copy of the employees table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from sluicework.operators.skew import join_lookup
from sluicework.plans import staff_changes
from sluicework.plans.staff_changes import AppliedChanges, apply_changes
from sluicework.sources.catalog import Dataset
from sluicework.sources.tables import read_table


def _apply(
    spark: SparkSession, data_dir: str, action_filter: str | None = None
) -> AppliedChanges:
    changes = read_table(spark, data_dir, "employee_changes")
    if action_filter is not None:
        changes = changes.filter(col("action") == action_filter)
    return apply_changes(
        Dataset.scratch(spark, data_dir, ["employees", "departments"]), changes
    )


def inserted_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts that specify a department id and return the new employees with their ids."""
    return _apply(spark, data_dir, staff_changes.INSERT).inserted


def inserted_by_department_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts that specify a department name and return the new employees with their ids."""
    return _apply(spark, data_dir, staff_changes.INSERT_BY_NAME).inserted


def updated_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply email updates and return the affected employees with their change counts."""
    result = _apply(spark, data_dir, staff_changes.SET_EMAIL)
    change_counts = result.outcomes.groupBy(col("employee_id").alias("id")).agg(
        count("*").alias("changes_applied")
    )
    return result.employees.join(change_counts, "id")


def department_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply department transfers and return each outcome with the employee's final department."""
    result = _apply(spark, data_dir, staff_changes.MOVE)
    final_departments = result.employees.selectExpr(
        "id AS employee_id", "department_id AS final_department_id", "updated_at"
    )
    transfers = join_lookup(result.outcomes, final_departments, "employee_id", "left")
    return transfers.select(
        "change_id", "employee_id", "outcome", "final_department_id", "updated_at"
    )


def deleted_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletes and return the deleted employees with the remaining row count."""
    result = _apply(spark, data_dir, staff_changes.DELETE)
    remaining_count = lit(result.employees.count()).cast("bigint")
    return result.deleted.select(
        "id", "first_name", "last_name", remaining_count.alias("remaining_rows")
    )


def employees_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log in order and return the final table with the origin of each row."""
    return _apply(spark, data_dir).with_origins()


def rejected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log and return the rejected and no-op changes, with the reason for each."""
    rejected = _apply(spark, data_dir).outcomes.filter(
        col("outcome").isin(*staff_changes.WITHOUT_EFFECT)
    )
    return rejected.select(
        "change_id", "action", "employee_id", "department_name", "outcome"
    )
