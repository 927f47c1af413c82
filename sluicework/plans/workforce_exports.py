"""CSV exports of full tables and the four workforce reports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sluicework.errors import IO_ERRORS, format_error
from sluicework.operators.frames import create_small_dataframe
from sluicework.operators.ranking import ascending
from sluicework.plans.workforce import Workforce
from sluicework.session import run_concurrently
from sluicework.sources.csv_exports import export_csv, read_export, stamped_name
from sluicework.sources.stores import FailoverResult, Stores
from sluicework.storage import join_path

log = logging.getLogger(__name__)

_EXPORT_RESULT_SCHEMA = "report string, success boolean, output_name string, row_count bigint, column_count int"


class _ReportExportResult(NamedTuple):
    report: str
    success: bool = False
    output_name: str | None = None
    row_count: int = 0
    column_count: int = 0


def export_table(
    table: DataFrame, folder: str, output_name: str, key: str = "id"
) -> bool:
    """Export a table sorted by ``key`` to ``folder/output_name``. Return False if it is empty or the write fails."""
    return export_csv(table.orderBy(ascending(key)), folder, output_name)


class PublishResult(NamedTuple):
    """Export status and upload results. Each upload records the store used, or None if all stores failed."""

    exported: bool
    uploads: Sequence[FailoverResult[None]] = ()


def publish_table(
    table: DataFrame,
    folder: str,
    output_name: str,
    destinations: Sequence[Stores],
    key: str = "id",
) -> PublishResult:
    """Export a table, then upload it under the same name to the first available store of each destination.

    Uploads overwrite existing output with that name. An empty table is not published, so the previous output is kept.
    """
    if not export_table(table, folder, output_name, key):
        return PublishResult(False)
    uploads = [
        stores.upload(join_path(folder, output_name), output_name)
        for stores in destinations
    ]
    log.info(
        "Exported %s and uploaded it to %s",
        output_name,
        [upload.store for upload in uploads],
    )
    return PublishResult(True, uploads)


def export_workforce_reports(
    workforce: Workforce, folder: str, run_time: datetime
) -> DataFrame:
    """Export the four standard reports; see :func:`export_reports`."""
    reports = {
        "employees": workforce.employee_report,
        "departments": workforce.department_report,
        "employees-departments": workforce.staff_with_department_figures,
        "department-summaries": lambda: workforce.hiring_summary(run_time),
    }
    return export_reports(workforce.employees.sparkSession, reports, folder, run_time)


def export_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    run_time: datetime,
) -> DataFrame:
    """Export each report under a name timestamped with ``run_time``, preserving exports from earlier runs.

    Returns one row per report, with row and column counts from reading the export back. A failed or empty report
    has ``success`` set to false and does not stop the others.
    """

    def export_report(report_name: str) -> _ReportExportResult:
        output_name = stamped_name(report_name, run_time)
        try:
            report_df = reports[report_name]()
            if export_csv(report_df, folder, output_name):
                exported_df = read_export(
                    spark, join_path(folder, output_name), report_df.schema
                )
                return _ReportExportResult(
                    report_name,
                    True,
                    output_name,
                    exported_df.count(),
                    len(exported_df.columns),
                )
        except IO_ERRORS as error:
            log.error("Report %s failed: %s", report_name, format_error(error))
        return _ReportExportResult(report_name)

    return create_small_dataframe(
        spark, run_concurrently(spark, export_report, reports), _EXPORT_RESULT_SCHEMA
    )
