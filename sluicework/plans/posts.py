"""Ingest the posts API into one validated CSV snapshot per scheduled run.

Alongside the snapshots, three JSON Lines folders are written to the output folder: ``manifests``, ``error_log`` and
``validation_results``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    try_element_at,
    when,
)

from sluicework.operators.frames import union_by_name
from sluicework.plans.validation import (
    POST_COLUMNS,
    read_snapshots,
    require_valid,
    validate,
)
from sluicework.session import run_concurrently
from sluicework.sources.payloads import ParsedPages, parse_pages, shortfall_message
from sluicework.sources.rest import Client, RetryPolicy, fetch_pages
from sluicework.sources.snapshots import (
    list_parts,
    with_snapshot_names,
    write_snapshots,
)
from sluicework.sources.stores import Stores
from sluicework.storage import join_path, materialize

SNAPSHOT_PREFIX = "api_data"
MANIFESTS_FOLDER = "manifests"
ERROR_LOG_FOLDER = "error_log"
VALIDATION_RESULTS_FOLDER = "validation_results"

_MANIFEST_SCHEMA = "status string, filename string, rows bigint, columns int, timestamp timestamp_ntz, source string"
_ERROR_LOG_SCHEMA = (
    "request_id bigint, url string, status string, message string, "
    "details array<struct<attempt: int, error: string>>, timestamp timestamp_ntz"
)
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def extract_post_records(parsed: ParsedPages) -> DataFrame:
    """Return one row per fetched post with its request id, position, field count and four post fields as strings."""
    posts = parsed.records.select(
        "request_id",
        "position",
        size("fields").alias("field_count"),
        *(try_element_at("fields", lit(name)).alias(name) for name in POST_COLUMNS),
    )
    return posts.withColumnRenamed("userId", "user_id")


def failed_requests(parsed: ParsedPages) -> DataFrame:
    """Return an error record for each page with no posts, listing its failed attempts in ``details``."""
    has_no_posts = col("shortfall").isin("empty_list", "no_objects")
    failure_reason = when(has_no_posts, "no_data").otherwise(col("shortfall"))
    return (
        parsed.pages.filter("record_count = 0")
        .withColumn("shortfall", failure_reason)
        .select(
            "request_id",
            "url",
            lit("failed").alias("status"),
            shortfall_message().alias("message"),
            col("errors").alias("details"),
            col("run_at").alias("timestamp"),
        )
    )


def ingest_snapshots(
    requests: DataFrame,
    client: Client,
    folder: str,
    policy: RetryPolicy = RetryPolicy(),
    raise_on_failure: bool = True,
) -> DataFrame:
    """Fetch ``requests`` and write the records for each ``run_at`` to ``api_data_<timestamp>.csv``.

    Reads each snapshot back and returns one row of validation results per run. A run is marked ``failed`` if none of
    its records has a field, or if its snapshot cannot be written or is missing afterwards. Failures produce an error
    record and do not stop other runs. Validation errors are raised only after all snapshots and reports are written.
    """
    spark = requests.sparkSession
    parsed = parse_pages(
        fetch_pages(with_snapshot_names(requests, SNAPSHOT_PREFIX), client, policy)
    )
    write_results = write_snapshots(
        parsed.records, folder, leading_columns=POST_COLUMNS, byte_order_mark=True
    )
    output_stores = Stores(spark, {"output": folder})
    validation_results = validate(
        read_snapshots(
            output_stores,
            list_parts(output_stores, write_results.filter(isnull("error"))),
        )
    )

    runs = parsed.pages.groupBy("run_at", "snapshot").agg(
        count("*").alias("requests"),
        count_if(col("record_count") == 0).alias("failed_requests"),
        F.min(substring_index("url", "?", 1)).alias("source"),
    )
    validation_results = (
        validation_results.filter("row_count > 0")
        .drop("store")
        .withColumnRenamed("path", "filename")
    )
    snapshot_results = write_results.join(
        validation_results, col("snapshot") == col("filename"), "left"
    )
    error = when(
        isnull("filename"), coalesce("error", lit("The snapshot is missing or empty"))
    )
    report = runs.join(
        snapshot_results.withColumn("error", error), "snapshot", "left"
    ).drop("snapshot")
    report = materialize(
        report.fillna({"row_count": 0, "column_count": 0, "status": "failed"}), "runs"
    )

    logs = {
        MANIFESTS_FOLDER: _build_manifests(report),
        ERROR_LOG_FOLDER: union_by_name(
            [failed_requests(parsed), _build_save_error_records(report)]
        ),
        VALIDATION_RESULTS_FOLDER: report,
    }

    def save_log(name: str) -> None:
        logs[name].write.options(**_MICROSECOND_TIMESTAMP_OPTIONS).json(
            join_path(folder, name), "append"
        )

    run_concurrently(spark, save_log, logs)
    if raise_on_failure:
        require_valid(report, join_path(folder, VALIDATION_RESULTS_FOLDER))
    return report.drop("source", "error")


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifests of all snapshots written to an output folder."""
    return spark.read.json(join_path(folder, MANIFESTS_FOLDER), _MANIFEST_SCHEMA)


def read_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the error log of an output folder. Records for failed writes have a null ``request_id``."""
    return spark.read.json(join_path(folder, ERROR_LOG_FOLDER), _ERROR_LOG_SCHEMA)


def _build_manifests(report: DataFrame) -> DataFrame:
    return report.filter(col("filename").isNotNull()).select(
        lit("success").alias("status"),
        "filename",
        col("row_count").alias("rows"),
        col("column_count").alias("columns"),
        col("run_at").alias("timestamp"),
        "source",
    )


def _build_save_error_records(report: DataFrame) -> DataFrame:
    return report.filter(col("error").isNotNull()).select(
        lit("failed").alias("status"),
        lit("Error saving data").alias("message"),
        array(struct(lit(1).alias("attempt"), "error")).alias("details"),
        col("run_at").alias("timestamp"),
    )
