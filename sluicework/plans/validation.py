"""Find and validate saved CSV snapshots. A snapshot is a single file or a folder of part files."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    sha2,
    size,
    to_json,
    unhex,
    when,
)

from sluicework.errors import DataQualityError
from sluicework.functions.text import is_decimal_number
from sluicework.operators.frames import create_small_dataframe
from sluicework.schemas import to_ddl
from sluicework.sources.csv_files import (
    FILE,
    CsvFiles,
    headed_fields,
    named_field,
    read_csv_files,
)
from sluicework.sources.snapshots import parts_of, snapshot_of
from sluicework.sources.stores import Stores
from sluicework.storage import materialize

log = logging.getLogger(__name__)

SNAPSHOT_FILE_PATTERN = "output/api_data_*.csv"
SNAPSHOT_PATTERNS = (SNAPSHOT_FILE_PATTERN, parts_of(SNAPSHOT_FILE_PATTERN))
POST_COLUMNS = ("userId", "id", "title", "body")


@dataclass(frozen=True)
class SnapshotRules:
    """The required, key and numeric columns checked during validation."""

    required: Sequence[str] = ("id", "title", "body")
    key: str = "id"
    numeric: Sequence[str] = ("id", "userId")


@dataclass(frozen=True)
class LatestSnapshot:
    """Result of reading the latest snapshot. ``status`` is ``read``, or ``skipped`` if no snapshot exists."""

    status: str
    rows: DataFrame


def read_snapshots(stores: Stores, listing: DataFrame) -> CsvFiles:
    """Parse the listed files, treating the part files of a snapshot folder as a single file."""
    csv = read_csv_files(stores, listing)
    files = csv.files.groupBy("store", snapshot_of(col("path")).alias("path")).agg(
        F.max("header").alias("header"),
        F.sum("record_count").alias("record_count"),
        bool_or("header_cut_off").alias("header_cut_off"),
    )
    return CsvFiles(files, csv.records.withColumn("path", snapshot_of(col("path"))))


def validate(snapshots: CsvFiles, rules: SnapshotRules = SnapshotRules()) -> DataFrame:
    """Return one row per snapshot with its row and column counts, five check results and a ``status``.

    A snapshot is ``valid`` if all required columns are present and populated and it has no duplicate
    records. ``unique_ids`` and ``valid_types`` are informational only. An empty file is marked ``failed``.
    """
    has_missing_value = _any_of(named_field(name).isNull() for name in rules.required)
    has_invalid_type = _any_of(
        ~is_decimal_number(named_field(name)) for name in rules.numeric
    )
    counts = snapshots.records.groupBy(*FILE).agg(
        count_if(has_missing_value).alias("incomplete"),
        count_if(has_invalid_type).alias("mistyped"),
        count_distinct(named_field(rules.key)).alias("keys"),
        count_distinct(unhex(sha2(to_json(headed_fields()), 256))).alias(
            "distinct_records"
        ),
    )
    has_required = (
        size(array_except(lit(list(rules.required)).cast("array<string>"), "header"))
        == 0
    )
    metrics = {
        "row_count": col("record_count"),
        "column_count": size("header"),
        "has_required_columns": has_required,
        "no_empty_required": has_required & (col("incomplete") == 0),
        "unique_ids": array_contains("header", rules.key)
        & (col("keys") == col("record_count")),
        "no_duplicates": col("distinct_records") == col("record_count"),
        "valid_types": col("mistyped") == 0,
    }
    has_header = col("header").isNotNull()
    status = (
        when(~has_header, "failed")
        .when(metrics["no_empty_required"] & metrics["no_duplicates"], "valid")
        .otherwise("invalid")
    )
    metric_columns = (
        when(has_header, value).alias(name) for name, value in metrics.items()
    )
    return (
        snapshots.files.join(counts, list(FILE), "left")
        .fillna(0)
        .select(*FILE, *metric_columns, status.alias("status"))
    )


def validate_snapshots(
    stores: Stores,
    results_folder: str,
    patterns: Sequence[str] = SNAPSHOT_PATTERNS,
    rules: SnapshotRules = SnapshotRules(),
    raise_on_failure: bool = True,
) -> DataFrame:
    """Validate the snapshots, append the results to a folder as JSON, then optionally raise if any is not valid."""
    results = materialize(
        validate(read_snapshots(stores, stores.list_files(*patterns)), rules),
        "validation",
    )
    results.write.json(str(results_folder), "append", ignoreNullFields=False)
    if raise_on_failure:
        require_valid(results, results_folder)
    return results


def require_valid(results: DataFrame, results_folder: str) -> None:
    """Raise :class:`DataQualityError` unless the ``status`` of every result is ``valid``."""
    if failure_count := results.filter(col("status") != "valid").count():
        raise DataQualityError(
            f"{failure_count} snapshots are invalid or failed; see {results_folder}"
        )


def read_latest_snapshot(
    stores: Stores,
    patterns: Sequence[str] = SNAPSHOT_PATTERNS,
    columns: Sequence[str] = POST_COLUMNS,
) -> LatestSnapshot:
    """Read only the most recently modified snapshot, returning ``store``, ``path`` and ``columns`` as strings."""
    listing = stores.list_files(*patterns).withColumn(
        "snapshot", snapshot_of(col("path"))
    )
    listing = materialize(listing, "listing")
    latest = listing.orderBy(
        desc("modified_at"), desc("snapshot"), desc("store")
    ).first()
    if latest is None:
        log.info("No snapshot matches %s; skipped", list(patterns))
        schema = to_ddl(dict.fromkeys([*FILE, *columns], "string"))
        return LatestSnapshot(
            "skipped", create_small_dataframe(stores.spark, [], schema)
        )

    snapshot_files = listing.filter(
        (col("store") == latest.store) & (col("snapshot") == latest.snapshot)
    )
    records = read_snapshots(stores, snapshot_files).records
    return LatestSnapshot(
        "read",
        records.select(*FILE, *(named_field(name).alias(name) for name in columns)),
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
