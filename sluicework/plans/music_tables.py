"""Ingestion of the supplier's music deliveries, ``<folder>/<delivery>/<table>.csv``, into five tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, isnull, lit

from sluicework.operators.frames import prepend_literal_columns, union_by_name
from sluicework.schemas import TRACKS, Schema
from sluicework.session import run_concurrently
from sluicework.sources.catalog import Dataset
from sluicework.sources.csv_files import CsvFiles, read_csv_files
from sluicework.sources.csv_types import Layout, VettedFiles, vet_files
from sluicework.sources.stores import Stores, path_matches

MUSIC_FOLDER = "music"
REJECTED_FILES_TABLE = "rejected_files"

# The columns that all four profile tables share, in file order, and the types of those that are not doubles.
_SHARED_COLUMNS = (
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
    "popularity",
    "key",
)
_COLUMN_TYPES = {
    "mode": "bigint",
    "count": "bigint",
    "year": "bigint",
    "key": "bigint",
    "artists": "string",
    "genres": "string",
}


def _build_profile_schema(*columns: str) -> Schema:
    return {name: _COLUMN_TYPES.get(name, "double") for name in columns}


MUSIC_TABLE_SCHEMAS: Mapping[str, Schema] = {
    "data": {name: sql_type for name, sql_type in TRACKS.items() if name != "row_no"},
    "data_by_artist": _build_profile_schema(
        "mode", "count", "acousticness", "artists", *_SHARED_COLUMNS
    ),
    "data_by_genres": _build_profile_schema(
        "mode", "genres", "acousticness", *_SHARED_COLUMNS
    ),
    "data_by_year": _build_profile_schema(
        "mode", "year", "acousticness", *_SHARED_COLUMNS
    ),
    "data_w_genres": _build_profile_schema(
        "genres", "artists", "acousticness", *_SHARED_COLUMNS, "mode", "count"
    ),
}


@dataclass(frozen=True)
class MusicLoadResult:
    """The summary and rejected files of a load."""

    tables: DataFrame
    """One row per table, with loaded and rejected file counts and control totals computed from the written table."""
    rejected: DataFrame
    """The ``table_name`` and validation result of each rejected file, as stored in the ``rejected_files`` table."""


def read_music_files(
    stores: Stores,
    tables: Sequence[str] = tuple(MUSIC_TABLE_SCHEMAS),
    folder: str = MUSIC_FOLDER,
) -> dict[str, VettedFiles]:
    """Parse each table's files from all deliveries in one pass, accepting or rejecting each file as a whole."""
    csv = read_csv_files(
        stores,
        stores.list_files(*(_build_table_glob(folder, table) for table in tables)),
    )

    def validate_table_files(table: str) -> VettedFiles:
        is_table_file = path_matches(_build_table_glob(folder, table))
        return vet_files(
            CsvFiles(
                csv.files.filter(is_table_file), csv.records.filter(is_table_file)
            ),
            Layout.of(MUSIC_TABLE_SCHEMAS[table]),
        )

    return dict(
        zip(
            tables,
            run_concurrently(stores.spark, validate_table_files, tables),
            strict=True,
        )
    )


def load_music_tables(
    stores: Stores,
    dataset: Dataset,
    folder: str = MUSIC_FOLDER,
    allow_no_files: bool = False,
) -> MusicLoadResult:
    """Overwrite each of the five tables with the records from its accepted files.

    Finding no files usually means the folder is wrong, so that empties the tables only with ``allow_no_files``.
    """
    files_by_table = read_music_files(stores, folder=folder)
    validation_results = union_by_name(
        prepend_literal_columns(validated.verdicts, table_name=table)
        for table, validated in files_by_table.items()
    )
    if not allow_no_files and validation_results.isEmpty():
        raise FileNotFoundError(f"No store has a delivery in {folder!r}")

    run_concurrently(
        dataset.spark,
        lambda table: dataset.replace(table, files_by_table[table].rows),
        files_by_table,
    )
    rejected = dataset.replace(
        REJECTED_FILES_TABLE,
        validation_results.dropna(subset="reason").drop("record_count"),
    )
    file_counts = validation_results.groupBy("table_name").agg(
        count_if(isnull("reason")).alias("files_loaded"),
        count("reason").alias("files_rejected"),
    )
    control_totals = union_by_name(
        prepend_literal_columns(
            _compute_control_totals(dataset.read(table)), table_name=table
        )
        for table in MUSIC_TABLE_SCHEMAS
    )
    summary = file_counts.join(control_totals, "table_name", "right").fillna(
        0, ["files_loaded", "files_rejected"]
    )
    return MusicLoadResult(summary, rejected)


def _build_table_glob(folder: str, table: str) -> str:
    return f"{folder}/*/{table}.csv".lstrip("/")


def _compute_control_totals(df: DataFrame) -> DataFrame:
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        sum(count_if(isnull(name)) for name in df.columns).alias("null_values"),
        avg("tempo").alias("avg_tempo"),
    )
