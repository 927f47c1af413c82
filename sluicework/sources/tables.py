"""Readers for the business tables, each stored in the data folder as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from sluicework.schemas import TABLE_SCHEMAS, to_ddl
from sluicework.storage import is_file, join_path


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        get_table_path(data_dir, name)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    recursive: bool = False,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or table as a stream, oldest file first, including files that arrive later.

    With ``recursive``, subfolders are searched for files instead of being treated as partitions.
    """
    # Spark can only stream a single file when recursiveFileLookup is enabled.
    reader = spark.readStream.schema(schema).option(
        "recursiveFileLookup", recursive or is_file(spark, path)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(str(path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return stream_parquet(
        spark, get_table_path(data_dir, name), to_ddl(TABLE_SCHEMAS[name])
    )
