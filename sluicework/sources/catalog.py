"""Manage Parquet tables and views in a Spark catalog database."""

import atexit
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from sluicework.operators.frames import (
    prepend_literal_columns,
    create_small_dataframe,
    union_by_name,
)
from sluicework.schemas import TABLE_SCHEMAS, Schema, to_ddl, quote_name
from sluicework.sources.tables import get_table_path
from sluicework.storage import (
    join_path,
    qualify_path,
    make_scratch_path,
    make_unique_name,
)

_BACKUP_SUFFIX = "__before_rebuild"


class Dataset:
    """A catalog database, created at ``location`` (by default in the warehouse directory) if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not name:
            raise ValueError("A dataset needs a name")
        self.spark = spark
        self.name = name
        location_clause = (
            ""
            if location is None
            else f" LOCATION {_quote_string_literal(qualify_path(spark, location))}"
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}{location_clause}")
        self.location: str = spark.catalog.getDatabase(quote_name(name)).locationUri

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str = "", tables: Iterable[str] = ()
    ) -> "Dataset":
        """Create a temporary, application-scoped dataset with the given tables from ``data_dir``.

        They are registered as external tables, not copied. :meth:`swap` updates them without modifying the source files.
        """
        dataset = cls(
            spark, make_unique_name("scratch"), make_scratch_path(spark, "dataset")
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(dataset._forget)
        for table in tables:
            dataset.attach(
                table,
                get_table_path(data_dir, table),
                StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table])),
            )
        return dataset

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL and ``spark.table``."""
        if not table:
            raise ValueError("A table needs a name")
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table or view, or its rebuild backup, exists in the catalog."""
        return self._is_listed(table) or self._is_listed(table + _BACKUP_SUFFIX)

    def read(self, table: str) -> DataFrame:
        """Read a table or view, falling back to its rebuild backup if it is missing."""
        use_backup = not self._is_listed(table) and self._is_listed(
            table + _BACKUP_SUFFIX
        )
        return self.spark.table(
            self.qualified(table + _BACKUP_SUFFIX if use_backup else table)
        )

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table."""
        self.spark.catalog.createTable(
            self.qualified(table), qualify_path(self.spark, path), "parquet", schema
        )

    def ensure(self, table: str, schema: Schema) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self._restore(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({to_ddl(schema)}) USING parquet"
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if needed."""
        self._restore(table)
        rows.write.saveAsTable(self.qualified(table), "parquet", "append")

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Rebuild and return a derived table, allowing schema and partitioning changes.

        The new data is fully written before the catalog changes. An unpartitioned table with an unchanged schema is
        swapped atomically. Otherwise the existing table is renamed to a backup and restored on failure. If the
        application crashes between the renames, this class falls back to the backup.
        """
        self._restore(table)
        if not partition_by and self._can_swap(table, rows):
            return self.swap(table, rows)
        if partition_by:
            # Rebalance to avoid small files while still splitting partitions that are too large for one task.
            rows = rows.hint("rebalance", *partition_by)
        staging_table = make_unique_name("build")
        version_path = join_path(self.versions_folder(table), staging_table)
        rows.write.saveAsTable(
            self.qualified(staging_table),
            "parquet",
            partitionBy=list(partition_by) or None,
            path=version_path,
        )
        try:
            if self._is_listed(table):
                self._rename(table, table + _BACKUP_SUFFIX)
            self._rename(staging_table, table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staging_table)}")
            self._restore(table)
        return self.read(table)

    def swap(
        self, table: str, rows: DataFrame, version: str | None = None
    ) -> DataFrame:
        """Atomically replace the contents of an unpartitioned table with ``rows`` and return the table.

        The rows, which may be derived from the table itself, are written to a new directory. A single catalog
        update then changes the table location. Readers see the old data until then, and the old files are retained.
        Concurrent writes to the same table are not supported.
        """
        self._restore(table)
        existing_df = self.read(table)
        if rows.dtypes != existing_df.dtypes:
            raise ValueError(
                f"Table {table} has columns {existing_df.dtypes}, not {rows.dtypes}"
            )
        version_path = join_path(
            self.versions_folder(table), version or make_unique_name("version")
        )
        rows.write.parquet(version_path)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {_quote_string_literal(version_path)}"
        )
        return self.read(table)

    def versions_folder(self, table: str) -> str:
        """Return the directory where :meth:`replace` and :meth:`swap` store table versions."""
        return join_path(self.location, f"{table}.versions")

    def version(self, table: str) -> str:
        """Return the basename of the table location, which is its ``version`` after a :meth:`swap`."""
        return self._details(table)["Location"].rpartition("/")[2]

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties, which are preserved across a :meth:`swap`."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def set_property(self, table: str, name: str, value: str) -> None:
        """Set a table property."""
        assignment = f"{_quote_string_literal(name)} = {_quote_string_literal(value)}"
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({assignment})"
        )

    def define_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view and return it. The view reflects later rebuilds of its source tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.read(view)

    def views(self) -> list[str]:
        """Return the names of the dataset's views, excluding temporary views."""
        view_rows = self.spark.sql(f"SHOW VIEWS IN {quote_name(self.name)}").collect()
        return [view.viewName for view in view_rows if not view.isTemporary]

    def table_status(self, tables: Sequence[str]) -> DataFrame:
        """Return one row per table with ``table_exists`` and ``row_count`` (null for missing tables)."""
        existing_tables = [table for table in tables if self.exists(table)]
        missing_table_rows = [
            (table, False, None) for table in tables if table not in existing_tables
        ]
        count_dfs = [
            prepend_literal_columns(
                self.read(table).agg(count("*").alias("row_count")),
                table_name=table,
                table_exists=True,
            )
            for table in existing_tables
        ]
        schema = "table_name string, table_exists boolean, row_count bigint"
        return union_by_name(
            [create_small_dataframe(self.spark, missing_table_rows, schema), *count_dfs]
        )

    def _is_listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _details(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in rows}

    def _can_swap(self, table: str, rows: DataFrame) -> bool:
        if not self._is_listed(table) or self.read(table).dtypes != rows.dtypes:
            return False
        details = self._details(table)
        return (
            details.get("Provider") == "parquet"
            and "# Partition Information" not in details
        )

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def _restore(self, table: str) -> None:
        """Clean up after a rebuild: restore the backup if the table is missing, otherwise drop the backup."""
        if self._is_listed(backup_table := table + _BACKUP_SUFFIX):
            if self._is_listed(table):
                self.spark.sql(f"DROP TABLE {self.qualified(backup_table)}")
            else:
                self._rename(backup_table, table)

    def _forget(self) -> None:
        """Drop a scratch database from a persistent catalog. External table files are not deleted."""
        if SparkSession.getActiveSession() is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {quote_name(self.name)} CASCADE")


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
