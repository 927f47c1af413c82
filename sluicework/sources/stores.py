"""Named storage locations, such as a bucket and its fallback, with file listing and failover.

Glob patterns are relative to a store's root. ``*`` matches within one path segment, ``**/`` matches any number
of folders, and all other characters match literally.
"""

import logging
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import Generic, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, inline, lit, struct

from sluicework.errors import IO_ERRORS, format_error
from sluicework.functions.times import from_epoch
from sluicework.operators.frames import create_small_dataframe
from sluicework.operators.ranking import get_first_row_per_key
from sluicework.storage import (
    PENDING_OR_REPLACED_PATTERN,
    exists,
    join_path,
    qualify_path,
    replacing,
)

log = logging.getLogger(__name__)

Result = TypeVar("Result")
_ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_ENTRY_SCHEMA = "store string, root string, path string, depth int, size_bytes bigint, modified_us bigint"
_UNLIMITED_DEPTH = 2**31 - 1
_ENTRIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class FailoverResult(Generic[Result]):
    """The result of trying an operation on each store in priority order."""

    store: str | None
    """The first store that succeeded, or None if all failed."""
    result: Result | None
    errors: Mapping[str, str]
    """The error message for each store that failed."""


class Stores:
    """Named root folders in priority order. A root is a path or a URI such as ``gs://bucket/landing``."""

    def __init__(self, spark: SparkSession, roots: Mapping[str, str]):
        if not roots:
            raise ValueError("At least one store is needed")
        self.spark = spark
        self.roots = {name: str(root) for name, root in roots.items()}

    def qualified_roots(self) -> dict[str, str]:
        """Return the roots as fully qualified URIs that executors can resolve."""
        return {
            name: qualify_path(self.spark, root) for name, root in self.roots.items()
        }

    def reachable(self) -> "Stores":
        """Return only the reachable stores, for jobs that can fail over between them."""
        roots = {}
        for name, root in self.roots.items():
            try:
                exists(self.spark, root)
                roots[name] = root
            except IO_ERRORS as error:
                log.warning("Store %s cannot be reached: %s", name, format_error(error))
        if not roots:
            raise OSError(f"None of the stores {list(self.roots)} can be reached")
        return Stores(self.spark, roots)

    def list_files(self, *patterns: str) -> DataFrame:
        """List matching files as ``store, path, size_bytes, modified_at`` without opening them.

        Uses custom listing tasks because Spark's built-in listing omits empty files and some file names. Only this
        library's pending and replaced outputs are skipped.
        """
        folder_depths: dict[str, int] = {}
        for pattern in patterns:
            folder = get_glob_base_folder(pattern)
            depth = (
                _UNLIMITED_DEPTH
                if "**" in pattern
                else pattern.removeprefix(folder).strip("/").count("/") + 1
            )
            folder_depths[folder] = max(depth, folder_depths.get(folder, 0))
        entries_df = self._entries(
            create_small_dataframe(
                self.spark, folder_depths.items(), "path string, depth int"
            )
        )
        if any(depth > 1 for depth in folder_depths.values()):
            entries_df = entries_df.repartition(
                self.spark.sparkContext.defaultParallelism, "path"
            )
            entries_df = entries_df.mapInArrow(
                _make_listing_task(recursive=True), _ENTRY_SCHEMA
            )
            if len(folder_depths) > 1:
                entries_df = entries_df.dropDuplicates(["store", "path"])
        return _select_files(entries_df).filter(path_matches(*patterns))

    def list_folders(self, folders_df: DataFrame) -> DataFrame:
        """Like :meth:`list_files`, but list the files directly inside each ``path`` in ``folders_df``."""
        return _select_files(
            self._entries(folders_df.select("path", lit(1).alias("depth")))
        )

    def _entries(self, folders_df: DataFrame) -> DataFrame:
        """List the direct children of the given folders across all stores."""
        stores = array(
            *(
                struct(lit(name), lit(root))
                for name, root in self.qualified_roots().items()
            )
        )
        null_columns = (
            lit(None).cast("bigint").alias(name)
            for name in ("size_bytes", "modified_us")
        )
        store_folders_df = folders_df.select(
            inline(stores).alias("store", "root"), "path", "depth", *null_columns
        )
        return store_folders_df.mapInArrow(
            _make_listing_task(recursive=False), _ENTRY_SCHEMA
        )

    def preferred(self, files_df: DataFrame) -> DataFrame:
        """Deduplicate a file listing by path, keeping the row from the highest-priority store."""
        return get_first_row_per_key(
            files_df, "path", array_position(lit(list(self.roots)), col("store"))
        )

    def read(
        self, path: str, reader: Callable[[str], DataFrame]
    ) -> FailoverResult[DataFrame]:
        """Read ``path`` with ``reader``, such as ``spark.read.parquet``, from the first store that succeeds."""
        return self._first_that_works(path, reader)

    def write(
        self, path: str, df: DataFrame, file_format: str = "parquet", **options: str
    ) -> FailoverResult[None]:
        """Write ``df`` to the folder ``path`` in the first store that succeeds; see :meth:`upload`."""
        return self._replace(
            path,
            lambda staging_path: df.write.save(staging_path, file_format, **options),
        )

    def upload(self, folder: str, path: str) -> FailoverResult[None]:
        """Copy the non-hidden files in ``folder`` to ``path`` in the first store that succeeds, using executors.

        The files are published atomically and any existing output is backed up. A failed store is left unchanged, so
        after it recovers, :meth:`read` returns any stale copy it holds until the next write.
        """
        source = qualify_path(self.spark, folder)
        files_df = (
            Stores(self.spark, {"source": source})
            .list_files("*")
            .filter(~col("path").rlike(r"\A[._]"))
        )
        files_df = files_df.select("path").repartition(
            self.spark.sparkContext.defaultParallelism
        )

        def copy_files(destination: str) -> None:
            if not files_df.mapInArrow(
                _make_copy_task(source, destination), "path string"
            ).count():
                raise FileNotFoundError(f"{folder} holds no files")

        return self._replace(path, copy_files)

    def _replace(self, path: str, write: Callable[[str], None]) -> FailoverResult[None]:
        def write_atomically(destination: str) -> None:
            with replacing(self.spark, destination) as staging_path:
                write(staging_path)

        return self._first_that_works(path, write_atomically)

    def _first_that_works(
        self, path: str, action: Callable[[str], Result]
    ) -> FailoverResult[Result]:
        errors = {}
        for name, root in self.roots.items():
            try:
                return FailoverResult(name, action(join_path(root, path)), errors)
            except IO_ERRORS as error:
                errors[name] = format_error(error)
                log.warning("Store %s failed for %s: %s", name, path, errors[name])
        return FailoverResult(None, None, errors)


def get_glob_base_folder(pattern: str) -> str:
    """Return the deepest folder that contains every possible match of a glob pattern."""
    return pattern.partition("*")[0].rpartition("/")[0]


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-qualified URI. Safe to call on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def path_matches(*patterns: str) -> Column:
    """Return a predicate that is true where the ``path`` column matches any of the glob patterns."""
    regexes = (
        re.escape(pattern).replace(r"\*\*/", "(?:.*/)?").replace(r"\*", "[^/]*")
        for pattern in patterns
    )
    return col("path").rlike(rf"(?s)\A(?:{'|'.join(regexes)})\z")


def _select_files(entries_df: DataFrame) -> DataFrame:
    modified_at = from_epoch(col("modified_us"), "MICROSECOND")
    return entries_df.dropna(subset="size_bytes").select(
        "store", "path", "size_bytes", modified_at.alias("modified_at")
    )


def _list_folder(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local or mounted folders are paginated; Arrow can only list others in full."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
    elif filesystem.get_file_info(folder).type == fs.FileType.Directory:
        with os.scandir(folder) as entries:
            for page in batched(entries, _ENTRIES_PER_BATCH):
                yield from filesystem.get_file_info([entry.path for entry in page])


def _make_listing_task(recursive: bool) -> _ArrowTask:
    """Build a task that passes files through and expands folders (entries with a null size) into their children."""

    def expand_entry(entry: dict) -> Iterator[dict]:
        if entry["size_bytes"] is not None:
            yield entry
        elif entry["depth"] > 0:
            filesystem, root = open_filesystem(entry["root"])
            for file_info in _list_folder(filesystem, join_path(root, entry["path"])):
                name = file_info.path.rpartition("/")[2]
                child = entry | {
                    "path": f"{entry['path']}/{name}".lstrip("/"),
                    "depth": entry["depth"] - 1,
                    "size_bytes": file_info.size if file_info.is_file else None,
                    "modified_us": (
                        file_info.mtime_ns // 1000 if file_info.is_file else None
                    ),
                }
                if not PENDING_OR_REPLACED_PATTERN.fullmatch(name):
                    yield from expand_entry(child) if recursive else [child]

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expanded_entries = (
                child for entry in batch.to_pylist() for child in expand_entry(entry)
            )
            for entries in batched(expanded_entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(entries), batch.schema)

    return list_partition


def _make_copy_task(source: str, destination: str) -> _ArrowTask:
    """Build a task that copies each ``path`` from ``source`` to ``destination``. Retries overwrite the same files."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_folder), (dest_fs, dest_folder) = open_filesystem(
            source
        ), open_filesystem(destination)
        dest_fs.create_dir(dest_folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                fs.copy_files(
                    join_path(source_folder, path),
                    join_path(dest_folder, path),
                    source_fs,
                    dest_fs,
                )
            yield batch

    return copy_partition
