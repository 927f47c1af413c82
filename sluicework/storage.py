"""Shared storage utilities for intermediate results and atomic writes.

Intermediate results are stored under the cluster's ``spark.checkpoint.dir``, so they survive executor
loss. Each application uses its own subfolder, which is deleted on exit.
"""

import logging
import re
import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Matches the names of staging folders and backups of replaced outputs.
PENDING_OR_REPLACED_PATTERN = re.compile(r"(?s)_(pending|replaced_.*)_[0-9a-f]{16}")

_APPLICATION_FOLDER = f"sluicework-{uuid.uuid4().hex}"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def join_path(root: str, *parts: str) -> str:
    """Join path segments to a folder path or URI."""
    return "/".join([str(root).rstrip("/"), *filter(None, parts)])


def make_unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` for use as a folder, table or column name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark resolves it to."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_published_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of published outputs directly in ``folder``, or an empty list if it is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith("_"))


def publish(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a fully written file or folder to ``destination``, which must not already exist."""
    filesystem, target = _resolve_hadoop_path(spark, destination)
    if filesystem.exists(target):
        raise FileExistsError(f"{destination} already exists")
    filesystem.mkdirs(target.getParent())
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"Could not rename {source} to {destination}")


def publish_with_backup(spark: SparkSession, source: str, destination: str) -> None:
    """Like :func:`publish`, but first rename any existing destination to ``_replaced_<name>_<suffix>``."""
    with ExitStack() as rollback:
        if exists(spark, destination):
            parent, _, name = qualify_path(spark, destination).rpartition("/")
            publish(
                spark,
                destination,
                backup_path := join_path(parent, make_unique_name(f"_replaced_{name}")),
            )
            rollback.callback(publish, spark, backup_path, destination)
        publish(spark, source, destination)
        rollback.pop_all()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sluicework-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _get_application_folder(spark: SparkSession) -> str:
    folder = join_path(get_shared_root(spark), _APPLICATION_FOLDER)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
    return folder


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application or enclosing scope exits."""
    return join_path(
        _scope_folder.get() or _get_application_folder(spark), make_unique_name(prefix)
    )


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` that is hidden from Spark readers and deleted on exit."""
    folder = join_path(parent, make_unique_name("_pending"))
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a hidden staging path whose contents replace ``destination`` if the block succeeds."""
    parent, _, name = qualify_path(spark, destination).rpartition("/")
    with working_folder(spark, parent) as staging_folder:
        yield join_path(staging_folder, name)
        publish_with_backup(spark, join_path(staging_folder, name), destination)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate in a streaming job."""
    with working_folder(spark, _get_application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Evaluate ``rows`` once and store the result on shared storage.

    Unlike a cache, the result survives executor loss, so nondeterministic values are never recomputed, and the
    optimizer uses its actual size when deciding whether to broadcast it.
    """
    return save(rows, make_scratch_path(rows.sparkSession, prefix))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def write_if_absent(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``rows`` as Parquet to ``folder/name`` unless it exists, and return that path.

    The files are written to a staging folder and published with a single rename, so a retried step never
    sees partial output.
    """
    spark = rows.sparkSession
    destination = join_path(folder, name)
    if exists(spark, destination):
        log.info("%s is already written", destination)
        return destination
    with working_folder(spark, folder) as staging_folder:
        rows.write.parquet(join_path(staging_folder, name))
        publish(spark, join_path(staging_folder, name), destination)
    return destination


class VersionRetention:
    """Deletes old table versions to limit disk usage when a stream rewrites a table on every batch.

    Only versions created through this instance are deleted.
    """

    def __init__(self, spark: SparkSession, keep: int = 3):
        self.spark = spark
        self.keep = keep
        self._created: deque[str] = deque()

    @contextmanager
    def adding(self, path: str) -> Iterator[None]:
        """Wrap the write to ``path``. On success, delete all but the latest ``keep`` versions."""
        is_new = not exists(self.spark, path)
        yield
        if is_new:
            self._created.append(path)
        while len(self._created) > self.keep:
            filesystem, hadoop_path = _resolve_hadoop_path(
                self.spark, self._created.popleft()
            )
            filesystem.delete(hadoop_path, True)


def get_or_create_marker(
    spark: SparkSession, folder: str, name: str, initial_value: str
) -> str:
    """Return the text of the marker file ``folder/name``, creating it with ``initial_value`` if it is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, name))
    if filesystem.exists(hadoop_path):
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
    with working_folder(spark, folder) as staging_folder:
        _write_bytes(spark, join_path(staging_folder, name), initial_value.encode())
        publish(spark, join_path(staging_folder, name), join_path(folder, name))
    return initial_value


def distribute_file(spark: SparkSession, content: bytes, prefix: str) -> str:
    """Distribute ``content`` as a local file to all current and future executors and return its ``SparkFiles`` name."""
    name = make_unique_name(prefix)
    path = qualify_path(spark, join_path(_get_application_folder(spark), name))
    _write_bytes(spark, path, content)
    spark.sparkContext.addFile(path)
    return name


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
