"""Utilities for starting, stopping and resuming streaming queries."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sluicework.operators.frames import create_small_dataframe
from sluicework.operators.numbering import number_rows
from sluicework.storage import (
    exists,
    join_path,
    materialize,
    get_or_create_marker,
    scratch_scope,
    make_unique_name,
    write_if_absent,
)

_POSITION_COLUMN = "_place"


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure it is replayed with the same rows, number and name."""

    rows: DataFrame
    number: int
    stream_id: str
    part: int = 0
    """The range index when :meth:`Stream.for_each_range` splits the micro-batch."""

    @property
    def name(self) -> str:
        """A name that is unique across all batches and streams."""
        return f"{self.stream_id}-{self.number:010d}" + (
            f"-{self.part:010d}" if self.part else ""
        )

    def append(self, df: DataFrame, folder: str) -> None:
        """Append ``df`` to a Parquet folder as this batch's output, exactly once."""
        write_if_absent(df, folder, self.name)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame with its checkpoint location on shared storage and its trigger interval."""

    rows: DataFrame
    checkpoint: str
    every: str | None = None
    """The trigger interval, such as ``30 minutes``. If None, the job processes all available data and stops."""
    backlog: DataFrame | None = None
    """The same stream as ``rows`` without the source's batch size limit, if it has one."""

    @property
    def spark(self) -> SparkSession:
        """The session that the stream belongs to."""
        return self.rows.sparkSession

    @property
    def id(self) -> str:
        """An identifier that is stable for the lifetime of the checkpoint."""
        return get_or_create_marker(
            self.spark, self.checkpoint, "stream_id", make_unique_name("stream")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Stream":
        """Return a copy of the stream with ``func`` applied to its rows and backlog."""
        return replace(
            self,
            rows=func(self.rows),
            backlog=None if self.backlog is None else func(self.backlog),
        )

    def append_to(
        self, output_path: str | None, sink: str = "parquet"
    ) -> StreamingQuery:
        """Start appending each batch's rows to a folder, exactly once, or to a sink such as ``console``."""
        # Spark's file sink tracks batches by ID only, so it would skip a second stream's batches as already committed.
        if (
            output_path
            and get_or_create_marker(self.spark, output_path, "_stream_id", self.id)
            != self.id
        ):
            raise ValueError(
                f"{output_path} belongs to a stream with another checkpoint; choose a new folder"
            )
        return (
            self._writer()
            .outputMode("append")
            .format(sink)
            .start(output_path and str(output_path))
        )

    def for_each_batch(
        self, handler: Callable[[MicroBatch], None], cache: bool = False
    ) -> StreamingQuery:
        """Start calling ``handler`` on each micro-batch.

        Set ``cache`` if the handler reads the rows more than once or the stream is stateful. Spark commits state only
        when the rows are read, which a retried batch would skip if its output already exists.
        """
        stream_id = self.id

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                if cache:
                    batch_df.persist().count()
                with scratch_scope(batch_df.sparkSession):
                    handler(MicroBatch(batch_df, batch_id, stream_id))
            finally:
                batch_df.unpersist()

        return self._writer().foreachBatch(process_batch).start()

    def for_each_range(
        self,
        handler: Callable[[MicroBatch], None],
        order_by: Sequence[str],
        max_rows: int,
    ) -> StreamingQuery:
        """Start calling ``handler`` on consecutive ranges of at most ``max_rows`` rows. ``order_by`` must have no ties.

        Sources limit batches by files or per-partition offsets, which breaks global ordering, so all available data is
        materialized and split here instead. After a failure, the same ranges are replayed, starting with the first.
        """
        if max_rows < 1:
            raise ValueError("A range must hold at least one row")

        def process_ranges(batch: MicroBatch) -> None:
            spark = batch.rows.sparkSession
            df = materialize(batch.rows, "backlog")
            range_size = int(
                get_or_create_marker(
                    spark,
                    join_path(self.checkpoint, "range_sizes"),
                    batch.name,
                    str(max_rows),
                )
            )
            if (row_count := df.count()) > range_size:
                df = materialize(
                    number_rows(df, order_by, _POSITION_COLUMN, start=0), "ordered"
                )
            for range_index, start in enumerate(range(0, row_count, range_size)):
                range_df = (
                    df.filter(
                        col(_POSITION_COLUMN).between(start, start + range_size - 1)
                    )
                    if row_count > range_size
                    else df
                )
                with scratch_scope(spark):
                    handler(
                        replace(
                            batch,
                            rows=range_df.drop(_POSITION_COLUMN),
                            part=range_index,
                        )
                    )

        return replace(
            self, rows=self.rows if self.backlog is None else self.backlog
        ).for_each_batch(process_ranges)

    def _writer(self) -> DataStreamWriter:
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        writer = self.rows.writeStream.trigger(**trigger)
        return writer.option("checkpointLocation", str(self.checkpoint))


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 60) -> None:
    """Stop a query between batches. A batch still running after ``timeout_seconds`` is replayed on restart."""
    deadline = time.monotonic() + timeout_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()


def read_output(
    spark: SparkSession, folder: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a stream's output from one or more Parquet folders. The result is empty before the first batch."""
    existing_folders = [
        str(path)
        for path in (folder if isinstance(folder, list) else [folder])
        if exists(spark, path)
    ]
    if not existing_folders:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*existing_folders)
    )
