"""Streaming fixtures: a file-backed test topic and fault injection to force a micro-batch replay."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from sluicework.operators.frames import create_small_dataframe
from sluicework.schemas import TOPIC_MESSAGES, to_ddl
from sluicework.streaming.runner import Stream
from sluicework.streaming.topics import FolderLog, subscribe

BASE_TIMESTAMP = datetime(2025, 5, 8)


class Topic:
    """File-backed ``events`` topic. Messages alternate between two partitions, one second apart by default."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        (folder / "log").mkdir()
        self.log = FolderLog(str(folder / "log"))
        self.sent = 0

    def send(
        self,
        *values: dict | bytes | None,
        topic: str = "events",
        at: datetime | None = None
    ) -> None:
        rows = [
            (
                topic,
                n % 2,
                n // 2,
                at or BASE_TIMESTAMP + timedelta(seconds=n),
                _encode_value(value),
            )
            for n, value in enumerate(values, self.sent)
        ]
        self.sent += len(rows)
        create_small_dataframe(self.spark, rows[::-1], to_ddl(TOPIC_MESSAGES)).coalesce(
            1
        ).write.parquet(self.log.path, "append")

    def subscriber(self, name: str = "checkpoint", **options) -> Stream:
        return subscribe(
            self.spark, self.log, ["events"], str(self.folder / name), **options
        )


def _encode_value(value: dict | bytes | None) -> bytes | None:
    return json.dumps(value).encode() if isinstance(value, dict) else value


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path)


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a runner that fails a job after its next micro-batch is fully written but before Spark commits it."""
    original_for_each_batch = Stream.for_each_batch

    def failing_for_each_batch(self, handler, **options):
        def process_then_fail(batch):
            handler(batch)
            raise ConnectionError("lost before the commit")

        return original_for_each_batch(self, process_then_fail, **options)

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost before the commit"
        ):
            patch.setattr(Stream, "for_each_batch", failing_for_each_batch)
            start_query().awaitTermination()

    return run
