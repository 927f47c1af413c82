"""Consumers that decode a topic and append one row per message."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluicework.sources.messages import POSITION
from sluicework.streaming.runner import Stream

Decoder = Callable[[DataFrame], DataFrame]


def decoded(messages: Stream, decoder: Decoder) -> Stream:
    """Decode each message with a ``sources.messages`` decoder, keeping its partition and offset."""
    return messages.transform(lambda df: decoder(df.select(*POSITION, "value")))


def consume(
    messages: Stream, decoder: Decoder, output_path: str | None
) -> StreamingQuery:
    """Start appending decoded messages to a Parquet folder, or to the console if no path is given."""
    return decoded(messages, decoder).append_to(
        output_path, "parquet" if output_path else "console"
    )
