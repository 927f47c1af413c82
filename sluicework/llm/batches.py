"""Helpers for running vectorized Arrow and NumPy code in Spark tasks, on chunks of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from sluicework.session import apply_unless_set

MAX_CHUNK_BYTES = 1_500_000
MAX_CHUNK_ROWS = 1024
# Arrow batches sent to Python are held off-heap in both the JVM and the worker. Spark's default limit is 64 MB.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2800000"}
TOKEN_DTYPE = np.dtype("<u4")
PASSAGE_BYTES = 500_000

_WHITE_SPACE = re.compile(rb"\s")


def split_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], shrink_factor: int = 1
) -> Iterator[Batch]:
    """Halve batches until they fit the limits or hold one row. ``shrink_factor`` divides the limits to save memory."""
    for batch in batches:
        if len(batch) > 1 and (
            len(batch) * shrink_factor > MAX_CHUNK_ROWS
            or batch.nbytes * shrink_factor > MAX_CHUNK_BYTES
        ):
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], shrink_factor
            )
        elif len(batch):
            yield batch


def passages(text: bytes) -> Iterator[bytes]:
    """Split a text into passages of about ``PASSAGE_BYTES``, breaking before ASCII whitespace to keep words intact."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + PASSAGE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_passage_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield a multi-text chunk unchanged. A single text can be arbitrarily long, so yield one chunk per passage."""
    if len(texts) == 1:
        yield from (
            pa.array([passage], pa.binary()) for passage in passages(*as_bytes(texts))
        )
    else:
        yield texts


def map_passages(
    func: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    """Apply ``func`` per passage to limit memory. A text's result must equal its passages' results concatenated."""
    parts = list(map(func, iter_passage_chunks(texts)))
    if len(parts) == 1:
        return parts[0]
    values = pa.concat_arrays([part.flatten() for part in parts])
    return to_list_array(values, np.array([0, len(values)]))


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, shrink_factor: int = 1
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on one chunk of values at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, split_batches(batches, shrink_factor))
        pa.default_memory_pool().release_unused()

    apply_unless_set(SparkSession.active(), BATCH_SETTINGS)
    return arrow_udf(process_batches, return_type)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    shrink_factor: int = 1,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and build a DataFrame from the columns it returns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(func(chunk))
            for chunk in split_batches(batches, shrink_factor)
        )
        pa.default_memory_pool().release_unused()

    apply_unless_set(rows.sparkSession, BATCH_SETTINGS)
    return rows.mapInArrow(process_batches, schema)


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(text, lit(""))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text to a string. Spark strings can contain invalid UTF-8, which is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array by slicing ``data`` at the given start offsets."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def get_bytes_and_offsets(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their offsets."""
    _, offsets, data = strings.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][
        : len(strings) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
