"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Uses bounded-space best-fit bin packing (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best is Better than
First", 2001). Pieces are hash-partitioned into streams of roughly equal size, and each stream is packed in one pass.

Token ids are stored in a binary column as little-endian uint32 values, the format a trainer memory-maps.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from sluicework.llm.batches import TOKEN_DTYPE
from sluicework.operators.skew import join_lookup
from sluicework.schemas import quote_name
from sluicework.storage import materialize, make_unique_name

MAX_OPEN_BINS = 1024
PIECES_PER_STREAM = 32_768
# A sequence id holds the stream id in its high bits and its index within the stream in this many low bits.
_SEQUENCE_BITS = 36


class OpenBins:
    """Tracks at most ``limit`` open bins, using a bitmask where bit ``n`` is set if any bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.open = 0
        self._started = 0
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest open bin that fits it, or else a new bin. Return the bin id and offset."""
        if length > self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        if candidate_mask := self._free_spaces >> length << length:
            bin_id, free = self._take_fullest(candidate_mask)
        else:
            bin_id, free = self._started, self.capacity
            self._started += 1
        if free > length:
            if self.open == self.limit:
                self._take_fullest(self._free_spaces)
            self._bins_by_space.setdefault(free - length, []).append(bin_id)
            self._free_spaces |= 1 << (free - length)
            self.open += 1
        return bin_id, self.capacity - free

    def _take_fullest(self, space_mask: int) -> tuple[int, int]:
        free = (space_mask & -space_mask).bit_length() - 1
        bin_id = self._bins_by_space[free].pop()
        if not self._bins_by_space[free]:
            self._free_spaces ^= 1 << free
        self.open -= 1
        return bin_id, free


def as_token_bytes(*ids: int) -> bytes:
    """Serialize token ids to the binary format used for packing."""
    return np.array(ids, TOKEN_DTYPE).tobytes()


def split_into_pieces(
    documents: DataFrame, capacity: int, ids: str = "ids"
) -> DataFrame:
    """Split documents into one row per piece, with its slice of ``ids``, ``piece`` index, ``start`` and ``length``.

    Every piece except a document's last has ``capacity`` ids. Documents with null or empty ids produce no rows.
    """
    piece_bytes = capacity * TOKEN_DTYPE.itemsize
    total_bytes = F.length(ids)
    byte_starts = when(total_bytes > 0, sequence(lit(1), total_bytes, lit(piece_bytes)))
    index_col = make_unique_name("number")
    slice_col = make_unique_name("share")

    def slice_tokens(token_bytes: Column) -> Column:
        return transform(
            byte_starts, lambda start: substring(token_bytes, start, piece_bytes)
        )

    # Every access to a binary column copies it. Wrap it in a one-element array to copy it once, not once per piece.
    slices = transform(array(ids), slice_tokens)[0]
    pieces = documents.select("*", posexplode(slices).alias(index_col, slice_col))
    output_columns = {
        ids: col(slice_col),
        "piece": col(index_col),
        "start": col(index_col).cast("bigint") * capacity,
        "length": (F.length(slice_col) / TOKEN_DTYPE.itemsize).cast("bigint"),
    }
    return pieces.withColumns(output_columns).drop(index_col, slice_col)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_stream: int = PIECES_PER_STREAM,
    expected_pieces: int | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Pieces are ordered by a hash of ``key_cols`` and ``length``, so the result is independent of input partitioning.
    Null and duplicate keys are allowed: every row gets its own position. Ties between equally full bins go to the most
    recently used. Pieces whose length is null or below 1 are dropped, and a length above ``capacity`` is an error.

    The pieces are first materialized and counted. Keys with more than ``pieces_per_stream`` pieces are salted by input
    position to spread them across all streams; only then does partitioning affect the result. Callers who know that no
    key is this skewed can skip this step by passing an estimate as ``expected_pieces``.
    """
    if open_bins < 1:
        raise ValueError("At least one bin must be open")
    pieces = pieces.drop("sequence_id", "offset").filter(col("length") > 0)
    piece_hash = xxhash64(*key_cols, "length")
    salt_col = make_unique_name("salt")
    if expected_pieces is None:
        staged_df = materialize(
            pieces.withColumn(salt_col, monotonically_increasing_id()), "pieces"
        )
        pieces = _salt_skewed_keys(staged_df, key_cols, salt_col, pieces_per_stream)
        expected_pieces = staged_df.count()
        piece_hash = xxhash64(*key_cols, "length", salt_col)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, bins = None, None
        for batch in batches:
            streams = batch["stream"].to_numpy().astype(np.int64)
            placements = np.empty((len(batch), 2), np.int64)
            for row, (stream, length) in enumerate(
                zip(streams.tolist(), batch["length"].to_pylist(), strict=True)
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, open_bins)
                placements[row] = bins.place(length)
            sequence_ids = streams << _SEQUENCE_BITS | placements[:, 0]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": sequence_ids,
                    "offset": placements[:, 1],
                }
            )

    stream_count = max(1, math.ceil(expected_pieces / pieces_per_stream))
    stream = pmod(piece_hash, lit(stream_count)).cast("int")
    partitioned_df = pieces.repartitionById(stream_count, stream).sortWithinPartitions(
        stream, piece_hash, "length"
    )
    rows = partitioned_df.select(
        stream.alias("stream"), "length", struct("*").alias("row")
    )
    schema = StructType(
        [
            rows.schema["row"],
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return (
        rows.mapInArrow(pack_partition, schema)
        .select("row.*", "sequence_id", "offset")
        .drop(salt_col)
    )


def _salt_skewed_keys(
    pieces: DataFrame, key_cols: Sequence[str], salt_col: str, limit: int
) -> DataFrame:
    """Keep ``salt_col`` only for keys with over ``limit`` pieces. Otherwise set it to null, which hashing ignores."""
    hash_col = make_unique_name("group")
    count_col = make_unique_name("size")
    hashed_df = pieces.withColumn(hash_col, xxhash64(*key_cols))
    skewed_keys = (
        hashed_df.groupBy(hash_col)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > limit)
    )
    joined_df = join_lookup(
        hashed_df, materialize(skewed_keys, "crowded"), hash_col, "left"
    )
    return joined_df.withColumn(
        salt_col, when(col(count_col).isNotNull(), col(salt_col))
    ).drop(hash_col, count_col)


def assemble_sequences(packed_df: DataFrame, ids: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ids and piece start ``offsets`` for attention masks."""
    token_ids = expr(f"listagg({quote_name(ids)}) WITHIN GROUP (ORDER BY offset)")
    return packed_df.groupBy("sequence_id").agg(
        token_ids.alias(ids), sort_array(collect_list("offset")).alias("offsets")
    )
