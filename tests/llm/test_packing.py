import math
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, repeat, shiftright
from tokenizers import Tokenizer

from sluicework.llm import queries
from sluicework.llm.packing import (
    OpenBins,
    as_token_bytes,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from sluicework.operators.frames import create_small_dataframe
from sluicework.storage import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, collect_column, collect_rows


def make_tokenized_df(spark, pairs):
    rows = [
        (doc_id, None if ids is None else as_token_bytes(*ids)) for doc_id, ids in pairs
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, ids binary").withColumn(
        "dotted.name", lit(1)
    )


def get_sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, limit):
    bins, free_spaces = OpenBins(12, limit), []
    for length in lengths:
        free = min((space for space in free_spaces if space >= length), default=12)
        if free < 12:
            free_spaces.remove(free)
        elif length < 12 and len(free_spaces) == limit:
            free_spaces.remove(min(free_spaces))
        free_spaces += [free - length] * (free > length)
        assert bins.place(length)[1] == 12 - free
        assert bins.open == len(free_spaces) <= limit


def test_closes_fullest_bin_first():
    bins = OpenBins(10, limit=2)
    assert [bins.place(length) for length in (8, 6, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


def test_splits_ten_million_token_document_in_linear_time(spark):
    ids = repeat(concat(col("id").cast("string"), lit("abc")), 10_000_000).cast(
        "binary"
    )
    pieces_df = split_into_pieces(
        materialize(spark.range(1).select(ids.alias("ids")), "long"), 100
    )
    summary_df = pieces_df.groupBy("length", "ids").agg(count("*"), F.max("start"))
    assert_rows_equal(summary_df, [(100, b"0abc" * 100, 10**5, 9_999_900)])


def test_splits_only_documents_exceeding_capacity(spark):
    documents_df = make_tokenized_df(
        spark,
        [(1, [1, 2, 3]), (2, [1, 2, 3, 4]), (None, list(range(6))), (4, []), (5, None)],
    )
    pieces_df = split_into_pieces(with_conflicting_columns(documents_df), 3).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    first_pieces = [
        (1, 0, 0, 3, [1, 2, 3]),
        (2, 0, 0, 3, [1, 2, 3]),
        (None, 0, 0, 3, [0, 1, 2]),
    ]
    overflow_pieces = [(2, 1, 3, 1, [4]), (None, 1, 3, 3, [3, 4, 5])]
    assert_rows_equal(
        pieces_df,
        [
            (*metadata, as_token_bytes(*ids))
            for *metadata, ids in first_pieces + overflow_pieces
        ],
    )


def test_sequences_contain_each_piece_at_its_offset_with_duplicate_rows(
    spark, many_tasks
):
    pairs = [(n, list(range(n, n + n * 7 % 41))) for n in range(200)] + [
        (None, [9, 9]),
        (7, [5]),
    ] * 40
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_tokenized_df(spark, pairs)), 16
    )
    packed_df = pack_pieces(pieces_df, 16, open_bins=4, pieces_per_stream=100)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 16 and sum(lengths) == sum(len(ids) for _, ids in pairs)
    sequences = {
        sequence_id: (ids, offsets)
        for sequence_id, ids, offsets in collect_rows(assemble_sequences(packed_df))
    }
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert (
            sequences[sequence_id][0][4 * offset :].startswith(ids)
            and offset in sequences[sequence_id][1]
        )
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), 16, open_bins=4, pieces_per_stream=100),
        packed_df,
    )


def count_sequences_per_stream(packed_df) -> list[int]:
    return collect_column(
        packed_df.groupBy(shiftright("sequence_id", 36)).count(), "count"
    )


def test_hot_key_pieces_are_distributed_across_all_streams(spark, many_tasks):
    pairs = [(n, [n] * (1 + n % 16)) for n in range(2000)] + [(None, [9] * 9)] * 1000
    pieces_df = split_into_pieces(make_tokenized_df(spark, pairs), 16)
    packed_df = materialize(pack_pieces(pieces_df, 16, pieces_per_stream=300), "packed")
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces_df)
    assert max(get_sequence_lengths(packed_df)) <= 16
    assert (
        len(sizes := count_sequences_per_stream(packed_df)) == 10 and max(sizes) < 400
    )


def test_documents_with_same_id_are_balanced_across_streams(spark):
    duplicates_df = spark.range(90_000).select(
        lit(7).alias("doc_id"), lit("same").alias("text")
    )
    sizes = count_sequences_per_stream(queries.pack_documents(duplicates_df))
    assert sum(sizes) == 90_000 and max(sizes) < 32_768


def test_packing_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(split_into_pieces(make_tokenized_df(spark, []), 4), 4).isEmpty()
    with pytest.raises(PythonException, match="does not fit"):
        pack_pieces(
            split_into_pieces(make_tokenized_df(spark, [(1, [1] * 8)]), 8), 4
        ).collect()


def test_packs_sample_documents_losslessly_and_efficiently(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)),
                )
            )
    packed_df = queries.packed_pieces(spark, data_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.02 * math.ceil(
        sum(lengths) / 2048
    )
