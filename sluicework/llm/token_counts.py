"""Count SentencePiece tokens per document without materializing a document's token ids.

A piece cannot span two bytes that are never adjacent in the vocabulary. Splitting a text at every such boundary yields
pre-tokens, mostly words, whose token counts sum exactly to that of the text. Each distinct pre-token in the corpus is
tokenized once, and its token count is joined to its per-document frequency.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from sluicework.llm.batches import (
    as_bytes,
    as_strings,
    to_binary_array,
    map_chunks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    text_or_empty,
)
from sluicework.llm.characters import Words
from sluicework.llm.sampling import get_most_frequent
from sluicework.storage import materialize

MAX_BROADCAST_PRE_TOKENS = 400_000
MAX_BROADCAST_PRE_TOKEN_LENGTH = 48

_SPACE_MARK = "▁"
# Appending these protobuf fields to a model disables its normalizer: no character map, leading space or trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class PieceModel:
    """SentencePiece wrapper that splits texts into pre-tokens and counts the pieces in each."""

    def __init__(self, path: str):
        model_proto = Path(path).read_bytes()
        self._for_texts = SentencePieceProcessor(model_proto=model_proto)
        self._for_pre_tokens = SentencePieceProcessor(
            model_proto=model_proto + _IDENTITY_NORMALIZER_SPEC
        )
        piece_ids = range(self._for_texts.get_piece_size())
        if not any(map(self._for_texts.is_byte, piece_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so a run of unknown characters could not be cut"
            )
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece_id in piece_ids:
            if not (
                self._for_texts.is_byte(piece_id)
                or self._for_texts.is_control(piece_id)
            ):
                piece = np.frombuffer(
                    _encode_normalized_text(self._for_texts.id_to_piece(piece_id)),
                    np.uint8,
                )
                self._separable[piece[:-1], piece[1:]] = False

    def pre_tokens(self, texts: pa.Array) -> Words:
        normalized = [
            _encode_normalized_text(self._for_texts.normalize(text))
            for text in as_strings(texts)
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        start_offsets = np.flatnonzero(is_boundary[:-1])
        return Words.of(
            to_binary_array(data, start_offsets),
            np.searchsorted(start_offsets, offsets),
        )

    def count_pre_tokens(self, chunk: pa.RecordBatch) -> dict:
        pre_tokens = self.pre_tokens(chunk["text"])
        return {
            "pre_token": pre_tokens.distinct,
            "occurrences": pre_tokens.occurrences(),
        }

    def count_pieces(self, chunk: pa.RecordBatch) -> dict:
        encoded = self._for_pre_tokens.encode(
            as_strings(chunk["pre_token"]), num_threads=1
        )
        piece_counts = np.fromiter(map(len, encoded), np.int64)
        return {
            "pre_token": chunk["pre_token"],
            "occurrences": chunk["occurrences"],
            "pieces": piece_counts,
        }


def _encode_normalized_text(text: str) -> bytes:
    """Encode normalized text as UTF-8, replacing the whitespace marker with a plain space.

    The marker is replaced because its three bytes also occur in other characters.
    """
    return text.replace(_SPACE_MARK, " ").encode()


def count_tokens(
    documents: DataFrame,
    model_path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    broadcast_pre_tokens: int = MAX_BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS and EOS) of each row.

    ``model_path`` is the driver-local path of a SentencePiece model with byte fallback. Null and empty texts count as
    0. Null ids, duplicate ids and duplicate rows are allowed: each input row produces one output row.

    The ``broadcast_pre_tokens`` most frequent short pre-tokens are broadcast and looked up map-side, so hot keys are
    never shuffled. The rest use a shuffle join. This setting does not affect results.
    """
    model = PieceModel(model_path)
    texts = documents.select(col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    chunk_counts = map_chunks(
        texts.select("text"),
        model.count_pre_tokens,
        "pre_token binary, occurrences bigint",
    )
    corpus_counts = chunk_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    piece_counts = map_chunks(
        corpus_counts,
        model.count_pieces,
        "pre_token binary, occurrences bigint, pieces bigint",
    )
    piece_counts = materialize(piece_counts, "pre_tokens")

    short_pre_tokens = piece_counts.filter(
        length("pre_token") <= MAX_BROADCAST_PRE_TOKEN_LENGTH
    )
    hot_pre_tokens = get_most_frequent(
        short_pre_tokens, "pre_token", "occurrences", broadcast_pre_tokens
    ).drop_columns("occurrences")
    hot_pre_tokens = documents.sparkSession.sparkContext.broadcast(hot_pre_tokens)

    # (id, variant) uniquely identifies a row, except for duplicates within the same partition.
    keyed_texts = texts.withColumn("variant", xxhash64("text", spark_partition_id()))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, variant bigint, n_bytes bigint, "
    partial_counts = map_chunks(
        keyed_texts,
        partial(_compute_partial_counts, model, hot_pre_tokens),
        schema + "pre_token binary, frequency bigint",
    )
    # Subtotal rows have a null pre-token. Give them a salted key that can never match to avoid null-key skew.
    join_key = coalesce(
        "pre_token", concat(lit(b"\xff"), col("variant").cast("string").cast("binary"))
    )
    joined = partial_counts.withColumn("pre_token", join_key).join(
        piece_counts.drop("occurrences"), "pre_token", "left"
    )
    totals = joined.groupBy("id", "variant").agg(
        F.max("n_bytes").alias("n_bytes"),
        count("n_bytes").alias("copies"),
        F.sum(col("frequency") * coalesce("pieces", lit(1))).alias("tokens"),
    )
    per_row_counts = totals.withColumn(
        "n_tokens", explode(expr("array_repeat(tokens div copies, int(copies))"))
    )
    return per_row_counts.select(col("id").alias(doc_id), "n_bytes", "n_tokens")


def _compute_partial_counts(
    model: PieceModel, hot_pre_tokens: Broadcast, chunk: pa.RecordBatch
) -> dict:
    """Return one subtotal row per document, plus a frequency row for each of its distinct non-broadcast pre-tokens.

    The subtotal row has the document's size in bytes and the token count of its broadcast pre-tokens.
    """
    pre_tokens = model.pre_tokens(chunk["text"])
    hot_idx = (
        pc.index_in(hot_pre_tokens.value["pre_token"], value_set=pre_tokens.distinct)
        .fill_null(-1)
        .to_numpy()
    )
    piece_counts = np.zeros(len(pre_tokens.distinct), np.int64)
    piece_counts[hot_idx[hot_idx >= 0]] = hot_pre_tokens.value["pieces"].to_numpy()[
        hot_idx >= 0
    ]
    piece_counts = piece_counts[pre_tokens.codes]
    subtotals = np.diff(lengths_to_offsets(piece_counts)[pre_tokens.offsets])

    is_rare = piece_counts == 0
    packed_pairs, frequencies = np.unique(
        offsets_to_parent_indices(pre_tokens.offsets)[is_rare] << 32
        | pre_tokens.codes[is_rare],
        return_counts=True,
    )
    row_idx = np.append(np.arange(len(chunk)), packed_pairs >> 32)
    byte_counts = pa.array(map(len, as_bytes(chunk["text"])), pa.int64())
    return {
        "id": chunk["id"].take(row_idx),
        "variant": chunk["variant"].take(row_idx),
        "n_bytes": pa.concat_arrays(
            [byte_counts, pa.nulls(len(packed_pairs), pa.int64())]
        ),
        "pre_token": pa.concat_arrays(
            [
                pa.nulls(len(chunk), pa.binary()),
                pre_tokens.distinct.take(packed_pairs.astype(np.int32)),
            ]
        ),
        "frequency": np.append(subtotals, frequencies),
    }
