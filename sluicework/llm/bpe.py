"""Byte-pair encoding and decoding that matches the output of the tokenizers library.

A small set of words makes up most of a corpus. Spark counts all words, the most frequent are encoded once and cached in
a :mod:`lexicon <sluicework.llm.lexicon>`, and tasks apply BPE merges only on a cache miss. The lexicon saves time but
never changes token ids, so a codec works on any text, not just the corpus it was built from.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from sluicework.llm.batches import (
    TOKEN_DTYPE,
    as_bytes,
    as_strings,
    map_passages,
    make_chunked_udf,
    to_binary_array,
    map_chunks,
    to_list_array,
    lengths_to_offsets,
    iter_passage_chunks,
    unnest,
    text_or_empty,
)
from sluicework.llm.bpe_rules import MergeRules, WordSplitter, read_tokenizer
from sluicework.llm.lexicon import Lexicon, compile_lexicon
from sluicework.llm.sampling import get_most_frequent
from sluicework.storage import distribute_file, materialize

MAX_LEXICON_WORDS = 200_000
MAX_LEXICON_WORD_LENGTH = 48


class BpeCodec:
    """Column functions that convert between text and token ids. They operate row by row and preserve duplicates.

    ``tokenizer_path`` points to a tokenizers library file on the submitting machine. The lexicon holds the
    ``lexicon_words`` most frequent words in ``corpus`` of at most ``MAX_LEXICON_WORD_LENGTH`` bytes, with ties broken
    pseudo-randomly. These two limits bound the data collected to the driver. An empty corpus gives an empty lexicon.
    """

    def __init__(
        self,
        tokenizer_path: str,
        corpus: DataFrame,
        text: str = "text",
        lexicon_words: int = MAX_LEXICON_WORDS,
    ):
        self._tokenizer = tokenizer = _Tokenizer(tokenizer_path)
        counts = map_chunks(
            corpus.select(text_or_empty(text)),
            tokenizer.count_words,
            "word binary, occurrences bigint",
        )
        counts = counts.filter(length("word") <= MAX_LEXICON_WORD_LENGTH)
        totals = materialize(
            counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences")),
            "words",
        )
        self.corpus_words: int = totals.agg(zeroifnull(F.sum("occurrences"))).first()[0]
        top_words = get_most_frequent(totals, "word", "occurrences", lexicon_words)[
            "word"
        ].combine_chunks()
        entries = dict(
            zip(
                as_bytes(top_words),
                map(tuple, tokenizer.rules.merge(top_words).to_pylist()),
                strict=True,
            )
        )
        self._lexicon_name = distribute_file(
            corpus.sparkSession, compile_lexicon(entries), "lexicon"
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null, empty or whitespace-only text produces an empty array.

        No special tokens are added, but any that appear literally in the text are mapped to their ids.
        """
        return make_chunked_udf(
            partial(self._tokenizer.encode, self._lexicon_name), "array<int>"
        )(text_or_empty(text))

    def encode_to_bytes(self, text: Column | str) -> Column:
        """Like :meth:`encode`, but serialize the ids as little-endian uint32 for :mod:`~sluicework.llm.packing`."""
        func = partial(self._tokenizer.encode_to_bytes, self._lexicon_name)
        return make_chunked_udf(func, "binary")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, including special tokens. Null and unknown ids are skipped."""
        return make_chunked_udf(self._tokenizer.decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
        func = partial(self._tokenizer.round_trip, self._lexicon_name)
        return make_chunked_udf(func, "struct<ids: array<int>, decoded: string>")(
            text_or_empty(text)
        )


class _Tokenizer:
    """The executor-side implementation of the codec."""

    def __init__(self, path: str):
        config = read_tokenizer(path)
        self.rules = MergeRules(config["model"])
        self._splitter = WordSplitter()
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (
                config["model"]["vocab"] | self._special_ids
            ).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def count_words(self, chunk: pa.RecordBatch) -> dict:
        distinct_words, occurrences = [], []
        for texts in iter_passage_chunks(chunk.column(0)):
            segments = [
                part
                for text in as_strings(texts)
                for part in self._special.split(text)[::2]
            ]
            words = self._splitter.split(segments)
            distinct_words.append(words.distinct)
            occurrences.append(words.occurrences())
        return {
            "word": pa.concat_arrays(distinct_words),
            "occurrences": np.concatenate(occurrences),
        }

    def encode(self, lexicon_name: str, texts: pa.Array) -> pa.ListArray:
        return map_passages(
            partial(self._encode, Lexicon(SparkFiles.get(lexicon_name))), texts
        )

    def _encode(self, lexicon: Lexicon, texts: pa.Array) -> pa.ListArray:
        # Splitting puts plain text segments at even indices and special tokens at odd indices.
        split_texts = [self._special.split(text) for text in as_strings(texts)]
        words = self._splitter.split(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        word_token_ids = self._encode_words(lexicon, words.distinct)
        ids, word_offsets = unnest(word_token_ids.take(words.codes))
        segment_offsets = word_offsets[words.offsets]

        first_segments = lengths_to_offsets([len(parts[::2]) for parts in split_texts])
        special_ids = [
            self._special_ids[token] for parts in split_texts for token in parts[1::2]
        ]
        ids = np.insert(ids, np.delete(segment_offsets, first_segments), special_ids)
        return to_list_array(
            ids,
            segment_offsets[first_segments]
            + lengths_to_offsets([len(parts[1::2]) for parts in split_texts]),
        )

    def encode_to_bytes(self, lexicon_name: str, texts: pa.Array) -> pa.BinaryArray:
        ids, offsets = unnest(self.encode(lexicon_name, texts))
        return to_binary_array(
            ids.astype(TOKEN_DTYPE).view(np.uint8), offsets[:-1] * TOKEN_DTYPE.itemsize
        )

    def _encode_words(self, lexicon: Lexicon, words: pa.BinaryArray) -> pa.ListArray:
        is_cached, cached_ids = lexicon.look_up(words)
        combined_ids = pa.concat_arrays(
            [cached_ids, self.rules.merge(words.filter(~is_cached))]
        )
        return combined_ids.take(
            np.where(
                is_cached, is_cached.cumsum(), len(cached_ids) + (~is_cached).cumsum()
            )
            - 1
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = unnest(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        in_vocab[in_vocab] = self._tokens.is_valid().to_numpy(zero_copy_only=False)[
            ids[in_vocab].astype(np.int32)
        ]
        tokens = self._tokens.take(ids[in_vocab].astype(np.int32))
        return pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(in_vocab)[offsets]), " "
        )

    def round_trip(self, lexicon_name: str, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(lexicon_name, texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])
