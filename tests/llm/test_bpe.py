import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sluicework.llm import queries
from sluicework.llm.bpe import BpeCodec
from sluicework.llm.bpe_rules import MergeRules, WordSplitter, read_tokenizer
from sluicework.llm.characters import build_all_characters
from sluicework.llm.lexicon import Lexicon, compile_lexicon
from sluicework.operators.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, rows, with_conflicting_columns
from tests.support import assert_rows_equal, collect_column, collect_rows


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def split_and_merge(path):
    splitter = WordSplitter()
    rules = MergeRules(read_tokenizer(path)["model"])

    def encode(text):
        words = splitter.split([text])
        return rules.merge(words.distinct).take(words.codes).flatten().to_pylist()

    return encode


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def build_lexicon(directory, entries):
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


@pytest.mark.parametrize("lexicon_words", [0, 20, 100_000])
def test_edge_case_texts_match_reference_tokenizer_for_any_lexicon_size(
    spark, path, library, lexicon_words
):
    corpus = with_conflicting_columns(
        rows(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")])
    )
    codec = BpeCodec(path, corpus, lexicon_words=lexicon_words)
    results = collect_rows(
        corpus.select("text", codec.encode("text"), codec.round_trip("text"))
    )
    assert len(results) == len(EDGE_CASE_TEXTS) + 2
    for text, ids, round_trip in results:
        assert ids == round_trip["ids"] == expected_ids(library, text)
        assert round_trip["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_codec_handles_empty_corpus_invalid_ids_and_invalid_utf8(spark, path, library):
    codec = BpeCodec(path, documents(spark, []))
    assert documents(spark, []).select(codec.encode("text")).isEmpty()
    ids_df = create_small_dataframe(
        spark, [([320, None, -1, 10**6, 49407],), (None,), ([],)], "ids array<bigint>"
    )
    decoded = collect_column(ids_df.select(codec.decode("ids").alias("text")), "text")
    assert decoded == [library.decode([320, 49407], skip_special_tokens=False), "", ""]
    # Synthetic input containing invalid UTF-8.
    encoded_df = spark.range(1).select(codec.encode(lit(b"a\xffb").cast("string")))
    assert collect_rows(encoded_df) == [(expected_ids(library, "a\ufffdb"),)]


def test_unicode_classification_and_casing_match_reference_tokenizer(
    split_and_merge, library
):
    characters = build_all_characters()[:0x20000]
    for start in range(0, len(characters), 4096):
        text = " ".join(
            f"a{character}b" for character in characters[start : start + 4096]
        )
        assert split_and_merge(text) == expected_ids(library, text)


@settings(max_examples=300, deadline=None)
@given(st.text("'stremvld aA1.\nΣİ\u0301é") | st.text())
def test_random_texts_match_reference_tokenizer(split_and_merge, library, text):
    assert split_and_merge(text) == expected_ids(library, text)


def test_words_above_and_below_grid_limit_match_reference_tokenizer(
    split_and_merge, library
):
    rng = random.Random(1)
    text = " ".join(
        "".join(rng.choices("aaehinst", k=length))
        for length in range(1, 130)
        for _ in range(5)
    )
    assert split_and_merge(text) == expected_ids(library, text)


def test_lexicon_lookup_matches_exactly_the_compiled_words(tmp_path):
    rng = random.Random(2)
    words = [
        bytes(rng.choices(b"ab\x00\x40\xff", k=rng.randint(1, 6))) for _ in range(3000)
    ]
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[:1000]
    }
    in_lexicon, ids = build_lexicon(tmp_path, entries).look_up(pa.array(words))
    assert in_lexicon.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [list(entries[word]) for word in words if word in entries]


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 3, b"ing": 4}
    entries = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    # The initial state, one shared state per stem letter, one each after "e", "i" and "in", and the final state.
    assert build_lexicon(tmp_path, entries).state_count == 1 + 4 + 3 + 1


def test_unsupported_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="word ends"):
        read_tokenizer(queries.tokenizer_path("byte_bpe_50k.json"))


def test_sample_document_digests_match_reference_tokenizer(spark, data_dir, library):
    expected = []
    for doc_id, text in collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = expected_ids(library, text)
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_rows_equal(queries.bpe_round_trips(spark, data_dir), expected)
