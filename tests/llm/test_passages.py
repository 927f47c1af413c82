"""Test that splitting long texts into passages for processing does not change the results."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicework.llm import batches, queries, simhash
from sluicework.llm.bpe import BpeCodec
from sluicework.llm.language_id import CharacterProfiles
from sluicework.llm.toxicity import WordFeatures
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

PROFILES = CharacterProfiles()
FEATURES = WordFeatures()


def extract_features(text: str, shingle_words: int) -> tuple:
    shingles = [
        shingle
        for batch in simhash._iter_shingle_batches(text.encode(), shingle_words)
        for shingle in batch
    ]
    word_hashes = [hashes.tolist() for _, hashes in FEATURES.hashes(pa.array([text]))]
    return shingles, word_hashes, PROFILES.matrix(pa.array([text])).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.text("aB'Σİ日\u0301.1   \n\t\u00a0", max_size=40),
    st.integers(1, 9),
    st.integers(1, 4),
)
def test_features_are_independent_of_passage_boundaries(
    text, passage_bytes, shingle_words
):
    expected = extract_features(text, shingle_words)
    with patch.object(batches, "PASSAGE_BYTES", passage_bytes):
        assert b"".join(batches.passages(text.encode())) == text.encode()
        assert extract_features(text, shingle_words) == expected


def test_passage_ends_at_first_whitespace_after_target_size():
    with patch.object(batches, "PASSAGE_BYTES", 4):
        assert list(batches.passages(b"a b cdefg\nh")) == [b"a b cdefg", b"\nh"]
        assert list(batches.passages(b"")) == [b""]


def test_multi_passage_token_ids_match_reference_tokenizer(spark):
    edge_cases = [text for text in EDGE_CASE_TEXTS if text and len(text) < 100]
    text = " ".join(np.random.default_rng(3).choice(edge_cases, 60_000))
    assert len(list(batches.passages(text.encode()))) > 3
    path = queries.tokenizer_path(queries.WORD_TOKENIZER)
    corpus_df = documents(spark, [text])
    ids = (
        corpus_df.select(BpeCodec(path, corpus_df).encode("text"))
        .toArrow()[0][0]
        .as_py()
    )
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
