import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sluicework.llm import queries
from sluicework.llm.token_counts import PieceModel, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, rows, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


def expected_token_counts(tokenizer, pairs):
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in pairs
    ]


@pytest.mark.parametrize("broadcast_pre_tokens", [0, 10, 100_000])
def test_counts_edge_cases_with_and_without_broadcast(
    spark, many_tasks, path, library, broadcast_pre_tokens
):
    pairs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "an id used again"),
        *[(None, "no id at all"), (None, None), (5, "x")] * 9,
    ]
    corpus_df = with_conflicting_columns(rows(spark, pairs))
    assert_rows_equal(
        count_tokens(corpus_df, path, broadcast_pre_tokens=broadcast_pre_tokens),
        expected_token_counts(library, pairs),
    )


def test_empty_corpus_returns_no_counts(spark, path):
    counts_df = count_tokens(documents(spark, []), path)
    assert counts_df.isEmpty() and counts_df.columns == [
        "doc_id",
        "n_bytes",
        "n_tokens",
    ]


@settings(max_examples=500, deadline=None)
@given(st.text("the ▁\r\n;)1.é”中") | st.text())
def test_pre_token_piece_counts_sum_to_text_token_count(model, library, text):
    pre_token_counts = pa.record_batch(
        model.count_pre_tokens(pa.record_batch({"text": [text]}))
    )
    assert model.count_pieces(pre_token_counts)["pieces"] @ pre_token_counts[
        "occurrences"
    ].to_numpy() == len(library.encode(text))


def test_pre_tokenization_splits_words_punctuation_and_digits(model):
    pre_tokens = model.pre_tokens(pa.array(["One two, two\n12"]))
    assert pre_tokens.distinct.take(pre_tokens.codes).to_pylist() == [
        b" One",
        b" two",
        b",",
        b" two",
        b"\n",
        b"1",
        b"2",
    ]


def test_sample_document_counts_match_sentencepiece(spark, data_dir, library):
    texts = collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert_rows_equal(
        queries.token_counts(spark, data_dir),
        [(*row, row[2] > 4096) for row in expected_token_counts(library, texts)],
    )
