"""Queries that run the corpus operators on full tables with default settings. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from sluicework.llm import packing
from sluicework.llm.bpe import BpeCodec
from sluicework.llm.embedding_dedup import group_similar_vectors
from sluicework.llm.language_id import fit_languages
from sluicework.llm.line_dedup import remove_repeated_lines
from sluicework.llm.simhash import group_near_duplicates
from sluicework.llm.token_counts import count_tokens
from sluicework.llm.toxicity import THRESHOLD, fit_toxicity
from sluicework.llm.url_filter import apply_url_rules
from sluicework.operators.frames import create_small_dataframe
from sluicework.sources.tables import get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKEN_LIMIT = 4096
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to environment variable ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group, linking same-label vectors with cosine similarity of at least 0.98."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), crc32("ids").alias("ids_crc32")
    )


def pack_documents(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences. ``extra_cols`` can reference each piece's ``ids``."""
    codec = BpeCodec(tokenizer_path(WORD_TOKENIZER), documents)
    ids = concat(
        codec.encode_to_bytes("text"), lit(packing.as_token_bytes(END_OF_DOCUMENT))
    )
    pieces = packing.split_into_pieces(
        documents.select("doc_id", ids.alias("ids")), SEQUENCE_TOKENS
    )
    pieces = pieces.select("doc_id", "piece", "start", "length", *extra_cols)
    row_count, max_rows_per_id = (
        documents.groupBy("doc_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    is_skewed = max_rows_per_id > packing.PIECES_PER_STREAM
    expected_pieces = (
        None if is_skewed else row_count + codec.corpus_words // SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, expected_pieces=expected_pieces)


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    codec = BpeCodec(tokenizer_path(WORD_TOKENIZER), documents)
    return documents.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = fit_languages(documents.filter(~held_out)).identify(documents)
    lang = col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), lang, "language.score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page. Pages that match no rule are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 4096 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(PIECE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate three-line passages, plus counts of removed lines and spans."""
    deduped_df = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    num_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.last - span.first + 1,
    )
    return deduped_df.select(
        "doc_id",
        "text",
        num_removed.alias("removed_lines"),
        size("removed_spans").alias("passages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and group, linking documents within a Hamming distance of 4."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
