"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. ``sf_dir`` is the directory containing the ``documents`` and ``labels`` Parquet tables.

Every stage processes text without truncation and returns an empty table for empty input. All columns are nullable.
Extra columns, regardless of name, do not affect results and pass through all stages but the last unchanged.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from sluicework.llm import simhash, toxicity
from sluicework.llm.language_id import fit_languages
from sluicework.llm.line_dedup import remove_repeated_lines
from sluicework.llm.queries import pack_documents, read_corpus_table
from sluicework.session import get_spark
from sluicework.storage import materialize, make_unique_name

# Only text near the decision boundary between two language families or two languages scores below this.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no identifiable language. Without ``lang`` labels, only check for letters.

    Null and empty texts have no letters. Rows with a null id or ``lang`` are excluded from training but still scored.
    Duplicate rows get the same result, and a score of exactly ``MIN_LANGUAGE_SCORE`` passes.
    """
    model = fit_languages(docs)
    language_col = make_unique_name("language")
    if not model.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        model.identify(docs, output=language_col)
        .filter(col(language_col).score >= MIN_LANGUAGE_SCORE)
        .drop(language_col)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If no document is labelled toxic, all are kept.

    Null and empty texts score as text with no informative words. Rows with a null id are excluded from training but
    still scored. Duplicate rows get the same result, and documents scoring exactly the threshold are dropped.
    """
    model = toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    score_col = make_unique_name("score")
    return (
        model.score(docs, output=score_col)
        .filter(col(score_col) < toxicity.THRESHOLD)
        .drop(score_col)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and recompute ``n_chars``. Drop a document if this leaves only whitespace.

    The occurrence with the smallest id is kept, with null ids sorted last. Null, empty and short texts are unchanged.
    Rows with the same id and text are treated as one document and all get the same result.
    """
    spans_col = make_unique_name("spans")
    cleaned_df = remove_repeated_lines(docs, output=spans_col)
    is_unchanged = size(spans_col) == 0
    recounted_df = cleaned_df.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return recounted_df.filter(is_unchanged | col("text").rlike(r"\S")).drop(spans_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null ids sort last, and ties on id are broken by text hash. Exact duplicate rows are reduced to one. Null, empty
    and blank texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of ``ids`` a sequence and offset.

    Null or empty text becomes a single end token, and long text is split into chunks. Every row is assigned its own
    positions, even if it is a duplicate or has a null id.
    """
    return pack_documents(docs, crc32("ids").alias("ids_crc32"), "ids")


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, tokenize and pack documents."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_spark("corpus pipeline"), arguments.tables).write.parquet(arguments.output)
