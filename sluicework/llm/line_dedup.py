"""Removing passages of three lines that have occurred before anywhere in the corpus, in built-in functions only.

Only hashes are shuffled to find the repeats, and a window's first occurrence is a minimum that each task reduces
before the shuffle, so a passage that most documents share is never gathered in one place. A Bloom filter of the
documents that lose lines then spares the texts of the others a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sluicework.llm.bloom import BlockedBloomFilter
from sluicework.llm.documents import document_key
from sluicework.operators.frames import with_column_evaluated_once, union_by_name
from sluicework.operators.skew import join_lookup
from sluicework.storage import materialize, make_unique_name

WINDOW_LINES = 3

_SPANS_TYPE = "array<struct<first: int, last: int>>"


def remove_repeated_lines(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window_lines: int = WINDOW_LINES,
    output: str = "removed_spans",
) -> DataFrame:
    """Every row, with the lines removed from ``text`` that a later occurrence of some window covers.

    A window is ``window_lines`` consecutive lines, not counting blank ones, compared without the spaces, tabs and
    carriage returns around them. Occurrences are ordered by ``doc_id`` and then by line, so a document can also repeat
    itself. The added column ``output`` lists the merged ranges ``first`` to ``last`` of removed lines, counted from 0.

    A text that loses nothing is returned unchanged, as null and short texts always are; one that loses everything is
    empty. Null ids come last, and different texts under one id are ordered by their hash. Rows that repeat both id and
    text are one document and get the same result.
    """
    windows = materialize(
        _hash_line_windows(documents, doc_id, text, window_lines), "windows"
    )
    place = struct("document", "first")
    repeated = windows.groupBy("window").agg(
        F.min(place).alias("earliest"), F.count("*").alias("occurrences")
    )
    later = join_lookup(windows, repeated.filter("occurrences > 1"), "window").filter(
        place != col("earliest")
    )

    key, spans, lines = (
        make_unique_name(label) for label in ("document", "spans", "lines")
    )
    covered = later.groupBy("document").agg(
        sort_array(collect_set(struct("first", "last"))).alias("covered")
    )
    removals = covered.select(
        col("document").alias(key), _merged(col("covered")).alias(spans)
    )
    removals = materialize(removals, "removals")
    keyed = documents.withColumn(key, document_key(doc_id, text))
    affected = BlockedBloomFilter(removals.select(key), removals.count())
    # Lists of spans compress so well that their size on disk says little about that of a broadcast.
    suspects = affected.possible_hits(keyed, [key]).join(
        removals.hint("merge"), key, "left"
    )
    marked = union_by_name([affected.sure_misses(keyed, [key]), suspects])

    loses_lines = col(spans).isNotNull()
    results = {
        text: when(loses_lines, _remove_spans(col(lines), col(spans))).otherwise(
            col(text)
        ),
        output: coalesce(spans, array().cast(_SPANS_TYPE)),
    }
    split = marked.withColumn(lines, when(loses_lines, F.split(text, "\n")))
    return split.withColumns(results).drop(key, spans, lines)


def _hash_line_windows(
    documents: DataFrame, doc_id: str, text: str, size: int
) -> DataFrame:
    """One row per window: its 128-bit hash, its document, and the numbers of its ``first`` and ``last`` line."""

    def hashed(line: Column, number: Column) -> Column:
        return struct(
            xxhash64(btrim(line, lit(" \t\r"))).alias("hash"), number.alias("number")
        )

    filled = F.filter(
        transform(F.split("text", "\n"), hashed),
        lambda line: line.hash != xxhash64(lit("")),
    )
    texts = documents.select(
        document_key(doc_id, text).alias("document"), col(text).alias("text")
    )
    count = greatest(F.size("lines") - size + 1, lit(0))
    shifted = arrays_zip(
        *(
            F.slice("lines", place + 1, count).alias(f"line{place}")
            for place in range(size)
        )
    )
    hashes = [f"line{place}.hash" for place in range(size)]
    return (
        with_column_evaluated_once(texts, "lines", filled)
        .select("document", inline(shifted))
        .select(
            struct(
                xxhash64(*hashes).alias("high"), xxhash64(lit(1), *hashes).alias("low")
            ).alias("window"),
            "document",
            col("line0.number").alias("first"),
            col(f"line{size - 1}.number").alias("last"),
        )
    )


def _merged(spans: Column) -> Column:
    """Join the sorted spans that overlap or touch. None lies inside another, as all are windows of one text."""
    opening = F.filter(
        spans, lambda span, at: (at == 0) | (span.first > get(spans, at - 1).last + 1)
    )
    closing = F.filter(
        spans, lambda span, at: nvl(get(spans, at + 1).first > span.last + 1, lit(True))
    )
    return zip_with(
        opening, closing, lambda start, end: struct(start.first, end.last)
    ).cast(_SPANS_TYPE)


def _remove_spans(lines: Column, spans: Column) -> Column:
    """The text of the lines before, between and after the spans."""
    starts = array_prepend(transform(spans, lambda span: span.last + 1), 0)
    ends = array_append(spans.first, F.size(lines))
    kept = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(kept), "\n")
