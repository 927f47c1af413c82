"""Bounded row selection: stratified samples for training classifiers, and the most frequent keys in a corpus."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, log2, xxhash64

from sluicework.llm.batches import text_or_empty
from sluicework.operators.frames import create_small_dataframe
from sluicework.operators.numbering import number_rows
from sluicework.storage import materialize

MAX_LABELS = 1000

_BANDS_PER_DOUBLING = 256


def lot(key_col: str) -> Column:
    """Hash a key to a deterministic pseudorandom number between 0 and 1."""
    return xxhash64(key_col) / 2.0**64 + 0.5


def get_most_frequent(
    counts: DataFrame, key_col: str, count_col: str, limit: int
) -> pa.Table:
    """Return the top ``limit`` rows of a materialized table by positive ``count_col``, breaking ties by key hash.

    A plain sort and limit would send ``limit`` rows from every partition to one task, so a bounded-size histogram is
    used to prefilter the candidate rows.
    """
    score = col(count_col) + lot(key_col)
    band = floor(log2(score) * _BANDS_PER_DOUBLING)
    histogram = dict(sorted(counts.groupBy(band).count().collect(), reverse=True))
    cutoff = next(
        (
            band_id
            for band_id, total in zip(
                histogram, accumulate(histogram.values()), strict=True
            )
            if total >= limit
        ),
        0,
    )
    return (
        counts.filter(band >= cutoff)
        .orderBy(score.desc(), key_col)
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def sample_per_label(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Sample at most ``per_label`` texts per label by id hash, so the result is independent of partitioning.

    ``documents`` has the columns ``id`` and ``text``, and ``labels`` has ``id`` and ``label``. The result has
    ``label``, ``text``, the text's one-based ``rank`` within its label, and the ``population`` of that label. Null ids,
    null labels and labels without a document are dropped. Duplicate ids count once, with their maximum label and text.
    """
    labels = labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    labels = labels.join(documents.select("id").distinct(), "id")
    counts = labels.groupBy("label").agg(count("*").alias("population"))
    populations = counts.limit(MAX_LABELS + 1).collect()
    if len(populations) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")

    # Downsample first, so only about twice each label's quota needs to be sorted.
    labels = labels.join(
        broadcast(
            create_small_dataframe(labels.sparkSession, populations, counts.schema)
        ),
        "label",
    )
    candidates = labels.filter(lot("id") * col("population") <= 2 * per_label + 50)
    numbered_df = number_rows(
        materialize(candidates, "thinned"), ["label", lot("id"), "id"], "place"
    )
    starts = numbered_df.groupBy("label").agg(F.min("place").alias("start"))
    ranked_df = numbered_df.join(broadcast(starts), "label").withColumn(
        "rank", col("place") - col("start") + 1
    )
    sampled_df = documents.join(
        broadcast(ranked_df.filter(col("rank") <= per_label)), "id"
    )
    return sampled_df.groupBy("label", "rank", "population").agg(
        F.max(text_or_empty("text")).alias("text")
    )
