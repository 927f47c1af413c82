"""Score toxicity with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD 2013).
Per-coordinate learning rates let weights for rare toxic terms train as fast as those for common words, and L1
regularization keeps nearly all weights at exactly zero. Binary features are scaled by their log-count ratio (Wang and
Manning, "Baselines and Bigrams", ACL 2012), so that a few discriminative words are not diluted in a long text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from sluicework.llm.batches import (
    as_bytes,
    as_strings,
    map_passages,
    make_chunked_udf,
    map_chunks,
    to_list_array,
    offsets_to_parent_indices,
    unnest,
    text_or_empty,
)
from sluicework.llm.characters import JoinedTexts, character_class, run_starts
from sluicework.llm.sampling import sample_per_label, get_most_frequent
from sluicework.operators.frames import with_column_evaluated_once
from sluicework.storage import checkpoint, materialize

THRESHOLD = 0.5
EXAMPLES_PER_LABEL = 5000
EXAMPLES_PER_SHARD = 2500
MAX_FEATURES = 500_000
MIN_TOXIC_EXAMPLES_PER_FEATURE = 2
# Features use far more memory than the source text, so reduce the default chunk size by this factor.
_CHUNK_SHRINK_FACTOR = 2
# Pseudo-count for smoothing feature counts, split between the labels in proportion to their sample sizes.
_PRIOR_EXAMPLES = 10
# Odd multipliers for combining two word hashes into a bigram or skip-gram hash.
_BIGRAM = 0x2545F4914F6CDD1D
_SKIP_GRAM = 0x5851F42D4C957F2D


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


class WordFeatures:
    """Extracts 64-bit hashes of lowercased unigrams, bigrams and skip-grams with gaps of up to ``skips`` words."""

    def __init__(self, skips: int = 2):
        self.skips = skips
        self._in_word = character_class(r"[\p{L}\p{M}\p{N}]")

    def hashes(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash of every occurrence, for unigrams and then word pairs at each distance."""
        word_hashes, offsets = unnest(map_passages(self._word_hashes, texts))
        text_idx = offsets_to_parent_indices(offsets)
        yield text_idx, word_hashes
        for distance in range(1, self.skips + 2):
            pair_hashes = (
                word_hashes[:-distance] * (_BIGRAM if distance == 1 else _SKIP_GRAM)
                + word_hashes[distance:]
            )
            in_same_text = text_idx[:-distance] == text_idx[distance:]
            yield text_idx[distance:][in_same_text], pair_hashes[in_same_text]

    def _word_hashes(self, texts: pa.Array) -> pa.ListArray:
        joined = JoinedTexts([text.lower() for text in as_strings(texts)])
        is_word_char = self._in_word[joined.points]
        words = joined.words(run_starts(is_word_char), is_word_char)
        hashes = np.fromiter(
            map(xxh64_intdigest, as_bytes(words.distinct)), np.uint64
        ).view(np.int64)
        return to_list_array(hashes[words.codes], words.offsets)

    def present(self, features: pd.Index, texts: pa.Array) -> pa.ListArray:
        """Return the indices into ``features`` of the distinct features present in each text."""
        packed_pairs = []
        for text_idx, hashes in self.hashes(texts):
            feature_idx = features.get_indexer(hashes)
            packed_pairs.append(
                text_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]
            )
        packed_pairs = np.sort(np.concatenate(packed_pairs))
        packed_pairs = packed_pairs[run_starts(packed_pairs)]
        return to_list_array(
            packed_pairs.astype(np.int32),
            np.searchsorted(packed_pairs >> 32, np.arange(len(texts) + 1)),
        )

    def count_texts(self, chunk: pa.RecordBatch) -> dict:
        """Return the document frequency of each feature in a chunk of texts."""
        features = pd.Index(
            np.concatenate([hashes for _, hashes in self.hashes(chunk["text"])])
        ).unique()
        feature_idx, _ = unnest(self.present(features, chunk["text"]))
        return {"feature": features.to_numpy(), "texts": np.bincount(feature_idx)}


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer.

    The per-coordinate state is ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def step(
        self,
        z: np.ndarray,
        n: np.ndarray,
        x: np.ndarray,
        label: bool,
        sample_weight: float,
    ) -> tuple:
        """Return the updated ``(z, n)`` for the active coordinates of one training example."""
        weights = self.weights(z, n)
        gradient = sample_weight * (_sigmoid(weights @ x) - label) * x
        updated_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
            updated_n,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model storing the nonzero weights, their feature hashes and the intercept."""

    extractor: WordFeatures
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, documents: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add each row's toxicity probability without a shuffle. Texts with no words use the intercept alone."""
        extractor = self.extractor
        intercept = self.intercept
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (pd.Index(self.features), self.weights)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            features, weights = broadcast_model.value
            feature_idx, offsets = unnest(extractor.present(features, texts))
            return pa.array(
                _sigmoid(
                    intercept
                    + np.bincount(
                        offsets_to_parent_indices(offsets),
                        weights[feature_idx],
                        len(texts),
                    )
                )
            )

        return with_column_evaluated_once(
            documents,
            output,
            make_chunked_udf(predict_proba, "double", _CHUNK_SHRINK_FACTOR)(
                text_or_empty(text)
            ),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    examples_per_label: int = EXAMPLES_PER_LABEL,
    max_features: int = MAX_FEATURES,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (nonzero) or clean (0).

    Up to ``examples_per_label`` examples per class are drawn with :func:`~sluicework.llm.sampling.sample_per_label`
    and reweighted to the original class proportions. Candidate features are limited to the top ``max_features`` by
    document frequency in toxic examples, with ties broken pseudo-randomly; this bounds the data collected and
    broadcast. If either class is missing, every text gets the same score: the smoothed fraction of toxic examples,
    which is below the threshold when there are no labels.
    """
    texts = documents.select(col(doc_id).alias("id"), col(text).alias("text"))
    binary_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("boolean").alias("label")
    )
    sample = materialize(
        sample_per_label(texts, binary_labels, examples_per_label), "sample"
    )
    class_stats = (
        sample.groupBy("label")
        .agg(F.count("*"), F.max("population") / F.count("*"))
        .collect()
    )
    sample_sizes = {False: 0, True: 0} | {
        is_toxic: count for is_toxic, count, _ in class_stats
    }
    extractor = WordFeatures()
    if len(class_stats) < 2:
        odds = (sample_sizes[True] + 0.5) / (sample_sizes[False] + 1)
        return ToxicityModel(
            extractor, np.empty(0, np.int64), np.empty(0), math.log(odds)
        )
    class_weights = {
        is_toxic: weight / min(row[2] for row in class_stats)
        for is_toxic, _, weight in class_stats
    }

    features, toxic_counts = _select_candidate_features(
        sample.filter("label").select("text"), extractor, max_features
    )
    feature_idx = make_chunked_udf(
        partial(extractor.present, pd.Index(features)),
        "array<int>",
        _CHUNK_SHRINK_FACTOR,
    )("text")
    # Repartition once for all epochs, and before feature extraction, since each word expands into several features.
    shard_count = math.ceil(sum(sample_sizes.values()) / EXAMPLES_PER_SHARD)
    sharded_sample = sample.repartitionById(
        shard_count, (col("rank") % shard_count).cast("int")
    )
    examples = checkpoint(
        sharded_sample.select("label", "rank", feature_idx.alias("places"))
    )
    # Append the intercept as a constant feature present in every example.
    feature_values = np.append(
        _log_count_ratios(examples, toxic_counts, sample_sizes), 1.0
    )
    weights = (
        ftrl.weights(
            *_train(examples, feature_values, shard_count, class_weights, ftrl)
        )
        * feature_values
    )
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        extractor, features[nonzero_idx], weights[nonzero_idx], float(weights[-1])
    )


def _select_candidate_features(
    toxic_texts: DataFrame, extractor: WordFeatures, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by document frequency in toxic texts, along with those frequencies."""
    chunk_counts = map_chunks(
        toxic_texts,
        extractor.count_texts,
        "feature bigint, texts bigint",
        _CHUNK_SHRINK_FACTOR,
    )
    doc_frequencies = chunk_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))
    eligible = materialize(
        doc_frequencies.filter(col("texts") >= MIN_TOXIC_EXAMPLES_PER_FEATURE),
        "features",
    )
    top_features = get_most_frequent(eligible, "feature", "texts", limit)
    return top_features["feature"].to_numpy(), top_features["texts"].to_numpy()


def _log_count_ratios(
    examples: DataFrame, toxic_counts: np.ndarray, sample_sizes: dict[bool, int]
) -> np.ndarray:
    """Compute the smoothed log ratio of each feature's relative document frequency in toxic versus clean examples."""
    clean_features = examples.filter(~col("label")).select(
        explode("places").alias("place")
    )
    feature_idx, counts = (
        column.to_numpy()
        for column in clean_features.groupBy("place").count().toArrow().columns
    )
    clean_counts = np.zeros_like(toxic_counts)
    clean_counts[feature_idx] = counts
    prior = _PRIOR_EXAMPLES / sum(sample_sizes.values())
    return np.log(toxic_counts / sample_sizes[True] + prior) - np.log(
        clean_counts / sample_sizes[False] + prior
    )


def _train(
    examples: DataFrame,
    feature_values: np.ndarray,
    shard_count: int,
    class_weights: dict[bool, float],
    ftrl: Ftrl,
) -> tuple[np.ndarray, np.ndarray]:
    """Train on each shard (one partition) in a separate task, averaging the optimizer states after every epoch."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, initial_z, initial_n = broadcast_state.value
        z, n = initial_z.copy(), initial_n.copy()
        shard = pa.Table.from_batches(batches).sort_by("turn")
        feature_idx, offsets = unnest(shard["places"].combine_chunks())
        for row_idx, is_toxic in enumerate(shard["label"].to_pylist()):
            active_idx = np.append(
                feature_idx[offsets[row_idx] : offsets[row_idx + 1]], len(x) - 1
            )
            z[active_idx], n[active_idx] = ftrl.step(
                z[active_idx],
                n[active_idx],
                x[active_idx],
                is_toxic,
                class_weights[is_toxic],
            )
        changed_idx = np.flatnonzero(n != initial_n)
        yield pa.record_batch(
            {
                "place": changed_idx,
                "z": (z - initial_z)[changed_idx],
                "n": (n - initial_n)[changed_idx],
            }
        )

    z, n = np.zeros((2, len(feature_values)))
    for epoch in range(ftrl.epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(
            (feature_values, z, n)
        )
        shards = examples.withColumn("turn", xxhash64("label", "rank", lit(epoch)))
        deltas = shards.mapInArrow(train_shard, "place bigint, z double, n double")
        delta_sums = deltas.groupBy("place").agg(F.sum("z"), F.sum("n")).toArrow()
        updated_idx, z_delta, n_delta = (
            column.to_numpy() for column in delta_sums.columns
        )
        z[updated_idx] += z_delta / shard_count
        n[updated_idx] += n_delta / shard_count
        broadcast_state.destroy()
    return z, n
