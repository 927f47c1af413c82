"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear SVMs over hashed character n-grams. Families are classified one-vs-rest. Languages within a
family are classified one-vs-one, so each classifier can focus on the few features that distinguish two closely
related languages. The language with the most pairwise votes is the prediction.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from sluicework.llm.batches import (
    as_bytes,
    make_chunked_udf,
    to_list_array,
    passages,
    text_or_empty,
)
from sluicework.llm.characters import character_class
from sluicework.llm.sampling import sample_per_label
from sluicework.operators.frames import (
    with_column_evaluated_once,
    create_small_dataframe,
)
from sluicework.storage import materialize

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1500
# Groups of closely related languages, by their ISO 639-1 codes.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 12
# A profile uses far more memory than a short text, so reduce the default chunk size by this factor.
_CHUNK_SHRINK_FACTOR = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SVM_C = 10.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
# Sigmoid slope for mapping a margin to a confidence: 0.5 at the decision boundary, 0.98 at the target margin of 1.
_CONFIDENCE_SLOPE = 4.0

LanguageSplit = tuple[Sequence[str], Sequence[str]]


class CharacterProfiles:
    """Builds unit-norm feature vectors from the square roots of relative frequencies of hashed character n-grams."""

    WIDTH = 1 << _BUCKET_BITS

    def __init__(self):
        self._is_letter = character_class(r"\p{L}")
        self._in_word = character_class(r"[\p{L}\p{M}]")

    def matrix(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, all zeros if it has no letters. Runs of non-word characters count as one space."""
        profiles = np.zeros((len(texts), self.WIDTH), np.float32)
        for profile, text in zip(profiles, as_bytes(texts), strict=True):
            counts, has_letter = self._count_ngrams(text)
            if has_letter:
                np.sqrt(counts / counts.sum(), out=profile)
        return profiles

    def lists(self, texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            self.matrix(texts).ravel(), np.arange(len(texts) + 1) * self.WIDTH
        )

    def _count_ngrams(self, text: bytes) -> tuple[np.ndarray, bool]:
        """Return bucket counts and whether the text has a letter. Each n-gram counts in the passage where it ends."""
        counts, has_letter, overlap = 0, False, ""
        for passage in passages(text):
            padded = f"{overlap} {passage.decode(errors='replace').lower()} "
            codepoints = np.frombuffer(padded.encode("utf-32-le"), "<u4")
            has_letter = has_letter or self._is_letter[codepoints].any()
            in_word = self._in_word[codepoints]
            codepoints = np.where(in_word, codepoints, ord(" "))[
                np.append(True, in_word[1:] | in_word[:-1])
            ]
            hashes = [codepoints * _HASH_MULTIPLIER]
            for length in range(1, _MAX_NGRAM_LENGTH):
                hashes.append(
                    (hashes[-1][:-1] ^ codepoints[length:]) * _HASH_MULTIPLIER
                )
            new_hashes = np.concatenate(
                [ngrams[max(len(overlap) - i, 0) :] for i, ngrams in enumerate(hashes)]
            )
            counts += np.bincount(
                new_hashes >> (32 - _BUCKET_BITS), minlength=self.WIDTH
            )
            overlap = "".join(map(chr, codepoints[1 - _MAX_NGRAM_LENGTH :]))
        return counts, has_letter


def fit_svm(features: Sequence[np.ndarray], labels: Sequence[int]) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on +1/-1 labels. Return the weights followed by the intercept.

    Uses dual coordinate descent (Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM", 2008).
    """
    weights = np.zeros_like(features[0])
    intercept = 0.0
    duals = [0.0] * len(features)
    regularization = 0.5 / _SVM_C
    hessian_diag = [float(x @ x) + 1 + regularization for x in features]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(features)).tolist():
            gradient = (
                labels[row] * (float(weights @ features[row]) + intercept)
                - 1
                + regularization * duals[row]
            )
            if step := max(-duals[row], -gradient / hessian_diag[row]):
                duals[row] += step
                weights += step * labels[row] * features[row]
                intercept += step * labels[row]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return np.append(weights, np.float32(intercept))


def _build_language_splits(families: Sequence[Sequence[str]]) -> list[LanguageSplit]:
    """Return each SVM's positive and negative languages: one-vs-rest for families, then one-vs-one within each."""
    negatives = (
        [language for other in families if other != family for language in other]
        for family in families
    )
    pairs = [
        ([left], [right])
        for family in families
        for left, right in combinations(family, 2)
    ]
    return [*zip(families, negatives, strict=True), *pairs]


def _margin_to_confidence(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(_CONFIDENCE_SLOPE * margin / 2)


def _predict_languages(
    families: Sequence[Sequence[str]], weights: np.ndarray, profiles: np.ndarray
) -> pa.StructArray:
    languages = np.full(len(profiles), UNDETERMINED, object)
    scores = np.zeros(len(profiles))
    sizes = [len(families), *(math.comb(len(family), 2) for family in families)]
    family_weights, *pair_weights_by_family, _ = np.split(
        weights.astype(np.float64), np.cumsum(sizes)
    )
    family_margins = profiles @ family_weights[:, :-1].T + family_weights[:, -1]
    has_letters = profiles.any(axis=1)
    for i, (family, pair_weights) in enumerate(
        zip(families, pair_weights_by_family, strict=True)
    ):
        rows = np.flatnonzero(has_letters & (family_margins.argmax(axis=1) == i))
        runner_up = np.delete(family_margins[rows], i, axis=1).max(
            axis=1, initial=-np.inf
        )

        # margins[row, left, right] is the signed margin in favor of the left language over the right.
        margins = np.full((len(rows), len(family), len(family)), np.inf)
        left, right = np.triu_indices(len(family), 1)
        margins[:, left, right] = (
            profiles[rows] @ pair_weights[:, :-1].T + pair_weights[:, -1]
        )
        margins[:, right, left] = -margins[:, left, right]
        min_confidence = _margin_to_confidence(margins.min(axis=2))
        best = ((margins > 0).sum(axis=2) + min_confidence / 2).argmax(axis=1)

        languages[rows] = np.array(family, object)[best]
        scores[rows] = (
            _margin_to_confidence((family_margins[rows, i] - runner_up) / 2)
            * min_confidence[range(len(rows)), best]
        )
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["lang", "score"]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: its languages grouped by family, and one row of weights per SVM."""

    profiles: CharacterProfiles
    families: list[list[str]]
    machines: np.ndarray

    def identify(
        self, documents: DataFrame, text: str = "text", output: str = "language"
    ) -> DataFrame:
        """Add a struct column with the predicted ``lang`` and a ``score`` from 0 to 1, without a shuffle.

        The score is the family confidence times the predicted language's minimum pairwise confidence. Tied votes are
        broken by the highest minimum pairwise confidence, then alphabetically. Null texts and texts without letters
        get ``und`` with a score of 0, as do all texts if the model has no languages.
        """
        featurizer = self.profiles
        families = self.families
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.machines)

        def predict(texts: pa.Array) -> pa.StructArray:
            return _predict_languages(
                families, broadcast_weights.value, featurizer.matrix(texts)
            )

        prediction = make_chunked_udf(
            predict, "struct<lang: string, score: double>", _CHUNK_SHRINK_FACTOR
        )(text_or_empty(text))
        return with_column_evaluated_once(documents, output, prediction)


def fit_languages(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on texts with letters and a ``lang`` label. A language not in ``families`` forms its own family.

    Uses at most ``examples_per_language`` texts per language, from :func:`~sluicework.llm.sampling.sample_per_label`.
    Each SVM is fitted in a separate task, on about that many examples per class.
    """
    spark = documents.sparkSession
    featurizer = CharacterProfiles()
    labelled = documents.select(
        col(doc_id).alias("id"), col(text).alias("text"), col(lang).alias("label")
    )
    sample = sample_per_label(
        labelled.drop("label"), labelled.drop("text"), examples_per_language
    )
    profile = make_chunked_udf(featurizer.lists, "array<float>", _CHUNK_SHRINK_FACTOR)(
        "text"
    ).alias("profile")
    examples = materialize(
        sample.filter(col("text").rlike(r"\p{L}")).select("label", "rank", profile),
        "examples",
    )

    family_by_language = {
        language: tuple(family) for family in families.values() for language in family
    }
    languages_by_family: dict[tuple[str, ...], list[str]] = {}
    for (language,) in sorted(examples.select("label").distinct().collect()):
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    splits = _build_language_splits(list(languages_by_family.values()))
    quotas = [
        (
            svm_id,
            language,
            sign,
            math.ceil(examples_per_language / len(class_languages)),
        )
        for svm_id, split in enumerate(splits)
        for sign, class_languages in zip((1, -1), split, strict=True)
        for language in class_languages
    ]

    def fit(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, [("label", "ascending"), ("rank", "ascending")])
        features = [
            group["profile"][row].values.to_numpy() for row in order.to_pylist()
        ]
        weights = fit_svm(features, group["side"].take(order).to_pylist())
        return pa.table({"contest": group["contest"][:1], "weights": [weights]})

    # The quota table is safe to broadcast because the number of languages is bounded.
    quotas = broadcast(
        create_small_dataframe(
            spark, quotas, "contest int, label string, side int, quota int"
        )
    )
    train_df = examples.join(quotas, "label").filter(col("rank") <= col("quota"))
    train_df = train_df.repartitionById(max(len(splits), 1), "contest")
    svm_weights = np.zeros((len(splits), featurizer.WIDTH + 1), np.float32)
    for svm_id, weights in (
        train_df.groupBy("contest")
        .applyInArrow(fit, "contest int, weights array<float>")
        .collect()
    ):
        svm_weights[svm_id] = weights
    return LanguageModel(featurizer, list(languages_by_family.values()), svm_weights)
