import numpy as np
import pytest

from sluicework.llm import queries
from sluicework.llm.language_id import fit_languages, fit_svm
from sluicework.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows

# Synthetic languages labelled with real language codes. Languages in the same family share most syllables.
SYLLABLES = {
    "da": "sk en et og hv ikke øj",
    "no": "sk en et og hv ikke øy",
    "sv": "sk en et och inte är",
    "es": "la de que os ción ñ",
    "pt": "la de que os ção nh",
    "xx": "ка ло ми не су",
}


def make_labelled_df(spark, samples):
    return create_small_dataframe(
        spark, samples, "doc_id bigint, text string, lang string"
    )


def generate_samples(
    start_id: int, count: int, languages=tuple(SYLLABLES)
) -> list[tuple]:
    doc_languages = (
        (n, languages[n % len(languages)]) for n in range(start_id, start_id + count)
    )
    return [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang) for n, lang in doc_languages
    ]


def identify_languages(model, df) -> list[tuple]:
    return collect_rows(model.identify(df), "language.lang", "language.score")


@pytest.fixture(scope="module")
def model(spark):
    dirty_rows = [
        (None, "no id", "qq"),
        (900, None, "qq"),
        (901, "123", "qq"),
        (902, "no label", None),
        *generate_samples(0, 2),
    ]
    return fit_languages(
        with_conflicting_columns(
            make_labelled_df(spark, generate_samples(0, 240) + dirty_rows)
        ),
        examples_per_language=30,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == [["da", "no", "sv"], ["es", "pt"], ["xx"]]
    assert len(model.machines) == 3 + 3 + 1
    held_out = generate_samples(1000, 120)
    assert [
        lang
        for lang, _ in identify_languages(
            model, make_labelled_df(spark, held_out).drop("lang")
        )
    ] == [row[2] for row in held_out]


def test_prediction_uses_full_text_and_mixed_text_scores_lower(spark, model):
    danish = generate_text(1, 2000, SYLLABLES["da"])
    spanish = generate_text(2, 100_000, SYLLABLES["es"])
    mostly_spanish, mixed, pure_spanish = identify_languages(
        model, documents(spark, [danish + spanish, danish + spanish[:11_000], spanish])
    )
    assert mostly_spanish[0] == "es" and mixed[1] < pure_spanish[1]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 !?", "\u0301", "x"]
    df = with_conflicting_columns(rows(spark, [(None, text) for text in texts]))
    for text, (lang, score) in zip(texts, identify_languages(model, df), strict=True):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert set(collect_column(model.identify(df), "score")) == {"extra"}
    assert model.identify(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0.0)), (generate_samples(0, 3, ["sv"]), ("sv", 1.0))],
)
def test_fit_handles_zero_or_one_language(spark, training, expected):
    assert identify_languages(
        fit_languages(make_labelled_df(spark, training)),
        documents(spark, ["some words"]),
    ) == [expected]


def test_svm_finds_maximum_margin():
    points = np.array([[2, 0], [3, 1], [3, -1], [-2, 0], [-4, 3]], np.float32)
    assert fit_svm(points, [1, 1, 1, -1, -1]) == pytest.approx([0.5, 0, 0], abs=0.05)


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    held_out_df = queries.identified_languages(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    pairs = collect_rows(labelled_df, "lang", "lang_pred")
    assert (
        len(pairs) > 200
        and np.mean([lang == predicted for lang, predicted in pairs]) > 0.98
    )
