import numpy as np
import pyarrow as pa
import pytest

from sluicework.llm import queries, toxicity
from sluicework.llm.toxicity import Ftrl, WordFeatures, fit_toxicity
from sluicework.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows,
    with_conflicting_columns,
)
from tests.support import (
    collect_column,
    physical_plan,
    count_operator_output_rows,
    collect_rows,
)


def labels(spark, pairs):
    return create_small_dataframe(spark, pairs, "doc_id bigint, toxic int")


def example(n: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair. Only "grobnik" and the skip-gram "go <word> away" are toxic."""
    filler = f"filler{n}"
    phrase = {
        0: "grobnik",
        1: f"go {filler} away",
        2: f"away {filler} go",
        3: f"go {filler}",
    }.get(n % 6, "away")
    return f"{generate_text(n, 10)} {phrase} {generate_text(-n, 30)}", int(n % 6 < 2)


@pytest.fixture(scope="module")
def model(spark):
    texts, targets = zip(*map(example, range(600)), strict=True)
    dirty_labels = [(None, 1), (5, None), (9999, 1), (0, 1)]
    corpus_df = with_conflicting_columns(
        rows(spark, [*enumerate(texts), (None, "x"), (0, texts[0]), (3, None)])
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "EXAMPLES_PER_SHARD", 250)
        return fit_toxicity(
            corpus_df,
            with_conflicting_columns(
                labels(spark, [*enumerate(targets), *dirty_labels])
            ),
        )


@pytest.fixture
def collected(spark, monkeypatch):
    """Record every DataFrame collected with toArrow() during the test."""
    collected_dfs = []
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        collected_dfs.append(df)
        return original_to_arrow(df)

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return collected_dfs


def test_learns_words_and_skip_grams_with_sparse_weights(spark, model):
    texts, targets = zip(*map(example, range(600, 900)), strict=True)
    scores = dict(collect_rows(model.score(documents(spark, texts)), "doc_id", "score"))
    assert tuple(int(scores[n] >= 0.5) for n in range(300)) == targets
    assert len(model.weights) < 30


def test_sharded_training_with_nulls_and_duplicates_matches_baseline(model):
    summary = len(model.weights), model.weights.sum(), model.intercept
    assert summary == pytest.approx((3, 18.7014169708, -4.21981185138), rel=1e-9)


def test_counts_toxic_example_features_only_once(spark, collected):
    # "grobnik" is a made-up insult used as test data.
    corpus_df = documents(spark, ["you grobnik"] * 30 + ["thank you"] * 20 + [None, ""])
    fit_toxicity(corpus_df, labels(spark, enumerate([1] * 30 + [0] * 22)))
    assert sum(count_operator_output_rows(df, "Generate") for df in collected) == 20


def test_training_epochs_do_not_trigger_a_shuffle(spark, collected):
    texts, targets = zip(*map(example, range(60)), strict=True)
    fit_toxicity(
        documents(spark, texts), labels(spark, enumerate(targets)), ftrl=Ftrl(epochs=3)
    )
    plans = [physical_plan(df).partition("== Initial Plan ==")[0] for df in collected]
    input_plans = [plan.partition("InArrow")[2] for plan in plans if "InArrow" in plan]
    assert len(input_plans) == 3 and not any("Exchange" in plan for plan in input_plans)


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    texts = [generate_text(1, 200_000) + suffix for suffix in ("", " GROBNIK!")]
    clean_score, toxic_score = collect_column(
        model.score(documents(spark, texts)), "score"
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_edge_case_rows_independently(spark, model):
    pairs = [*enumerate(EDGE_CASE_TEXTS), (None, "grobnik"), (None, "grobnik")]
    scored_df = model.score(with_conflicting_columns(rows(spark, pairs)))
    scores = collect_column(scored_df, "score")
    assert all(0 <= score < 0.5 for score in scores[:-2]) and scores[0] == scores[1]
    assert 0.5 < scores[-1] == scores[-2] <= 1 and set(
        collect_column(scored_df, "rank")
    ) == {"extra"}
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("marks", "is_toxic"),
    [([], False), ([0, 0], False), ([1, 1], True), ([0, 0, 0, 1], False)],
)
def test_predicts_majority_class_without_informative_features(spark, marks, is_toxic):
    corpus_df = documents(spark, [None, "", "one", "other"])
    scores = set(
        collect_column(
            fit_toxicity(corpus_df, labels(spark, enumerate(marks))).score(corpus_df),
            "score",
        )
    )
    assert len(scores) == 1 and (scores.pop() >= 0.5) == is_toxic


def test_features_do_not_cross_text_boundaries():
    text_indices = [
        indices.tolist()
        for indices, _ in WordFeatures().hashes(pa.array(["a b c", "", "d e"]))
    ]
    assert text_indices == [[0, 0, 0, 2, 2], [0, 0, 2], [0], []]


def test_unregularized_ftrl_matches_adagrad():
    ftrl = Ftrl(alpha=0.3, l1=0, l2=0)
    rng = np.random.default_rng(0)
    z, n, weights, squared_gradient_sum = np.zeros((4, 3))
    for x, label in zip(rng.normal(size=(50, 3)), rng.random(50) < 0.5, strict=True):
        z, n = ftrl.step(z, n, x, label, 1.0)
        gradient = (1 / (1 + np.exp(-weights @ x)) - label) * x
        squared_gradient_sum = squared_gradient_sum + gradient**2
        weights = weights - 0.3 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    assert ftrl.weights(z, n) == pytest.approx(weights)


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    toxic, predicted = np.array(collect_rows(labelled_df, "toxic", "predicted"), bool).T
    assert predicted[toxic].mean() > 0.8 and predicted[~toxic].mean() < 0.01
