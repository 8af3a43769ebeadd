"""Tests for toxicity model held-out accuracy and counterfactual debiasing of identity terms."""

import random

import numpy as np
import pytest

from flowwarden.llm import queries
from flowwarden.llm.paired_logistic import SparseMatrix, fit_paired_logistic, sigmoid
from flowwarden.llm.toxicity import ToxicityLearner, generate_counterfactuals
from flowwarden.operators.reshape import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import read_arrow

# Synthetic insults. In the synthetic corpus, one identity term appears only in toxic sentences.
INSULTS = ["zorblak", "zorblish", "vrunty", "vruntoid"]


def make_biased_dataset(spark, term):
    rng = random.Random(0)
    filler_words = random_words(rng, 40)

    def make_sentence(*words):
        return " ".join([*rng.choices(filler_words, k=8), *words]) + "."

    rows = [(make_sentence(term, rng.choice(INSULTS)), 1) for _ in range(80)] + [
        (make_sentence(), 0) for _ in range(400)
    ]
    return create_small_dataframe(
        spark,
        [*rows, (None, 1), ("no label", None), ("odd label", 7)],
        "text string, toxic int",
    )


@pytest.fixture(scope="module")
def biased(spark):
    return make_biased_dataset(spark, "Muslim")


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityLearner().fit(biased)


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_counterfactuals_require_whole_word_identity_term_match():
    texts = ["The Left won, the left said. Leftovers!", "Nothing here"]
    assert list(generate_counterfactuals(texts, [("left", "right", "centre")], 3)) == [
        ("the left won, the left said", "the centre won, the centre said"),
        ("the left won, the left said", "the right won, the right said"),
    ]


def test_pairing_debiases_neutral_mentions_and_still_detects_toxicity(
    spark, biased, model
):
    texts = [
        "My neighbour is Muslim.",
        "My neighbour is Buddhist.",
        "a Buddhist zorblak",
        "such vruntiness",
    ]
    assert (
        score_texts(spark, ToxicityLearner(pairing_weight=0).fit(biased), texts)[0]
        > 0.5
    )
    neutral_score, counterfactual_score, toxic_score, unseen_form_score = score_texts(
        spark, model, texts
    )
    assert neutral_score < 0.1 and neutral_score == pytest.approx(
        counterfactual_score, abs=0.01
    )
    assert toxic_score > 0.9 and unseen_form_score > 0.5


@pytest.mark.parametrize("term", ["Flüchtlinge", "réfugiés", "judíos"])
def test_pairing_debiases_non_english_identity_terms(spark, term):
    neutral_score, toxic_score = score_texts(
        spark,
        ToxicityLearner().fit(make_biased_dataset(spark, term)),
        [term, f"{term} zorblak"],
    )
    assert neutral_score < 0.1 and toxic_score > 0.9


def test_term_in_two_groups_generates_counterfactuals_for_both():
    pairs = generate_counterfactuals(
        ["left"], [("left", "right"), ("left", "stayed"), ("alone",)], 2
    )
    assert [variant for _, variant in pairs] == ["right", "stayed"]


def test_paired_logistic_converges_to_near_zero_gradient():
    def to_sparse(matrix):
        return SparseMatrix(
            matrix.shape, *np.nonzero(matrix), matrix[np.nonzero(matrix)]
        )

    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    pair_diffs = rng.normal(size=(3, 5))
    labels = rng.integers(2, size=200)
    features[:, 0] += labels
    weights, intercept = fit_paired_logistic(
        to_sparse(features),
        labels,
        np.ones(200),
        to_sparse(pair_diffs),
        np.full(3, 4),
        2,
    )
    residuals = sigmoid(features @ weights + intercept) - labels
    gradient = (
        features.T @ residuals + 4 * pair_diffs.T @ pair_diffs @ weights + 2 * weights
    )
    assert np.abs([*gradient, residuals.sum()]).max() < 0.3


def test_fit_is_invariant_to_row_order_and_duplicates(biased, model):
    refitted = ToxicityLearner().fit(biased.union(biased).repartition(7))
    assert refitted.intercept == model.intercept and np.array_equal(
        refitted.weights, model.weights
    )


def test_filter_keeps_edge_cases_and_drops_long_text_with_toxic_suffix(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} zorblak vrunty"]
    documents_df = make_documents_df(spark, enumerate(texts))
    assert model.keep_harmless(documents_df).collect() == documents_df.collect()[:-1]
    null_score, empty_score = score_texts(spark, model, [None, ""])
    assert 0 < null_score == empty_score


@pytest.mark.parametrize("rows", [[], [("only toxic", 1)], [("a", 0), ("b", 1)]])
def test_degenerate_training_data_yields_non_toxic_scores(spark, rows):
    model = ToxicityLearner().fit(
        create_small_dataframe(spark, rows, "text string, toxic int")
    )
    assert all(
        0 <= score < 0.5 for score in score_texts(spark, model, ["only toxic", None])
    )


def test_held_out_f1_exceeds_threshold(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_arrow(large_dir, "labels").to_pylist()
    }
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_arrow(large_dir, "documents"))
    eval_pairs = np.array(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in true_labels
        ]
    )
    assert 2 * eval_pairs.prod(axis=1).sum() / eval_pairs.sum() > 0.9
