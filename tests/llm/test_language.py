"""Tests for language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm import queries
from flowwarden.llm.examples import sample_per_label
from flowwarden.llm.language import LanguageModel, viterbi_decode, filter_by_language
from flowwarden.operators.reshape import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import get_physical_plan, read_arrow

# Synthetic languages, each defined by its alphabet.
ALPHABETS = {"first": "aeiklmnst", "second": "aoubdgrst", "cyrillic": "абвгдежзи"}


def random_sentence(language, n_words, seed=0):
    return " ".join(random_words(random.Random(seed), n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_sentence(language, 40, seed), language)
        for language in ALPHABETS
        for seed in range(1, 30)
    ]
    rows += [(None, "first"), ("unlabelled", None), ("123", "digits")]
    return LanguageModel.fit(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def identify(spark, model, texts):
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.identify("text").alias("result")
    )
    return [result for _, result in sorted(predictions_df.collect())]


def segmentation_score(segments, scores, penalty):
    assert [start for start, _, _ in segments] + [scores.shape[1]] == [0] + [
        end for _, end, _ in segments
    ]
    return sum(
        scores[state, start:end].sum() for start, end, state in segments
    ) - penalty * (len(segments) - 1)


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-6, 0)] * 3), min_size=1, max_size=6),
    st.integers(0, 8),
)
def test_viterbi_score_matches_brute_force(emissions, penalty):
    scores = np.array(emissions, float).T
    best_score = max(
        sum(emission[state] for emission, state in zip(emissions, path))
        - penalty * sum(a != b for a, b in pairwise(path))
        for path in product(range(3), repeat=len(emissions))
    )
    assert (
        segmentation_score(viterbi_decode(scores, penalty), scores, penalty)
        == best_score
    )


def test_viterbi_score_matches_reference_recurrence_on_long_input():
    scores = -8 * np.random.default_rng(0).random((4, 5000))
    path_scores = np.zeros(4)
    for emission in scores.T:
        path_scores = np.maximum(path_scores, path_scores.max() - 12) + emission
    assert segmentation_score(viterbi_decode(scores, 12), scores, 12) == pytest.approx(
        path_scores.max()
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        ("first", random_sentence("first", 12)),
        ("cyrillic", "Жаба"),
        ("second", random_sentence("second", 30).upper()),
    ]
    text = "🙂 12 " + "! ".join(part for _, part in parts) + "."
    (result,) = identify(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in result.spans] == parts
    assert result.lang == "second" and 0.6 < result.score < 0.8


def test_single_foreign_word_does_not_start_new_span(spark, model):
    (result,) = identify(
        spark,
        model,
        [f"{random_sentence('first', 9)} dorgub {random_sentence('first', 9)}"],
    )
    assert (result.lang, len(result.spans)) == ("first", 1) and result.score > 0.99


def test_handles_edge_case_texts(spark, model):
    results = identify(spark, model, ["12 + 3 ́", "東京", *EDGE_CASE_TEXTS])
    assert [result.lang == "und" for result in results] == [True, False] + [
        True
    ] * 3 + [False] * 8
    assert (
        all(0 <= result.score <= 1 for result in results)
        and results[0].score == results[1].score == 0
    )
    assert model.languages == ("cyrillic", "first", "second")


def test_filter_preserves_columns_and_scores_each_row_once(spark, model):
    documents_df = make_documents_df(
        spark,
        enumerate(
            [random_sentence("first", 9), random_sentence("second", 9), "東京", None]
        ),
    )
    filtered_df = filter_by_language(documents_df, model, languages=["first"])
    assert get_physical_plan(filtered_df).count("(text#") == 1
    assert filtered_df.collect() == documents_df.take(1)


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert (
        identify(spark, model, ["words"]) == [("und", 0.0, [])]
        and identify(spark, model, []) == []
    )


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    labelled_df = spark.range(9000).selectExpr(
        "IF(id < 20, 'rare', 'common') AS label", "string(least(id, 6000)) AS text"
    )
    label_counts = dict(
        sample_per_label(labelled_df, 500).groupBy("label").count().collect()
    )
    assert label_counts["rare"] == 20 and 400 < label_counts["common"] < 600


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_arrow(medium_dir, "documents").to_pylist()
    }
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
