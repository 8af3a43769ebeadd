"""Span-level language identification for mixed-language text.

Each word is scored per language from its character n-grams. Only languages that use the word's script
are candidates. Viterbi decoding then maximises the sum of the word scores minus a penalty for each
language switch, so that an isolated name or loanword does not start a new span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.batches import map_texts, iter_text_blocks
from flowwarden.llm.examples import sample_per_label
from flowwarden.llm.words import SCRIPTS, LetterWords, split_letter_words
from flowwarden.session import ship_package

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 5000
SWITCH_PENALTY = 12.0

_N_FEATURES = 2**18
_MAX_NGRAM_LENGTH = 4
_BACKGROUND_WEIGHT = 0.02
_MIN_SCRIPT_FRACTION = 0.02
_MAX_WORD_MARGIN = 8.0
_SCRIPT_MISMATCH_SCORE = -1000.0
_VITERBI_CHUNK_WORDS = 1024

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Hashed n-gram and word feature weights (1 MB per language) and the scripts each language uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> LanguageModel:
        """Fit on feature counts from about ``max_texts_per_language`` distinct full texts per language.

        Rows with no label or no letters are ignored. A model fitted on no usable rows labels
        every text as undetermined.
        """
        spark = documents.sparkSession
        ship_package(spark)
        training_df = documents.select(
            F.col(label_column).cast("string").alias("label"),
            F.col(text_column).cast("string").alias("text"),
        )
        counts_table = (
            sample_per_label(training_df, max_texts_per_language)
            .coalesce(spark.sparkContext.defaultParallelism)
            .mapInArrow(_count_features, "label string, feature int, count double")
            .groupBy("label", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = pc.unique(counts_table["label"]).sort()
        counts = np.zeros((len(languages), _N_FEATURES + len(SCRIPTS)), np.float32)
        row_indices = pc.index_in(counts_table["label"], languages).to_numpy()
        counts[row_indices, counts_table["feature"].to_numpy()] = counts_table[
            "count"
        ].to_numpy()
        feature_freqs, script_freqs = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(counts, [_N_FEATURES])
        )
        # Weights are log ratios to the mean frequency across languages, which also smooths unseen features.
        background = feature_freqs.sum(axis=0) / max(len(languages), 1)
        ratios = np.divide(
            feature_freqs,
            background,
            out=np.ones_like(feature_freqs),
            where=background > 0,
        )
        weights = np.log(_BACKGROUND_WEIGHT + (1 - _BACKGROUND_WEIGHT) * ratios)
        return cls(
            tuple(languages.to_pylist()), weights, script_freqs >= _MIN_SCRIPT_FRACTION
        )

    def identify(
        self, texts: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans`` for each full text, computed row by row.

        A span runs from the ``start`` of its first word to the ``end`` of its last, in code points.
        ``lang`` is the language whose spans contain the most letters, with ties broken alphabetically.
        ``score`` is its fraction of the letters times its probability on those spans. Null texts and
        texts without letters return ``und`` with score 0 and no spans. Words in an unknown script
        are merged into an adjacent span, but their letters do not count towards any language.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda block: broadcast_model.value.identify_block(block, switch_penalty),
            texts,
            _RESULT_SCHEMA,
        )

    def identify_block(
        self, texts: pa.LargeBinaryArray, switch_penalty: float
    ) -> pa.StructArray:
        """Compute the :meth:`identify` results for an Arrow array of texts."""
        words = split_letter_words(texts)
        is_candidate = self.uses_script[:, words.scripts()]
        scores = self._word_scores(words, is_candidate)
        known_script_lengths = words.lengths * is_candidate.any(axis=0)[words.index]
        word_extents = np.stack([words.starts, words.lengths, known_script_lengths])
        results = [
            self._label(
                scores.take(words.index[start:stop], axis=1),
                word_extents[:, start:stop],
                switch_penalty,
            )
            for start, stop in pairwise(words.offsets.tolist())
        ]
        return pa.array(results, _RESULT_TYPE)

    def _word_scores(self, words: LetterWords, is_candidate: np.ndarray) -> np.ndarray:
        """Score each vocabulary word per language, relative to the word's best candidate language."""
        scores = np.zeros((len(self.languages), len(words.vocabulary)))
        for word_indices, feature_indices in _features(words):
            for row, weights in zip(scores, self.weights):
                row += np.bincount(word_indices, weights[feature_indices], len(row))
        # Correct for each letter being counted in the n-grams of every length.
        scores /= _MAX_NGRAM_LENGTH
        scores -= scores.max(
            axis=0, where=is_candidate, initial=np.finfo(np.float32).min
        )
        scores = np.where(
            is_candidate, np.maximum(scores, -_MAX_WORD_MARGIN), _SCRIPT_MISMATCH_SCORE
        )
        return scores * is_candidate.any(axis=0)

    def _label(
        self, scores: np.ndarray, word_extents: np.ndarray, switch_penalty: float
    ) -> tuple:
        if not scores.size:
            return UNDETERMINED, 0.0, []
        candidates = np.flatnonzero(scores.max(axis=1) > _SCRIPT_MISMATCH_SCORE)
        scores, languages = scores[candidates], [self.languages[i] for i in candidates]
        runs = viterbi_decode(scores, switch_penalty)
        starts, lengths, known_script_lengths = word_extents
        letter_counts = [0] * len(languages)
        for start, stop, state in runs:
            letter_counts[state] += int(known_script_lengths[start:stop].sum())
        dominant = letter_counts.index(max(letter_counts))
        logits = sum(
            scores[:, start:stop].sum(axis=1)
            for start, stop, state in runs
            if state == dominant
        )
        probability = 1 / np.exp(logits - logits[dominant]).sum()
        ends = starts + lengths
        spans = [
            (starts[start], ends[stop - 1], languages[state])
            for start, stop, state in runs
        ]
        return (
            languages[dominant],
            probability * letter_counts[dominant] / lengths.sum(),
            spans,
        )


def viterbi_decode(
    scores: np.ndarray, switch_penalty: float
) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through ``scores[state, word]`` as ``(start, stop, state)`` runs of words.

    The best path score for a state is its cumulative score plus a *gain*: the largest improvement so
    far from switching into it from another state. Gains are a running maximum, so each pass is
    vectorised over many words. Each pass allows one more switch, and passes repeat until convergence.
    """
    cumulative_scores = np.cumsum(scores, axis=1)
    gains = np.zeros_like(cumulative_scores)
    for offset in range(0, cumulative_scores.shape[1] - 1, _VITERBI_CHUNK_WORDS):
        chunk_scores, chunk_gains = (
            array[:, offset : offset + _VITERBI_CHUNK_WORDS + 1]
            for array in (cumulative_scores, gains)
        )
        chunk_gains[:, 1:] = chunk_gains[:, :1]
        best = (chunk_scores + chunk_gains).max(axis=0)
        improved = True
        while improved:
            chunk_gains[:, 1:] = best[:-1] - switch_penalty - chunk_scores[:, :-1]
            np.maximum.accumulate(chunk_gains, axis=1, out=chunk_gains)
            previous_best = best
            best = (chunk_scores + chunk_gains).max(axis=0)
            improved = (best - previous_best).max() > 1e-6
    runs, stop = [], cumulative_scores.shape[1]
    while stop:
        state = int((cumulative_scores[:, stop - 1] + gains[:, stop - 1]).argmax())
        start = int(gains[state].searchsorted(gains[state, stop - 1]))
        runs.append((start, stop, state))
        stop = start
    return runs[::-1]


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows in one of ``languages`` (default: any) that score at least ``min_score``, with all columns."""
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = model.identify(text_column)
    return documents.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _features(words: LetterWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield vocabulary indices and their hashed feature indices, for whole words and then n-grams."""
    yield np.arange(len(words.vocabulary)), (words.hashes() & (_N_FEATURES - 1)).view(
        np.int64
    )
    for word_indices, hashes in words.grams(_MAX_NGRAM_LENGTH):
        yield word_indices, (hashes & (_N_FEATURES - 1)).view(np.int64)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition. Per-script letter counts start at ``_N_FEATURES``."""
    counts = defaultdict(lambda: np.zeros(_N_FEATURES + len(SCRIPTS)))
    for batch in batches:
        for label in pc.unique(batch["label"]).to_pylist():
            for _, texts in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                words = split_letter_words(texts)
                word_counts = np.bincount(words.index, minlength=len(words.vocabulary))
                for word_indices, feature_indices in _features(words):
                    counts[label][:_N_FEATURES] += np.bincount(
                        feature_indices, word_counts[word_indices], _N_FEATURES
                    )
                scripts = words.scripts()[words.index]
                counts[label][_N_FEATURES:] += np.bincount(
                    scripts, words.lengths, len(SCRIPTS)
                )
    for label, row in counts.items():
        nonzero = np.flatnonzero(row).astype(np.int32)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(nonzero)),
                "feature": nonzero,
                "count": row[nonzero],
            }
        )
