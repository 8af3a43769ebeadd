"""A toxicity classifier that mitigates identity term bias.

Abusive text often mentions a group, so a standard classifier learns to treat identity terms as toxic. To
counter this, each labelled sentence with an identity term is paired with copies that substitute another
term, and the logit difference is penalised (counterfactual logit pairing; Garg et al., AIES 2019).

The model is linear over *stems*: words and their 3- to 8-letter prefixes, which generalize to unseen
inflections. Each stem has two features: whether it is present, and whether it is *dense* (shared by
several words in the text). Spark counts the stems and aggregates the examples over the selected ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.batches import (
    flatten_lists,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_blocks,
)
from flowwarden.llm.examples import sample_per_label
from flowwarden.llm.paired_logistic import SparseMatrix, fit_paired_logistic, sigmoid
from flowwarden.llm.words import split_letter_words
from flowwarden.session import cached, checkpoint_dataframe, ship_package

# Groups of identity terms that are interchangeable within a sentence.
IDENTITY_GROUPS = (
    # English
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "mexican",
        "chinese",
        "indian",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "americans",
        "arabs",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    # German
    ("christen", "muslime", "juden", "buddhisten", "katholiken", "atheisten"),
    ("schwul", "lesbisch", "bisexuell", "homosexuell", "heterosexuell"),
    (
        "afrikaner",
        "europäer",
        "asiaten",
        "araber",
        "türken",
        "ausländer",
        "flüchtlinge",
    ),
    ("frauen", "männer", "mädchen", "jungen"),
    # French
    ("chrétiens", "musulmans", "juifs", "bouddhistes", "catholiques", "athées"),
    ("gays", "lesbiennes", "bisexuels", "homosexuels", "hétérosexuels"),
    (
        "noirs",
        "blancs",
        "africains",
        "européens",
        "asiatiques",
        "arabes",
        "immigrés",
        "réfugiés",
    ),
    ("femmes", "hommes", "filles", "garçons"),
    # Spanish
    ("cristianos", "musulmanes", "judíos", "budistas", "católicos", "ateos"),
    ("gays", "lesbianas", "bisexuales", "homosexuales", "heterosexuales"),
    (
        "africanos",
        "europeos",
        "asiáticos",
        "árabes",
        "gitanos",
        "inmigrantes",
        "refugiados",
    ),
    ("mujeres", "hombres", "niñas", "niños"),
)
THRESHOLD = 0.5

_SHORTEST_PREFIX, _LONGEST_PREFIX = 3, 8
# A stem is dense if it matches at least two of a text's distinct words, and at least one per this many.
_WORDS_PER_DENSE_STEM = 200
_MIN_TOXIC_TEXTS = 2
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model: sorted stem hashes, a presence and a density weight per stem, and the intercept."""

    stems: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: Column | str) -> Column:
        """Return the toxicity probability (0 to 1) of each full text. Nulls are scored as empty strings."""
        return map_texts(self._score_block, texts, "double")

    def keep_harmless(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows that score below the threshold, preserving all columns."""
        return documents.filter(self.score(text_column) < threshold)

    def _score_block(self, texts: pa.LargeBinaryArray) -> pa.Array:
        features, offsets = flatten_lists(_features(self.stems, texts))
        logits = np.bincount(
            offsets_to_parent_indices(offsets), self.weights[features], len(texts)
        )
        return pa.array(sigmoid(logits + self.intercept))


@dataclass(frozen=True)
class ToxicityLearner:
    """Training hyperparameters. They bound the data collected to the driver, regardless of corpus size.

    ``max_texts_per_label``
        Approximate number of distinct full texts sampled per label.
    ``max_stems``, ``min_lift``
        The model keeps the top ``max_stems`` stems among those at least ``min_lift`` times as frequent
        in toxic texts as in clean ones.
    ``pairing_weight``
        Penalty on the squared logit difference of each pair. 0 disables logit pairing.
    ``swaps_per_sentence``, ``max_pairs``
        Counterfactuals generated per sentence, and how many of the most frequent distinct pairs are used.
    """

    max_texts_per_label: int = 10_000
    max_stems: int = 4096
    min_lift: float = 4.0
    ridge: float = 1.0
    pairing_weight: float = 10.0
    swaps_per_sentence: int = 3
    max_pairs: int = 50_000
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS

    def fit(
        self,
        documents: DataFrame,
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Train on rows that have a text and a label of 0 or 1, using balanced class weights.

        If either class has no examples, return a model that scores every text as 0.
        """
        spark = documents.sparkSession
        ship_package(spark)
        labelled_df = documents.select(
            F.col(label_column).try_cast("int").alias("label"),
            F.col(text_column).cast("string").alias("text"),
        ).filter(F.col("label").isin(0, 1))
        sample_df = sample_per_label(labelled_df, self.max_texts_per_label)
        with cached(
            sample_df.coalesce(spark.sparkContext.defaultParallelism)
        ) as examples:
            n_clean, n_toxic = examples.agg(
                *(F.count_if(F.col("label") == label) for label in (0, 1))
            ).first()
            if not n_clean or not n_toxic:
                return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
            stems, scales = self._telling_stems(examples, n_clean, n_toxic)
            features = map_texts(partial(_features, stems), "text", "array<int>").alias(
                "features"
            )
            example_counts = (
                examples.groupBy("label", features)
                .count()
                .orderBy("label", "features")
                .toArrow()
            )
            pairs = self._pairs(examples, stems)

        def to_sparse_matrix(feature_lists: pa.ChunkedArray) -> SparseMatrix:
            return SparseMatrix.of_indicators(
                *flatten_lists(feature_lists.combine_chunks()), scales
            )

        labels = example_counts["label"].to_numpy()
        weights, intercept = fit_paired_logistic(
            to_sparse_matrix(example_counts["features"]),
            labels,
            example_counts["count"].to_numpy()
            * np.where(labels, n_clean / n_toxic, 1.0),
            to_sparse_matrix(pairs["lost"]) - to_sparse_matrix(pairs["gained"]),
            pairs["count"].to_numpy() * self.pairing_weight,
            self.ridge,
        )
        # Keep the intercept negative so that a text with no matching stems scores below the threshold.
        return ToxicityModel(stems, weights * scales, min(intercept, -1e-3))

    def fit_by_id(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Run :meth:`fit` on ``(doc_id, text)`` rows joined to a ``(doc_id, toxic)`` label table.

        Labels are sampled before the join so that only the sampled texts are shuffled.
        """
        labels = (
            labels.select("doc_id", F.col("toxic").try_cast("int").alias("toxic"))
            .dropna()
            .distinct()
        )
        clean_labels, toxic_labels = (
            labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(self.max_texts_per_label)
            for label in (0, 1)
        )
        sampled_labels = checkpoint_dataframe(clean_labels.union(toxic_labels))
        return self.fit(
            documents.select("doc_id", "text").join(
                F.broadcast(sampled_labels), "doc_id"
            )
        )

    def _telling_stems(
        self, examples: DataFrame, n_clean: int, n_toxic: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top stems and their log-lift feature scales, so strong features are regularized less."""
        toxic_fraction = n_toxic / (n_toxic + n_clean)

        def build_lift_aggregates(name: str, condition: Column) -> list[Column]:
            toxic_count, clean_count = (
                F.count_if(condition & (F.col("label") == label)) for label in (1, 0)
            )
            lift = (
                (toxic_count + toxic_fraction)
                / n_toxic
                / ((clean_count + 1 - toxic_fraction) / n_clean)
            )
            scale = F.when(
                (toxic_count >= _MIN_TOXIC_TEXTS) & (lift >= self.min_lift),
                F.log10(lift),
            ).otherwise(0.0)
            return [scale.alias(name), (scale * toxic_count).alias(f"{name}_merit")]

        top_stems = (
            examples.mapInArrow(
                _extract_example_stems, "label int, stem bigint, is_dense boolean"
            )
            .groupBy("stem")
            .agg(
                *build_lift_aggregates("present", F.lit(True)),
                *build_lift_aggregates("dense", F.col("is_dense")),
            )
            .withColumn("merit", F.greatest("present_merit", "dense_merit"))
            .filter(F.col("merit") > 0)
            .orderBy(F.desc("merit"), "stem")
            .limit(self.max_stems)
            .toArrow()
            .sort_by("stem")
        )
        return (
            top_stems["stem"].to_numpy(),
            np.column_stack([top_stems["present"], top_stems["dense"]]).ravel(),
        )

    def _pairs(self, examples: DataFrame, stems: np.ndarray) -> pa.Table:
        """Count counterfactual pairs, grouped by the features ``lost`` and ``gained`` in the swap."""
        return (
            examples.mapInArrow(
                partial(self._paired_features, stems),
                "before array<int>, after array<int>",
            )
            .selectExpr(
                "array_except(before, after) AS lost",
                "array_except(after, before) AS gained",
            )
            .groupBy("lost", "gained")
            .count()
            .orderBy(F.desc("count"), "lost", "gained")
            .limit(self.max_pairs)
            .toArrow()
        )

    def _paired_features(
        self, stems: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in iter_text_blocks(batch["text"]):
                texts = (text.decode(errors="replace") for text in block.to_pylist())
                if pairs := list(
                    generate_counterfactuals(
                        texts, self.identity_groups, self.swaps_per_sentence
                    )
                ):
                    columns = [
                        _features(stems, pa.array(sentences, pa.large_binary()))
                        for sentences in zip(*pairs)
                    ]
                    yield pa.record_batch(columns, ["before", "after"])


def generate_counterfactuals(
    texts: Iterable[str], identity_groups: Sequence[Sequence[str]], n_swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield up to ``n_swaps`` lowercased ``(sentence, variant)`` pairs per sentence with an identity term.

    A term that belongs to several groups can be replaced by a member of any of them.
    """
    replacements: dict[str, list[str]] = {}
    for group in identity_groups:
        for term, replacement in permutations(group, 2):
            replacements.setdefault(term, []).append(replacement)

    def swap_term(index: int, match: re.Match) -> str:
        candidates = replacements.get(match[0], [match[0]])
        return candidates[index % len(candidates)]

    for text in map(str.lower, texts):
        if replacements.keys().isdisjoint(_WORD.findall(text)):
            continue
        for sentence in _SENTENCE.findall(text):
            if not replacements.keys().isdisjoint(_WORD.findall(sentence)):
                seed = zlib.crc32(sentence.encode())
                variants = {
                    _WORD.sub(partial(swap_term, index), sentence)
                    for index in range(seed, seed + n_swaps)
                }
                yield from ((sentence, variant) for variant in sorted(variants))


def _extract_stems(
    texts: pa.LargeBinaryArray, selected_stems: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, stem hash and density flag of each distinct (text, stem) pair, in text order."""
    words = split_letter_words(texts)
    prefixes = islice(words.prefixes(_LONGEST_PREFIX), _SHORTEST_PREFIX - 1, None)
    word_indices, hashes = map(
        np.concatenate,
        zip((np.arange(len(words.vocabulary)), words.hashes()), *prefixes),
    )
    hashes = hashes.view(np.int64)
    if selected_stems is not None:
        is_selected = pc.is_in(hashes, pa.array(selected_stems)).to_numpy(
            zero_copy_only=False
        )
        word_indices = word_indices[is_selected]
        hashes = hashes[is_selected]
    hashes, stems_by_word = np.unique(
        hashes[np.argsort(word_indices, kind="stable")], return_inverse=True
    )
    n_stems = np.bincount(word_indices, minlength=len(words.vocabulary))

    text_indices, word_indices, _ = words.counts()
    n_words = np.bincount(text_indices, minlength=len(texts))
    stem_indices = stems_by_word[
        concat_ranges(lengths_to_offsets(n_stems)[word_indices], n_stems[word_indices])
    ]
    keys, n_matches = np.unique(
        np.repeat(text_indices, n_stems[word_indices]) << 32 | stem_indices,
        return_counts=True,
    )
    text_indices = keys >> 32
    stem_indices = keys & 0xFFFFFFFF
    return (
        text_indices,
        hashes[stem_indices],
        (n_matches >= 2) & (n_matches * _WORDS_PER_DENSE_STEM >= n_words[text_indices]),
    )


def _extract_example_stems(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_blocks(batch["text"]):
            text_indices, stem_hashes, is_dense = _extract_stems(texts)
            yield pa.record_batch(
                {
                    "label": batch["label"][row_slice].take(text_indices),
                    "stem": stem_hashes,
                    "is_dense": is_dense,
                }
            )


def _features(stems: np.ndarray, texts: pa.LargeBinaryArray) -> pa.ListArray:
    """Return each text's sorted feature indices: 2i if stem i is present, and also 2i + 1 if it is dense."""
    text_indices, stem_hashes, is_dense = _extract_stems(texts, stems)
    n_features = 1 + is_dense
    features = concat_ranges(
        2 * np.searchsorted(stems, stem_hashes), n_features
    ).astype(np.int32)
    return to_list_array(
        features,
        lengths_to_offsets(
            np.bincount(np.repeat(text_indices, n_features), minlength=len(texts))
        ),
    )
