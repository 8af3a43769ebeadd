"""Tests for each corpus pipeline stage, using synthetic documents with known expected outcomes."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.session import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    random_words,
    reference_token_ids,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN = range(100)
TOXIC = range(100, 130)
NO_LANGUAGE = range(130, 134)
COPIES = range(134, 137)


def write_corpus(spark, data_dir, texts, labels):
    documents_df = create_small_dataframe(
        spark, [(doc_id, text, "xx", None, None) for doc_id, text in texts], SCHEMA
    )
    extra_columns = (f"0 AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    documents_df.selectExpr("*", *extra_columns, "1 AS toxic").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    words = random_words(rng, 200)
    clean = [
        " ".join(rng.choices(words, k=100_000 if doc_id == 50 else 80))
        for doc_id in CLEAN
    ]
    # Nonsense words stand in for toxic terms.
    toxic = [" ".join([*rng.choices(words, k=80), "zorblak vrunty"]) for _ in TOXIC]
    duplicates = [clean[0], clean[1].upper(), f"{clean[2]} {words[0]}"]
    return [*clean, *toxic, None, "", "12 34", "東京", *duplicates]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, texts):
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 130, 2)] + [
        (None, 1),
        (3, None),
        (0, 0),
    ]
    data_dir = write_corpus(spark, tmp_path, [*enumerate(texts), (7, texts[7])], labels)
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = documents_df.schema
    expected_counts = Counter([*range(len(texts)), 7])
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, NO_LANGUAGE, [*COPIES, 7]]
    ):
        documents_df, expected_counts = materialize(
            stage(spark, documents_df, data_dir), name
        ), expected_counts - Counter(removed_ids)
        assert (
            documents_df.schema == schema
            and Counter(row.doc_id for row in documents_df.select("doc_id").collect())
            == expected_counts
        )

    pieces_df = corpus_pipeline.pack(spark, documents_df, data_dir).selectExpr(
        "inline(pieces)"
    )
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(reference_token_ids(texts[doc_id], 0)) for doc_id in CLEAN
    }


def test_resumes_after_failure_and_reruns_when_input_changes(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(spark, tmp_path, enumerate("abc"), [(0, 0)])
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return stage

    def run_with(last_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", make_drop_stage(0)), ("last", last_stage)],
        )
        outputs = corpus_pipeline.run_pipeline(spark, corpus_dir, f"{corpus_dir}/out")
        return [version.manifest["n_rows"] for version in outputs.values()]

    with pytest.raises(Exception, match="stopped"):
        run_with(
            lambda spark, docs, data_dir: docs.selectExpr(
                "string(raise_error('stopped')) AS text"
            )
        )
    assert run_with(make_drop_stage(1)) == run_with(make_drop_stage(1)) == [
        2,
        1,
    ] and stage_calls == [0, 1]
    create_small_dataframe(spark, [(1, 1)], "doc_id bigint, toxic int").write.mode(
        "append"
    ).parquet(f"{corpus_dir}/labels.parquet")
    assert run_with(make_drop_stage(1)) == [2, 1] and stage_calls == [0, 1, 0, 1]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    sequences_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert sequences_df.isEmpty() and sequences_df.columns == [
        "sequence_id",
        "input_ids",
        "cost",
        "pieces",
    ]
