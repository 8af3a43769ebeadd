"""Tests for token files: parity with the reference tokenizer and random access reads."""

from itertools import accumulate

import numpy as np
import pyarrow as pa

from flowwarden.llm import batches, queries
from flowwarden.llm.token_files import ShardLayout, write_token_files
from flowwarden.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc32,
    make_documents_df,
    reference_token_ids,
)
from tests.support import assert_rows, read_arrow

SMALL_LAYOUT = ShardLayout(
    sequence_length=64, sequences_per_batch=50, tokens_per_shard=1000, pad_id=7
)


def write(spark, folder, rows, end_id=2, name=queries.TOKENIZER_FILE):
    documents_df = make_documents_df(spark, rows).repartition(3)
    return write_token_files(
        documents_df,
        str(folder / "token files"),
        resolve_vocabulary_path(name),
        end_id,
        SMALL_LAYOUT,
    )


def expected_packed_documents(rows, end_id=2, name=queries.TOKENIZER_FILE):
    ids = [reference_token_ids(text, end_id, name) for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    return list(zip((doc_id for doc_id, _ in rows), offsets, ids, map(crc32, ids)))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    assert len(EDGE_CASE_TEXTS[-1]) > batches.BLOCK_BYTES
    rows = [
        (None, "no id"),
        (-5, "negative"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    token_files = write(spark, tmp_path, reversed(rows))
    assert token_files.manifest().count() > 1
    assert_rows(token_files.documents(), expected_packed_documents(rows))


def test_shard_sequences_are_zero_copy_views(spark, tmp_path):
    rows = [(doc_id, f"text number {doc_id} " * doc_id) for doc_id in range(100)]
    token_files = write(spark, tmp_path, rows)
    tokens = []
    for entry in token_files.manifest().orderBy("first_sequence").collect():
        allocated_before = pa.total_allocated_bytes()
        shard = token_files.shard(entry.file)
        sequences = list(shard)
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(shard) == entry.n_sequences
        )
        assert np.shares_memory(
            shard[-1][0], sequences[-1][0]
        ) and entry.first_token == len(tokens)
        for ids, mask in sequences:
            attention_mask = mask.to_numpy(zero_copy_only=False)
            assert (
                ids.shape == (64,)
                and ids.dtype == np.uint16
                and set(ids[~attention_mask]) <= {7}
            )
            tokens += ids[attention_mask].tolist()
    assert tokens == [
        token for _, text in rows for token in reference_token_ids(text, 2)
    ]


def test_ignores_orphan_files_from_failed_task_attempts(spark, tmp_path):
    token_files = write(spark, tmp_path, [(1, "kept")])
    # Simulate a truncated file left by a failed task attempt.
    (tmp_path / "token files" / "0000000000-000000-lost.arrows").write_bytes(
        b"\xff\xff"
    )
    assert_rows(token_files.documents(), expected_packed_documents([(1, "kept")]))


def test_supports_custom_tokenizer_and_ids_exceeding_uint16(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS[:9]))
    tokenizer_kwargs = {"end_id": 70_000, "name": "word_bpe_49k.json"}
    assert_rows(
        write(spark, tmp_path, rows, **tokenizer_kwargs).documents(),
        expected_packed_documents(rows, **tokenizer_kwargs),
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    token_files = write(spark, tmp_path, [])
    assert token_files.manifest().isEmpty() and token_files.documents().isEmpty()


def test_index_records_offset_length_and_checksum_per_document(spark, medium_dir):
    table = read_arrow(medium_dir, "documents").sort_by("doc_id")
    packed_documents = expected_packed_documents(
        [(row["doc_id"], row["text"]) for row in table.to_pylist()]
    )
    expected = [
        (doc_id, offset, len(ids), checksum)
        for doc_id, offset, ids, checksum in packed_documents
    ]
    assert_rows(queries.token_file_index(spark, medium_dir), expected)
