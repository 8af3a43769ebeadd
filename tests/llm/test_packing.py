"""Tests for sequence packing: token preservation, packing efficiency and cost balancing."""

import random
from collections import Counter, defaultdict
from statistics import pstdev

from hypothesis import given
from hypothesis import strategies as st

from flowwarden.llm import queries
from flowwarden.llm.packing import CostBalancedPacker, Piece, pack_documents
from flowwarden.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc32,
    make_documents_df,
    reference_token_ids,
)
from tests.support import read_arrow, collect_sorted_rows


def pack(documents_df, **kwargs):
    return pack_documents(
        documents_df, resolve_vocabulary_path(queries.TOKENIZER_FILE), 0, **kwargs
    )


@given(st.lists(st.integers(0, 70)), st.integers(1, 20))
def test_each_token_is_packed_exactly_once(lengths, min_cut):
    sequences = CostBalancedPacker(
        capacity=20, quadratic_cost=0.5, min_cut=min_cut
    ).pack(lengths)
    assert all(0 < sum(piece.length for piece in pieces) <= 20 for pieces in sequences)
    packed_positions = [
        (doc_index, pos)
        for pieces in sequences
        for doc_index, start, length in pieces
        for pos in range(start, start + length)
    ]
    assert sorted(packed_positions) == [
        (doc_index, pos)
        for doc_index, length in enumerate(lengths)
        for pos in range(length)
    ]


@given(st.lists(st.integers(1, 19)))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(lengths):
    packer = CostBalancedPacker(capacity=20, quadratic_cost=0.5, min_cut=20)
    expected = [[] for _ in range(-(-sum(lengths) // 20))]
    for doc_index, length in sorted(enumerate(lengths), key=lambda item: -item[1]):
        candidates = [
            pieces
            for pieces in expected
            if sum(piece.length for piece in pieces) + length <= 20
        ]
        if not candidates:
            expected.append([])
        cheapest = min(
            candidates or expected[-1:],
            key=lambda pieces: sum(packer.cost(p.length) for p in pieces),
        )
        cheapest.append(Piece(doc_index, 0, length))
    assert packer.pack(lengths) == expected


def test_costs_are_more_balanced_than_next_fit_packing():
    rng = random.Random(0)
    packer = CostBalancedPacker(quadratic_cost=0.01)
    lengths = [rng.choice([20, 30, 50, 400]) + rng.randrange(10) for _ in range(2000)]
    next_fit_sequences = [[]]
    for length in lengths:
        if sum(next_fit_sequences[-1]) + length > packer.capacity:
            next_fit_sequences.append([])
        next_fit_sequences[-1].append(length)
    balanced_costs = [
        sum(packer.cost(piece.length) for piece in pieces)
        for pieces in packer.pack(lengths)
    ]
    next_fit_costs = [
        sum(map(packer.cost, sequence)) for sequence in next_fit_sequences
    ]
    assert pstdev(balanced_costs) < pstdev(next_fit_costs) and len(
        balanced_costs
    ) < len(next_fit_costs)


def test_edge_case_documents_can_be_reconstructed_from_pieces(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    pieces_by_doc = defaultdict(dict)
    for sequence in pack(make_documents_df(spark, rows)).toArrow().to_pylist():
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]][piece["start"]] = sequence["input_ids"][
                piece["offset"] :
            ][: piece["length"]]
    reconstructed = {
        doc_id: [
            token_id
            for start in sorted(ids_by_start)
            for token_id in ids_by_start[start]
        ]
        for doc_id, ids_by_start in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: reference_token_ids(text, 0) for doc_id, text in rows
    }


def test_duplicate_rows_are_packed_unsplit_and_independently_of_partitioning(spark):
    documents_df = make_documents_df(
        spark, [(7, "again")] * 900 + [(n, "other " * n) for n in range(10, 200)]
    )
    sequences = collect_sorted_rows(pack(documents_df.coalesce(1), window_bytes=5000))
    assert sequences == collect_sorted_rows(
        pack(documents_df.repartition(5), window_bytes=5000)
    )
    assert len({sequence[0] for sequence in sequences}) == len(sequences)
    assert (
        Counter(piece["doc_id"] for sequence in sequences for piece in sequence[-1])[7]
        == 900
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack(make_documents_df(spark, [])).isEmpty()


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, medium_dir
):
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"], 0)
        for row in read_arrow(medium_dir, "documents").to_pylist()
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
