"""Pack documents into full sequences with balanced training cost.

Attention does not cross piece boundaries, so a piece of n tokens costs ``linear * n + quadratic * n**2``.
Two full sequences can therefore differ in cost, and the most expensive one determines the training step
time. Pieces are assigned longest first, each to the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned into windows of a few megabytes, and each window is packed independently.
This mixes the sources, bounds memory use, and keeps the output deterministic across input partitionings
and task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_text_blocks,
)
from flowwarden.llm.tokenizing import BroadcastTokenizer, compute_checksums

WINDOW_BYTES = 4 * 2**20
_BYTES_PER_DOCUMENT = 32
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, input_ids array<int>, cost double, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class CostBalancedPacker:
    """Assigns pieces to sequences while balancing their estimated training cost.

    The default costs model a transformer with hidden size 1,024, where attention between two tokens
    costs 1/6,144 as much as one token in the dense layers. A piece that does not fit in any sequence is
    split to fill the largest gap if that gap is at least ``min_cut`` tokens; otherwise it starts a new
    sequence. With ``min_cut = capacity``, only documents longer than a sequence are split.
    """

    capacity: int = 1024
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / 6144
    min_cut: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.min_cut) < 1
            or min(self.linear_cost, self.quadratic_cost) < 0
        ):
            raise InvalidInputError(
                f"Sizes must be positive and costs not negative: {self}"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the training cost of a piece of the given length."""
        return self.linear_cost * length + self.quadratic_cost * length * length

    def pack(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Return the pieces assigned to each sequence. Ties are broken by document and sequence order."""
        full_sequences, remainders = [], []
        for doc_index, length in enumerate(lengths):
            remainder = length % self.capacity
            starts = range(0, length - remainder, self.capacity)
            full_sequences += [
                [Piece(doc_index, start, self.capacity)] for start in starts
            ]
            if remainder:
                remainders.append(Piece(doc_index, length - remainder, remainder))
        return full_sequences + self._balance(remainders)

    def _balance(self, pieces: list[Piece]) -> list[list[Piece]]:
        piece_heap = [(-piece.length, piece) for piece in pieces]
        heapify(piece_heap)
        sequences = [
            []
            for _ in range(-(-sum(piece.length for piece in pieces) // self.capacity))
        ]
        # Sequences that cannot fit the current piece are held in ``free_space_heap``, largest gap first.
        cost_heap = [
            (0.0, seq_index, self.capacity) for seq_index in range(len(sequences))
        ]
        free_space_heap = []
        while piece_heap:
            doc_index, start, length = heappop(piece_heap)[1]
            while free_space_heap and -free_space_heap[0][0] >= length:
                heappush(cost_heap, heappop(free_space_heap)[1])
            while cost_heap and cost_heap[0][2] < length:
                entry = heappop(cost_heap)
                heappush(free_space_heap, (-entry[2], entry))
            if cost_heap:
                cost, seq_index, free_space = heappop(cost_heap)
            elif free_space_heap and -free_space_heap[0][0] >= self.min_cut:
                cost, seq_index, free_space = heappop(free_space_heap)[1]
                heappush(
                    piece_heap,
                    (
                        free_space - length,
                        Piece(doc_index, start + free_space, length - free_space),
                    ),
                )
                length = free_space
            else:
                cost, seq_index, free_space = 0.0, len(sequences), self.capacity
                sequences.append([])
            sequences[seq_index].append(Piece(doc_index, start, length))
            if free_space > length:
                heappush(
                    cost_heap,
                    (cost + self.cost(length), seq_index, free_space - length),
                )
        return sequences


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: CostBalancedPacker = CostBalancedPacker(),
    *,
    window_bytes: int = WINDOW_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the tokens so each belongs to exactly one piece.

    Returns one row per sequence: ``sequence_id`` (unique but not consecutive), the unpadded ``input_ids``,
    their ``cost``, and the ordered ``pieces``. Each piece has its ``doc_id``, its ``start`` in the document,
    its ``length`` and ``ids_crc32``, the document's ``doc_tokens`` and its ``offset`` in the sequence.

    Null text is treated as empty and produces only ``end_id``. Every row is packed, including rows with
    null or duplicate ids. Empty input produces no sequences. Other columns are ignored.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )
    n_bytes = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_DOCUMENT)
    ).first()[0]
    n_windows = max(1, -(-(n_bytes or 0) // window_bytes))
    return (
        texts.withColumn("draw", F.xxhash64("doc_id", "text"))
        .withColumn("window", F.pmod("draw", F.lit(n_windows)))
        .repartition("window")
        .sortWithinPartitions("window", "draw")
        .mapInArrow(
            partial(_pack_windows, tokenizer, end_id, packer, window_bytes),
            _SEQUENCE_SCHEMA,
        )
    )


def _pack_windows(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    packer: CostBalancedPacker,
    max_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[tuple[int, int | None, np.ndarray]]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"]):
                token_ids, offsets = tokenizer.encode(texts, end_id)
                windows = batch["window"][rows].to_pylist()
                doc_ids = batch["doc_id"][rows].to_pylist()
                yield from zip(windows, doc_ids, np.split(token_ids, offsets[1:-1]))

    for window, documents in groupby(tokenize_documents(), itemgetter(0)):
        next_id = window << 32
        for chunk in _split_window(documents, max_tokens):
            _, doc_ids, token_ids = zip(*chunk)
            sequences = _build_sequence_batch(packer, doc_ids, token_ids, next_id)
            next_id += len(sequences)
            yield sequences


def _split_window(documents: Iterable[tuple], max_tokens: int) -> Iterator[list[tuple]]:
    """Yield a window as one chunk, or as several if duplicate rows or a very large document make it oversized."""
    chunk, n_tokens = [], 0
    for document in documents:
        if n_tokens >= max_tokens:
            yield chunk
            chunk, n_tokens = [], 0
        chunk.append(document)
        n_tokens += len(document[-1]) + _BYTES_PER_DOCUMENT // 2
    yield chunk


def _build_sequence_batch(
    packer: CostBalancedPacker,
    doc_ids: Sequence[int | None],
    token_ids: Sequence[np.ndarray],
    first_id: int,
) -> pa.RecordBatch:
    doc_lengths = np.array([len(ids) for ids in token_ids])
    sequences = packer.pack(doc_lengths.tolist())
    flat_pieces = [piece for sequence in sequences for piece in sequence]
    tokens = np.concatenate(
        [
            token_ids[doc_index][start : start + length]
            for doc_index, start, length in flat_pieces
        ]
    )
    doc_index, start, length = np.array(flat_pieces).T
    first_piece_indices = lengths_to_offsets([len(sequence) for sequence in sequences])
    piece_offsets = lengths_to_offsets(length)
    sequence_offsets = piece_offsets[first_piece_indices]
    piece_columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
        "start": start,
        "length": length,
        "ids_crc32": compute_checksums(tokens, piece_offsets),
        "doc_tokens": doc_lengths[doc_index],
        "offset": piece_offsets[:-1]
        - sequence_offsets[offsets_to_parent_indices(first_piece_indices)],
    }
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "input_ids": to_list_array(tokens, sequence_offsets),
            "cost": np.add.reduceat(
                packer.cost(length.astype(float)), first_piece_indices[:-1]
            ),
            "pieces": to_list_array(
                pa.record_batch(piece_columns).to_struct_array(), first_piece_indices
            ),
        }
    )
