"""Linear-time byte-level BPE tokenizer backed by a rank file.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: applying BPE
to the pair's bytes alone yields the same two tokens. The encoder therefore never runs merges on the full text.
An Aho-Corasick automaton finds the longest token at each position, and the encoder backtracks to shorter ones
until all pairs are compatible. Bytes are stored as Latin-1 characters because the automaton works on strings.
"""

from __future__ import annotations

import base64
import math
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import Column, SparkSession

from flowwarden.errors import InvalidInputError
from flowwarden.llm.batches import (
    to_binary_array,
    flatten_binary,
    flatten_lists,
    map_batches,
    map_texts,
)
from flowwarden.llm.word_cache import SPLIT_PATTERN, WordCache

_MAX_CACHED_PAIRS = 2**18
_DECODE_BATCH_SIZE = 512


class ByteBpe:
    """Column functions that encode and decode text using a broadcast ``.tiktoken`` vocabulary.

    Special tokens are not supported. All functions operate row by row, without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        with open(ranks_path, "rb") as file:
            content = file.read()
        parse_ranks(content)
        self._content = spark.sparkContext.broadcast(content)
        self._pattern = pattern

    def encode(self, texts: Column | str) -> Column:
        """Encode each full text as token ids, one regex match at a time. Null yields an empty array."""
        return map_texts(
            lambda block: self._codec().encode_texts(block), texts, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; an unknown or null id raises an error."""
        return map_batches(
            lambda id_lists: self._codec().decode_lists(id_lists), "binary", ids
        )

    def round_trip(self, texts: Column | str) -> Column:
        """Encode and decode in a single Python UDF, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(block: pa.LargeBinaryArray) -> pa.StructArray:
            ids = self._codec().encode_texts(block)
            return pa.StructArray.from_arrays(
                [ids, self._codec().decode_lists(ids)], ["ids", "decoded"]
            )

        return map_texts(
            encode_and_decode, texts, "struct<ids: array<int>, decoded: binary>"
        )

    def _codec(self) -> BacktrackingCodec:
        return _get_worker_codec(self._content.value, self._pattern)


@lru_cache(maxsize=1)
def _get_worker_codec(content: bytes, pattern: str) -> BacktrackingCodec:
    return BacktrackingCodec(parse_ranks(content), pattern)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line contains a Base64 token and its rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidInputError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class BacktrackingCodec:
    """In-process BPE encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._survive_merging)
        self._words = WordCache(self._encode_each)

    def encode_texts(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each text. Only the default pattern uses the word cache, which needs known word boundaries."""
        if self._pattern.pattern == SPLIT_PATTERN:
            return self._words.encode(texts)
        return self._encode_each(texts.to_pylist())

    def encode(self, text: bytes) -> list[int]:
        """Encode UTF-8 text as token ids. A regex match that is already in the vocabulary is not split."""
        ranks, tokens = self._ranks, []
        for match in self._pattern.finditer(text.decode(errors="surrogateescape")):
            piece = match[0].encode(errors="surrogateescape").decode("latin-1")
            tokens += [piece] if piece in ranks else self._split(piece)
        return [ranks[token] for token in tokens]

    def decode_lists(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        decoded = []
        for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
            ids, offsets = flatten_lists(id_lists[start : start + _DECODE_BATCH_SIZE])
            in_range = np.all((ids >= 0) & (ids < len(self._token_bytes)))
            if not in_range or (tokens := self._token_bytes.take(ids)).null_count:
                raise InvalidInputError(
                    "Cannot decode an id that is null or not in the vocabulary"
                )
            data, token_offsets = flatten_binary(tokens)
            decoded.append(
                to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
            )
        return pa.concat_arrays(decoded)

    def _encode_each(self, texts: list[bytes]) -> pa.ListArray:
        return pa.array(list(map(self.encode, texts)), pa.list_(pa.int32()))

    def _split(self, piece: str) -> list[str]:
        # Matches are ordered by end index, so the last match for each start position is the longest.
        longest_matches = [""] * len(piece)
        for end_index, token in self._automaton.iter(piece):
            longest_matches[end_index + 1 - len(token)] = token
        # Only one compatible token sequence ends at any position, so each position is visited at most once.
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        tokens = []
        position = 0
        token = longest_matches[0]
        while True:
            if not tokens or is_compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
                if position == len(piece):
                    return tokens
                token = longest_matches[position]
            else:
                while len(token) == 1:
                    token = tokens.pop()
                    position -= len(token)
                token = next_shorter[token]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right``, lowest rank first, yields the same two tokens."""
        get_rank = self._ranks.get
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                get_rank(first + second, math.inf)
                for first, second in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return parts == [left, right]

    @cached_property
    def _automaton(self) -> Automaton:
        automaton = Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _next_shorter(self) -> dict[str, str]:
        """Mapping from each multi-byte token to its longest proper prefix in the vocabulary."""
        return {
            token: next(
                token[:n]
                for n in range(len(token) - 1, 0, -1)
                if token[:n] in self._ranks
            )
            for token in self._ranks
            if len(token) > 1
        }

    @cached_property
    def _token_bytes(self) -> pa.LargeBinaryArray:
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
