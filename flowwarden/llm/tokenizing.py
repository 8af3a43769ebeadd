"""Encode text as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from flowwarden.errors import MissingInputError
from flowwarden.llm.batches import flatten_lists, to_list_array, lengths_to_offsets
from flowwarden.llm.word_cache import WordCache
from flowwarden.session import ship_package

_ENCODE_BATCH_SIZE = 512


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path; ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {file_name}"
        )
    return os.path.join(directory, file_name)


class BroadcastTokenizer:
    """A tokenizer whose definition is read on the driver and broadcast to the executors.

    Texts are encoded without truncation and no special tokens are added. Special token strings in
    the input are treated as plain text, so a document cannot inject a document boundary.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._definition = spark.sparkContext.broadcast(definition)
        ship_package(spark)

    def encode(
        self, texts: pa.LargeBinaryArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, with ``end_id`` after each text, and the per-text offsets."""
        token_ids, offsets = flatten_lists(
            _get_worker_encoder(self._definition.value)(texts)
        )
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(
    definition: str,
) -> Callable[[pa.LargeBinaryArray], pa.ListArray]:
    """Return the encoder, built once per worker process so that its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[bytes]) -> pa.ListArray:
        strings = [text.decode(errors="replace") for text in texts]
        token_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(token_ids), np.int32),
            lengths_to_offsets(list(map(len, token_ids))),
        )

    def encode_in_batches(texts: list[bytes]) -> pa.ListArray:
        starts = range(0, len(texts), _ENCODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                encode_batch(texts[start : start + _ENCODE_BATCH_SIZE])
                for start in starts
            ]
        )

    if _encodes_words_separately(tokenizer):
        return WordCache(encode_in_batches).encode
    return lambda texts: encode_in_batches(texts.to_pylist())


def _encodes_words_separately(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the CRC-32 of each slice of token IDs, serialized as little-endian ``uint32``."""
    token_ids = token_ids.astype("<u4")
    return pa.array(
        [
            zlib.crc32(token_ids[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        pa.int64(),
    )
