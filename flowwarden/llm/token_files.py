"""Write and read token IDs as Arrow stream files that a trainer can memory-map.

Documents are sorted by ID, concatenated and packed into fixed-length sequences. Each shard is an
Arrow IPC stream with one row per sequence:

``input_ids``
    A fixed-size list of ``uint16``, or of ``uint32`` for larger vocabularies.
``attention_mask``
    A fixed-size list of booleans; false for the padding at the end of the shard's last sequence.
``doc_ids``, ``doc_ends``
    The IDs of the documents that end in the sequence, and their exclusive end offsets.

Documents never span shards. The Parquet table ``manifest`` lists the shards in order. Each task
attempt uses unique file names and Spark commits the manifest last, so files from failed or
duplicate attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.llm.batches import (
    flatten_lists,
    to_list_array,
    offsets_to_parent_indices,
    iter_text_blocks,
)
from flowwarden.llm.tokenizing import BroadcastTokenizer, compute_checksums
from flowwarden.session import ship_package
from flowwarden.storage import StoragePath, escape_glob_path

_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"
_MAX_READ_TASKS = 100_000


@dataclass(frozen=True)
class ShardLayout:
    """Shard size and padding settings. A shard is closed after the block that reaches ``tokens_per_shard``."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_shard: int = 2**27
    pad_id: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.sequences_per_batch, self.tokens_per_shard)
            < 1
            or self.pad_id < 0
        ):
            raise InvalidInputError(
                f"Sizes must be positive and ids not negative: {self}"
            )


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Tokenize each text, append ``end_id`` and write the tokens to a new directory on shared storage.

    Null texts are treated as empty and produce only ``end_id``. Rows are not deduplicated. Null IDs
    sort first, and ties on ID are broken by a hash of the text. An empty DataFrame produces no
    shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    token_dtype = (
        np.uint16
        if max(tokenizer.n_ids - 1, end_id, layout.pad_id) < 2**16
        else np.uint32
    )
    writer = _ShardWriter(
        StoragePath(spark, output_dir).uri(), tokenizer, end_id, token_dtype, layout
    )
    shards_df = (
        documents.select(
            F.col(id_column).cast("bigint").alias("doc_id"),
            F.col(text_column).cast("string").alias("text"),
        )
        .orderBy("doc_id", F.xxhash64("text"))
        .mapInArrow(
            writer.write,
            "file string, n_documents bigint, n_tokens bigint, n_sequences bigint",
        )
    )
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shards_df.select(
        "*",
        F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0)).alias(
            "first_token"
        ),
        F.coalesce(F.sum("n_sequences").over(preceding_window), F.lit(0)).alias(
            "first_sequence"
        ),
    ).write.parquet(f"{output_dir}/manifest")
    return TokenFiles(spark, output_dir)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, counts, and global token and sequence offsets."""
        return self.spark.read.parquet(escape_glob_path(f"{self.folder}/manifest"))

    def shard(self, file_name: str) -> Shard:
        """Open a shard listed in the manifest for random access."""
        return Shard(f"{StoragePath(self.spark, self.folder).uri()}/{file_name}")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``ids`` and ``ids_crc32``."""
        ship_package(self.spark)
        shards_df = self.manifest().select("file", "first_token")
        n_tasks = min(max(shards_df.count(), 1), _MAX_READ_TASKS)
        read_partition = partial(
            _read_documents, StoragePath(self.spark, self.folder).uri()
        )
        return shards_df.repartition(n_tasks).mapInArrow(
            read_partition, _DOCUMENT_SCHEMA
        )


class Shard:
    """Random-access reader for a shard's sequences. Local or mounted files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        with _open(uri) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._n_sequences = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask as zero-copy views."""
        batch_index, row_index = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


@dataclass(frozen=True)
class _TokenChunk:
    """Contiguous token IDs, with the IDs and exclusive end offsets of the documents ending in them."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def followed_by(self, other: _TokenChunk) -> _TokenChunk:
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, other.ends + len(self.ids)]),
        )

    def cut(self, offset: int) -> tuple[_TokenChunk, _TokenChunk]:
        n_complete_docs = np.searchsorted(self.ends, offset, side="right")
        return (
            _TokenChunk(
                self.ids[:offset],
                self.doc_ids[:n_complete_docs],
                self.ends[:n_complete_docs],
            ),
            _TokenChunk(
                self.ids[offset:],
                self.doc_ids[n_complete_docs:],
                self.ends[n_complete_docs:] - offset,
            ),
        )


@dataclass(frozen=True)
class _ShardWriter:
    folder_uri: str
    tokenizer: BroadcastTokenizer
    end_id: int
    id_type: type
    layout: ShardLayout

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self.id_type), self.layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a sorted partition as shards whose file names sort in document order."""
        chunks = self._encode(batches)
        for shard_index, first_chunk in enumerate(chunks):
            file_name = f"{TaskContext.get().partitionId():010d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.arrows"
            shard_stats = self._write_shard(file_name, chain([first_chunk], chunks))
            yield pa.RecordBatch.from_pylist([{"file": file_name, **shard_stats}])

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        for batch in batches:
            for row_slice, texts in iter_text_blocks(batch["text"]):
                token_ids, offsets = self.tokenizer.encode(texts, self.end_id)
                yield _TokenChunk(
                    token_ids.astype(self.id_type),
                    batch["doc_id"][row_slice],
                    offsets[1:],
                )

    def _write_shard(
        self, file_name: str, chunks: Iterator[_TokenChunk]
    ) -> dict[str, int]:
        seq_len = self.layout.sequence_length
        tokens_per_batch = seq_len * self.layout.sequences_per_batch
        filesystem, output_dir = _resolve_filesystem(self.folder_uri)
        filesystem.create_dir(output_dir)
        n_documents, n_tokens, buffer = 0, 0, None
        with filesystem.open_output_stream(
            f"{output_dir}/{file_name}"
        ) as sink, pa.ipc.new_stream(sink, self.schema) as stream:
            for chunk in chunks:
                buffer = buffer.followed_by(chunk) if buffer else chunk
                while len(buffer.ids) >= tokens_per_batch:
                    full_chunk, buffer = buffer.cut(tokens_per_batch)
                    stream.write_batch(self._as_batch(full_chunk))
                n_documents += len(chunk.ends)
                n_tokens += len(chunk.ids)
                if n_tokens >= self.layout.tokens_per_shard:
                    break
            if len(buffer.ids):
                stream.write_batch(self._as_batch(buffer))
        return {
            "n_documents": n_documents,
            "n_tokens": n_tokens,
            "n_sequences": -(-n_tokens // seq_len),
        }

    def _as_batch(self, chunk: _TokenChunk) -> pa.RecordBatch:
        seq_len = self.layout.sequence_length
        padding = (0, -len(chunk.ids) % seq_len)
        padded_ids = np.pad(chunk.ids, padding, constant_values=self.layout.pad_id)
        list_offsets = np.searchsorted(
            chunk.ends, np.arange(0, len(padded_ids) + 1, seq_len), side="right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(padded_ids, seq_len),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(chunk.ids), bool), padding), seq_len
            ),
            to_list_array(chunk.doc_ids, list_offsets),
            to_list_array(
                ((chunk.ends - 1) % seq_len + 1).astype(np.int32), list_offsets
            ),
        ]
        return pa.record_batch(columns, schema=self.schema)


def _read_documents(
    folder_uri: str, shards: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
        token_offset, buffer = shard["first_token"], None
        with _open(f"{folder_uri}/{shard['file']}") as source:
            for batch in pa.ipc.open_stream(source):
                buffer = (
                    buffer.followed_by(_batch_to_token_chunk(batch))
                    if buffer
                    else _batch_to_token_chunk(batch)
                )
                if len(buffer.ends):
                    complete_docs, buffer = buffer.cut(buffer.ends[-1])
                    offsets = np.concatenate([[0], complete_docs.ends])
                    yield pa.record_batch(
                        {
                            "doc_id": complete_docs.doc_ids,
                            "start": token_offset + offsets[:-1],
                            "ids": to_list_array(
                                complete_docs.ids.astype(np.int32), offsets
                            ),
                            "ids_crc32": compute_checksums(complete_docs.ids, offsets),
                        }
                    )
                    token_offset += len(complete_docs.ids)


def _batch_to_token_chunk(batch: pa.RecordBatch) -> _TokenChunk:
    token_ids = batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
    doc_ends, list_offsets = flatten_lists(batch["doc_ends"])
    sequence_starts = (
        offsets_to_parent_indices(list_offsets) * batch["input_ids"].type.list_size
    )
    return _TokenChunk(
        token_ids.to_numpy(), batch["doc_ids"].flatten(), sequence_starts + doc_ends
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_stream(path)
    )
