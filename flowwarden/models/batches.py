"""Coalesce Arrow record batches within a partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Combine Spark's small record batches into larger tables to amortize per-batch overhead."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
