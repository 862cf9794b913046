"""Arrow batches cut to what a task should hold at once.

``groupBy().applyInPandas`` costs about a millisecond a group. Operators with
very many small groups sort each partition by the group's key instead and read
it as a stream; a group may span batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Split batches that are sorted by integer ``keys`` into one batch a group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        if held and last != tuple(values[:, 0]):
            yield _joined(held)
            held = []
        for low, high in zip(edges[:-1], edges[1:]):
            held.append(batch.slice(low, high - low))
            if high < batch.num_rows:
                yield _joined(held)
                held = []
        last = tuple(values[:, -1])
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def limited_batches(batches: Iterator[pa.RecordBatch], text: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text column holds about ``most_bytes``; a
    longer text comes alone. Memory that Arrow holds in reserve is given back at
    the end: the worker may go on with another stage."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(low, high - low)
            low = high
    pa.default_memory_pool().release_unused()
