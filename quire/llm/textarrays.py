"""Arrow and NumPy helpers that cut whole batches of texts into pieces at once.

Tasks get texts as Arrow batches. The functions here work on a batch's UTF-8
bytes as one array, so cutting and counting words costs no Python step per
word. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Texts of one step hold about this many bytes, so that a task's memory doesn't grow with the batch.
STEP_BYTES = 2 << 20


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offset of each value (one more than values)."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def in_steps(batches: Iterator[pa.RecordBatch], column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = np.diff(column_bytes(batch.column(column))[1])
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose value i is ``data[offsets[i]:offsets[i + 1]]``, without copying."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    )


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and the number of words before each text (one more than texts)."""
    solid = ~WHITE[data]
    before = np.empty(len(data), dtype=bool)
    before[1:] = ~solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(solid & before)
    position = np.concatenate(([0], np.cumsum(solid)))
    kept = data[solid]
    array = binary_array(kept, np.append(position[starts], len(kept)))
    return array, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


def complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, whole, from batches in which equal keys follow each other."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        changed = np.zeros(table.num_rows, dtype=bool)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
        edges = [0, *np.flatnonzero(changed), table.num_rows]
        for start, end in zip(edges, edges[1:]):
            key = tuple(column[start] for column in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)
