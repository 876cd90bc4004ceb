"""Helpers for processing Arrow batches with bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``weights`` into contiguous slices. A slice's total may exceed ``limit`` by less than its last weight."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    return (
        slice(start, end)
        for start, end in pairwise([*run_starts(slice_ids).tolist(), len(weights)])
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``target_bytes`` of a string column. The column must not contain nulls."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_weight(
                pc.binary_length(batch[column]).to_numpy(), target_bytes
            )
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``min_rows`` rows without splitting groups. Input must be sorted by the integer ``key``."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = int(run_starts(batch[key].to_numpy())[-1])
        if last_group_start and buffered_rows + last_group_start >= min_rows:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_group_start:]
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of :func:`flatten_binary`.

    Offsets are measured in elements of ``data``, not bytes.
    """
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including 0 for non-empty input."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def pack_by_shard(batch: pa.RecordBatch, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Pack a batch into one row of lists per ``shard``. A few long lists are far cheaper to shuffle than tiny rows."""
    sort_indices = np.argsort(shard_ids)
    starts = run_starts(shard_ids[sort_indices])
    offsets = np.append(starts, len(sort_indices)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, batch[name].take(sort_indices))
        for name in batch.column_names
    }
    return pa.record_batch(
        {"shard": shard_ids[sort_indices[starts]].astype(np.int64), **list_columns}
    )


def unbundle(bundles: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack the output of :func:`pack_by_shard` into individual rows."""
    return pa.record_batch(
        {name: bundles[name].flatten() for name in bundles.column_names[1:]}
    )


def packed_schema(schema: str) -> str:
    """Return the output schema of :func:`pack_by_shard` for an input schema of primitive columns."""
    return ", ".join(
        [
            "shard long",
            *("{} array<{}>".format(*field.split()) for field in schema.split(",")),
        ]
    )
