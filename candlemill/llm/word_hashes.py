"""Vectorized word hashing, and corpus-wide hash counts in a fixed-size table."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.batches import (
    pack_by_shard,
    packed_schema,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    unbundle,
)
from candlemill.operators.skew import get_shuffle_partitions

_COUNTS_SCHEMA = packed_schema("bucket int, count long")
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
# The constants of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and unsigned 64-bit hash of each word in a text."""
    data = np.frombuffer(text + b" " * 8, np.uint8)
    starts, ends = find_true_runs(
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    )
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _STEP
        )

    # A word's hash is the sum of the hashes of its 8-byte chunks, each mixed with its distance from the word's end.
    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) >> 3
    tail_offsets = concat_ranges(1, n_tail_chunks) << 3
    tail_hashes = hash_chunks(
        np.repeat(starts[long_words], n_tail_chunks) + tail_offsets,
        np.repeat(lengths[long_words], n_tail_chunks) - tail_offsets,
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return starts, hashes


def count_by_bucket(
    df: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    bits: int,
) -> np.ndarray:
    """Count the hashes of ``df``, bucketed by their low ``bits`` bits. The result size is independent of row count."""
    n_shards = get_shuffle_partitions(df)

    def pack_counts(totals: np.ndarray) -> pa.RecordBatch:
        nonzero = np.flatnonzero(totals)
        return pack_by_shard(
            pa.record_batch(
                {"bucket": nonzero.astype(np.int32), "count": totals[nonzero]}
            ),
            nonzero * n_shards >> bits,
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for hashes in hash_batch(batch):
                np.add.at(totals, buckets(hashes, totals), 1)
        yield pack_counts(totals)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(1 << bits, np.int64)
        for counts in map(unbundle, batches):
            np.add.at(totals, counts["bucket"].to_numpy(), counts["count"].to_numpy())
        return totals

    by_shard = df.mapInArrow(count_partition, _COUNTS_SCHEMA).repartition("shard")
    return merge_counts(
        by_shard.mapInArrow(
            lambda batches: [pack_counts(merge_counts(batches))], _COUNTS_SCHEMA
        )
        .toArrow()
        .to_batches()
    )


def buckets(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return each hash's index in ``table``, which has one entry per bucket of :func:`count_by_bucket`."""
    return hashes.astype(np.int64) & (len(table) - 1)
