"""Convert lines to word sets, ordered rarest word first, and summarise them for a set-similarity join."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from candlemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from candlemill.llm.corpus import TEXT_KEY, checkpoint
from candlemill.llm.word_hashes import buckets, count_by_bucket, hash_words, mix64
from candlemill.operators.ranking import get_top_n_per_group

LINE_KEY = (*TEXT_KEY, "line")
MAX_BITMAP_WORDS = 16

_SUMMARY_SCHEMA = "place long, variant long, line int, size int, prefix array<int>, bitmap binary, high long, low long"
# A word's sort key holds this many bits of its hash, with its frequency class in the remaining high bits.
_HASH_BITS = 58
# Sized so that a chunk of text and the arrays derived from it fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


def distinct_line_sets(
    texts: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Deduplicate lines by word set, keeping the first. Expects the non-null texts from ``with_text_key``.

    Each row has its :data:`LINE_KEY`; the ``size`` of its set; a ``prefix`` with the hashes of its rarest words, long
    enough that two sets meeting ``threshold`` share one; and a ``bitmap`` in which each word toggles one bit.
    Words are identified by 58-bit hashes, and sets by two sums of those hashes.

    Word frequencies are counted over all texts in ``2 ** counter_bits`` counters. Collisions overestimate them, which
    only affects performance: the join is exact for any word ordering, as long as all tasks use the same one.
    """
    texts = texts.withColumn("text", texts["text"].cast("binary"))
    counts = count_by_bucket(texts.select("text"), _iter_word_hashes, counter_bits)
    classes = np.minimum(2 * np.log2(counts + 1), (1 << 64 - _HASH_BITS) - 1).astype(
        np.uint8
    )
    broadcast_classes = texts.sparkSession.sparkContext.broadcast(classes)
    lines = texts.mapInArrow(
        partial(_summarise_batches, broadcast_classes, threshold), _SUMMARY_SCHEMA
    )
    return checkpoint(
        get_top_n_per_group(lines, ["high", "low"], LINE_KEY, 1).select(
            *LINE_KEY, "size", "prefix", "bitmap"
        )
    )


def _iter_word_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for chunk in split_batches_by_bytes([batch], "text", _CHUNK_BYTES):
        yield hash_words(b"\n".join(chunk["text"].to_pylist()))[1]


def _summarise_batches(
    classes: Broadcast, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = split_batches_by_bytes([batch], "text", _CHUNK_BYTES)
        yield pa.concat_batches(
            [_summarise_lines(chunk, classes.value, threshold) for chunk in chunks]
        )


def _summarise_lines(
    batch: pa.RecordBatch, classes: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    line_indices, sizes, words = _build_sorted_word_sets(b"\n".join(texts), classes)
    line_offsets = lengths_to_offsets(
        np.array([text.count(b"\n") + 1 for text in texts])
    )
    row_indices = np.searchsorted(line_offsets, line_indices, "right") - 1
    starts = lengths_to_offsets(sizes)[:-1]
    prefix_sizes = sizes + (-sizes * threshold.numerator // threshold.denominator) + 1
    prefixes = words[concat_ranges(starts, prefix_sizes)].astype(np.int32)
    mixed_hashes = mix64(words).view(np.int64)
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in TEXT_KEY},
            "line": (line_indices - line_offsets[row_indices]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_sizes).astype(np.int32), prefixes
            ),
            "bitmap": _build_bitmaps(mixed_hashes, sizes),
            "high": np.add.reduceat(mixed_hashes, starts),
            "low": np.add.reduceat(words.view(np.int64), starts),
        }
    )


def _build_sorted_word_sets(
    text: bytes, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of lines with words, their set sizes, and the concatenated sets, each rarest word first."""
    starts, hashes = hash_words(text)
    words = (
        classes[buckets(hashes, classes)].astype(np.uint64) << _HASH_BITS
        | hashes & (1 << _HASH_BITS) - 1
    )
    newlines = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
    bounds = np.concatenate([[0], np.searchsorted(starts, newlines), [len(starts)]])
    line_indices = np.flatnonzero(np.diff(bounds))
    for start, end in zip(
        bounds[line_indices].tolist(), bounds[line_indices + 1].tolist()
    ):
        words[start:end].sort()
    is_first = np.ones(len(words), bool)
    is_first[1:] = words[1:] != words[:-1]
    is_first[bounds[line_indices]] = True
    return (
        line_indices,
        np.add.reduceat(is_first, bounds[line_indices], dtype=np.int64),
        words[is_first],
    )


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build bitmaps with one to two bits per word. Power-of-two widths let a bitmap XOR-fold to any narrower width."""
    widths = 64 << np.ceil(np.log2(np.clip(sizes / 64, 1, MAX_BITMAP_WORDS))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(widths)
    flip_counts = np.bincount(
        np.repeat(offsets[:-1], sizes) + (hashes & np.repeat(widths - 1, sizes)),
        minlength=offsets[-1],
    )
    return binary_array(np.packbits(flip_counts.astype(np.uint8) & 1), offsets // 8)
