"""Exact deduplication of long substrings using suffix sorting.

Column-wise construction of the Burrows-Wheeler transform (BWT) takes one pass per symbol of the longest string, and the
BWT of a corpus would not fit on one machine. Documents are therefore split into short overlapping segments, keyed by a
minimizer (the anchor) so that identical windows share a key:

1. Shuffle only the keys. A segment whose key occurs once has no duplicate window and is never shuffled.
2. Shuffle the remaining segments by key and deduplicate them, keeping the earliest. A segment whose key, or each of
   whose longer anchors, is then unique is emitted whole. For the rest, tasks build the BWT and the longest common
   prefix (LCP) array. Suffixes that share a window-length prefix are adjacent in suffix order, and the earliest
   occurrence in each such LCP interval is emitted.
3. In each document, remove the bytes of the candidate windows that were not emitted, as these are the duplicates.

Hashes are only used to partition segments. Matches are determined by comparing bytes, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slices_by_weight,
    split_batches_by_bytes,
    find_true_runs,
    rebatch_by_group,
)
from candlemill.llm.collection_bwt import StringCollection, build_bwts
from candlemill.llm.corpus import (
    TEXT_KEY,
    doc_id_from_key,
    with_text_key,
    checkpoint,
    sanitize_text,
)
from candlemill.llm.minimizers import MIN_WINDOW, find_minimizer_runs
from candlemill.operators.skew import broadcast_if_small, get_shuffle_partitions
from candlemill.session import create_workspace
from candlemill.sources.task_files import TaskFileSystems, resolve_task_uri

_KEY_SCHEMA = "place long, variant long"
_RUN_SCHEMA = (
    f"{_KEY_SCHEMA}, start int, windows int, anchor long, lane int, repeated boolean"
)
_SEGMENT_SCHEMA = f"{_KEY_SCHEMA}, start int, anchor long, piece binary"
_DEDUPLICATED_SCHEMA = f"{_KEY_SCHEMA}, n_bytes long, kept_bytes binary, spans array<struct<start long, length long>>"
_POSITION_KEY = [*TEXT_KEY, "start"]

_SEGMENTS_PER_FILE = 50_000
_SEGMENTS_PER_COLLECTION = 2048


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, pieces_per_key: int = 1 << 15
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by start offset; matches may overlap but never cross
    documents. Each output row has ``doc_id``, ``n_bytes``, the removed ``spans`` (start, length), the remaining
    ``kept_bytes``, and those bytes decoded as ``text``, with any partially removed character replaced by U+FFFD.

    Null text is treated as empty. Rows with the same id and text count as one document and get identical results;
    different texts with the same id are ordered by hash. Other input columns are ignored, and empty input gives empty
    output. ``pieces_per_key`` limits how many segments one key sends to a task and does not affect the result.
    """
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}")
    key = list(TEXT_KEY)
    texts = with_text_key(docs).select(
        *key, sanitize_text().cast("binary").alias("text")
    )
    candidates = checkpoint(_find_candidate_runs(texts, min_bytes))

    segments = texts.join(candidates, key).mapInArrow(
        partial(_extract_segments, min_bytes), _SEGMENT_SCHEMA
    )
    segments = _split_skewed_keys(segments, candidates, min_bytes, pieces_per_key)
    scratch = resolve_task_uri(
        docs.sparkSession, create_workspace(docs.sparkSession, "transforms")
    )
    by_anchor = segments.repartition(
        get_shuffle_partitions(segments), "anchor"
    ).sortWithinPartitions("anchor")
    first_runs = by_anchor.mapInArrow(
        partial(_find_first_occurrences, min_bytes, scratch),
        f"{_KEY_SCHEMA}, start int, windows int",
    )
    first_runs = first_runs.groupBy(key).agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts")
    )

    runs = candidates.withColumn(
        "runs", F.transform("runs", lambda run: run.dropFields("anchor"))
    )
    deduplicated = (
        texts.join(runs, key, "left")
        .join(first_runs, key, "left")
        .mapInArrow(partial(_remove_repeated_spans, min_bytes), _DEDUPLICATED_SCHEMA)
    )
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text")
    return deduplicated.select(
        doc_id_from_key(), "n_bytes", "spans", "kept_bytes", text
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Find each text's ``runs`` of windows whose anchor occurs more than once in the corpus."""
    # A run's salt (the lane column) depends on its batch. Sorting keeps batches and salts stable across task retries.
    sorted_texts = texts.filter(F.octet_length("text") >= window).sortWithinPartitions(
        *TEXT_KEY
    )
    runs = sorted_texts.mapInArrow(partial(_find_runs, window), _RUN_SCHEMA)
    has_shared_anchor = F.count("*").over(Window.partitionBy("anchor", "lane")) > 1
    candidates = runs.withColumn(
        "repeated", F.col("repeated") | has_shared_anchor
    ).filter("repeated")
    run_list = F.collect_list(F.struct("start", "windows", "anchor")).alias("runs")
    return candidates.repartition(*TEXT_KEY).groupBy(*TEXT_KEY).agg(run_list)


def _split_skewed_keys(
    segments: DataFrame, candidates: DataFrame, window: int, pieces_per_key: int
) -> DataFrame:
    """Split the segments of skewed anchors into single windows, each rekeyed by its content hash."""
    counts = (
        candidates.select(F.explode("runs.anchor").alias("anchor"))
        .groupBy("anchor")
        .count()
    )
    skewed_keys = broadcast_if_small(
        counts.filter(F.col("count") > pieces_per_key).select("anchor")
    )
    if skewed_keys.isEmpty():
        return segments

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("piece")
            .agg(F.min(F.struct(*_POSITION_KEY)).alias("first"))
            .select("first.*", "piece")
        )

    skewed = deduplicate(segments.join(skewed_keys, "anchor", "left_semi"))
    skewed = skewed.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - window))
    )
    windows = skewed.selectExpr(
        *TEXT_KEY,
        "start + shift AS start",
        f"substring(piece, shift + 1, {window}) AS piece",
    )
    rekeyed = deduplicate(windows).withColumn("anchor", F.xxhash64("piece"))
    return segments.join(skewed_keys, "anchor", "left_anti").unionByName(rekeyed)


def _find_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        runs = find_minimizer_runs(*flatten_binary(batch["text"]), window)
        # Only one row per anchor needs salt 0 to match other batches. Salt the rest to avoid skew.
        _, first_indices, group_ids, counts = np.unique_all(runs.anchor)
        salts = np.arange(1, len(group_ids) + 1, dtype=np.int32)
        salts[first_indices] = 0
        yield pa.record_batch(
            {
                **{name: batch[name].take(runs.text) for name in TEXT_KEY},
                "start": runs.start,
                "windows": runs.windows,
                "anchor": runs.anchor,
                "lane": salts,
                "repeated": runs.recurs | (counts[group_ids] > 1),
            }
        )


def _flatten_runs(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset and window count of every run in a list column."""
    flat = runs.flatten()
    rows = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0))
    return rows, flat.field("start").to_numpy(), flat.field("windows").to_numpy()


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first copy of each segment, in corpus order. Later copies cannot hold a window's first occurrence."""
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_KEY])
    _, first_indices = np.unique(
        segments["piece"].dictionary_encode().indices.to_numpy(), return_index=True
    )
    return segments.take(first_indices)


def _extract_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = flatten_binary(batch["text"])
        rows, starts, n_windows = _flatten_runs(batch["runs"])
        begins, buffer = offsets[rows] + starts, data.tobytes()
        segments = [
            buffer[begin:end]
            for begin, end in zip(
                begins.tolist(), (begins + n_windows + window - 1).tolist()
            )
        ]
        columns = {name: batch[name].take(rows) for name in TEXT_KEY}
        columns |= {
            "start": starts,
            "anchor": batch["runs"].flatten().field("anchor"),
            "piece": segments,
        }
        yield _deduplicate_segments(pa.record_batch(columns))


def _find_first_occurrences(
    window: int, scratch: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that have no earlier occurrence. Input segments must be sorted by anchor."""
    filesystem, scratch_dir = TaskFileSystems().locate(scratch)
    for segments in rebatch_by_group(batches, "anchor", _SEGMENTS_PER_FILE):
        # The sort is stable, so segments with the same anchor stay in corpus order.
        segments = _deduplicate_segments(segments).sort_by("anchor")
        is_candidate = _may_have_duplicate_window(segments, window)
        unique_segments = segments.filter(~is_candidate)
        yield _build_window_runs(
            unique_segments,
            0,
            pc.binary_length(unique_segments["piece"]).to_numpy() - window + 1,
        )
        if is_candidate.any():
            yield from _find_first_occurrences_by_bwt(
                segments.filter(is_candidate), window, filesystem, scratch_dir
            )


def _may_have_duplicate_window(segments: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a mask that is False for segments whose windows cannot match each other or those of another segment."""
    _, _, group_ids, counts = np.unique_all(segments["anchor"].to_numpy())
    is_candidate = counts[group_ids] > 1
    singletons = segments["piece"].filter(~is_candidate).to_numpy(zero_copy_only=False)
    # Every window contains the middle of its segment, so if two windows match, the middle recurs at a later offset.
    is_candidate[~is_candidate] = [
        seg.rfind(seg[-window:window]) > len(seg) - window for seg in singletons
    ]
    if is_candidate.any():
        # A short anchor is often a common phrase, so recheck with longer ones. Equal windows share anchors of any size.
        runs = find_minimizer_runs(
            *flatten_binary(segments["piece"].filter(is_candidate)),
            window,
            gram_share=1,
        )
        _, _, group_ids, counts = np.unique_all(runs.anchor)
        is_candidate[np.flatnonzero(is_candidate)] = (
            np.bincount(runs.text, runs.recurs | (counts[group_ids] > 1)) > 0
        )
    return is_candidate


def _find_first_occurrences_by_bwt(
    segments: pa.RecordBatch,
    window: int,
    filesystem: arrow_fs.FileSystem,
    scratch_dir: str,
) -> Iterator[pa.RecordBatch]:
    """Run the BWT step of :func:`_find_first_occurrences` in chunks that keep each anchor's segments together."""
    bounds = np.append(run_starts(segments["anchor"].to_numpy()), segments.num_rows)
    anchor_slices = slices_by_weight(np.diff(bounds), _SEGMENTS_PER_COLLECTION)
    chunks = [
        segments[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        for anchor_slice in anchor_slices
    ]
    collections = [StringCollection(chunk["piece"]) for chunk in chunks]
    for (bwt, lcp), chunk, collection in zip(
        build_bwts(collections, filesystem, scratch_dir), chunks, collections
    ):
        rows, offsets, n_windows = _earliest_per_lcp_interval(
            collection, bwt, lcp, window
        )
        yield _build_window_runs(
            chunk.select(_POSITION_KEY).take(rows), offsets, n_windows
        )


def _build_window_runs(
    segments: pa.RecordBatch, offsets: np.ndarray | int, n_windows: np.ndarray
) -> pa.RecordBatch:
    starts = segments["start"].to_numpy() + offsets
    columns = {name: segments[name] for name in TEXT_KEY}
    return pa.record_batch(
        columns
        | {"start": starts.astype(np.int32), "windows": n_windows.astype(np.int32)}
    )


def _earliest_per_lcp_interval(
    collection: StringCollection, bwt: np.ndarray, lcp: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, offset and length of each run of windows that are first occurrences."""
    # Pad with one column beyond the maximum window count, so runs from different strings do not merge.
    width = collection.longest - window + 2
    positions = np.flatnonzero(np.arange(width) <= collection.lengths[:, None] - window)
    interval_ids = np.cumsum(lcp < window)[
        collection.suffix_ranks(bwt, width).ravel()[positions]
    ]
    earliest = np.full(len(lcp) + 1, positions[-1])
    np.minimum.at(earliest, interval_ids, positions)
    is_first = np.zeros(len(collection.lengths) * width, bool)
    is_first[earliest[interval_ids]] = True
    begins, ends = find_true_runs(is_first)
    return *np.divmod(begins, width), ends - begins


def _remove_repeated_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = flatten_binary(batch["text"])
        is_duplicate_start = np.zeros(len(data), bool)
        for column, is_duplicate in (("runs", True), ("firsts", False)):
            rows, starts, n_windows = _flatten_runs(batch[column])
            is_duplicate_start[concat_ranges(offsets[rows] + starts, n_windows)] = (
                is_duplicate
            )

        # Extend each run of duplicate windows to the end of its last window, then merge overlapping or adjacent spans.
        begins, ends = find_true_runs(is_duplicate_start)
        ends = ends + window - 1
        rows = np.searchsorted(offsets, begins, "right") - 1
        is_new_span = np.ones(len(begins), bool)
        is_new_span[1:] = (begins[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        rows, begins, lengths = (
            rows[is_new_span],
            begins[is_new_span],
            ends[np.roll(is_new_span, -1)] - begins[is_new_span],
        )

        span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        spans = pa.StructArray.from_arrays(
            [begins - offsets[rows], lengths], ["start", "length"]
        )
        kept_bytes = np.delete(data, concat_ranges(begins, lengths))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in TEXT_KEY},
                "n_bytes": np.diff(offsets),
                "kept_bytes": binary_array(
                    kept_bytes, offsets - lengths_to_offsets(lengths)[span_offsets]
                ),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            }
        )
