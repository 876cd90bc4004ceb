"""Candidate filters for the set-similarity join, applied to the postings within a task.

A posting records that a word occurs at a given ``position`` in a line's prefix. Two lines that meet the Jaccard threshold
pass every filter at their first shared word (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008; the bitmap bound follows Sandes et al., "Bitmap filter: Speeding up exact set similarity joins", 2020).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from candlemill.llm.batches import flatten_binary, concat_ranges, slices_by_weight
from candlemill.llm.line_sets import LINE_KEY, MAX_BITMAP_WORDS

POSTING_COLUMNS = (*LINE_KEY, "size", "bitmap", "position", "word")
EARLIER_LINE_KEY = tuple(f"earlier_{name}" for name in LINE_KEY)

_PAIR_BATCH_SIZE = 1 << 17
# Maximum number of candidates checked per posting when searching only for the best one.
_TRIES = 256


def likeliest_partners(
    threshold: Fraction, postings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield postings that may match an earlier line, each with the best candidate found, if any, and its ``distance``.

    A posting is omitted only if it was checked against all postings for its word and none passed the filters.
    """
    all_rows_mask = np.ones(postings.num_rows, bool)
    cells = _PostingCells(postings, threshold, all_rows_mask, all_rows_mask)
    best = np.full(postings.num_rows, no_match := np.iinfo(np.int64).max)
    for later, earlier, distances in cells.candidates(_TRIES):
        np.minimum.at(best, later, distances << 32 | earlier)

    is_partial_search = postings["is_tiled"].to_numpy(zero_copy_only=False)
    is_partial_search[cells.probes] |= cells.partner_counts > _TRIES
    rows = np.flatnonzero(is_partial_search | (best != no_match))
    candidate_rows = pa.array(best[rows] & 0xFFFFFFFF, mask=best[rows] == no_match)
    candidate_columns = {
        alias: postings[name].take(candidate_rows)
        for name, alias in zip(LINE_KEY, EARLIER_LINE_KEY)
    }
    posting_columns = {name: postings[name].take(rows) for name in POSTING_COLUMNS}
    yield pa.record_batch(
        posting_columns | candidate_columns | {"distance": best[rows] >> 32}
    )


def all_partners(
    threshold: Fraction, postings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Pair each ``is_probe`` posting with every earlier line among the non-probe postings that passes the filters."""
    is_probe = postings["is_probe"].to_numpy(zero_copy_only=False)
    lines = postings.select(LINE_KEY)
    for later, earlier, _ in _PostingCells(
        postings, threshold, is_probe, ~is_probe
    ).candidates(postings.num_rows):
        yield pa.record_batch(
            [*lines.take(later).columns, *lines.take(earlier).columns],
            [*LINE_KEY, *EARLIER_LINE_KEY],
        )


def cell_keys(postings: pa.RecordBatch) -> np.ndarray:
    """Pack ``tile`` and ``word`` into a join key. Only postings with the same key are compared."""
    return (postings["tile"].to_numpy() << 32) + postings["word"].to_numpy()


class _PostingCells:
    """Complete cells of postings, in which probe postings are matched against the indexed postings of the same cell."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        threshold: Fraction,
        is_probe: np.ndarray,
        is_indexed: np.ndarray,
    ):
        self._shared, self._whole = threshold.as_integer_ratio()
        self._keys = [batch[name].to_numpy() for name in LINE_KEY]
        self._sizes = batch["size"].to_numpy().astype(np.int64)
        self._remaining = self._sizes - batch["position"].to_numpy()
        self._widths, self._folded = _fold_bitmaps(batch["bitmap"])

        cells = np.unique_inverse(cell_keys(batch)).inverse_indices << 32
        sort_order = np.argsort(cells | self._sizes)
        self.probes = sort_order[is_probe[sort_order]]
        self._indexed = sort_order[is_indexed[sort_order]]

        # The length filter and the probe-side positional filter together bound the candidate set sizes.
        sizes = self._sizes[self.probes]
        index_keys = (cells | self._sizes)[self._indexed]
        min_sizes = -(-sizes * self._shared // self._whole)
        self._largest = (
            self._remaining[self.probes] * (self._shared + self._whole) // self._shared
            - sizes
        )
        self._firsts = np.searchsorted(index_keys, cells[self.probes] + min_sizes)
        ends = np.searchsorted(index_keys, cells[self.probes] + self._largest, "right")
        self.partner_counts = np.maximum(ends - self._firsts, 0)

    def candidates(
        self, max_candidates: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield probe indices, their earlier candidates' indices, and lower bounds on the number of differing words.

        Only the first ``max_candidates`` candidates of each probe are checked.
        """
        counts = np.minimum(self.partner_counts, max_candidates)
        bitmaps64 = self._folded[1][:, 0]
        max_distances = self._max_difference(self._sizes[self.probes] + self._largest)
        for chunk in slices_by_weight(counts, _PAIR_BATCH_SIZE):
            later = np.repeat(self.probes[chunk], counts[chunk])
            earlier = self._indexed[concat_ranges(self._firsts[chunk], counts[chunk])]
            within_bound = np.bitwise_count(
                bitmaps64[later] ^ bitmaps64[earlier]
            ) <= np.repeat(max_distances[chunk], counts[chunk])
            later = later[within_bound]
            earlier = earlier[within_bound]

            # Apply the positional filter on the candidate side.
            total_sizes = self._sizes[later] + self._sizes[earlier]
            is_candidate = (
                self._remaining[earlier] * (self._shared + self._whole)
                >= total_sizes * self._shared
            )
            is_candidate &= self._precedes(earlier, later)
            later = later[is_candidate]
            earlier = earlier[is_candidate]
            total_sizes = total_sizes[is_candidate]

            distances = self._distances(later, earlier)
            within_bound = distances <= self._max_difference(total_sizes)
            yield later[within_bound], earlier[within_bound], distances[within_bound]

    def _max_difference(self, total_sizes: np.ndarray) -> np.ndarray:
        return (
            total_sizes * (self._whole - self._shared) // (self._whole + self._shared)
        )

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_earlier = np.zeros(len(left), bool)
        for key in reversed(self._keys):
            is_earlier = np.where(
                key[left] == key[right], is_earlier, key[left] < key[right]
            )
        return is_earlier

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        widths = np.minimum(self._widths[left], self._widths[right])
        distances = np.zeros(len(left), np.int64)
        for width, bitmaps in self._folded.items():
            pairs = np.flatnonzero(widths == width)
            distances[pairs] = np.bitwise_count(
                bitmaps[left[pairs]] ^ bitmaps[right[pairs]]
            ).sum(axis=1)
        return distances


def _fold_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return each bitmap's width in 64-bit words and, for every width, a matrix of all bitmaps XOR-folded to it."""
    data, offsets = flatten_binary(bitmaps)
    widths = np.diff(offsets) // 8
    width = MAX_BITMAP_WORDS
    folded = {width: np.zeros((len(bitmaps), width), np.uint64)}
    folded[width][np.arange(width) < widths[:, None]] = data.view(np.uint64)
    while width := width // 2:
        folded[width] = folded[2 * width][:, :width] ^ folded[2 * width][:, width:]
    return widths, folded
