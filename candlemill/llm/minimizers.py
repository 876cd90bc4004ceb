"""Split texts into short overlapping chunks so that identical windows fall in chunks with the same key.

A window's minimizer, or *anchor*, is its n-gram with the smallest hash (Roberts et al., "Reducing storage requirements
for biological sequence comparison", 2004). It depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from candlemill.llm.batches import concat_ranges, run_starts

MIN_WINDOW = 8

_BLOCK_SIZE = 1 << 14
_POSITION_BITS = 20
# Odd multipliers with well-mixed bits, one per n-gram size, doubling from 8 to 64 bytes.
_HASH_MULTIPLIERS = (
    0x9E3779B97F4A7C15,
    0xBF58476D1CE4E5B9,
    0x94D049BB133111EB,
    0xFF51AFD7ED558CCD,
)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer. ``recurs`` flags runs where it occurs more than once."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram_share: float = 0.5
) -> MinimizerRuns:
    """Group all ``window``-byte windows of the texts delimited by ``offsets`` into runs of under ``window`` windows.

    Texts must be at least one window long. N-grams use the largest supported size that fits in ``gram_share`` of a
    window, with a minimum of 8 bytes.
    """
    gram_size = next((size for size in (64, 32, 16) if size <= gram_share * window), 8)
    block_starts = range(0, len(data) - window + 1, _BLOCK_SIZE)
    changes, positions, minimizers = map(
        np.concatenate,
        zip(
            *(
                _find_minimizer_changes(data, start, window, gram_size)
                for start in block_starts
            )
        ),
    )

    # Drop windows that cross a text boundary.
    starts = np.union1d(changes, offsets[:-1])
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_ids + 1] - window + 1
    )
    starts, ends, text_ids = (
        values[starts < ends] for values in (starts, ends, text_ids)
    )
    change_indices = np.searchsorted(changes, starts, "right") - 1
    positions = positions[change_indices]
    minimizers = minimizers[change_indices]

    # Periodic text selects the same n-gram repeatedly. Merge those ranges, then split them into runs of bounded length.
    first_idx = run_starts(text_ids, minimizers)
    last_idx = np.append(first_idx[1:], len(starts)) - 1
    max_run_length = window - gram_size + 1
    run_counts = -(-(ends[last_idx] - starts[first_idx]) // max_run_length)
    first_idx = np.repeat(first_idx, run_counts)
    last_idx = np.repeat(last_idx, run_counts)
    run_offsets = starts[first_idx] + concat_ranges(0, run_counts) * max_run_length
    return MinimizerRuns(
        text=text_ids[first_idx],
        start=(run_offsets - offsets[text_ids[first_idx]]).astype(np.int32),
        windows=np.minimum(max_run_length, ends[last_idx] - run_offsets).astype(
            np.int32
        ),
        anchor=minimizers[first_idx].view(np.int64),
        recurs=positions[first_idx] != positions[last_idx],
    )


def _find_minimizer_changes(
    data: np.ndarray, block_start: int, window: int, gram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the windows in a block where the minimizer changes, with each new minimizer's position and hash."""
    block = data[block_start : block_start + _BLOCK_SIZE + window - 1]
    hashes = np.ndarray(len(block) - 7, "<u8", block, strides=1) * np.uint64(
        _HASH_MULTIPLIERS[0]
    )
    for width, multiplier in zip((8, 16, 32), _HASH_MULTIPLIERS[1:]):
        if width < gram_size:
            left_hashes = hashes[:-width]
            hashes = ((left_hashes ^ (left_hashes >> 29)) + hashes[width:]) * np.uint64(
                multiplier
            )

    # Store the position in the low bits so that the sliding minimum breaks ties by the leftmost n-gram.
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    grams_per_window = window - gram_size + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    changes = run_starts(minima)
    positions = (minima[changes] & position_mask).astype(np.int64)
    return block_start + changes, block_start + positions, hashes[positions]
