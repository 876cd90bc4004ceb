"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Each iteration extends every string by one symbol to the left and inserts the new suffixes (Bauer, Cox and Rosone,
"Lightweight algorithms for constructing and inverting the BWT of string collections", 2013). The longest common prefix
(LCP) array follows Cox et al., "Lightweight LCP construction for very large collections of strings", 2016. Suffixes are
never compared directly.
"""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs

from candlemill.llm.batches import flatten_binary

# Number of columns inserted per pass, between reading a partial BWT from one file and writing it to the next.
_ROUNDS_PER_PASS = 24
# Entries are shifted in blocks so that temporary arrays stay in the CPU cache and avoid new page allocations.
_BLOCK_SIZE = 1 << 14


class StringCollection:
    """A collection of byte strings and the state of its BWT construction. The BWT itself is stored separately.

    Strings must not contain 0xFF: each symbol is a byte value plus one, and zero is a terminator that never matches.
    Longer strings start earlier, so that all strings reach their first symbol in the last iteration.
    """

    def __init__(self, strings: pa.Array):
        data, offsets = flatten_binary(strings)
        self.lengths = np.diff(offsets)
        self.longest = int(self.lengths.max())
        # Row i holds the symbol preceding offset i in each string.
        self._before = np.zeros((self.longest + 1, len(strings)), np.uint8)
        self._before[1:].T[np.arange(self.longest) < self.lengths[:, None]] = data + 1
        self.prefix_type = np.min_scalar_type(self.longest + 1)
        self._entry_type = np.dtype(
            np.uint32 if len(data) + len(strings) < 1 << 24 else np.uint64
        )
        # Sorted BWT positions of the most recently inserted suffixes, and the indices of their strings.
        self._places = self._owners = np.empty(0, np.int64)

    def insert_columns(
        self, offsets: range, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert the suffixes starting at the descending ``offsets`` into the BWT and LCP array of later suffixes."""
        # Insertions never reorder existing suffixes, so their entries are sorted once for all iterations.
        entries = np.sort(
            np.delete(self._entries(bwt, np.arange(len(bwt))), self._places)
        )
        symbols = bwt[self._places]
        buffers = np.empty(
            (2, len(bwt) + len(offsets) * len(self.lengths)), entries.dtype
        )
        for offset in offsets:
            merged = buffers[offset % 2, : len(lcp)]
            lcp = self._insert_column(offset, symbols, entries, lcp, merged)
            entries = merged
            symbols = self._before[offset].take(self._owners)
        bwt = np.empty(len(lcp), np.uint8)
        bwt[_entry_positions(entries)], bwt[self._places] = (
            entries >> _position_bits(entries.dtype),
            symbols,
        )
        return bwt, lcp

    def _entries(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Pack each symbol (high bits) with its position (low bits) into a sort key for the extended suffix."""
        return symbols.astype(self._entry_type) << _position_bits(
            self._entry_type
        ) | positions.astype(self._entry_type)

    def _insert_column(
        self,
        offset: int,
        symbols: np.ndarray,
        entries: np.ndarray,
        lcp: np.ndarray,
        merged: np.ndarray,
    ) -> np.ndarray:
        """Extend the most recently inserted suffixes by their ``symbols`` and return the updated LCP array.

        ``entries`` is sorted and excludes those suffixes. The output buffer ``merged`` receives both the existing and
        the new entries, with updated positions.
        """
        symbol_order = np.argsort(symbols, kind="stable")
        new_entries = self._entries(symbols, self._places).take(symbol_order)
        ranks = np.searchsorted(entries, new_entries) + np.arange(len(new_entries))

        # Empty suffixes sort first, in the order in which their strings became active.
        new_string_ids = np.flatnonzero(self.lengths == offset)
        n_active = len(self._owners) + len(new_string_ids)
        self._places = np.concatenate(
            [np.arange(len(self._owners), n_active), n_active + ranks]
        )
        self._owners = np.concatenate([new_string_ids, self._owners.take(symbol_order)])

        is_existing = np.ones(n_active + len(lcp), bool)
        is_existing[self._places] = False
        new_lcp = np.zeros(len(is_existing) + 1, lcp.dtype)
        merged[is_existing[n_active:]], merged[ranks], new_lcp[:-1][is_existing] = (
            entries,
            new_entries,
            lcp,
        )

        # A new suffix's neighbours are extensions of the nearest suffixes preceded by the same symbol.
        padded = np.append(lcp, lcp.dtype.type(0))
        new_lcp[n_active + ranks] = _lcp_after_extension(
            padded, merged.take(ranks - 1, mode="clip"), new_entries
        )
        new_lcp[n_active + ranks + 1] = _lcp_after_extension(
            padded, new_entries, merged.take(ranks + 1, mode="clip")
        )

        _shift_positions(merged, self._places)
        return new_lcp[:-1]

    def suffix_ranks(self, bwt: np.ndarray, n_offsets: int) -> np.ndarray:
        """Return the suffix-array ranks of each string's first ``n_offsets`` suffixes, given the completed BWT."""
        next_suffix_ranks = np.argsort(bwt, kind="stable")
        ranks = np.empty((n_offsets, len(self.lengths)), np.int64)
        ranks[0, self._owners] = self._places
        for offset in range(1, n_offsets):
            ranks[offset] = next_suffix_ranks[ranks[offset - 1]]
        return ranks.T


def build_bwts(
    collections: Sequence[StringCollection], fs: arrow_fs.FileSystem, base_dir: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the BWT and LCP array of each collection, holding only one collection's arrays in memory at a time.

    Partial results are concatenated in a spill file. Each pass reads that file sequentially and writes the next one.
    Every attempt uses its own temporary directory under ``base_dir``, which is deleted at the end.
    """
    temp_dir = f"{base_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        sizes, current_path = [0] * len(collections), f"{temp_dir}/empty"
        fs.open_output_stream(current_path).close()
        for max_offset in range(
            max(collection.longest for collection in collections), -1, -_ROUNDS_PER_PASS
        ):
            previous_path, current_path = (
                current_path,
                f"{temp_dir}/from-column-{max_offset}",
            )
            with fs.open_input_stream(previous_path) as source, fs.open_output_stream(
                current_path
            ) as target:
                for index, collection in enumerate(collections):
                    offsets = range(
                        min(max_offset, collection.longest),
                        max(max_offset - _ROUNDS_PER_PASS, -1),
                        -1,
                    )
                    bwt, lcp = collection.insert_columns(
                        offsets, *_read_partial_bwt(source, sizes[index], collection)
                    )
                    target.write(bwt.tobytes() + lcp.tobytes())
                    sizes[index] = len(bwt)
            fs.delete_file(previous_path)
        with fs.open_input_stream(current_path) as source:
            yield from (
                _read_partial_bwt(source, size, collection)
                for size, collection in zip(sizes, collections)
            )
    finally:
        fs.delete_dir(temp_dir)


def _read_partial_bwt(
    source: pa.NativeFile, size: int, collection: StringCollection
) -> tuple[np.ndarray, np.ndarray]:
    bwt = np.frombuffer(source.read(size), np.uint8)
    return bwt, np.frombuffer(
        source.read(size * collection.prefix_type.itemsize), collection.prefix_type
    )


def _position_bits(entry_type: np.dtype) -> int:
    return 8 * (entry_type.itemsize - 1)


def _entry_positions(entries: np.ndarray) -> np.ndarray:
    return entries & (1 << _position_bits(entries.dtype)) - 1


def _shift_positions(entries: np.ndarray, inserted_positions: np.ndarray) -> None:
    """Increase each entry's position, in place, by the number of new suffixes inserted before it."""
    gaps = (
        np.diff(
            np.concatenate(
                [[-1], inserted_positions, [len(entries) + len(inserted_positions)]]
            )
        )
        - 1
    )
    shifts = np.arange(len(gaps), dtype=np.min_scalar_type(len(gaps))).repeat(gaps)
    for start in range(0, len(entries), _BLOCK_SIZE):
        block = entries[start : start + _BLOCK_SIZE]
        block += shifts.take(_entry_positions(block), mode="wrap")


def _lcp_after_extension(
    lcp: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of entries after prepending each entry's symbol to its suffix."""
    # Reverse the ranges: reduceat also scans from the end of each range to the start of the next, unless that start
    # comes earlier.
    bounds = np.empty(2 * len(left), np.int64)
    bounds[-2::-2], bounds[::-2] = _entry_positions(left), _entry_positions(right)
    shares_prefix = (left < right) & (left ^ right < 1 << _position_bits(left.dtype))
    return (np.minimum.reduceat(lcp, bounds + 1)[-2::-2] + 1) * shares_prefix
