"""A counting quotient filter (Pandey et al., "A General-Purpose Counting Filter", 2017), built and read in bulk.

The high bits of a 64-bit fingerprint (the quotient) select its home slot, and only the remainder is stored. Remainders
with the same quotient form a sorted run that starts at the home slot or right after the previous run. Two bit vectors
mark the occupied quotients and the run ends. Fingerprints are stored losslessly, so filters of any size merge exactly.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from candlemill.llm.batches import concat_ranges, run_starts

_MAX_LOAD_FACTOR = 0.9


class QuotientFilter(NamedTuple):
    """A counting quotient filter. ``occupied`` has one bit per quotient; the other arrays have one value per slot."""

    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> Self:
        """Build a filter from a non-empty array of unsigned fingerprints."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge one or more filters, summing the counts of each fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter's entries are already sorted, so the stable sort only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        starts = run_starts(fingerprints[order])
        return cls._from_sorted(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends[:-1]]))
        slots = concat_ranges(starts, ends - starts)
        high_bits = np.repeat(quotients, ends - starts).astype(np.uint64) << (
            64 - self.quotient_bits
        )
        return high_bits | self.remainders[slots], self.counts[slots]

    def to_bytes(self) -> bytes:
        """Serialize the filter so it can be shuffled as a single binary value."""
        header = np.array([self.quotient_bits, len(self.counts)], np.int64)
        bits = np.packbits(np.concatenate([self.occupied, self.run_ends]))
        return b"".join(
            part.tobytes() for part in (header, self.remainders, self.counts, bits)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter from the output of :meth:`to_bytes`."""
        quotient_bits, n_slots = np.frombuffer(data, np.int64, 2).tolist()
        remainders, counts = np.frombuffer(
            data, np.uint64, 2 * n_slots, offset=16
        ).reshape(2, n_slots)
        n_quotients = 1 << quotient_bits
        bits = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=16 + 16 * n_slots),
            count=n_quotients + n_slots,
        ).view(bool)
        return cls(
            quotient_bits,
            bits[:n_quotients],
            bits[n_quotients:],
            remainders,
            counts.view(np.int64),
        )

    @classmethod
    def _from_sorted(cls, fingerprints: np.ndarray, counts: np.ndarray) -> Self:
        quotient_bits = int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length()
        quotients = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        # An entry occupies its home slot unless collisions with earlier entries shift it right.
        indices = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - indices) + indices

        n_slots = slots[-1] + 1
        qf = cls(
            quotient_bits,
            np.zeros(1 << quotient_bits, bool),
            np.zeros(n_slots, bool),
            np.zeros(n_slots, np.uint64),
            np.zeros(n_slots, np.int64),
        )
        qf.occupied[quotients] = True
        qf.run_ends[slots[run_starts(quotients) - 1]] = True
        qf.remainders[slots] = fingerprints << quotient_bits >> quotient_bits
        qf.counts[slots] = counts
        return qf
