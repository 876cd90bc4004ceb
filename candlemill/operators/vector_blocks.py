"""NumPy distance and top-k routines that a task runs on one block of vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Limits the number of distances held in memory at once.
_MAX_BLOCK_ELEMENTS = 1 << 19
# Relative tolerance for floating-point error when comparing distances.
ROUNDING_TOLERANCE = 1e-11


class CandidatePairs(NamedTuple):
    """Candidate neighbours as three parallel arrays."""

    query_id: np.ndarray
    id: np.ndarray
    distance: np.ndarray

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch(list(self), list(self._fields))


EMPTY_PAIRS = CandidatePairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
PAIRS_SCHEMA = "query_id long, id long, distance double"


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, normalize: bool = False
) -> np.ndarray:
    """Convert a non-empty Arrow vector column to a float64 matrix, with unit-length rows if ``normalize`` is set."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    if lengths.min() != lengths.max():
        raise ValueError(
            f"Vectors of dimension {lengths.min()} and {lengths.max()} cannot be compared"
        )
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) if normalize else matrix
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow vector column; the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def iter_squared_distances(
    queries: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from batches of ``queries`` to all ``vectors``, minus each query's squared norm.

    The omitted term is constant for each query, so it affects neither ordering nor differences within a row.
    """
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    scaled_transpose = -2 * vectors.T
    batch_size = max(_MAX_BLOCK_ELEMENTS // len(vectors), 16)
    for start in range(0, len(queries), batch_size):
        batch_slice = slice(start, start + batch_size)
        distances = queries[batch_slice] @ scaled_transpose
        distances += squared_norms
        yield batch_slice, distances


def find_nearest_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> CandidatePairs:
    """Return the ``k`` nearest vectors for each query, breaking ties by the smaller id.

    A matrix product selects the candidates. Its rounding error depends on a vector's position in the block, so
    candidate distances are recomputed pairwise, which gives identical vectors exactly equal distances.
    """
    kth = min(k, len(vectors)) - 1
    candidates = []
    for batch_slice, approx_distances in iter_squared_distances(queries, vectors):
        batch = queries[batch_slice]
        cutoff = np.partition(approx_distances, kth, axis=1)[:, kth]
        cutoff += ROUNDING_TOLERANCE * (
            np.abs(cutoff) + 2 * np.einsum("ij,ij->i", batch, batch)
        )
        query_idx, vector_idx = np.divmod(
            np.flatnonzero(approx_distances <= cutoff[:, None]), len(vectors)
        )
        candidates.append(
            CandidatePairs(
                query_ids[batch_slice][query_idx],
                ids[vector_idx],
                np.linalg.norm(batch[query_idx] - vectors[vector_idx], axis=1),
            )
        )
    return select_top_k_pairs(candidates, k)


def select_top_k_pairs(candidates: list[CandidatePairs], k: int) -> CandidatePairs:
    """Return the ``k`` nearest candidates for each query, breaking ties by the smaller id."""
    pairs = CandidatePairs(*map(np.concatenate, zip(EMPTY_PAIRS, *candidates)))
    order = np.lexsort((pairs.id, pairs.distance, pairs.query_id))
    top_k_idx = order[_index_within_group(pairs.query_id[order]) < k]
    return CandidatePairs(*(column[top_k_idx] for column in pairs))


def first_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return row indices for the ``k`` smallest ids per distinct vector. Other duplicates cannot be in the top k."""
    vector_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    _, group_ids = np.unique(vector_bytes, return_inverse=True)
    order = np.lexsort((ids, group_ids))
    return order[_index_within_group(group_ids[order]) < k]


def _index_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
