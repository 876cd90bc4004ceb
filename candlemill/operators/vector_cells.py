"""K-means clustering of vectors into cells.

Each iteration is a single pass in which tasks compute partial sums per cell. MLlib's ``KMeans`` is not used because it
tests convergence on centroid movement rather than on reassigned vectors, and keeps all centroids on a single machine.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.centres import Centroids
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.vector_blocks import as_matrix, as_vectors
from candlemill.session import materialize

_SAMPLE_PER_CELL = 40
_SAMPLE_ITERATIONS = 2
# A task flushes its partial sums once the buffer holds this many values.
_MAX_BUFFERED_SUMS = 1 << 23


class VectorStats(NamedTuple):
    """Row count, approximate distinct count and dimension of a set of vectors."""

    rows: int
    distinct: int
    dimension: int

    @property
    def cell_count(self) -> int:
        """Target number of cells: the square root of the row count, rounded up."""
        return math.ceil(math.sqrt(self.rows))

    def share(self, points: DataFrame) -> Centroids:
        """Make centroids available to executor tasks. Expects at most one ``point`` per ``cell``."""
        return Centroids(
            points.select("cell", "point"), self.cell_count, self.dimension
        )


@dataclass(frozen=True)
class Cells:
    """A k-means fit. Vectors are assigned to the cell of the nearest anchor; a cell's centroid is their mean.

    ``anchors`` and ``centres`` both have the columns ``cell`` and ``point``.
    """

    extent: VectorStats
    anchors: DataFrame
    centres: DataFrame
    iterations: int
    squared_distance_sum: float


def compute_vector_stats(vectors: DataFrame) -> VectorStats:
    """Compute summary statistics for a non-null ``embedding`` column."""
    row_count, distinct_count, dimension = vectors.agg(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64("embedding"), 0.1),
        F.max(F.size("embedding")),
    ).first()
    return VectorStats(row_count, distinct_count, dimension or 0)


def fit_cells(vectors: DataFrame, min_stable_fraction: float = 0.96) -> Cells:
    """Run k-means on all vectors until at least ``min_stable_fraction`` of them keep their cell assignment.

    Termination is guaranteed because every iteration that reassigns a vector lowers the sum of squared distances.
    """
    stats = compute_vector_stats(vectors)
    anchors = _select_seeds(_sample_vectors(vectors, stats), stats, unit=False)
    previous = stats.share(anchors)
    centroids = _compute_cell_stats(vectors, previous)
    for iterations in count(1):
        current = stats.share(centroids)
        next_centroids = _compute_cell_stats(vectors, current, previous)
        if (
            _sum_column(next_centroids, "moved")
            <= (1 - min_stable_fraction) * stats.rows
        ):
            return Cells(
                stats,
                anchors,
                centroids,
                iterations,
                max(_sum_column(centroids, "scatter"), 0.0),
            )
        anchors = centroids
        centroids = next_centroids
        previous = current


def fit_initial_anchors(
    vectors: DataFrame, stats: VectorStats, unit: bool
) -> DataFrame:
    """Fit anchors on a sample of about 40 vectors per cell. Search radii are measured, so a rough fit is enough."""
    sample = materialize(_sample_vectors(vectors, stats))
    anchors = _select_seeds(sample, stats, unit)
    for _ in range(_SAMPLE_ITERATIONS):
        anchors = _compute_cell_stats(sample, stats.share(anchors), unit=unit)
    return anchors


def assign_cells(
    vectors: DataFrame,
    anchors: Centroids,
    centroids: Centroids | None = None,
    unit: bool = False,
) -> DataFrame:
    """Return each vector's ``id``, ``embedding``, ``cell`` and ``distance`` to its centroid (by default, its anchor)."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["embedding"], unit)
            cells, points = anchors.nearest(matrix)
            points = (
                points
                if centroids is None
                else centroids.points_of(cells, matrix.shape[1])
            )
            assigned = batch.append_column("cell", pa.array(cells))
            yield assigned.append_column(
                "distance", pa.array(np.linalg.norm(matrix - points, axis=1))
            )

    schema = "id long, embedding array<float>, cell int, distance double"
    return vectors.select("id", "embedding").mapInArrow(assign_batches, schema)


def _sample_vectors(vectors: DataFrame, stats: VectorStats) -> DataFrame:
    """Sample distinct vectors by hash, so the sample is deterministic and not biased by duplicates."""
    fraction = min(
        1.0, _SAMPLE_PER_CELL * max(stats.cell_count, 1) / max(stats.distinct, 1)
    )
    max_hash = int(fraction * 2**64) - 2**63 - 1
    return (
        vectors.select("embedding")
        .filter(F.xxhash64("embedding") <= max_hash)
        .distinct()
    )


def _select_seeds(sample: DataFrame, stats: VectorStats, unit: bool) -> DataFrame:
    seeds = add_row_numbers(sample, [F.xxhash64("embedding")], "number").filter(
        F.col("number") <= stats.cell_count
    )
    norm_expr = (
        "sqrt(aggregate(embedding, 0D, (sum, value) -> sum + double(value) * value))"
        if unit
        else "1D"
    )
    point_expr = "transform(embedding, value -> value / length) AS point"
    return seeds.withColumn("length", F.expr(norm_expr)).selectExpr(
        "int(number - 1) AS cell", point_expr
    )


def _compute_cell_stats(
    vectors: DataFrame,
    anchors: Centroids,
    previous: Centroids | None = None,
    unit: bool = False,
) -> DataFrame:
    """Compute the centroid (``point``) and sum of squared distances (``scatter``) of each non-empty cell.

    ``moved`` counts the vectors that the ``previous`` anchors assigned to a different cell.
    """

    def compute_row_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            matrix = as_matrix(batch["embedding"], unit)
            cells, _ = anchors.nearest(matrix)
            moved = cells != (
                cells if previous is None else previous.nearest(matrix)[0]
            )
            yield cells, np.column_stack(
                [np.ones(len(cells)), (matrix**2).sum(axis=1), moved, matrix]
            )

    def merge_sums(sums: pa.Table) -> pa.Table:
        (size, sum_squares, moved), total = np.split(
            as_matrix(sums["sums"]).sum(axis=0), [3]
        )
        columns = {
            "point": [total / size],
            "scatter": [sum_squares - total @ total / size],
            "moved": [moved],
        }
        return pa.table({"cell": sums["cell"][:1], **columns})

    embeddings = vectors.select("embedding")
    partial_sums = embeddings.mapInArrow(
        lambda batches: _sum_by_cell(compute_row_stats(batches)),
        "cell int, sums array<double>",
    )
    cell_stats = partial_sums.groupBy("cell").applyInArrow(
        merge_sums, "cell int, point array<double>, scatter double, moved double"
    )
    return materialize(cell_stats)


def _sum_by_cell(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums per cell in bounded memory."""
    buffer = []
    for batch in batches:
        cells, values = map(np.concatenate, zip(*buffer, batch))
        unique_cells, inverse_indices = np.unique_inverse(cells)
        np.add.at(
            sums := np.zeros((len(unique_cells), values.shape[1])),
            inverse_indices,
            values,
        )
        buffer = [(unique_cells, sums)] if sums.size < _MAX_BUFFERED_SUMS else []
        if not buffer:
            yield pa.record_batch({"cell": unique_cells, "sums": as_vectors(sums)})
    yield from (
        pa.record_batch({"cell": unique_cells, "sums": as_vectors(sums)})
        for unique_cells, sums in buffer
    )


def _sum_column(df: DataFrame, column: str) -> float:
    return df.agg(F.sum(column)).first()[0] or 0.0
