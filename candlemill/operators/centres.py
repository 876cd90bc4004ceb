"""Executor-side access to any number of vector index centroids, in blocks of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from candlemill.operators import skew
from candlemill.operators.vector_blocks import as_matrix, iter_squared_distances
from candlemill.session import create_workspace
from candlemill.sources.folders import FileSystemFolder
from candlemill.sources.task_files import TaskFileSystems, resolve_task_uri


@dataclass(frozen=True)
class CentroidBlock:
    """A block of centroids: coordinates in ``points``, and ``cell`` plus any other columns in ``rows``."""

    points: np.ndarray
    rows: pa.RecordBatch

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()


class Centroids:
    """At most ``count`` rows of ``cell`` and ``point``, for use inside tasks.

    Centroids within the broadcast limit are broadcast as one block. Otherwise they are written to shared storage,
    where tasks read one block of that size at a time, and are never collected to the driver.
    """

    def __init__(self, rows: DataFrame, count: int, dimension: int):
        spark = rows.sparkSession
        self._block_rows = max(
            1, skew.MAX_BROADCAST_BYTES // (8 * (dimension + len(rows.columns)))
        )
        self._sent, self._files = None, []
        if count <= self._block_rows:
            batches = rows.toArrow().sort_by("cell").combine_chunks().to_batches()
            self._sent = spark.sparkContext.broadcast(
                [_unpack_block(batch) for batch in batches if batch.num_rows]
            )
        else:
            folder = resolve_task_uri(spark, create_workspace(spark, "centres"))
            rows.orderBy("cell").write.parquet(folder)
            self._files = [
                f"{folder}/{name}"
                for name in FileSystemFolder(spark, folder).find("part-*")
            ]

    def blocks(self) -> Iterator[CentroidBlock]:
        """Yield all centroids in blocks, in ascending cell order."""
        if self._sent is not None:
            yield from (CentroidBlock(*block) for block in self._sent.value)
        file_systems = TaskFileSystems()
        for fs, path in map(file_systems.locate, self._files):
            with pq.ParquetFile(path, filesystem=fs) as reader:
                yield from (
                    CentroidBlock(*_unpack_block(batch))
                    for batch in reader.iter_batches(self._block_rows)
                )

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell id and coordinates of each vector's nearest centroid. Ties go to the lowest cell id."""
        cells = np.zeros(len(vectors), np.int32)
        points = np.zeros_like(vectors)
        best_dists = np.full(len(vectors), np.inf)
        for block in self.blocks():
            for chunk, sq_dists in iter_squared_distances(vectors, block.points):
                min_indices = sq_dists.argmin(axis=1)
                min_dists = sq_dists.min(axis=1)
                improved = np.flatnonzero(min_dists < best_dists[chunk])
                rows = chunk.start + improved
                cells[rows], points[rows] = (
                    block["cell"][min_indices[improved]],
                    block.points[min_indices[improved]],
                )
                best_dists[rows] = min_dists[improved]
        return cells, points

    def points_of(self, cells: np.ndarray, dimension: int) -> np.ndarray:
        """Return the centroid coordinates for each of ``cells``."""
        points = np.zeros((len(cells), dimension))
        for block in self.blocks():
            in_block = np.isin(cells, block["cell"])
            points[in_block] = block.points[
                np.searchsorted(block["cell"], cells[in_block])
            ]
        return points


def _unpack_block(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    return as_matrix(batch["point"]), batch.drop_columns("point")
