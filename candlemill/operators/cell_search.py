"""Nearest-neighbour search over vectors partitioned into Voronoi cells (an IVF index).

A query first probes its nearest cells, which bounds the distance to its k-th neighbour. It then probes the other
cells whose boundary lies within a fraction of that distance, called the *reach*. A reach of 1 gives exact results.

Nearby cells are grouped. A query is replicated to each group it probes, with a list of cells, and the vectors of those
cells are streamed against the buffered queries. Other groups are not read, and other cells are not shuffled.

A group's queries are hashed into buckets (*lanes*), and its vectors are shuffled once per lane. Smaller groups receive
fewer queries and need fewer lanes, but a query may probe more of them. Each comparison estimates the cost of both
group sizes and uses the one that shuffles fewer rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators import vector_blocks as blocks
from candlemill.operators.centres import Centroids
from candlemill.operators.ranking import add_row_numbers, get_top_n_per_group
from candlemill.operators.skew import LookupTable, get_shuffle_partitions
from candlemill.operators.vector_cells import VectorStats
from candlemill.session import materialize

# Approximate number of queries a task buffers, and of indexed vectors it streams against them.
_LANE_QUERIES = 8_192
_SHARD_VECTORS = 1 << 20

# Maximum number of duplicated vector hashes to broadcast.
_MAX_COPIED_VECTORS = 100_000

_GROUP_COLUMNS = ("cell_group", "small_group")
_VISIT_TYPE = "struct<cell int, cell_group int, small_group int, reach double>"
_PROBE_SCHEMA = f"query_id long, embedding array<float>, visits array<{_VISIT_TYPE}>"
_TILE_KEY = ["tile_group", "lane", "shard"]


@dataclass(frozen=True)
class VectorIndex:
    """Vectors partitioned into cells, with a limited number of duplicates of each.

    ``cells`` has the ``point``, ``size`` and ``cell_group`` of every non-empty ``cell``. ``members`` has each vector's
    ``id``, ``embedding``, ``cell`` and ``cell_group``.
    """

    extent: VectorStats
    cells: DataFrame
    members: DataFrame
    unit: bool = False

    def members_of(self, groups: DataFrame) -> DataFrame:
        """Return the members of each ``cell_group`` in ``groups``. There is about one group per million vectors."""
        group_ids = [
            group for (group,) in groups.select("cell_group").distinct().collect()
        ]
        return self.members.filter(F.col("cell_group").isin(group_ids))


def limit_duplicate_vectors(members: DataFrame, copies: int) -> DataFrame:
    """Keep the ``copies`` lowest ids among identical vectors. The rest cannot be in any query's top ``copies``.

    Hashes are counted first, so that only vectors with too many duplicates need to be shuffled.
    """

    def keep_lowest_ids(rows: DataFrame) -> DataFrame:
        return get_top_n_per_group(rows, ["hash", "embedding"], ["id"], copies).select(
            members.columns
        )

    hashed = members.withColumn("hash", F.xxhash64("embedding"))
    frequent_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > copies).select("hash")
    )
    if frequent_hashes.count() > _MAX_COPIED_VECTORS:
        return keep_lowest_ids(hashed)
    frequent, rare = (
        hashed.join(F.broadcast(frequent_hashes), "hash", how)
        for how in ("left_semi", "left_anti")
    )
    return keep_lowest_ids(frequent).unionByName(rare.drop("hash"))


def build_index_from_members(
    members: DataFrame, centroids: DataFrame, stats: VectorStats, unit: bool = False
) -> VectorIndex:
    """Build an index from checkpointed ``members``: compute cell sizes and group cells by nearest leader cell."""
    populated = centroids.select("cell", "point").join(
        members.groupBy("cell").agg(F.count("*").alias("size")), "cell"
    )
    populated = add_row_numbers(populated, ["cell"], "number")
    group_count = max(get_shuffle_partitions(members), stats.rows // _SHARD_VECTORS)
    leaders = stats.share(populated.filter(F.col("number") <= group_count))
    cells = materialize(
        _assign_nearest_leader(populated.drop("number"), leaders, "cell_group")
    )
    return VectorIndex(stats, cells, with_cell_groups(members, cells), unit)


def with_cell_groups(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the ``cell_group`` of each member's cell."""
    return LookupTable(cells.select("cell", "cell_group"), ["cell"]).join(
        members, "inner", ["id"]
    )


class CellSearch:
    """The stages of a k-NN search. A probe is a query with its ``visits``: cells, each with the reach it requires."""

    def __init__(self, index: VectorIndex, k: int):
        self._index = index
        self._k = k
        # A small group has about half as many vectors as a lane has queries. Small indexes do not need them.
        small_group_count = 2 * index.extent.rows // _LANE_QUERIES
        if small_group_count > get_shuffle_partitions(index.cells):
            leaders = index.extent.share(
                index.cells.orderBy("cell").limit(small_group_count)
            )
            self._grouped = materialize(
                _assign_nearest_leader(index.cells, leaders, "small_group")
            )
            self._groupings = _GROUP_COLUMNS
        else:
            self._grouped = index.cells.withColumn("small_group", F.col("cell_group"))
            self._groupings = ["cell_group"]
        self._cells = Centroids(
            self._grouped, index.extent.cell_count, index.extent.dimension
        )

    def home_cells(self, queries: DataFrame) -> DataFrame:
        """Route each query to the fewest nearest cells that together hold at least ``k`` vectors."""
        return queries.mapInArrow(
            partial(_route_to_primary_cells, self._cells, self._index.unit, self._k),
            _PROBE_SCHEMA,
        )

    def cells_in_reach(self, probes: DataFrame, reach: float) -> DataFrame:
        """Route each query to the unprobed cells whose boundary is within ``reach`` times its ``radius``."""
        return probes.mapInArrow(
            partial(_route_to_neighbour_cells, self._cells, self._index.unit, reach),
            _PROBE_SCHEMA,
        )

    def compare(self, probes: DataFrame) -> DataFrame:
        """Return each query's ``k`` nearest vectors in its probed cells, per tile. ``probes`` must be checkpointed.

        A large group is split into query lanes and vector shards. A tile pairs one lane with one shard.
        """
        visited = probes.select(F.explode("visits.cell").alias("cell")).distinct()
        visited = materialize(self._grouped.drop("point").join(visited, "cell"))
        grids = {
            grouping: _grid(probes, visited, grouping) for grouping in self._groupings
        }
        grouping, grid = min(
            grids.items(), key=lambda item: _estimate_shuffle_rows(item[1])
        )

        query_side = LookupTable(
            grid.select("tile_group", "lanes", "shards"), ["tile_group"]
        )
        query_side = query_side.join(
            _group_visits(probes, grouping), "inner", ["query_id"]
        ).selectExpr(
            "tile_group",
            "pmod(xxhash64(query_id), lanes) AS lane",
            "explode(sequence(0L, shards - 1)) AS shard",
            "-1 AS cell",
            "query_id AS id",
            "embedding",
            f"filter(visits, visit -> visit.{grouping} = tile_group).cell AS cells",
        )
        members = self._index.members_of(visited)
        cell_lookup = LookupTable(
            grid.selectExpr("explode(cells) AS cell", "tile_group", "lanes", "shards"),
            ["cell"],
        )
        index_side = cell_lookup.join(members, "inner", ["id"])
        index_side = index_side.selectExpr(
            "tile_group",
            "explode(sequence(0L, lanes - 1)) AS lane",
            "pmod(xxhash64(id), shards) AS shard",
            "cell",
            "id",
            "embedding",
            "NULL AS cells",
        )
        tiles = (
            query_side.union(index_side)
            .repartition(get_shuffle_partitions(probes), *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "cell")
        )
        return tiles.mapInArrow(
            partial(_compare_tiles, self._index.unit, self._k), blocks.PAIRS_SCHEMA
        )


def _assign_nearest_leader(
    cells: DataFrame, leaders: Centroids, name: str
) -> DataFrame:
    """Add the nearest of the ``leaders`` to each cell, as the column ``name``."""

    def assign_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                name, pa.array(leaders.nearest(blocks.as_matrix(batch["point"]))[0])
            )

    return cells.mapInArrow(
        assign_leaders,
        ", ".join(
            f"{column} {dtype}" for column, dtype in [*cells.dtypes, (name, "int")]
        ),
    )


def _group_visits(probes: DataFrame, grouping: str) -> DataFrame:
    return probes.select(
        "*", F.explode(F.array_distinct(f"visits.{grouping}")).alias("tile_group")
    )


def _grid(probes: DataFrame, visited: DataFrame, grouping: str) -> DataFrame:
    """Compute each ``tile_group``'s probed ``cells``, vector and query counts, and shard and lane counts."""
    query_counts = (
        _group_visits(probes, grouping)
        .groupBy("tile_group")
        .agg(F.count("*").alias("queries"))
    )
    group_stats = visited.groupBy(F.col(grouping).alias("tile_group"))
    group_stats = group_stats.agg(
        F.sum("size").alias("size"), F.collect_list("cell").alias("cells")
    )
    splits = {
        "lanes": F.ceil(F.col("queries") / _LANE_QUERIES),
        "shards": F.ceil(F.col("size") / _SHARD_VECTORS),
    }
    return materialize(group_stats.join(query_counts, "tile_group").withColumns(splits))


def _estimate_shuffle_rows(grid: DataFrame) -> int:
    """Estimate the rows shuffled for a grid. Queries count twice because their candidates are shuffled back."""
    return grid.agg(F.expr("sum(2 * queries * shards + size * lanes)")).first()[0] or 0


def _route_to_primary_cells(
    cells: Centroids, unit: bool, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = blocks.as_matrix(batch["embedding"], unit)
        # For each query, the distance, cell, groups and size of its k nearest cells so far.
        nearest = np.full((5, len(queries), k), np.inf)
        for block in cells.blocks():
            for chunk, sq_dists in blocks.iter_squared_distances(queries, block.points):
                top_k = np.argpartition(
                    sq_dists, min(k, sq_dists.shape[1]) - 1, axis=1
                )[:, :k]
                metadata = (
                    block[name][top_k] for name in ("cell", *_GROUP_COLUMNS, "size")
                )
                candidates = [np.take_along_axis(sq_dists, top_k, 1), *metadata]
                merged = np.concatenate([nearest[:, chunk], candidates], axis=2)
                nearest[:, chunk] = np.take_along_axis(
                    merged, np.argsort(merged[:1], axis=2)[..., :k], 2
                )
        _, *id_arrays, size = np.nan_to_num(nearest, posinf=0)
        needed = (size > 0) & (size.cumsum(axis=1) - size < k)
        yield _build_probes(
            batch,
            np.nonzero(needed)[0],
            *(ids[needed] for ids in id_arrays),
            np.zeros(needed.sum()),
        )


def _route_to_neighbour_cells(
    cells: Centroids, unit: bool, reach: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = blocks.as_matrix(batch["embedding"], unit)
        radius = batch["radius"].to_numpy()[:, None]
        _, primary_centroids = cells.nearest(queries)
        primary_sq_norms = np.einsum("ij,ij->i", primary_centroids, primary_centroids)[
            :, None
        ]
        primary_sq_dists = (
            primary_sq_norms
            - 2 * np.einsum("ij,ij->i", queries, primary_centroids)[:, None]
        )
        candidates = []
        for block in cells.blocks():
            sq_norms = np.einsum("ij,ij->i", block.points, block.points)
            for chunk, sq_dists in blocks.iter_squared_distances(queries, block.points):
                tolerance = blocks.ROUNDING_TOLERANCE * (
                    primary_sq_norms[chunk] + sq_norms + np.abs(sq_dists)
                )
                centroid_dists = np.sqrt(
                    np.abs(
                        primary_sq_norms[chunk]
                        + sq_norms
                        - 2 * primary_centroids[chunk] @ block.points.T
                    )
                    + tolerance
                )
                # A cell lies beyond the hyperplane midway between its centroid and the query's nearest centroid.
                # The query's distance to that hyperplane is excess / (2 * centroid_dists).
                excess = np.maximum(sq_dists - primary_sq_dists[chunk] - tolerance, 0)
                excess_at_radius = 2 * centroid_dists * radius[chunk]
                rows, columns = in_reach = np.nonzero(
                    excess <= reach * excess_at_radius
                )
                reaches = excess[in_reach] / np.maximum(
                    excess_at_radius[in_reach], np.finfo(float).tiny
                )
                candidates.append(
                    (
                        chunk.start + rows,
                        *(block[name][columns] for name in ("cell", *_GROUP_COLUMNS)),
                        reaches,
                    )
                )
        rows, cell_ids, *rest = map(np.concatenate, zip(*candidates))
        visited = batch["visits"]
        query_indices = np.repeat(np.arange(len(queries)), visited.value_lengths())
        visited_keys = query_indices << 32 | visited.flatten().field("cell").to_numpy()
        is_new = ~np.isin(rows << 32 | cell_ids, visited_keys)
        yield _build_probes(
            batch, *(values[is_new] for values in (rows, cell_ids, *rest))
        )


def _build_probes(
    queries: pa.RecordBatch,
    rows: np.ndarray,
    cells: np.ndarray,
    groups: np.ndarray,
    small_groups: np.ndarray,
    reaches: np.ndarray,
) -> pa.RecordBatch:
    order = np.argsort(rows, kind="stable")
    query_indices, offsets = np.unique(rows[order], return_index=True)
    fields = [
        *(ids[order].astype(np.int32) for ids in (cells, groups, small_groups)),
        reaches[order],
    ]
    visits = pa.StructArray.from_arrays(fields, ["cell", *_GROUP_COLUMNS, "reach"])
    visits = pa.ListArray.from_arrays(
        np.append(offsets, len(rows)).astype(np.int32), visits
    )
    return (
        queries.select(["query_id", "embedding"])
        .take(query_indices)
        .append_column("visits", visits)
    )


def _compare_tiles(
    unit: bool, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k pairs per tile. Each tile's queries arrive first, as cell -1, then its vectors sorted by cell."""
    for _, tile in groupby(_split_by_cell(batches), key=itemgetter(0)):
        query_buffer, candidates = [], []
        for _, cell, rows in tile:
            ids = rows["id"].to_numpy()
            matrix = blocks.as_matrix(rows["embedding"], unit)
            if cell < 0:
                query_indices = np.repeat(
                    np.arange(len(ids)), rows["cells"].value_lengths()
                )
                query_buffer.append(
                    (ids, matrix, query_indices, rows["cells"].flatten().to_numpy())
                )
                continue
            for query_ids, queries, query_indices, visited in query_buffer:
                selected = query_indices[visited == cell]
                candidates.append(
                    blocks.find_nearest_pairs(
                        query_ids[selected], queries[selected], ids, matrix, k
                    )
                )
            if len(candidates) > 64:
                candidates = [blocks.select_top_k_pairs(candidates, k)]
        yield blocks.select_top_k_pairs(candidates, k).to_batch()


def _split_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, int, pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name] for name in (*_TILE_KEY, "cell")])
        for start, end in pairwise(
            [
                0,
                *(np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1),
                batch.num_rows,
            ]
        ):
            yield tuple(keys[start, :-1]), keys[start, -1], batch[start:end]
