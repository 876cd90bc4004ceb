"""Nearest-neighbour joins between a table of queries and a table of stored vectors.

Queries have a ``query_id`` and stored vectors an ``id``; both have an ``embedding``. No plan here uses a
cross join: tasks compare blocks of vectors and emit at most ``k`` rows per query.

For an exact search, a small query set is broadcast and the store is scanned once. Otherwise the search probes the
cells of an index, either exactly or up to a target recall. The search radius for that recall is calibrated on every
run, against the actual queries and store.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators import vector_blocks as blocks
from candlemill.operators.cell_search import (
    CellSearch,
    VectorIndex,
    limit_duplicate_vectors,
    build_index_from_members,
)
from candlemill.operators.ranking import get_top_n_per_group
from candlemill.operators.skew import MAX_BROADCAST_BYTES, spread
from candlemill.operators.vector_cells import (
    assign_cells,
    compute_vector_stats,
    fit_initial_anchors,
)
from candlemill.session import materialize

# Target recall: the fraction of true neighbours to find. The approximate target leaves a wide margin above 0.9.
EXACT = 1.0
APPROXIMATE_RECALL = 0.96

# Above this many queries, pruning cells saves more than the shuffle costs.
MAX_BROADCAST_QUERIES = 16_384

# Number of queries, sampled by hash, that are searched exactly to calibrate the search radius for all queries.
_CALIBRATION_QUERY_COUNT = 1_000


def nearest(
    queries: DataFrame,
    store: DataFrame,
    k: int,
    unit: bool = False,
    recall: float = EXACT,
    max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and Euclidean ``distance`` for each query's ``k`` nearest vectors.

    Ties are broken by the smaller id and null vectors are ignored. With ``unit``, vectors are normalized to
    unit length and zero vectors are ignored too.
    """
    queries = _filter_valid_vectors(queries, "query_id", unit)
    store = _filter_valid_vectors(store, "id", unit)
    if recall >= EXACT:
        query_count, dimension = queries.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        if (
            query_count <= max_broadcast_queries
            and 8 * query_count * (dimension or 0) <= MAX_BROADCAST_BYTES
        ):
            return _best(_scan(queries, store, k, unit), k)

    stats = compute_vector_stats(store)
    if stats.rows == 0:
        return _best(_empty_pairs(store), k)
    anchors = fit_initial_anchors(store, stats, unit)
    members = materialize(
        assign_cells(limit_duplicate_vectors(store, k), stats.share(anchors), unit=unit)
    )
    return search_index(
        queries, build_index_from_members(members, anchors, stats, unit), k, recall
    )


def search_index(
    queries: DataFrame, index: VectorIndex, k: int, recall: float = APPROXIMATE_RECALL
) -> DataFrame:
    """Run the :func:`nearest` search against an existing index."""
    if index.extent.rows == 0:
        return _best(_empty_pairs(index.members), k)
    search = CellSearch(index, k)
    home_probes = materialize(
        search.home_cells(_filter_valid_vectors(queries, "query_id", index.unit))
    )
    home_hits = materialize(_best(search.compare(home_probes), k)).drop("rank")
    with_radius = home_probes.join(
        home_hits.groupBy("query_id").agg(F.max("distance").alias("radius")), "query_id"
    )
    radius_scale = (
        1.0
        if recall >= EXACT
        else _calibrate_search_radius(search, index, with_radius, home_hits, k, recall)
    )
    return _best(
        home_hits.unionByName(
            search.compare(
                materialize(search.cells_in_reach(with_radius, radius_scale))
            )
        ),
        k,
    )


def _calibrate_search_radius(
    search: CellSearch,
    index: VectorIndex,
    queries: DataFrame,
    home_hits: DataFrame,
    k: int,
    recall: float,
) -> float:
    """Return the smallest search radius scale (``reach``) at which a sample of queries achieves ``recall``."""
    sample = materialize(
        queries.orderBy(F.xxhash64("query_id")).limit(_CALIBRATION_QUERY_COUNT)
    )
    probes = materialize(search.cells_in_reach(sample, 1.0))
    # The sample and its k neighbours per query are bounded in size, so both are safe to broadcast.
    sample_hits = home_hits.join(F.broadcast(sample.select("query_id")), "query_id")
    ground_truth = materialize(
        _best(sample_hits.unionByName(search.compare(probes)), k).select(
            "query_id", "id"
        )
    )
    probed_cells = probes.select("query_id", F.inline("visits"))
    neighbour_cells = (
        index.members_of(probed_cells)
        .select("id", "cell")
        .join(F.broadcast(ground_truth), "id")
    )
    probed_neighbours = neighbour_cells.join(probed_cells, ["query_id", "cell"])
    required_scales = sorted(
        (scale for (scale,) in probed_neighbours.select("reach").collect()),
        reverse=True,
    )
    allowed_misses = int((1 - recall) * ground_truth.count())
    return (
        required_scales[allowed_misses] * (1 + 1e-6)
        if allowed_misses < len(required_scales)
        else 0.0
    )


def _scan(queries: DataFrame, store: DataFrame, k: int, unit: bool) -> DataFrame:
    """Broadcast the queries and scan each store partition, avoiding a shuffle join. The caller checks their size."""
    query_table = queries.toArrow()
    if query_table.num_rows == 0:
        return _empty_pairs(store)
    broadcast_queries = store.sparkSession.sparkContext.broadcast(
        (
            query_table["query_id"].to_numpy(),
            blocks.as_matrix(query_table["embedding"], unit),
        )
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = blocks.EMPTY_PAIRS
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = blocks.as_matrix(batch["embedding"], unit)
            indices = blocks.first_copies(ids, vectors, k)
            top_k = blocks.select_top_k_pairs(
                [
                    top_k,
                    blocks.find_nearest_pairs(
                        *broadcast_queries.value, ids[indices], vectors[indices], k
                    ),
                ],
                k,
            )
        yield top_k.to_batch()

    return spread(store).mapInArrow(scan_partition, blocks.PAIRS_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame, id_column: str, unit: bool) -> DataFrame:
    is_valid = (
        "array_max(embedding) != 0 OR array_min(embedding) != 0"
        if unit
        else "embedding IS NOT NULL"
    )
    return vectors.filter(is_valid).selectExpr(
        f"bigint({id_column}) AS {id_column}",
        "CAST(embedding AS array<float>) AS embedding",
    )


def _empty_pairs(store: DataFrame) -> DataFrame:
    return store.selectExpr("id AS query_id", "id", "0D AS distance").limit(0)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_group(pairs, ["query_id"], ["distance", "id"], k).select(
        "query_id", "rank", "id", "distance"
    )
