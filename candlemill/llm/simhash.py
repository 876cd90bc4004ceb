"""Near-duplicate detection using SimHash and an exact, tiled comparison of fingerprints.

Distinct fingerprints are grouped by popcount and split into tiles. The popcounts of fingerprints at Hamming distance
``d`` differ by at most ``d``, so tile pairs whose popcounts differ by more than the radius are never generated. The
remaining pairs are compared exhaustively using XOR and popcount.

The cost is quadratic in the number of candidate fingerprints. A corpus too large for one *block* of tiles (the
``shelf`` column) is therefore partitioned into many, once for each of ``radius + 1`` disjoint bands of bits.
Fingerprints within the radius match in at least one band, so they share a block and the result is unchanged.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from candlemill.llm.corpus import (
    checkpoint,
    checkpoint_compacted,
    sanitize_text,
    unwrap,
    wrap,
)
from candlemill.operators.ranking import get_top_n_per_group
from candlemill.operators.skew import (
    LookupTable,
    broadcast_if_small,
    salted_join,
    get_shuffle_partitions,
)

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16
_TILE_KEY = ["shelf", "ones", "tile"]


def simhash(text: Column, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text as a signed long.

    ASCII letters are lowercased, and every shingle of space-joined words, including duplicates, is hashed with XXH64.
    A fingerprint bit is set if it is set in more than half of the hashes. A text with fewer than ``shingle_size`` words
    is treated as a single shingle; a text with no words has fingerprint zero.
    """

    @F.pandas_udf("long")
    def compute_fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_fingerprint(text, shingle_size) for text in texts], dtype="int64"
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. It is null only if every id in the component is null. Null text is treated
    as empty. Duplicate rows get identical results. Other input columns are ignored, and empty input gives empty output.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_size, radius)
    component_ids = clusters.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labeled = salted_join(
        clusters.select("fingerprint", "root"), component_ids, ["root"], ["fingerprint"]
    )
    return salted_join(fingerprints, labeled, ["fingerprint"], ["identity"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken by hash. Texts are shuffled only if
    there are duplicate rows, or if the keys of the dropped rows are too numerous to broadcast.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_size, radius)
    keys_to_keep = (
        clusters.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.identity")
    )
    rows = wrap(docs, identity=_row_key())
    key_counts = fingerprints.groupBy("identity").count()
    if not key_counts.where("count > 1").isEmpty():
        # Deduplicate before the join, so each task drops its local duplicates ahead of the shuffle.
        rows = get_top_n_per_group(
            rows, ["identity"], [F.xxhash64(F.col("row").cast("string"))], 1
        )
    keys_to_drop = broadcast_if_small(
        key_counts.select("identity").join(keys_to_keep, "identity", "left_anti")
    )
    return unwrap(rows.join(keys_to_drop, "identity", "left_anti"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_rows: int = 8192,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Build edges that connect every pair of distinct fingerprints within ``radius``, directly or transitively.

    Each task emits a spanning forest of its matches rather than every matching pair. ``tile_rows`` and ``block_rows``
    are tuning parameters and do not affect connectivity.
    """
    blocking_keys = _blocking_keys(fingerprints.count(), radius, block_rows)
    popcount = F.bit_count("fingerprint").alias("ones")
    blocked = fingerprints.select(
        "fingerprint", F.explode(blocking_keys).alias("shelf"), popcount
    )
    tile_counts = blocked.groupBy("shelf", "ones").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    lookup = LookupTable(tile_counts, ["shelf", "ones"])
    tiled = lookup.join(blocked, "inner", ["fingerprint"]).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    tiles = checkpoint(
        tiled.groupBy(_TILE_KEY).agg(F.collect_list("fingerprint").alias("own"))
    )

    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + radius))
    probes = tiles.select(
        "shelf", F.struct("ones", "tile").alias("home"), F.col("own").alias("visiting")
    )
    probes = probes.withColumn("ones", F.col("home.ones")).withColumn(
        "ones", candidate_popcounts
    )
    probes = lookup.join(probes, "inner", ["home"]).withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    probes = probes.where(F.col("home") <= F.struct("ones", "tile")).repartition(
        get_shuffle_partitions(tiles), *_TILE_KEY
    )
    tile_pairs = probes.join(tiles.hint("merge"), _TILE_KEY).select("visiting", "own")
    return tile_pairs.mapInArrow(partial(_build_tile_edges, radius), EDGE_SCHEMA)


def _row_key() -> Column:
    """Build a non-null key shared by rows with the same id and text."""
    return F.concat_ws(":", F.xxhash64("text"), "doc_id")


def _cluster_fingerprints(
    docs: DataFrame, shingle_size: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and each distinct fingerprint with its ``first`` row and component ``root``."""
    fingerprint = simhash(sanitize_text(), shingle_size).alias("fingerprint")
    fingerprints = checkpoint_compacted(
        docs.select("doc_id", _row_key().alias("identity"), fingerprint)
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "identity")
    )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    # A retried task may produce a different spanning forest, so checkpoint the edges before shuffling them.
    edges = checkpoint_compacted(build_fingerprint_edges(distinct, radius))
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clusters = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return fingerprints, checkpoint(clusters)


def _blocking_keys(n_fingerprints: int, radius: int, block_rows: int) -> Column:
    """Return a fingerprint's blocking keys. Blocking only pays off if each block is a small fraction of the corpus."""
    n_bands = radius + 1
    bits = min(
        math.ceil(math.log2(max(n_fingerprints / block_rows, 1))), 64 // n_bands, 32
    )
    if 1 << bits <= n_bands:
        return F.array(F.lit(0).cast("long"))
    values = [
        F.shiftrightunsigned("fingerprint", band * bits).bitwiseAND((1 << bits) - 1)
        for band in range(n_bands)
    ]
    return F.array(*(value * n_bands + band for band, value in enumerate(values)))


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _build_tile_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return build_spanning_forest(
        edges
        for batch in batches
        for left_tile, right_tile in zip(batch["visiting"], batch["own"])
        for edges in _find_pairs_within_radius(
            left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
        )
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within ``radius``, comparing two tiles in chunks that fit the CPU cache."""
    chunk_size = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            yield np.stack([chunk[rows], right[columns]])
