"""Exact lexical search using an inverted index.

Texts are word sets scored by cosine similarity: the size of their intersection over the geometric mean of their sizes.
Common words make most queries match a fixed fraction of all documents, so query-document pairs are never materialized.
Queries are hash-partitioned into lanes and documents into shards of bounded size; a tile is one (lane, shard) pair.
Each tile's task indexes the shard, streams the lane's queries through it and emits the top ``k`` rows per query, which
are then merged across shards.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.ranking import get_top_n_per_group

# Approximate per-task limits on document words held in memory and on query words streamed.
_SHARD_WORDS = 1 << 22
_LANE_WORDS = 1 << 21
# Per-task memory budget for the LRU cache of posting bitmaps.
_BITMAP_BYTES = 64 << 20


def find_most_similar_sets(
    queries: DataFrame, documents: DataFrame, k: int
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``similarity`` for the top ``k`` documents per query.

    ``words`` arrays must be deduplicated in both inputs; rows with no words or a null id are ignored. Ties go to the
    smaller id, so a query with fewer than ``k`` matches is padded with the lowest-id documents at similarity 0.
    """
    queries = queries.filter("query_id IS NOT NULL AND size(words) > 0").select(
        "query_id", "words"
    )
    documents = documents.filter("id IS NOT NULL AND size(words) > 0").select(
        "id", "words"
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_lanes = max(
        math.ceil(_count_words(queries) / _LANE_WORDS), math.isqrt(parallelism)
    )
    num_shards = max(
        math.ceil(_count_words(documents) / _SHARD_WORDS), parallelism // num_lanes, 1
    )

    replicated_documents = documents.selectExpr(
        "*",
        f"explode(sequence(0, {num_lanes - 1})) AS lane",
        f"pmod(hash(id, words), {num_shards}) AS shard",
    )
    replicated_queries = queries.selectExpr(
        "*",
        f"pmod(hash(query_id), {num_lanes}) AS lane",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    )
    tiles = replicated_documents.unionByName(
        replicated_queries, allowMissingColumns=True
    )
    tiles = tiles.repartitionById(
        num_lanes * num_shards, F.col("lane") * num_shards + F.col("shard")
    )
    tiles = tiles.select("query_id", "id", "words").sortWithinPartitions(F.isnull("id"))
    schema = tiles.select("query_id", "id", F.lit(0.0).alias("similarity")).schema
    candidates = tiles.mapInArrow(partial(_search_tile, k), schema)
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("similarity"), "id"], k
    )
    return top_k.select("query_id", "rank", "id", "similarity")


def _count_words(df: DataFrame) -> int:
    return df.agg(F.sum(F.size("words"))).first()[0] or 0


def _search_tile(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search one tile. Its documents must arrive before its queries, which have a null ``id``."""
    documents = []
    for batch in batches:
        num_documents = batch.num_rows - batch["id"].null_count
        documents.append(batch[:num_documents])
        if num_documents < batch.num_rows:
            shard = _InvertedIndexShard(pa.concat_batches(documents))
            documents.clear()
            yield from (
                shard.search(queries, k)
                for queries in chain([batch[num_documents:]], batches)
            )


class _InvertedIndexShard:
    """An inverted index over one shard of documents, with rows numbered in id order.

    Document sets are integer bitmaps. Shorter documents get higher bits, with ties going to the smaller id, so
    among documents with the same word overlap with a query, the highest bits rank first.
    """

    def __init__(self, documents: pa.RecordBatch):
        documents = documents.sort_by("id")
        lengths = documents["words"].value_lengths().to_numpy()
        self._ids = documents["id"]
        self._lengths = lengths.tolist()
        self._rows = np.argsort(lengths, kind="stable")[::-1].tolist()
        words = documents["words"].flatten().dictionary_encode(null_encoding="encode")
        codes = words.indices.to_numpy()
        self._vocabulary = words.dictionary
        self._postings = (
            np.argsort(self._rows).astype(np.int32).repeat(lengths)[np.argsort(codes)]
        )
        self._starts = np.append(0, np.bincount(codes).cumsum())

    def search(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return ``query_id``, ``id`` and ``similarity`` for this shard's top ``k`` documents per query."""
        get_bitmap = lru_cache(8 * _BITMAP_BYTES // max(len(self._rows), 1))(
            self._holders
        )
        codes = (
            pc.index_in(queries["words"].flatten(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        sizes = queries["words"].value_lengths().to_numpy().astype(np.int64)
        hits = [
            (query_idx, row, overlap, self._lengths[row])
            for query_idx, (size, end) in enumerate(
                zip(sizes.tolist(), sizes.cumsum().tolist())
            )
            for row, overlap in self._best(
                (
                    get_bitmap(code)
                    for code in codes[end - size : end].tolist()
                    if code >= 0
                ),
                k,
            )
        ]
        query_idx, row, overlap, length = np.array(hits, np.int64).reshape(-1, 4).T
        # The squared score is a single correctly rounded division, so tied scores produce identical floats.
        similarity = np.sqrt(overlap**2 / (sizes[query_idx] * length))
        return pa.record_batch(
            {
                "query_id": queries["query_id"].take(query_idx),
                "id": self._ids.take(row),
                "similarity": similarity,
            }
        )

    def _holders(self, code: int) -> int:
        bits = self._postings[self._starts[code] : self._starts[code + 1]]
        bitmap = np.zeros(len(self._rows) // 8 + 1, np.uint8)
        np.add.at(bitmap, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
        return int.from_bytes(bitmap.tobytes(), "little")

    def _best(self, bitmaps: Iterable[int], k: int) -> list[tuple[int, int]]:
        """Return the row and word overlap of the top ``k`` documents, given each query word's posting bitmap."""
        top_k = []
        for overlap, candidates in _group_bits_by_count(bitmaps):
            # A document's length is at least its overlap, which bounds the score of all remaining candidates.
            if len(top_k) == k and -overlap > top_k[-1][0]:
                break
            while candidates:
                bit = candidates.bit_length() - 1
                row = self._rows[bit]
                hit = (-(overlap**2) / self._lengths[row], row, overlap)
                if len(top_k) == k and hit > top_k[-1]:
                    break
                top_k = sorted([*top_k, hit])[:k]
                candidates ^= 1 << bit
        overlap_by_row = {row: overlap for _, row, overlap in top_k}
        padding = [
            (row, 0)
            for row in range(min(k, len(self._rows)))
            if row not in overlap_by_row
        ]
        return [*overlap_by_row.items(), *padding][:k]


def _group_bits_by_count(bitmaps: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Yield each positive count in descending order, with the bits that are set in exactly that many bitmaps."""
    # Bit-sliced counting handles all positions at once: plane i holds binary digit i of every count.
    planes, union = [], 0
    for carry in bitmaps:
        union |= carry
        for digit, plane in enumerate(planes):
            planes[digit], carry = plane ^ carry, plane & carry
            if not carry:
                break
        else:
            planes.append(carry)
    stack = [(len(planes), 0, union)]
    while stack:
        digits, count, bits = stack.pop()
        if bits and digits:
            ones = bits & planes[digits - 1]
            stack += [
                (digits - 1, 2 * count, bits ^ ones),
                (digits - 1, 2 * count + 1, ones),
            ]
        elif bits:
            yield count, bits
