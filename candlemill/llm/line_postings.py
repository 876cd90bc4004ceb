"""Group lines that share a prefix word into cells of bounded size.

A frequent word's postings are split into tiles. Cells are hashed to shards, and each task searches one shard at a time.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    pack_by_shard,
    packed_schema,
    concat_ranges,
    slices_by_weight,
    unbundle,
)
from candlemill.llm.line_filters import all_partners, cell_keys, likeliest_partners
from candlemill.llm.line_sets import LINE_KEY
from candlemill.llm.word_hashes import buckets, count_by_bucket, mix64
from candlemill.operators.skew import get_shuffle_partitions

_LINE_KEY_SCHEMA = "place long, variant long, line int"
_EARLIER_LINE_KEY_SCHEMA = "earlier_place long, earlier_variant long, earlier_line int"
_POSTING_SCHEMA = f"{_LINE_KEY_SCHEMA}, size int, bitmap binary, position int, word int"
_POSTINGS_PER_SHARD = 1 << 16


class Postings:
    """An inverted index over checkpointed ``lines``, with one posting per prefix word of each line."""

    def __init__(self, lines: DataFrame, counter_bits: int, tile_rows: int):
        self._lines = lines
        self._tiling_of = partial(
            _Tiling, counter_bits=counter_bits, tile_rows=tile_rows
        )
        self._tiling = self._tiling_of(lines.select(F.col("prefix").alias("words")))

    def likeliest_partners(self, threshold: Fraction) -> DataFrame:
        """Return the postings that may match an earlier line, each with the best candidate from its own tile."""
        sharded = _shard_postings(
            self._lines,
            partial(_assign_tiles, self._tiling),
            "is_tiled",
            self._tiling.shards(),
        )
        return _search_shards(
            sharded,
            partial(likeliest_partners, threshold),
            f"{_POSTING_SCHEMA}, {_EARLIER_LINE_KEY_SCHEMA}, distance long",
        )

    def all_partners(self, probes: DataFrame, threshold: Fraction) -> DataFrame:
        """Search all tiles for the earlier lines that pass the filters for ``probes``, a checkpointed set of postings."""
        probe_tiling = self._tiling_of(probes.select(F.array("word").alias("words")))
        replicate = partial(_replicate_across_grid, self._tiling, probe_tiling)
        num_shards = self._tiling.shards(probe_tiling)
        grid = _shard_postings(probes, partial(replicate, True), "is_probe", num_shards)
        grid = grid.union(
            _shard_postings(
                self._lines, partial(replicate, False), "is_probe", num_shards
            )
        )
        return _search_shards(
            grid,
            partial(all_partners, threshold),
            f"{_LINE_KEY_SCHEMA}, {_EARLIER_LINE_KEY_SCHEMA}",
        )


class _Tiling:
    """Splits each word's postings into tiles, based on its frequency in a ``words`` array column."""

    def __init__(self, word_lists: DataFrame, counter_bits: int, tile_rows: int):
        counts = count_by_bucket(
            word_lists,
            lambda batch: [batch["words"].flatten().to_numpy()],
            counter_bits,
        )
        self._counts = word_lists.sparkSession.sparkContext.broadcast(
            counts.astype(np.min_scalar_type(counts.max()))
        )
        self._tile_rows = tile_rows
        self._tasks = get_shuffle_partitions(word_lists)

    def place(self, postings: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile count of each posting's word and the tile assigned to the posting."""
        counts = self._counts.value
        hashes = np.zeros(postings.num_rows, np.uint64)
        num_tiles = self._tiles(counts[buckets(postings["word"].to_numpy(), counts)])
        for name in (*LINE_KEY, "word"):
            hashes = mix64(hashes + postings[name].to_numpy().astype(np.uint64))
        return num_tiles, hashes.view(np.int64) % np.maximum(num_tiles, 1)

    def shards(self, other: "_Tiling | None" = None) -> int:
        """Return how many bounded-size shards the postings need, replicated once per tile of ``other`` if given."""
        replicas = 1 if other is None else other._tiles(other._counts.value)
        return max(
            self._tasks,
            int((self._counts.value * replicas).sum()) // _POSTINGS_PER_SHARD,
        )

    def _tiles(self, counts: np.ndarray) -> np.ndarray:
        return -(-counts.astype(np.int64) // self._tile_rows)


def _assign_tiles(
    tiling: _Tiling, postings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    num_tiles, tile_ids = tiling.place(postings)
    yield postings.append_column("tile", pa.array(tile_ids)).append_column(
        "is_tiled", pa.array(num_tiles > 1)
    )


def _replicate_across_grid(
    everyone: _Tiling, asking: _Tiling, is_probe: bool, postings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Replicate postings to pair each of a word's probe tiles (rows) with each tile of all its postings (columns)."""
    (num_columns, column), (num_rows, row) = everyone.place(postings), asking.place(
        postings
    )
    replicas, first_tile, stride = (
        (num_columns, row, num_rows)
        if is_probe
        else (num_rows, column * num_rows, np.ones_like(num_rows))
    )
    for chunk in slices_by_weight(replicas, _POSTINGS_PER_SHARD):
        indices = np.repeat(np.arange(chunk.start, chunk.stop), replicas[chunk])
        tile_ids = first_tile[indices] + stride[indices] * concat_ranges(
            0, replicas[chunk]
        )
        replicated = postings.take(indices).append_column("tile", pa.array(tile_ids))
        yield replicated.append_column("is_probe", pa.repeat(is_probe, len(indices)))


def _shard_postings(
    df: DataFrame, assign_tiles: Callable, flag_col: str, num_shards: int
) -> DataFrame:
    """Pack postings by shard, keeping each cell in a single shard. ``df`` may hold postings or whole lines."""

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for postings in (
                _postings(batch) if "prefix" in batch.column_names else [batch]
            ):
                for tiled in assign_tiles(postings):
                    yield pack_by_shard(
                        tiled, mix64(cell_keys(tiled).view(np.uint64)) % num_shards
                    )

    return df.mapInArrow(
        shard_batches,
        packed_schema(f"{_POSTING_SCHEMA}, tile long, {flag_col} boolean"),
    )


def _postings(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = lines["prefix"].value_lengths().to_numpy()
    for chunk in slices_by_weight(sizes, 2 * _POSTINGS_PER_SHARD):
        exploded = lines.drop_columns("prefix").take(
            np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        )
        with_position = exploded.append_column(
            "position", pa.array(concat_ranges(0, sizes[chunk]).astype(np.int32))
        )
        yield with_position.append_column("word", lines["prefix"][chunk].flatten())


def _search_shards(
    packed: DataFrame,
    search_fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search_fn(pa.concat_batches([unbundle(batch) for batch in batches]))

    return (
        packed.repartition(get_shuffle_partitions(packed), "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, schema)
    )
