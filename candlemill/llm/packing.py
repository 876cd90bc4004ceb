"""Sequence packing as vector bin packing.

An example uses three resources in a training sequence: tokens, one segment, and loss tokens. Examples are partitioned
into fixed-size pools. Within a pool, each sequence greedily takes the example that fits and whose demand has the
largest dot product with the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from candlemill.llm.corpus import checkpoint_as_parquet, sanitize_text, unwrap, wrap
from candlemill.llm.tokenization import CachingTokenizer
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.skew import get_shuffle_partitions

_CHUNK_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


class SequenceLimits(NamedTuple):
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize every row and split it into chunks that each fit in an empty sequence.

    A row's token ids are the optional ``prompt`` column, then ``text``, then ``end_id``. Only prompt tokens are excluded
    from the loss. Null is treated as empty, so every row yields at least one chunk. Rows are not deduplicated.

    Each chunk has ``doc_id``, its ``start`` and ``length`` within the row's ``doc_tokens``, its number of trailing
    ``loss_tokens``, and ``ids`` as little-endian 32-bit integers. Other input columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    prompts = sanitize_text(prompt) if prompt else F.lit("")
    examples = docs.select(
        F.col("doc_id").cast("long"),
        prompts.alias("prompt"),
        sanitize_text().alias("text"),
    )
    return examples.mapInArrow(
        partial(_chunk_batches, shared, end_id, limits), _CHUNK_SCHEMA
    )


def pack(
    chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start``, ``length`` and ``loss_tokens``.

    Every row is placed once, offsets in a sequence are contiguous, and no sequence exceeds any limit. Sequence ids may
    have gaps. Placement is independent of partitioning, except that rows equal in the four input columns may be
    swapped. A chunk too large for an empty sequence raises an error. Existing columns with the output names are replaced.
    """
    wrapped = wrap(
        chunks,
        **{name: F.col(name) for name in ("doc_id", "start", "length", "loss_tokens")},
    )
    wrapped = checkpoint_as_parquet(
        wrapped.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    sort_keys = [
        F.xxhash64("doc_id", "start"),
        "doc_id",
        "start",
        "length",
        "loss_tokens",
    ]
    pool_count = -(-wrapped.count() // pool_size) or 1
    # Round-robin assignment balances pool sizes and spreads duplicate rows across pools.
    pools = add_row_numbers(wrapped.drop("row"), sort_keys, "number").withColumn(
        "pool", F.col("number") % pool_count
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        sequence_ids, offsets = place_by_dot_product(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        first_id = pool["pool"][0].as_py() * pool_size
        return pa.table(
            {
                "piece": pool["piece"],
                "sequence_id": first_id + sequence_ids,
                "offset": offsets,
            }
        )

    by_pool = pools.repartition(get_shuffle_partitions(pools), "pool").groupBy("pool")
    placements = by_pool.applyInArrow(
        pack_pool, "piece long, sequence_id long, offset long"
    )
    return unwrap(
        wrapped.join(placements, "piece"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and ordered ``segments`` (offset, doc_id, length, loss_tokens).

    ``ids`` is padded to the token limit, unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "loss_tokens", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(ids, 4 * limits.tokens, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("segments"),
    )


def place_by_dot_product(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-based sequence id and the offset of each example in a pool. Ties go to the earlier example."""
    capacity = np.array(limits, float)
    demands = np.array([tokens, np.ones_like(tokens), loss_tokens], float)
    if not (demands <= capacity[:, None]).all():
        raise ValueError(f"A piece does not fit an empty sequence with {limits}")
    sequence_ids = np.full(len(tokens), -1)
    offsets = np.zeros(len(tokens), np.int64)
    sequence_id, remaining = 0, capacity.copy()
    for _ in range(len(tokens)):
        is_unassigned = sequence_ids < 0
        is_candidate = is_unassigned & (demands <= remaining[:, None]).all(axis=0)
        if not is_candidate.any():
            sequence_id = sequence_id + 1
            remaining = capacity.copy()
            is_candidate = is_unassigned
        # Normalise both demand and remaining capacity by the limits so that no dimension dominates.
        best = np.where(is_candidate, (remaining / capacity**2) @ demands, -1).argmax()
        sequence_ids[best], offsets[best] = sequence_id, limits.tokens - remaining[0]
        remaining -= demands[:, best]
    return sequence_ids, offsets


def _chunk_batches(
    shared: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Python workers reuse broadcast values across tasks, so storing the tokenizer here preserves its word cache.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = CachingTokenizer(shared.value["definition"])
    tokenizer = shared.value["tokenizer"]
    for batch in split_batches_by_bytes(
        split_batches_by_bytes(batches, "prompt"), "text"
    ):
        prompt_ids, prompt_tokens = tokenizer.encode(batch["prompt"])
        text_ids, text_tokens = tokenizer.encode(batch["text"])
        ids = np.insert(text_ids, np.cumsum(text_tokens), end_id)
        ids = np.insert(
            ids,
            np.repeat(lengths_to_offsets(text_tokens + 1)[:-1], prompt_tokens),
            prompt_ids,
        ).astype("<u4")
        doc_tokens = prompt_tokens.astype(np.int64) + text_tokens + 1

        # If all of an example's loss tokens fit in one sequence, only the token limit determines its chunk size.
        chunk_sizes = np.where(
            text_tokens < limits.loss_tokens,
            limits.tokens,
            min(limits.tokens, limits.loss_tokens),
        )
        chunk_counts = -(-doc_tokens // chunk_sizes)
        row_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
        starts = concat_ranges(0, chunk_counts) * chunk_sizes[row_indices]
        lengths = np.minimum(chunk_sizes[row_indices], doc_tokens[row_indices] - starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "loss_tokens": np.clip(
                    starts + lengths - prompt_tokens[row_indices], 0, lengths
                ),
                "doc_tokens": doc_tokens[row_indices],
                "ids": binary_array(ids, lengths_to_offsets(lengths)),
            }
        )
    pa.default_memory_pool().release_unused()
