"""Exact deduplication using counting quotient filters.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and only the filters are
shuffled and merged. A text whose fingerprint occurs once is unique. The remaining candidates are compared byte for
byte, so a fingerprint collision costs time but never marks different texts as duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import run_starts
from candlemill.llm.corpus import checkpoint_as_parquet, unwrap, wrap
from candlemill.llm.quotient_filter import QuotientFilter
from candlemill.operators.skew import LookupTable, salted_join, get_shuffle_partitions

_MAX_FINGERPRINTS_IN_MEMORY = 1 << 22


def mark_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is marked as kept: the one
    with the largest ``doc_id``, where null is smallest and ties are broken arbitrarily. ``group_size`` counts all rows,
    including identical ones. Existing columns with these three names are replaced, and empty input gives empty output.
    Lowering ``fingerprint_bits`` produces more candidates to verify but does not change the result.
    """
    text = F.coalesce("text", F.lit(""))
    fingerprint = F.shiftleft(F.xxhash64(text), 64 - fingerprint_bits)
    rows = wrap(docs, doc_id=F.col("doc_id"), fingerprint=fingerprint)
    duplicate_fingerprints = LookupTable(
        find_duplicate_fingerprints(rows.select("fingerprint")), ["fingerprint"]
    )

    unique_docs = duplicate_fingerprints.join(rows, "left_anti", ["doc_id"])
    unique_docs = unwrap(
        unique_docs,
        keep_id=F.col("doc_id"),
        group_size=F.lit(1).cast("long"),
        kept=F.lit(True),
    )
    return unique_docs.union(
        _verify_candidates(duplicate_fingerprints.join(rows, "left_semi", ["doc_id"]))
    )


def find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the distinct values of the ``fingerprint`` column (type long) that occur more than once."""
    shards = get_shuffle_partitions(fingerprints)
    filters = fingerprints.mapInArrow(
        partial(_build_filters, shards), "shard long, filter binary"
    )
    return (
        filters.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_merge_filters, "fingerprint long")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    candidates = checkpoint_as_parquet(
        candidates.withColumn("copy", F.monotonically_increasing_id()), "suspects"
    )
    candidates = candidates.withColumn("body", F.coalesce("row.text", F.lit("")))
    groups = candidates.groupBy("fingerprint", "body").agg(
        F.max(F.struct("doc_id", "copy")).alias("keeper"), F.count("*").alias("size")
    )
    return unwrap(
        salted_join(candidates, groups, ["fingerprint", "body"], ["copy"]),
        keep_id=F.col("keeper.doc_id"),
        group_size=F.col("size"),
        kept=F.col("copy") == F.col("keeper.copy"),
    )


def _build_filters(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= _MAX_FINGERPRINTS_IN_MEMORY:
            yield _filters_by_shard(np.concatenate(buffer), shards)
            buffer = []
    if buffer:
        yield _filters_by_shard(np.concatenate(buffer), shards)


def _filters_by_shard(fingerprints: np.ndarray, shards: int) -> pa.RecordBatch:
    fingerprints = fingerprints[np.argsort(fingerprints % shards)]
    starts = run_starts(fingerprints % shards)
    filters = [
        QuotientFilter.of(shard).to_bytes()
        for shard in np.split(fingerprints, starts[1:])
    ]
    return pa.record_batch(
        {"shard": (fingerprints[starts] % shards).astype(np.int64), "filter": filters}
    )


def _merge_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["filter"].to_pylist())
    )
    for _, shard_rows in groupby(rows, itemgetter(0)):
        # Size-tiered merging keeps few filters in memory and copies each entry only a few times.
        stack = []
        for _, data in shard_rows:
            stack.append(QuotientFilter.from_bytes(data))
            while len(stack) > 1 and stack[-1].quotient_bits >= stack[-2].quotient_bits:
                stack[-2:] = [QuotientFilter.merge(stack[-2:])]
        fingerprints, counts = QuotientFilter.merge(stack).entries()
        yield pa.record_batch({"fingerprint": fingerprints[counts > 1].view(np.int64)})
