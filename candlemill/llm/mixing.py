"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

A source's documents map to consecutive intervals after a random offset, each as long as its expected number of copies.
A document is sampled once per integer in its interval, so its count is the expected value rounded up or down. Because
documents are sorted by size, a source deviates from its target by at most the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import checkpoint, unwrap, wrap
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.skew import LookupTable


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        weights[((F.col("number") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``doc_id``, ``source`` and ``size``.

    The budget, ``share`` of the total size, is split in proportion to each ``source``'s ``weight`` in ``weights``.
    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.

    Null is treated as a regular source, and a source without a weight is not sampled. A null size counts as 0. Rows are
    sampled individually, including duplicates. For a given ``seed`` the result is independent of partitioning, except
    that rows equal in the three input columns may swap copy counts. Existing columns with the output names are replaced.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    rows = wrap(docs, origin=_source_join_key(), size=size, doc_id=F.col("doc_id"))
    rows = add_row_numbers(
        rows, ["origin", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], "number"
    )

    sizes = rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.min("number").alias("first_number")
    )
    weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = _allocate_targets(
        checkpoint(sizes.join(weights, "origin", "left").fillna({"weight": 0})),
        share,
        max_repeats,
    )
    planned = LookupTable(sources, ["origin"]).join(rows, "inner", ["number"])

    # The expected copy count is constant within a source, so its prefix sum reduces to a multiplication. Decimals keep
    # it exact, so rounding errors cannot add a copy.
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        "decimal(18, 12)"
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(10**9)) / 10**9).cast(
        "decimal(10, 9)"
    )
    interval_end = (F.col("number") - F.col("first_number") + 1).cast(
        "decimal(16, 0)"
    ) * expected_copies + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - expected_copies)).cast(
        "long"
    )
    return unwrap(
        planned, source_size=F.col("source_size"), target=F.col("target"), copies=copies
    )


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a 1-based ``copy`` number."""
    return planned.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _allocate_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = next_level
