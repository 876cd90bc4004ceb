"""Row numbering and top-N selection without sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.series import SeriesSplit, plan_series_split
from candlemill.session import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the bits above.
_ROW_BITS = 33


def get_top_n_per_group(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit before
    the shuffle, so group size does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(name, rank).filter(f"`{name}` <= {int(limit)}")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``version`` columns."""
    return get_top_n_per_group(
        df, key, [F.desc(name) for name in version], 1, "_latest"
    ).drop("_latest")


def get_top_n(
    df: DataFrame, order: Sequence[Column | str], limit: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows overall, ranked from 1. The single-partition window sees only those rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number all rows from 1, using a range sort if ``order`` is given. Collects one count per partition.

    Ties are broken by source partition ID, so that a skewed sort key is split across many range partitions.
    """
    ordered = (
        df.withColumn("_place", F.spark_partition_id()).orderBy(*order, "_place")
        if order
        else df
    )
    ordered = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return ordered.withColumn(
        name, partition_offset + F.col("_place") % (1 << _ROW_BITS)
    ).drop("_place")


def rank_newest_first(
    df: DataFrame,
    key: Sequence[str],
    limit: Column | None = None,
    split: SeriesSplit | None = None,
) -> DataFrame:
    """Add ``rank``, starting at 1 for the latest row of each series. Supports any length, with one row per ``ts``.

    ``limit`` may vary by series. Slices of a long series that lie beyond it are pruned before the shuffle.
    """
    split = split or plan_series_split(df, key)
    order = [F.desc("ts")]
    if not split.needed:
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        )
        return ranked if limit is None else ranked.filter(F.col("rank") <= limit)

    rank_offset = F.sum("_size").over(
        Window.partitionBy(*key).orderBy(F.desc("_slice"))
    ) - F.col("_size")
    slices = split.slices(df).select(*key, "_slice", rank_offset.alias("_newer"))
    sliced = split.attach(df, slices).fillna({"_newer": 0})
    if limit is not None:
        sliced = sliced.filter(F.col("_newer") < limit)
    rank = F.col("_newer") + F.row_number().over(
        Window.partitionBy(*key, "_newer").orderBy(*order)
    )
    ranked = sliced.repartition(*key, "_newer").select(
        *df.columns, rank.cast("int").alias("rank")
    )
    return ranked if limit is None else ranked.filter(F.col("rank") <= limit)


def get_latest_n_per_series(df: DataFrame, key: Sequence[str], limit: int) -> DataFrame:
    """Return the latest ``limit`` rows of each series, with ``rank`` 1 for the most recent."""
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return get_top_n_per_group(df, key, [F.desc("ts")], limit)
    return rank_newest_first(df, key, limit=F.lit(limit))
