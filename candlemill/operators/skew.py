"""Mitigate data skew with broadcast joins, repartitioning and key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.session import materialize

MAX_BROADCAST_BYTES = 64 << 20

# Estimated size of one value in a broadcast table, excluding variable-length data.
_VALUE_BYTES = 16
# More salts than this would only increase replication without improving task balance.
_SALTS_PER_TASK = 4
# Bounds the size of the hot key broadcast. Any key beyond this limit holds under 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` stops Spark coalescing small partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows``, including variable-length data, is within the broadcast limit."""
    var_length_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    size_exprs = [
        f"{_VALUE_BYTES * len(rows.columns)}L",
        *(f"ifnull(octet_length(string(`{name}`)), 0)" for name in var_length_columns),
    ]
    return (
        rows.agg(F.expr(f"sum({' + '.join(size_exprs)})")).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if it is small enough. Otherwise joins use a shuffle."""
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def spread(rows: DataFrame, num_splits: int | None = None) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the input has few splits (by default, files)."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM, which has already listed them, to avoid fetching their names.
    num_splits = len(rows._jdf.inputFiles()) if num_splits is None else num_splits
    return rows.repartition(parallelism) if 0 < num_splits <= parallelism // 2 else rows


class LookupTable:
    """A table with a bounded number of rows per key, for joining to large tables that may have hot keys.

    It is materialized and sized once. If it is small it is broadcast, and the large table is not shuffled at
    all. Otherwise the join falls back to :func:`salted_join`.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self.rows = materialize(rows)
        self._key = list(key)
        self._small = fits_broadcast(self.rows)

    def join(self, rows: DataFrame, how: str, row_id: Sequence[str]) -> DataFrame:
        """Inner or left join ``rows`` to this table. The ``row_id`` columns distinguish rows with the same key."""
        if self._small:
            return rows.join(F.broadcast(self.rows), self._key, how)
        return salted_join(rows, self.rows, self._key, row_id, how)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 500,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``skewed_df`` to distribute their rows across tasks.

    AQE detects skew from the size of a join's input, so it misses a key with a small input and a huge output.
    This function counts rows per key and replicates ``lookup_df`` rows only for the hot keys.
    The hot key hashes are broadcast, so ``skewed_df`` is never shuffled by the unsalted key.
    ``counted_on`` is a cheaper table to count keys on, with the same keys as ``skewed_df``.
    """
    key, key_hash = list(key), F.xxhash64(*key)
    required_salts = F.least(
        F.ceil(F.count("*") / rows_per_salt),
        F.lit(_SALTS_PER_TASK * get_shuffle_partitions(skewed_df)),
    )
    salt_counts = (
        (skewed_df if counted_on is None else counted_on)
        .groupBy(key_hash.alias("_key"))
        .agg(required_salts.alias("_salts"))
    )
    hot_keys = F.broadcast(
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key")
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.select(*rows.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(skewed_df, F.pmod(F.xxhash64(*row_id), num_salts)).repartition(
        get_shuffle_partitions(skewed_df), *key, "_salt"
    )
    # Align the join key types, since equal values of different types can hash differently.
    lookup_df = lookup_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in skewed_df.select(key).dtypes}
    )
    return salted_df.join(
        add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*key, "_salt"],
        how,
    ).drop("_salt")
