"""A keyed table stored as plain partitioned files and updated at the partition level.

An upsert reads and rewrites only the affected partitions, using Spark's dynamic partition overwrite.
This assumes a single writer per table and is not atomic across partitions. Upserts and keyed appends
are idempotent, so an interrupted job can be completed by rerunning it.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlemill.operators.columns import all_not_null, conform_to_schema
from candlemill.operators.merge import MergeFunction, merge_touched, upsert, upsert_bars
from candlemill.operators.skew import fits_broadcast
from candlemill.schemas import TEXT
from candlemill.session import materialize
from candlemill.sources.folders import FileSystemFolder, HighWaterMarks

# Marker files indicating that the initial load has started and that a write has completed.
_BEGUN = "_BEGUN"
_SUCCESS_MARKER = "_SUCCESS"

# Sizing for new tables: initial rows per bucket, and the bucket count that enables finer time partitions.
_ROWS_PER_BUCKET = 5_000_000
_BUCKETS_PER_FINE_BUCKET = 12


class Grain(NamedTuple):
    """Partition granularity of a time series table: symbol hash ``buckets`` and optional ``fine`` time periods."""

    buckets: int = 1
    fine: bool = False

    @classmethod
    def for_rows(cls, row_count: int) -> "Grain":
        """Choose a granularity that keeps partition sizes bounded for a table of ``row_count`` rows."""
        buckets = max(1, row_count // _ROWS_PER_BUCKET)
        is_fine = buckets >= _BUCKETS_PER_FINE_BUCKET
        return cls(buckets // _BUCKETS_PER_FINE_BUCKET if is_fine else buckets, is_fine)


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key, partitioning and storage format.

    ``folders`` maps partition columns to SQL expressions over the table's columns. All versions of a row must map to
    the same partition. ``key_required`` is false for tables with legacy rows written without the key.
    ``regroup`` is false when writes affect only one or two partitions and need no shuffle.

    Time series tables set ``fine_period``, the expression used for the last partition column at a fine :class:`Grain`.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    folders: Mapping[str, str]
    key_required: bool = True
    regroup: bool = True
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    fine_period: str | None = None


class StoredTable:
    """A partitioned table at ``path``. Before the first write, reads return the ``initial`` rows, if any.

    The first write permanently sets the ``grain``, which by default is derived from the initial row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        initial: DataFrame | None = None,
        grain: Grain | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.marks = HighWaterMarks(spark, f"{path}/_marks")
        self._initial = initial
        self._wanted_grain = grain
        self._folder = FileSystemFolder(spark, path)

    def ledger(self, layout: TableLayout) -> "StoredTable":
        """Return a metadata table, stored under this table's directory, for tracking a job's progress on it."""
        return StoredTable(self.spark, f"{self.path}/_ledgers/{layout.name}", layout)

    def exists(self) -> bool:
        """Return whether the table has been written. A partial initial load does not count."""
        if self._folder.has(_SUCCESS_MARKER):
            return True
        if self._initial is not None and self._folder.has(_BEGUN):
            return False
        return bool(self._folder.find(f"{next(iter(self.layout.folders))}=*"))

    def has_folder(self, **partition_values: str) -> bool:
        """Return whether a partition exists for the given values of the leading partition columns."""
        return self._folder.has(
            "/".join(f"{name}={value}" for name, value in partition_values.items())
        )

    def read(self, partition_filter: Column | str | None = None) -> DataFrame:
        """Read the table, pruning by ``partition_filter`` if given. The filter is ignored before the first write.

        Call this again after a write, because a DataFrame caches its file listing.
        """
        if not self.exists():
            return self._starting_rows()
        return (
            self._scan()
            if partition_filter is None
            else self._scan().filter(partition_filter)
        ).select(*self.layout.schema.names)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        if not self.exists():
            return self._starting_rows()
        partition_key = F.concat_ws("/", *self._folders)
        affected_partitions = [
            name
            for (name,) in self._with_folders(df)
            .select(partition_key)
            .distinct()
            .collect()
        ]
        return self.read(partition_key.isin(affected_partitions))

    def read_series(self, series: DataFrame) -> DataFrame:
        """Read the given ``series`` using partition pruning. The result may include additional rows.

        Optional ``since`` and ``until`` columns specify the time range; null means unbounded.
        """
        if not self.exists():
            return self._starting_rows()
        partition_exprs = dict(self._folders)
        period_column = list(self.layout.folders)[-1]
        period = F.expr(partition_exprs.pop(period_column))
        group_key = F.concat_ws(
            "/", *(F.expr(sql).cast("string") for sql in partition_exprs.values())
        ).alias("place")
        for bound, unbounded in (("since", ""), ("until", "~")):
            ts = (
                F.col(bound)
                if bound in series.columns
                else F.lit(None).cast("timestamp_ntz")
            )
            series = series.withColumn("ts", ts).withColumn(
                bound, F.coalesce(period, F.lit(unbounded))
            )

        # Period values sort chronologically. Compute one range per tier and bucket.
        ranges = (
            series.groupBy(group_key)
            .agg(F.min("since"), F.max("until"), F.min("symbol"), F.max("symbol"))
            .collect()
        )
        ranges_json = json.dumps(
            {name: [since, until] for name, since, until, *_ in ranges}
        )
        period_range = F.from_json(F.lit(ranges_json), "map<string, array<string>>")[
            F.concat_ws("/", *partition_exprs)
        ]
        # Files are sorted by symbol, so filtering on a narrow symbol range skips most row groups.
        symbols = [
            symbol for row in ranges for symbol in row[-2:] if symbol is not None
        ] or [""]
        pruned = self.read(
            F.col(period_column).between(period_range[0], period_range[1])
        )
        return pruned.filter(F.col("symbol").between(min(symbols), max(symbols)))

    def refused_rows(self) -> DataFrame | None:
        """Return initial rows rejected for a null key column, or None without initial data or a required key."""
        if self._initial is None or not self.layout.key_required:
            return None
        return self._initial.filter(~all_not_null(self.layout.key))

    def create(self) -> None:
        """Write the initial rows if the table does not exist."""
        if not self.exists():
            self._write(self._starting_rows(), "overwrite")

    def recover(self) -> None:
        """Restore from staging any partitions that an interrupted overwrite deleted but did not replace.

        :meth:`rewrite` calls this automatically. Writers that read the table first must call it before reading.
        """
        if not self.exists():
            return
        pattern = "/".join(f"{name}=*" for name in self._folders)
        for marker in self._folder.find(f".spark-staging-*/{_SUCCESS_MARKER}"):
            staging_dir = marker.split("/")[0]
            for staged_path in self._folder.find(f"{staging_dir}/{pattern}"):
                target_path = staged_path.removeprefix(f"{staging_dir}/")
                if not self._folder.has(target_path):
                    self._folder.move(staged_path, target_path)

    def rewrite(
        self, changes: DataFrame, merge: MergeFunction, checkpointed: bool = False
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge(existing_rows, changes)``.

        The changes are read several times, so they are materialized first unless already ``checkpointed``.
        """
        if self.exists():
            self.recover()
            changes = changes if checkpointed else materialize(changes)
        self._write(merge(self.read_near(changes), changes), "overwrite")

    def merge_by_key(
        self, updates: DataFrame, merge: MergeFunction, checkpointed: bool = False
    ) -> None:
        """Run :meth:`rewrite` with a merge that changes only rows whose key appears in ``updates``."""
        keyed_merge = partial(merge_touched, key=self.layout.key, merge=merge)
        self.rewrite(updates, keyed_merge if self.exists() else merge, checkpointed)

    def upsert_bars(self, updates: DataFrame, checkpointed: bool = False) -> None:
        """Upsert ``updates`` into the table using :func:`candlemill.operators.merge.upsert_bars`."""
        self.merge_by_key(
            updates, partial(upsert_bars, key=self.layout.key), checkpointed
        )

    def upsert(self, updates: DataFrame, version: Sequence[str] = ()) -> None:
        """Upsert ``updates`` into the table using :func:`candlemill.operators.merge.upsert`."""
        self.merge_by_key(
            updates, partial(upsert, key=self.layout.key, version=version)
        )

    def replace_rows(self, df: DataFrame) -> None:
        """Insert or replace entire rows, joining only their key columns. ``df`` must be unique by key."""

        def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = existing.join(
                updates.select(*self.layout.key), list(self.layout.key), "left_anti"
            )
            return unchanged.unionByName(conform_to_schema(updates, self.layout.schema))

        self.rewrite(df, merge)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table, deduplicated by key."""
        key = list(self.layout.key)
        existing_keys = self.read_near(df).select(key).filter(all_not_null(key))
        if self.exists() and fits_broadcast(df.select(key)):
            # The semi join yields no more keys than the small batch has, so broadcast both to avoid a shuffle.
            existing_keys = F.broadcast(
                existing_keys.join(F.broadcast(df.select(key)), key, "left_semi")
            )
        return df.dropDuplicates(key).join(existing_keys, key, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows known to be new (see :meth:`unseen`) without rewriting existing files."""
        if self._initial is None or self.exists():
            self._write(df, "append")
        else:
            self._write(
                self._starting_rows().unionByName(
                    conform_to_schema(df, self.layout.schema)
                ),
                "overwrite",
            )

    def append_new(self, df: DataFrame) -> None:
        """Append only rows whose key is not yet in the table, making replays idempotent."""
        self.append(self.unseen(df))

    @cached_property
    def _folders(self) -> dict[str, str]:
        """Partition expressions at this table's grain, which is known only once the first write has started."""
        partition_exprs = dict(self.layout.folders)
        if self.layout.fine_period:
            if self.marks.get("fine"):
                partition_exprs[list(partition_exprs)[-1]] = self.layout.fine_period
            if buckets := self.marks.get("buckets"):
                partition_exprs["bucket"] = f"pmod(xxhash64(symbol), {buckets})"
        return partition_exprs

    def _starting_rows(self) -> DataFrame:
        if self._initial is None:
            return conform_to_schema(self.spark.range(0).limit(0), self.layout.schema)
        df = conform_to_schema(self._initial, self.layout.schema)
        return (
            df.filter(all_not_null(self.layout.key)) if self.layout.key_required else df
        )

    def _with_folders(self, df: DataFrame) -> DataFrame:
        partition_exprs = (
            f"coalesce(string({sql}), 'none') AS {name}"
            for name, sql in self._folders.items()
        )
        return conform_to_schema(df, self.layout.schema).selectExpr(
            "*", *partition_exprs
        )

    def _scan(self) -> DataFrame:
        schema = StructType(
            [*self.layout.schema, *(StructField(name, TEXT) for name in self._folders)]
        )
        return self.spark.read.load(
            self.path, self.layout.file_format, schema, **self.layout.options
        )

    def _begin(self) -> None:
        if self.layout.fine_period and not self._folder.has(_BEGUN):
            grain = self._wanted_grain or Grain.for_rows(
                0 if self._initial is None else self._initial.count()
            )
            if grain.buckets > 1:
                self.marks.advance("buckets", grain.buckets)
            if grain.fine:
                self.marks.advance("fine", 1)
        if self._initial is not None:
            self._folder.mark(_BEGUN)

    def _write(self, df: DataFrame, mode: str) -> None:
        if not self.exists():
            self._begin()
        partition_columns = list(self._folders)
        df = self._with_folders(df)
        if self.layout.regroup:
            # Rebalancing splits skewed partitions across tasks and produces a single file for each small partition.
            df = df.hint("rebalance", *partition_columns)
        df.sortWithinPartitions(*partition_columns, *self.layout.key).write.save(
            self.path,
            self.layout.file_format,
            mode,
            partition_columns,
            partitionOverwriteMode="dynamic",
            **self.layout.options,
        )
        if not self._folder.has(_SUCCESS_MARKER):
            self._folder.mark(_SUCCESS_MARKER)
