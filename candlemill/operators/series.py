"""Split long series into time slices, so that window functions over them run in parallel.

A window processes a whole series in one task. That is the cheapest plan while every series is small, so
series sizes are computed first. Series that would overload a task are split into short time slices. The
per-slice row counts then give each slice's offset within its series without sorting the rows themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import epoch_micros
from candlemill.operators.skew import broadcast_if_small, get_shuffle_partitions

# A series is too long when it exceeds the average row count per shuffle partition, clamped to these bounds.
_MIN_TASK_ROWS = 30_000
_MAX_TASK_ROWS = 8_000_000
_CHUNKS_PER_TASK = 4

_SLICES_PER_CHUNK = 16
# Cap the slice width at one day, so that a few outlier timestamps cannot inflate it.
_MAX_SLICE_MICROS = 24 * 3600 * 1_000_000


@dataclass(frozen=True)
class SeriesSplit:
    """A plan to split long series into chunks of about ``part_rows``. ``widths`` holds the slice width per series."""

    widths: DataFrame | None = None
    key: tuple[str, ...] = ()
    time: str = "ts"
    part_rows: int = 0

    @property
    def needed(self) -> bool:
        """Whether any series needs to be split."""
        return self.widths is not None

    def slices(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per long series and ``_slice``, with its row count (``_size``) and any extra aggregates."""
        by_slice = self._with_slice(df, "inner").groupBy(*self.key, "_slice")
        return by_slice.agg(F.count("*").alias("_size"), *aggregates)

    def attach(self, df: DataFrame, slices: DataFrame) -> DataFrame:
        """Left join each row to its slice. The slice columns are null for series that are not split."""
        return self._with_slice(df, "left").join(
            broadcast_if_small(slices), [*self.key, "_slice"], "left"
        )

    def _with_slice(self, df: DataFrame, how: str) -> DataFrame:
        slice_id = F.call_function(
            "div", epoch_micros(F.col(self.time)), F.col("_slice_micros")
        )
        return (
            df.join(self.widths, list(self.key), how)
            .withColumn("_slice", slice_id)
            .drop("_slice_micros")
        )


# For series whose length is bounded by the calendar, such as hourly bars.
NO_SPLIT = SeriesSplit()


def compute_series_sizes(
    df: DataFrame, key: Sequence[str], time_column: str = "ts"
) -> DataFrame:
    """Return the ``row_count`` and the ``earliest`` and ``latest`` timestamps of each series."""
    return df.groupBy(*key).agg(
        F.count("*").alias("row_count"),
        F.min(time_column).alias("earliest"),
        F.max(time_column).alias("latest"),
    )


def plan_split_from_sizes(
    sizes: DataFrame,
    key: Sequence[str],
    time_column: str = "ts",
    part_rows: int | None = None,
) -> SeriesSplit:
    """Plan a split from :func:`compute_series_sizes` output. If ``part_rows`` is given, any longer series is split."""
    total_rows, max_series_rows = sizes.agg(
        F.sum("row_count"), F.max("row_count")
    ).first()
    task_rows = part_rows or min(
        max((total_rows or 0) // get_shuffle_partitions(sizes), _MIN_TASK_ROWS),
        _MAX_TASK_ROWS,
    )
    if (max_series_rows or 0) <= task_rows:
        return NO_SPLIT

    part_rows = part_rows or task_rows // _CHUNKS_PER_TASK
    micros_per_row = (
        epoch_micros(F.col("latest")) - epoch_micros(F.col("earliest"))
    ) / F.col("row_count")
    width = F.least(
        F.floor(micros_per_row * part_rows / _SLICES_PER_CHUNK) + 1,
        F.lit(_MAX_SLICE_MICROS),
    )
    widths = sizes.filter(F.col("row_count") > part_rows).select(
        *key, width.alias("_slice_micros")
    )
    return SeriesSplit(broadcast_if_small(widths), tuple(key), time_column, part_rows)


def plan_series_split(
    df: DataFrame,
    key: Sequence[str],
    time_column: str = "ts",
    part_rows: int | None = None,
) -> SeriesSplit:
    """Plan a split of the long series in ``df``, reading only the key and time columns.

    A split affects only performance, so it can be planned on a cheaper superset of the rows it is applied to.
    """
    return plan_split_from_sizes(
        compute_series_sizes(df, key, time_column), key, time_column, part_rows
    )
