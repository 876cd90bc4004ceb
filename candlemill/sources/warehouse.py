"""Standard paths for tables, reports, models and checkpoints under a warehouse root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from candlemill.schemas import INPUT_TABLES
from candlemill.sources.folders import FileSystemFolder
from candlemill.sources.inputs import read_table
from candlemill.sources.stored_table import Grain, TableLayout, StoredTable


@dataclass(frozen=True)
class Warehouse:
    """A warehouse directory. Each table is seeded from the input table of the same name in ``initial_dir``, if any.

    ``grain`` applies only to time series tables that have not been written yet.
    """

    spark: SparkSession
    root: str
    initial_dir: str | None = None
    grain: Grain | None = None

    @property
    def lake(self) -> str:
        """The landing directory for CSV snapshots."""
        return f"{self.root}/lake"

    def table(self, layout: TableLayout) -> StoredTable:
        """Return the table for ``layout``."""
        can_seed = self.initial_dir is not None and layout.name in INPUT_TABLES
        initial = None
        if can_seed and FileSystemFolder(self.spark, self.initial_dir).has(
            f"{layout.name}.parquet"
        ):
            initial = read_table(self.spark, self.initial_dir, layout.name)
        return StoredTable(
            self.spark, f"{self.root}/tables/{layout.name}", layout, initial, self.grain
        )

    def report(self, name: str) -> str:
        """Return the output path for a report."""
        return f"{self.root}/reports/{name}"

    def model(self, name: str) -> str:
        """Return the storage path for a model or index."""
        return f"{self.root}/models/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{name}"
