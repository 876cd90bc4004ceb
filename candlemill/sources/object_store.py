"""Raw objects addressed by bucket and key, stored in Parquet to preserve arbitrary keys and content.

Each put appends one batch without rewriting existing data. Reads return each key from its latest batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import BINARY, LONG, TEXT, build_schema
from candlemill.sources.folders import FileSystemFolder
from candlemill.sources.stored_table import TableLayout, StoredTable

OBJECT_KEY = ["bucket", "object_key"]

_LAYOUT = TableLayout(
    "objects",
    build_schema(bucket=TEXT, object_key=TEXT, content=BINARY, put_no=LONG),
    key=tuple(OBJECT_KEY),
    folders={"put": "put_no"},
    regroup=False,
)


class ObjectStore:
    """An append-only, Parquet-backed object store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _LAYOUT)
        self._folder = FileSystemFolder(spark, path)

    def put(self, objects_df: DataFrame) -> None:
        """Store ``content`` (bytes or UTF-8 text) under each unique ``bucket`` and ``object_key`` pair."""
        put_numbers = [
            int(name.removeprefix("put=")) for name in self._folder.find("put=*")
        ]
        self._table.append(
            objects_df.withColumn("put_no", F.lit(max(put_numbers, default=0) + 1))
        )

    def read(self) -> DataFrame:
        """Return the latest version of each object. Superseded versions are identified without reading content."""
        objects_df = self._table.read()
        if len(self._folder.find("put=*")) > 1:
            superseded_df = (
                objects_df.groupBy(*OBJECT_KEY)
                .agg(F.collect_set("put_no").alias("puts"))
                .selectExpr(
                    *OBJECT_KEY,
                    "explode(array_remove(puts, array_max(puts))) AS put_no"
                )
            )
            objects_df = objects_df.join(
                superseded_df, [*OBJECT_KEY, "put_no"], "left_anti"
            )
        return objects_df.drop("put_no")

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Return the objects matching the keys in ``keys_df``. Missing keys produce no rows."""
        return self.read().join(keys_df.select(*OBJECT_KEY), OBJECT_KEY, "left_semi")
