"""Save and load a vector index. Its cells and members are always published together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.cell_search import (
    VectorIndex,
    limit_duplicate_vectors,
    build_index_from_members,
    with_cell_groups,
)
from candlemill.operators.vector_cells import Cells, VectorStats
from candlemill.session import materialize, run_concurrently
from candlemill.sources.folders import get_current_version_path, publish_version

# Copies of a vector beyond this limit are stored separately. A search needs them only when k exceeds the limit.
_READY_COPIES = 32
_MEMBERS_SCHEMA = (
    "id long, embedding array<float>, cell int, distance double, cell_group int"
)


def save_index(cells: Cells, members: DataFrame, location: str) -> None:
    """Publish a new index version: ``cells`` with their fit statistics, and ``members`` partitioned by cell group."""
    members = materialize(members)
    primary_members = materialize(limit_duplicate_vectors(members, _READY_COPIES))
    index = build_index_from_members(primary_members, cells.anchors, cells.extent)
    overflow = with_cell_groups(
        members.join(primary_members, "id", "left_anti"), index.cells
    )
    fit_stats = {
        **cells.extent._asdict(),
        "iterations": cells.iterations,
        "squared_distance_sum": cells.squared_distance_sum,
    }
    cell_metadata = index.cells.join(
        cells.centres.selectExpr("cell", "point AS centre"), "cell"
    )
    cell_metadata = cell_metadata.withColumns(
        {name: F.lit(value) for name, value in fit_stats.items()}
    )

    def write_members(df: DataFrame, path: str) -> None:
        sorted_members = df.hint("rebalance", "cell_group").sortWithinPartitions(
            "cell_group", "cell"
        )
        sorted_members.write.partitionBy("cell_group").parquet(path)

    def write_version(version_path: str) -> None:
        run_concurrently(
            members.sparkSession,
            lambda: cell_metadata.write.parquet(f"{version_path}/cells"),
            lambda: write_members(index.members, f"{version_path}/members"),
            lambda: write_members(overflow, f"{version_path}/spare_copies"),
        )

    publish_version(members.sparkSession, location, write_version)


def load_index(spark: SparkSession, location: str, k: int | None = None) -> VectorIndex:
    """Load the latest index. If ``k`` is given, include only the members needed for a k-nearest-neighbour search."""
    version_path = get_current_version_path(spark, location, "vector index")
    cells = spark.read.parquet(f"{version_path}/cells")
    members = spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{version_path}/members")
    if k is None or k > _READY_COPIES:
        overflow = spark.read.schema(_MEMBERS_SCHEMA).parquet(
            f"{version_path}/spare_copies"
        )
        members = members.unionByName(
            overflow
            if k is None
            else limit_duplicate_vectors(overflow, k - _READY_COPIES)
        )
    stats = VectorStats(*(cells.select(*VectorStats._fields).first() or (0, 0, 0)))
    return VectorIndex(
        stats, cells.select("cell", "point", "size", "cell_group"), members
    )
