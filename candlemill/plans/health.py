"""Health checks for the warehouse and the data lake."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.object_keys import BAR_BUCKET
from candlemill.operators.coverage import compare_warehouse_to_lake
from candlemill.operators.serving import recent_bars
from candlemill.operators.snapshots import parse_snapshots
from candlemill.session import run_concurrently
from candlemill.sources.object_folders import read_object_folder
from candlemill.sources.published import publish_rows

LATEST_BARS_LIMIT = 3


class HealthReport(NamedTuple):
    """Per-symbol coverage in the warehouse and the lake, and the latest bars overall."""

    symbols: DataFrame
    newest_bars: DataFrame


def run_health_checks(
    bars: DataFrame, objects: DataFrame, report_path: str
) -> HealthReport:
    """Run the coverage and freshness checks and publish their results under ``report_path``."""
    coverage, latest_bars = run_concurrently(
        bars.sparkSession,
        lambda: publish_rows(
            compare_warehouse_to_lake(bars, objects), f"{report_path}/symbols"
        ),
        lambda: publish_rows(
            recent_bars(bars, LATEST_BARS_LIMIT), f"{report_path}/newest_bars"
        ),
    )
    return HealthReport(coverage, latest_bars)


def audit_snapshots(manifest: DataFrame, lake_path: str) -> DataFrame:
    """Reconcile a manifest against the files in the lake, parsed the same way as during a load.

    Each file's ``verdict`` is ``complete``, ``changed`` (bar count mismatch), ``missing`` or ``unlisted``.
    """
    files = parse_snapshots(
        read_object_folder(manifest.sparkSession, lake_path, BAR_BUCKET)
    )
    actual = files.selectExpr("object_key", "bar_count AS found_bars")
    expected = manifest.select(
        F.substring_index("file_path", "/", -3).alias("object_key"),
        F.col("row_count").alias("listed_bars"),
    )
    verdict_expr = (
        "CASE WHEN found_bars IS NULL THEN 'missing' WHEN listed_bars IS NULL THEN 'unlisted' "
        "WHEN found_bars = listed_bars THEN 'complete' ELSE 'changed' END"
    )
    return expected.join(actual, "object_key", "full_outer").withColumn(
        "verdict", F.expr(verdict_expr)
    )
