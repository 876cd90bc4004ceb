"""Data lake inventory built from object listing metadata, without reading object contents."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.object_keys import top_folder


def list_objects(
    objects: DataFrame, bucket_prefixes: Sequence[tuple[str, str]]
) -> DataFrame:
    """List the objects under each ``(bucket, prefix)`` in a single scan. Prefixes are literal and may overlap."""
    conditions = {
        (bucket, prefix): (F.col("bucket") == bucket)
        & F.col("object_key").startswith(prefix)
        for bucket, prefix in bucket_prefixes
    }
    prefixes = F.array_compact(
        F.array(
            *(
                F.when(condition, prefix)
                for (_, prefix), condition in conditions.items()
            )
        )
    )
    return objects.filter(reduce(or_, conditions.values(), F.lit(False))).select(
        "bucket",
        F.explode(prefixes).alias("prefix"),
        "object_key",
        "size_bytes",
        "last_modified",
    )


def folder_summary(objects: DataFrame) -> DataFrame:
    """Return the file count, total size and latest file per bucket and top-level folder (null for root-level keys)."""
    # Minimizing age selects the latest file, with ties broken by the smallest key.
    latest_file_sql = (
        "min(struct(TIMESTAMP_NTZ'1970-01-01' - last_modified AS age, object_key))"
    )
    return objects.groupBy(
        "bucket", top_folder(F.col("object_key")).alias("folder")
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.expr(f"{latest_file_sql}.object_key AS latest_key"),
        F.max("last_modified").alias("latest_modified"),
    )


def lake_inventory(objects: DataFrame) -> DataFrame:
    """Return :func:`folder_summary` for non-null folders, joined with each bucket's total object count."""
    bucket_counts = objects.groupBy("bucket").agg(F.count("*").alias("bucket_objects"))
    return (
        folder_summary(objects)
        .filter("folder IS NOT NULL")
        .join(bucket_counts, "bucket")
    )
