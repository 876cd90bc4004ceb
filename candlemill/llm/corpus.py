"""Shared operator helpers for sanitizing text, keying rows and checkpointing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.session import materialize, create_workspace

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"
TEXT_KEY = ("place", "variant")

_NULL_ID_SORT_KEY = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("long")


def with_text_key(docs: DataFrame) -> DataFrame:
    """Return the :data:`TEXT_KEY` columns, ``text``, and a ``row`` struct holding the other input columns.

    The key is never null and sorts null ids last. ``variant`` distinguishes texts that share an id, and is odd if the
    id is null. Rows with the same id and text share a key. If all ids are unique and non-null, the variant is zero,
    which adds negligible shuffle overhead.
    """
    ambiguous_ids = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    hashed_variant = F.shiftleft(F.xxhash64("text"), 1) + F.isnull("doc_id").cast(
        "long"
    )
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY)).alias(
            "place"
        ),
        (F.lit(0).cast("long") if ambiguous_ids.isEmpty() else hashed_variant).alias(
            "variant"
        ),
        "text",
        F.struct("*").dropFields("text").alias("row"),
    )


def doc_id_from_key() -> Column:
    """Recover ``doc_id`` from the key columns added by :func:`with_text_key`."""
    return F.when(F.col("variant") % 2 == 0, F.col("place")).alias("doc_id")


def wrap(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap` and append ``new_columns``, replacing any with the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in retained_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up upstream shuffle files to free disk space."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows.select("*"))


def checkpoint_compacted(rows: DataFrame) -> DataFrame:
    """Rebalance and :func:`checkpoint` the small output of a large stage, to avoid writing one tiny file per task."""
    return checkpoint(rows.hint("rebalance"))


def checkpoint_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that downstream reads of wide rows benefit from column pruning."""
    spark = rows.sparkSession
    path = create_workspace(spark, label)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
