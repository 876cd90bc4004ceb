"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last return exactly the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.corpus import checkpoint_as_parquet, word_count
from candlemill.llm.line_dedup import remove_similar_lines
from candlemill.llm.mixing import explode_copies
from candlemill.llm.packing import pack
from candlemill.llm.simhash import drop_near_duplicates
from candlemill.operators.skew import spread
from candlemill.sources.inputs import read_table_with_file_schema

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a confident language prediction, such as those with null text or no letters.

    The model is trained on the documents' own language labels. If there are no labels, every document is dropped.
    """
    return (
        queries.with_predicted_language(_prepare_documents(docs))
        .filter(~F.col("rejected"))
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``. Rows are kept even if no text remains."""
    deduped_df = remove_similar_lines(_prepare_documents(docs))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(_prepare_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by word count. A document appears up to three times, keeping its ID."""
    return explode_copies(
        queries.with_mix_plan(_prepare_documents(docs).withColumn("size", word_count()))
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates and null texts, and return chunks with ``ids`` and sequence positions."""
    return pack(queries.tokenize_documents(_prepare_documents(docs))).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_table_with_file_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return spread(docs.select(DOCUMENT_COLUMNS))
