"""``(spark, data_dir)`` queries that run each operator on its full input table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import chat_format, language_id, mixing, packing
from candlemill.llm.corpus import checkpoint, word_count
from candlemill.llm.exact_dedup import mark_exact_duplicates
from candlemill.llm.line_dedup import remove_similar_lines
from candlemill.llm.page_diff import extract_main_text
from candlemill.llm.quality_rules import evaluate_quality
from candlemill.llm.simhash import find_near_duplicate_groups
from candlemill.llm.substring_dedup import remove_repeated_substrings
from candlemill.operators.skew import LookupTable, spread
from candlemill.sources.inputs import read_table_with_file_schema

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it has few files."""
    return spread(read_table_with_file_schema(spark, data_dir, name))


def is_held_out() -> Column:
    """Return true for the 20% of documents held out from model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def with_predicted_language(docs: DataFrame) -> DataFrame:
    """Add each document's predicted language, using dictionaries built from the training split."""
    return language_id.identify_language(
        docs, language_id.train_dictionaries(docs.filter(~is_held_out()))
    )


def with_mix_plan(docs: DataFrame) -> DataFrame:
    """Add ``copies`` to documents that have a ``size``, mixing sources by :data:`SOURCE_WEIGHTS`."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.tokenize_and_chunk(
        docs, os.path.join(directory, TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its score margin, and a low-confidence flag."""
    predictions = with_predicted_language(read_corpus_table(spark, data_dir))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's placement in 2048-token sequences, with a checksum instead of its token ids."""
    chunks = tokenize_documents(read_corpus_table(spark, data_dir))
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the retained document."""
    marked = mark_exact_duplicates(
        read_table_with_file_schema(spark, data_dir, "documents").select(
            "doc_id", "text"
        )
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, with a digest of the remainder."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and hash each conversation's turns and the text in its loss spans.

    Parts are parsed before grouping. SHA-256 digests cannot be merged, so the parsed text of a multi-part conversation
    must be shuffled and concatenated first. Single-part conversations are hashed before the shuffle.
    """
    part_counts = formatted.groupBy("conv_id").agg(F.count("*").alias("n_parts"))
    with_part_counts = LookupTable(part_counts.filter("n_parts > 1"), ["conv_id"]).join(
        formatted, "left", ["part"]
    )
    # A null id never matches in the join, so treat it as a multi-part conversation.
    is_single_part = F.isnull("n_parts") & F.isnotnull("conv_id")

    def digest_if(condition: Column, texts: Column) -> Column:
        return F.when(condition, F.sha2(F.array_join(texts, ""), 256)).otherwise(
            F.array_join(texts, "")
        )

    text = F.col("text")
    parsed = with_part_counts.withColumns(
        {
            "turns": chat_format.parse_chat(text),
            "loss": chat_format.extract_loss_texts(text, F.col("loss_spans")),
        }
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_part = F.struct(
        "part",
        digest_if(is_single_part, turn_texts).alias("turns"),
        digest_if(is_single_part, F.col("loss")).alias("loss"),
    )
    chats = parsed.groupBy("conv_id", "n_parts").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length(F.array_join("loss", ""))).alias("loss_chars"),
        F.sum(F.length(text)).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    return chats.select(
        "conv_id",
        "n_turns",
        digest_if(~is_single_part, F.col("parts.turns")).alias("turns_sha256"),
        "loss_chars",
        digest_if(~is_single_part, F.col("parts.loss")).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter results, using its source as the host."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("host", "host_failure_rate", "host_failed"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_shared_lines",
        "n_template_lines",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_mix_plan(checkpoint(doc_sizes)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return remove_similar_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
