"""Chat messages and analyses derived from answered questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import time_period
from candlemill.functions.times import (
    format_iso_timestamp,
    format_to_minute,
    parse_timestamp,
)
from candlemill.operators.generation import FAILED_ANSWER
from candlemill.operators.json_objects import ANALYSIS_COLUMN_MAPPING
from candlemill.operators.watch_list import WatchList, filter_whole_word_mentions

# Default user id for questions without one, and the prefix of analysis titles.
ANONYMOUS = "anonymous"
TITLE_PREFIX = "Stock Analysis - "


def exchanges_to_messages(exchanges: DataFrame) -> DataFrame:
    """Explode each question and its ``answer`` into two messages: the user's, then the assistant's."""
    user_message = F.struct(
        F.lit(False).alias("is_bot"), F.col("question").alias("message_text")
    )
    bot_message = F.struct(
        F.lit(True).alias("is_bot"),
        F.coalesce("answer", F.lit(FAILED_ANSWER)).alias("message_text"),
    )
    return exchanges.select(
        "question_id",
        "chat_id",
        F.coalesce("user_id", F.lit(ANONYMOUS)).alias("user_id"),
        F.col("asked_at").alias("created_at"),
        F.inline(F.array(user_message, bot_message)),
    )


def exchanges_to_analyses(exchanges: DataFrame, watch_list: WatchList) -> DataFrame:
    """Build a titled and tagged analysis for each answer, unless the model call failed or the user opted out."""
    analyses = exchanges.filter(
        "answer IS NOT NULL AND coalesce(save_analysis, true)"
    ).select(
        "question_id",
        "chat_id",
        F.concat(F.lit(TITLE_PREFIX), format_to_minute(F.col("asked_at"))).alias(
            "title"
        ),
        F.col("question").alias("user_question"),
        F.col("answer").alias("content"),
        F.col("asked_at").alias("created_at"),
    )
    return add_tags(analyses, "question_id", "content", watch_list).drop(
        "whole_word_symbols"
    )


def analysis_records(analyses: DataFrame) -> DataFrame:
    """Convert analyses to the schema of their JSON records."""
    with_timestamp = analyses.withColumn(
        "timestamp", format_iso_timestamp(F.col("created_at"))
    )
    return with_timestamp.withColumnRenamed("content", "analysis").drop("created_at")


def analyses_from_records(records: DataFrame) -> DataFrame:
    """Map JSON records to the analysis table's columns, as a fallback when that table is unavailable."""
    return records.withColumn(
        "timestamp", parse_timestamp(F.col("timestamp"))
    ).withColumnsRenamed(ANALYSIS_COLUMN_MAPPING)


def add_tags(
    df: DataFrame, id_col: str, text_col: str, watch_list: WatchList
) -> DataFrame:
    """Add an answer's ``symbols``, the stricter ``whole_word_symbols`` and its ``time_period``."""
    return watch_list.add_mentions(df, id_col, text_col).withColumns(
        {
            "whole_word_symbols": filter_whole_word_mentions(
                F.col(text_col), F.col("symbols")
            ),
            "time_period": time_period(F.col(text_col)),
        }
    )


def chat_activity(messages: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return each chat's message, answer and analysis counts, and the time of its last message."""
    message_events = messages.select("chat_id", "is_bot", "created_at")
    analysis_events = analyses.selectExpr("chat_id", "true AS is_analysis")
    return (
        message_events.unionByName(analysis_events, allowMissingColumns=True)
        .filter("chat_id IS NOT NULL")
        .groupBy("chat_id")
        .agg(
            F.count("is_bot").alias("message_count"),
            F.count_if("is_bot").alias("bot_count"),
            F.count("is_analysis").alias("analysis_count"),
            F.max("created_at").alias("last_message_at"),
        )
    )
