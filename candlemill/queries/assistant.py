"""Queries for the question-answering assistant, covering individual stages and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import file_stamp
from candlemill.operators import generation, history, prompts
from candlemill.operators import market_context as context
from candlemill.operators.offline_models import digest_model, echo_model
from candlemill.operators.watch_list import WatchList
from candlemill.plans import assistant
from candlemill.queries.settings import to_comma_separated, create_scratch_warehouse
from candlemill.schemas import OHLCV
from candlemill.session import materialize, create_workspace
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table


def question_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch list symbols mentioned in each question, defaulting to the first four if none match."""
    questions = context.add_question_symbols(
        _read_questions(spark, data_dir), _load_watch_list(spark, data_dir)
    )
    return questions.selectExpr(
        "question_id", "posexplode(symbols) AS (position, symbol)", "is_default"
    ).selectExpr("question_id", "symbol", "position + 1 AS symbol_no", "is_default")


def question_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 bars across each question's symbols."""
    questions, bars = _load_bars_per_symbol_list(spark, data_dir)
    return context.join_to_questions(questions, bars).select(
        "question_id", "rank", "symbol", "symbol_rank", "ts", *OHLCV
    )


def question_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price change over the bars retrieved for a question."""
    questions, bars = _load_bars_per_symbol_list(spark, data_dir)
    return context.join_to_questions(questions, context.compute_period_changes(bars))


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format recent bars as prompt context for each question."""
    questions, bars = _load_bars_per_symbol_list(spark, data_dir)
    return context.join_to_questions(questions, context.build_context_texts(bars))


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversation history preceding each user message."""
    return history.conversation_history(read_table(spark, data_dir, "chat_messages"))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's prompt and the corresponding request body for a hosted model."""
    return prompts.build_prompts(
        _read_questions(spark, data_dir), _load_knowledge_sources(spark, data_dir)
    ).select(
        "question_id",
        "context_source",
        "used_crawled_data",
        "prompt",
        generation.request_body(F.col("prompt")).alias("request_body"),
    )


def llm_reply_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer text from each recorded response of the hosted model."""
    return _read_answered_questions(spark, data_dir).select(
        "question_id", "status", "answer"
    )


def batch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on all questions with the offline echo model, returning failures as rows."""
    question_prompts = _read_questions(spark, data_dir).selectExpr(
        "question_id", "question AS prompt"
    )
    results = assistant.batch_generate(
        question_prompts, echo_model, create_workspace(spark, "generated")
    )
    return results.select("question_id", "answer", "failed", "error")


def answer_chats_turn_by_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each chat through the offline digest model, including previous answers in each turn's prompt."""
    return materialize(
        generation.answer_chats(_read_questions(spark, data_dir), digest_model)
    ).drop("error")


def append_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the questions and their recorded answers to the message table and return the new rows."""
    messages = create_scratch_warehouse(spark, data_dir, "messages").table(
        layouts.MESSAGES
    )
    assistant.append_messages(_read_answered_questions(spark, data_dir), messages)
    new_messages = messages.read().filter("question_id IS NOT NULL")
    return new_messages.select(
        "question_id",
        "is_bot",
        "id",
        "chat_id",
        "user_id",
        "message_text",
        "created_at",
    )


def save_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the recorded answers as tagged analyses and JSON records, and return the new analysis rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, "analyses")
    analyses = warehouse.table(layouts.ANALYSES)
    records = warehouse.table(layouts.ANALYSIS_RECORDS)
    assistant.save_analyses(
        _read_answered_questions(spark, data_dir),
        _load_watch_list(spark, data_dir),
        analyses,
        records,
    )
    new_analyses = analyses.read().filter("question_id IS NOT NULL")
    return new_analyses.select(
        "question_id",
        "chat_id",
        "title",
        "content",
        to_comma_separated("symbols"),
        "time_period",
        "created_at",
        file_stamp(F.col("created_at")).alias("file_stamp"),
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each question's messages and analysis, then return its prompt and recorded answer."""
    warehouse = create_scratch_warehouse(spark, data_dir, "answers")
    return assistant.answer_questions(
        _read_questions(spark, data_dir),
        _load_knowledge_sources(spark, data_dir),
        model=None,
        answers=warehouse.table(layouts.ANSWERS),
        outputs=assistant.ExchangeTables.of(warehouse),
    )


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_questions")


def _read_answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation.parse_model_replies(_read_questions(spark, data_dir))


def _load_watch_list(spark: SparkSession, data_dir: str) -> WatchList:
    return WatchList(read_table(spark, data_dir, "tracked_symbols"))


def _load_knowledge_sources(
    spark: SparkSession, data_dir: str
) -> prompts.KnowledgeSources:
    return prompts.KnowledgeSources(
        watched=_load_watch_list(spark, data_dir),
        bars=read_table(spark, data_dir, "stock_data"),
        vectors=read_table(spark, data_dir, "stock_embeddings"),
        messages=read_table(spark, data_dir, "chat_messages"),
    )


def _load_bars_per_symbol_list(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    watch_list = _load_watch_list(spark, data_dir)
    questions = context.add_question_symbols(
        _read_questions(spark, data_dir), watch_list
    ).select("question_id", "symbols")
    return questions, context.get_latest_bars_per_symbol_list(
        questions, watch_list, read_table(spark, data_dir, "stock_data")
    )
