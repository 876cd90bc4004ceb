"""Build the assistant's prompts from retrieved context, chat history and the question."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import fill_template
from candlemill.operators.history import add_question_history
from candlemill.operators.market_context import (
    add_question_symbols,
    get_latest_bars_per_symbol_list,
    build_context_texts,
    join_to_questions,
)
from candlemill.operators.retrieval import vector_context
from candlemill.operators.watch_list import WatchList


@dataclass(frozen=True)
class PromptTemplates:
    """Prompt templates with and without market data. Placeholders: ``context``, ``history``, ``question``."""

    with_data: str = (
        "Market data:\n{context}\n\nConversation:\n{history}\n\nQuestion:\n{question}"
    )
    without_data: str = (
        "No market data is available.\n\nConversation:\n{history}\n\nQuestion:\n{question}"
    )


@dataclass(frozen=True)
class KnowledgeSources:
    """The assistant's data sources: the watch list, legacy bars, the vector store and past messages."""

    watched: WatchList
    bars: DataFrame
    vectors: DataFrame
    messages: DataFrame


def build_prompts(
    questions: DataFrame,
    sources: KnowledgeSources,
    templates: PromptTemplates = PromptTemplates(),
    max_turns: int | None = None,
) -> DataFrame:
    """Add ``prompt``, ``context_source`` and ``used_crawled_data`` to every question.

    Context comes from the nearest documents (``vectors``), falling back to recent ``bars`` and then to ``none``.
    """
    with_symbols = add_question_symbols(questions, sources.watched)
    bar_contexts = build_context_texts(
        get_latest_bars_per_symbol_list(with_symbols, sources.watched, sources.bars)
    )
    document_contexts = vector_context(questions, sources.vectors).withColumnRenamed(
        "context", "_from_vectors"
    )
    with_documents = with_symbols.join(document_contexts, "question_id", "left")
    # Histories and bar contexts repeat across questions. Join them last to avoid shuffling the duplicated text.
    with_history = add_question_history(
        with_documents, sources.messages, max_turns, asked=questions
    )
    joined = join_to_questions(with_history, bar_contexts, "left").withColumnRenamed(
        "context", "_from_bars"
    )
    context = F.coalesce("_from_vectors", "_from_bars")
    placeholders = {"history": F.col("history"), "question": F.col("question")}
    prompt = F.when(
        context.isNotNull(),
        fill_template(templates.with_data, {**placeholders, "context": context}),
    ).otherwise(fill_template(templates.without_data, placeholders))
    context_source = (
        F.when(F.isnotnull("_from_vectors"), "vectors")
        .when(F.isnotnull("_from_bars"), "bars")
        .otherwise("none")
    )
    return joined.select(
        *questions.columns,
        context_source.alias("context_source"),
        context.isNotNull().alias("used_crawled_data"),
        prompt.alias("prompt"),
    )
