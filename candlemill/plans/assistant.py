"""Assistant jobs that answer questions and persist the exchanges.

Messages and analyses reference their source question. Each output is deduplicated on it independently, so if a run
fails between two outputs, the next run completes it without writing duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators import horizons
from candlemill.operators.exchanges import (
    analysis_records,
    exchanges_to_analyses,
    exchanges_to_messages,
)
from candlemill.operators.generation import TextModel, parse_model_replies, generate
from candlemill.operators.prompts import (
    KnowledgeSources,
    PromptTemplates,
    build_prompts,
)
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.watch_list import WatchList
from candlemill.session import materialize, run_concurrently
from candlemill.sources import layouts
from candlemill.sources.published import publish_rows
from candlemill.sources.stored_table import StoredTable
from candlemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ExchangeTables:
    """Output tables for exchanges: messages, analyses and the analyses' JSON records."""

    messages: StoredTable
    analyses: StoredTable
    records: StoredTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> "ExchangeTables":
        """Return the three tables at their default warehouse locations."""
        return cls(
            *map(
                warehouse.table,
                (layouts.MESSAGES, layouts.ANALYSES, layouts.ANALYSIS_RECORDS),
            )
        )


def answer_questions(
    questions: DataFrame,
    knowledge: KnowledgeSources,
    model: TextModel | None,
    answers: StoredTable,
    outputs: ExchangeTables,
    templates: PromptTemplates = PromptTemplates(),
) -> DataFrame:
    """Answer the questions, save their messages and analyses, and return their stored answers.

    If ``model`` is None, the replies recorded with the questions are used. Answers are persisted first and all
    other outputs are derived from them, so a rerun only calls the model for unanswered questions.
    """
    questions = questions.withColumn("answered_at", F.col("asked_at"))
    unanswered = questions.join(
        answers.read_near(questions), "question_id", "left_anti"
    )
    prompts = build_prompts(unanswered, knowledge, templates)
    answers.append(
        parse_model_replies(prompts) if model is None else generate(prompts, model)
    )

    stored_answers = answers.read_near(questions).join(
        questions, "question_id", "left_semi"
    )
    question_details = questions.select(
        "question_id", "user_id", "question", "asked_at", "save_analysis"
    )
    exchanges = question_details.join(
        stored_answers.select("question_id", "chat_id", "answer"), "question_id"
    )
    save_exchanges(exchanges, knowledge.watched, outputs)
    return stored_answers


def save_exchanges(
    exchanges: DataFrame, watched: WatchList, outputs: ExchangeTables
) -> None:
    """Save messages and analyses for answered questions. ``answer`` is null if the model call failed."""
    exchanges = materialize(exchanges)
    run_concurrently(
        exchanges.sparkSession,
        lambda: append_messages(exchanges, outputs.messages),
        lambda: save_analyses(exchanges, watched, outputs.analyses, outputs.records),
    )


def append_messages(exchanges: DataFrame, messages: StoredTable) -> None:
    """Append each question followed by its answer, in the order asked, with ids above all existing ones."""
    _append_with_ids(
        exchanges_to_messages(exchanges),
        messages,
        ["created_at", "question_id", "is_bot"],
    )


def save_analyses(
    exchanges: DataFrame,
    watched: WatchList,
    analyses: StoredTable,
    records: StoredTable,
) -> None:
    """Save the answers as tagged analyses, both as table rows with new ids and as JSON records."""
    tagged = materialize(exchanges_to_analyses(exchanges, watched))
    run_concurrently(
        exchanges.sparkSession,
        lambda: _append_with_ids(tagged, analyses, ["created_at", "question_id"]),
        lambda: records.append_new(analysis_records(tagged)),
    )


def batch_generate(prompts: DataFrame, model: TextModel, location: str) -> DataFrame:
    """Call the model once per ``prompt``, publish the results to ``location`` and return the stored rows."""
    return publish_rows(
        generate(prompts, model).withColumn("failed", F.isnotnull("error")), location
    )


def write_commentaries(bars: DataFrame, model: TextModel, location: str) -> DataFrame:
    """Generate commentary for each symbol and horizon, parsed into sections that match the report placeholders."""
    results = batch_generate(
        horizons.build_commentary_prompts(horizons.compute_horizon_metrics(bars)),
        model,
        location,
    )
    return results.withColumns(
        horizons.parse_commentary_sections(F.col("answer"))
    ).withColumnRenamed("answer", "commentary")


def _append_with_ids(
    df: DataFrame, table: StoredTable, order_by: Sequence[str]
) -> None:
    last_id = (
        table.marks.get("last_id") or table.read().agg(F.max("id")).first()[0] or 0
    )
    numbered = add_row_numbers(table.unseen(df), order_by, "id")
    # Reserve ids before writing, so a failure in between leaves a gap rather than duplicate ids.
    table.marks.advance("last_id", last_id + numbered.count())
    table.append(numbered.withColumn("id", F.col("id") + last_id))
