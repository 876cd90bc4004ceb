"""Text generation over DataFrames, and response parsing for hosted models.

A text model is any picklable function from a prompt to an answer. A failed call becomes a row with an
``error``. Spark may evaluate a plan more than once, so store or checkpoint the results before reusing them.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.json_values import parse_json_variant, json_as_string
from candlemill.functions.text import BOT_PREFIX, USER_PREFIX
from candlemill.operators.columns import evaluate_once
from candlemill.operators.skew import get_shuffle_partitions

TextModel = Callable[[str], str]

# Placeholder answer recorded in the conversation when a model call fails.
FAILED_ANSWER = "Error generating response"
CHAT_PROMPT = "Conversation:\n{history}\n\nQuestion:\n{question}"

# JSON path of the answer in a hosted model's response.
_ANSWER_PATH = "$.candidates[0].content.parts[0].text"


def request_body(prompt: Column) -> Column:
    """Build the JSON request for a hosted model, with the prompt at ``contents[0].parts[0].text``."""
    parts = F.array(F.struct(prompt.alias("text")))
    return F.to_json(
        F.struct(F.array(F.struct(parts.alias("parts"))).alias("contents"))
    )


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """Add ``status``, ``answer`` and ``error`` from a hosted model's ``reply_status`` and ``reply_body``.

    The status is ``failed``, ``text``, or ``raw`` for valid JSON without an answer, which is passed through unchanged.
    """
    parsed = evaluate_once(replies, _reply=parse_json_variant(F.col("reply_body")))
    text = json_as_string(F.try_variant_get("_reply", _ANSWER_PATH, "variant"))
    error = F.expr(
        "CASE WHEN reply_status IS NULL THEN 'The model did not reply' "
        "WHEN reply_status >= 400 THEN concat('The model replied with status ', reply_status) "
        "WHEN _reply IS NULL THEN 'The reply is not valid JSON' END"
    )
    return parsed.select(
        *replies.columns,
        F.when(error.isNotNull(), "failed")
        .when(text.isNotNull(), "text")
        .otherwise("raw")
        .alias("status"),
        F.when(error.isNull(), F.coalesce(text, "reply_body")).alias("answer"),
        error.alias("error"),
    )


def generate(
    prompts: DataFrame, model: TextModel, prompt_col: str = "prompt"
) -> DataFrame:
    """Add the model's ``answer`` or ``error`` for each prompt. Only the prompt column is sent to Python workers."""

    @F.pandas_udf("answer string, error string")
    def generate_udf(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_call_model(model, text) for text in texts], columns=["answer", "error"]
        )

    # Model calls cost far more than a shuffle, so always repartition to spread them evenly across tasks.
    balanced = prompts.repartition(get_shuffle_partitions(prompts))
    return balanced.withColumn(
        "_result", generate_udf.asNondeterministic()(prompt_col)
    ).select(*prompts.columns, "_result.*")


def answer_chats(
    questions: DataFrame,
    model: TextModel,
    template: str = CHAT_PROMPT,
    max_turns: int | None = None,
) -> DataFrame:
    """Answer each chat's questions in order, so that every prompt includes the preceding exchanges.

    Each turn depends on the previous one, so chats run in parallel but their turns run sequentially. Rows stream
    through a task, which keeps only the current chat's history, or that chat's last ``max_turns`` turns.
    """

    def answer_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_chat_id = None
        turn = 0
        history = deque(maxlen=max_turns)
        for batch in batches:
            results = []
            for chat_id, question in zip(batch["chat_id"], batch["question"]):
                if chat_id != current_chat_id:
                    current_chat_id, turn = chat_id, 0
                    history.clear()
                turn += 1
                answer, error = _call_model(
                    model,
                    template.format(history="\n".join(history), question=question),
                )
                history.append(
                    f"{USER_PREFIX}{question}\n{BOT_PREFIX}{FAILED_ANSWER if error else answer}"
                )
                results.append((turn, answer, error))
            results_pdf = pd.DataFrame(
                results, columns=["turn", "answer", "error"], index=batch.index
            )
            yield batch[["question_id", "chat_id"]].join(results_pdf)

    return (
        questions.repartition(get_shuffle_partitions(questions), "chat_id")
        .sortWithinPartitions("chat_id", "asked_at", "question_id")
        .select("question_id", "chat_id", "question")
        .mapInPandas(
            answer_partition,
            "question_id long, chat_id string, turn int, answer string, error string",
        )
    )


def _call_model(model: TextModel, prompt: str) -> tuple[str | None, str | None]:
    try:
        answer = model(prompt)
        if not isinstance(answer, str):
            raise TypeError(f"The model returned {type(answer).__name__}, not text")
        # A lone surrogate would otherwise fail the whole batch when it is serialized back to Spark.
        answer.encode()
    except Exception as exc:
        return None, repr(exc)
    return answer, None
