"""Conversation histories as text.

Histories are not truncated by default, so one result row can hold a whole chat, and the total size of a chat's
histories is quadratic in its length. To avoid skew, no step processes a chat as a single group. Messages are collected
into blocks of bounded size, history requests are salted (``_lane``), and the blocks are replicated to each salt value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import format_transcript_line
from candlemill.operators.skew import LookupTable, get_shuffle_partitions

_MESSAGES_PER_BLOCK = 256
_HISTORIES_PER_SALT = 64


def conversation_history(
    messages: DataFrame, max_turns: int | None = None
) -> DataFrame:
    """Return the ``turn_count`` and ``history`` of the messages saved before each user message in a chat.

    ``max_turns`` limits the text to that many of the latest turns.
    """
    user_messages = messages.filter("chat_id IS NOT NULL AND NOT is_bot").select(
        "id", "chat_id"
    )
    return _with_prior_messages(
        user_messages, "id", "id", messages, "id", user_messages
    ).select(
        "id",
        "chat_id",
        F.zeroifnull(F.array_size("_lines")).cast("long").alias("turn_count"),
        _format_history(F.col("_lines"), max_turns).alias("history"),
    )


def add_question_history(
    questions: DataFrame,
    messages: DataFrame,
    max_turns: int | None = None,
    asked: DataFrame | None = None,
) -> DataFrame:
    """Add each question's chat ``history`` as of the time it was asked, in insertion order.

    ``asked`` is a cheaper-to-compute DataFrame with the ``chat_id`` and ``asked_at`` of the same questions.
    """
    asked = questions if asked is None else asked
    joined = _with_prior_messages(
        questions, "question_id", "asked_at", messages, "created_at", asked
    )
    return joined.select(
        *questions.columns, _format_history(F.col("_lines"), max_turns).alias("history")
    )


def _with_prior_messages(
    requests: DataFrame,
    id_col: str,
    cutoff_col: str,
    messages: DataFrame,
    position_col: str,
    request_keys: DataFrame,
) -> DataFrame:
    """Add ``_lines``: the chat's messages whose ``position_col`` is below the request's ``cutoff_col``, in id order."""
    request_stats = request_keys.groupBy("chat_id").agg(
        F.ceil(F.count("*") / _HISTORIES_PER_SALT).alias("_lanes"),
        F.max(cutoff_col).alias("_furthest"),
    )
    block_counts = messages.groupBy("chat_id").agg(
        F.ceil(F.count("*") / _MESSAGES_PER_BLOCK).alias("_blocks")
    )
    chat_lookup = LookupTable(request_stats.join(block_counts, "chat_id"), ["chat_id"])

    turn = F.struct(
        "id", F.col(position_col).alias("position"), _format_message().alias("line")
    )
    prior_messages = chat_lookup.join(messages, "inner", ["id"]).filter(
        F.col(position_col) < F.col("_furthest")
    )
    by_block = prior_messages.groupBy(
        "chat_id", "_lanes", F.pmod(F.xxhash64("id"), "_blocks")
    )
    blocks = by_block.agg(F.collect_list(turn).alias("turns"))
    replicated = blocks.select(
        "chat_id", "turns", F.expr("explode(sequence(0L, _lanes - 1)) AS _lane")
    )
    by_salt = replicated.repartition(
        get_shuffle_partitions(messages), "chat_id", "_lane"
    ).groupBy("chat_id", "_lane")
    transcripts = by_salt.agg(
        F.sort_array(F.flatten(F.collect_list("turns"))).alias("_turns")
    )

    # A chat without messages has no transcript to join, so its requests can take any salt value.
    salt = F.pmod(F.xxhash64(id_col), F.coalesce("_lanes", F.lit(2**31)))
    salted = chat_lookup.join(requests, "left", [id_col]).withColumn("_lane", salt)
    # Force a sort-merge join to stay partitioned by salt: transcripts may look small, but the join output is not.
    joined = salted.join(transcripts.hint("merge"), ["chat_id", "_lane"], "left")
    return joined.withColumn(
        "_lines", F.expr(f"filter(_turns, turn -> turn.position < `{cutoff_col}`).line")
    )


def _format_message() -> Column:
    return format_transcript_line(F.col("is_bot"), F.col("message_text"))


def _format_history(lines: Column, max_turns: int | None) -> Column:
    if max_turns is not None:
        lines = F.reverse(F.slice(F.reverse(lines), 1, max_turns))
    return F.concat_ws("\n", lines)
