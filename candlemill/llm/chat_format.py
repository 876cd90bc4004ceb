r"""Chat formatting with round-trip validation, using only DataFrame functions.

The grammar is ``chat := (START role "\n" body END "\n")*``, where neither role nor body contains a marker. Each turn
is rendered unescaped and parsed back. If the result differs from the input, it is retried at the next escape level:

0. no escaping;
1. URL-encode the role and escape markers in the text with a backslash, as in ``<\|im_end|>``;
2. also escape markers that already contain backslashes, which would otherwise lose one during parsing.

The last level always round-trips, and text that needs no escaping is never modified.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.arrays import let
from candlemill.llm.corpus import sanitize_text
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.skew import LookupTable

START = "<|im_start|>"
END = "<|im_end|>"

_TURN_ORDER = ("turn", "role", "text")
_MARKER_TAIL = r"\|im_(?:start|end)\|>"
_ESCAPE_PATTERN_BY_LEVEL = {1: rf"<(?={_MARKER_TAIL})", 2: rf"<(?=\\*+{_MARKER_TAIL})"}
_UNESCAPE_PATTERN = rf"<\\(?=\\*+{_MARKER_TAIL})"


def format_chats(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = 512
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Conversations are split into parts of ``turns_per_part`` turn numbers to distribute large ones across tasks.
    Concatenating the parts in order gives the full text. Output columns are ``conv_id``, ``part``, ``text``,
    ``n_escaped`` (the number of turns that needed escaping) and ``loss_spans`` (the zero-based start and length, in
    code points, of each ``loss_role`` message body).

    A null role or text is treated as empty, null turn numbers sort last, and rows with a null ``conv_id`` form one
    conversation. Duplicate rows are kept, and ties on turn number are broken by role, then text. A part always has
    fewer than ``2 * turns_per_part`` turns, regardless of ties. Other columns are ignored, and empty input produces
    empty output.
    """
    prepared_turns = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    prepared_turns = _assign_parts(prepared_turns, int(turns_per_part)).repartition(
        "conv_id", "part"
    )
    rendered_turns = prepared_turns.withColumn(
        "found", _render_with_minimal_escaping(F.col("role"), F.col("text"))
    ).select("*", "found.*")

    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER)
    end_offset = F.sum(F.length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    header_length = F.instr("rendered", "\n")
    body_span = F.struct(
        (F.col("end") - F.length("rendered") + header_length).alias("start"),
        (F.length("rendered") - header_length - len(END) - 1)
        .cast("long")
        .alias("length"),
    )
    return (
        rendered_turns.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"],
                "",
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == loss_role, body_span))
            ).alias("loss_spans"),
            F.count_if(F.col("level") > 0).alias("n_escaped"),
        )
    )


def parse_chat(text: Column) -> Column:
    """Parse a formatted chat into unescaped (role, text) turns. Malformed segments produce null turns."""

    def parse_turn(segment: Column) -> Column:
        newline_pos = F.instr(segment, "\n")
        end_pos = F.instr(segment, END)
        is_well_formed = (
            segment.endswith(f"{END}\n")
            & (end_pos == F.length(segment) - len(END))
            & (newline_pos < end_pos)
        )
        role = F.try_url_decode(F.substring_index(segment, "\n", 1))
        body = unescape(F.substr(segment, newline_pos + 1, end_pos - newline_pos - 1))
        return F.when(is_well_formed, F.struct(role.alias("role"), body.alias("text")))

    def parse_segments(segments: Column) -> Column:
        turns = F.transform(
            segments, lambda segment, index: F.when(index > 0, parse_turn(segment))
        )
        return F.filter(
            turns, lambda _, index: (index > 0) | (F.get(segments, 0) != "")
        )

    return let(F.split(text, rf"\Q{START}\E"), parse_segments)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span in a formatted chat."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def unescape(body: Column) -> Column:
    """Unescape chat markers to restore the original message body."""
    return F.regexp_replace(body, _UNESCAPE_PATTERN, "<")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` column, renumbering conversations whose duplicate turn numbers would create oversized parts."""
    part = F.expr(f"turn div {turns_per_part}")
    # Use the hash as the join key because it is never null. A collision only renumbers an extra conversation.
    keyed_turns = turns.withColumn("chat", F.xxhash64("conv_id"))
    oversized_parts = (
        keyed_turns.groupBy("chat", part)
        .count()
        .filter(F.col("count") >= 2 * turns_per_part)
    )
    if oversized_parts.isEmpty():
        return turns.withColumn("part", part)

    skewed_chats = LookupTable(oversized_parts.select("chat").distinct(), ["chat"])
    skewed_turns, other_turns = (
        skewed_chats.join(keyed_turns, how, _TURN_ORDER).drop("chat")
        for how in ("left_semi", "left_anti")
    )
    renumbered_turns = add_row_numbers(skewed_turns, ["conv_id", *_TURN_ORDER], "turn")
    return other_turns.unionByName(renumbered_turns).withColumn("part", part)


def _render_turn(role: Column, text: Column, level: int) -> Column:
    if level:
        role = F.url_encode(role)
        text = F.regexp_replace(text, _ESCAPE_PATTERN_BY_LEVEL[level], r"<\\")
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def _render_with_minimal_escaping(role: Column, text: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips, returning a struct of ``rendered`` and ``level``."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def try_render(level: int) -> Column:
        def validate_round_trip(rendered: Column) -> Column:
            result = F.struct(rendered.alias("rendered"), F.lit(level).alias("level"))
            return F.when(parse_chat(rendered) == expected, result)

        return let(_render_turn(role, text, level), validate_round_trip)

    candidates = [try_render(level) for level in (0, *_ESCAPE_PATTERN_BY_LEVEL)]
    return F.coalesce(
        *candidates,
        F.raise_error("A turn does not survive formatting at any level of escaping"),
    )
