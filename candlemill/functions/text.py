"""Template rendering and text helpers for the assistant."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speaker prefixes for transcript lines.
USER_PREFIX = "User: "
BOT_PREFIX = "AI: "


def template_placeholders(template: str) -> list[str]:
    """Return the names of the ``{placeholders}`` in a template."""
    return [
        placeholder
        for _, placeholder, _, _ in Formatter().parse(template)
        if placeholder is not None
    ]


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute ``values`` into a template's ``{placeholders}``. Braces in the values are treated literally."""
    missing_placeholders = sorted(set(template_placeholders(template)) - set(values))
    if missing_placeholders:
        raise ValueError(
            f"The template has slots without a value: {', '.join(missing_placeholders)}"
        )
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if placeholder is not None:
            parts.append(values[placeholder].cast("string"))
    return F.concat(*parts)


def format_transcript_line(is_bot: Column, text: Column) -> Column:
    """Format a conversation turn with its speaker prefix, treating null text as empty."""
    return F.concat(
        F.when(is_bot, BOT_PREFIX).otherwise(USER_PREFIX), F.coalesce(text, F.lit(""))
    )


def contains_word(text: Column, word: Column) -> Column:
    """Check whether ``text`` contains the literal ``word`` with no adjacent ASCII letter or digit."""
    escaped_word = F.regexp_replace(word, "([^A-Za-z0-9])", r"\\$1")
    return F.rlike(
        text,
        F.concat(F.lit("(?<![A-Za-z0-9])"), escaped_word, F.lit("(?![A-Za-z0-9])")),
    )


def time_period(text: Column) -> Column:
    """Detect the period mentioned in an answer: ``hourly`` first, then ``daily``, defaulting to ``short-term``."""
    lowercase_text = F.lower(text)
    return (
        F.when(lowercase_text.contains("hourly"), "hourly")
        .when(lowercase_text.contains("daily"), "daily")
        .otherwise("short-term")
    )


def concat_ordered(sort_key: Column | str, text: Column, separator: str = "") -> Column:
    """Concatenate a group's non-null strings in ascending ``sort_key`` order. Intended for groups of bounded size."""
    entries = F.sort_array(F.collect_list(F.struct(sort_key, text.alias("text"))))
    return F.array_join(entries["text"], separator)
