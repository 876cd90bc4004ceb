"""Queries over saved analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import string_array_literal
from candlemill.operators.columns import evaluate_once
from candlemill.operators.ranking import add_row_numbers, get_top_n
from candlemill.operators.skew import LookupTable
from candlemill.session import materialize


def get_latest_analyses(analyses: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest analyses with a 1-based ``rank``. Ties go to the one saved last (highest ``id``)."""
    return get_top_n(analyses, [F.desc("created_at"), F.desc("id")], limit)


def search_analyses(
    analyses: DataFrame, phrases: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each analysis whose content contains a ``phrase``, with that phrase's ``hit_count``.

    Matching is literal and case-insensitive. An empty phrase matches nothing. The text is scanned only once.
    """
    search_phrases = string_array_literal(
        phrase for phrase in dict.fromkeys(phrases) if phrase
    )
    matched_phrases = F.filter(
        search_phrases, lambda phrase: F.contains("_lowered", F.lower(phrase))
    )
    lowercased = evaluate_once(analyses, _lowered=F.lower("content"))
    hits = materialize(
        lowercased.select(F.explode(matched_phrases).alias("phrase"), *columns)
    )
    hit_counts = hits.groupBy("phrase").agg(F.count("*").alias("hit_count"))
    # Safe to broadcast: there is at most one row per search phrase.
    return hits.join(F.broadcast(hit_counts), "phrase")


def analyses_by_symbol(analyses: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the analyses tagged with each of ``symbols``, with a 1-based ``rank`` per symbol, latest first."""
    tagged = analyses.withColumn(
        "symbol", F.explode(F.array_distinct(F.array_compact("symbols")))
    ).drop("symbols")
    tagged = LookupTable(symbols.select("symbol"), ["symbol"]).join(
        tagged, "left_semi", ["id"]
    )
    # Range partitioning can split a skewed symbol anywhere, even between analyses with the same timestamp.
    numbered = add_row_numbers(
        tagged, ["symbol", F.desc("created_at"), F.desc("id")], "_number"
    )
    first_row_numbers = LookupTable(
        numbered.groupBy("symbol").agg(F.min("_number").alias("_first")), ["symbol"]
    )
    rank = F.expr("int(_number - _first + 1) AS rank")
    return first_row_numbers.join(numbered, "inner", ["_number"]).select(
        *tagged.columns, rank
    )
