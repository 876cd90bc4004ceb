"""Match watch list symbols in text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import string_array_literal
from candlemill.functions.text import contains_word
from candlemill.operators.columns import evaluate_once

_WATCH_ORDER = ("watch_rank", "symbol")


class WatchList:
    """The tracked symbols that have a ``watch_rank``, ordered by rank.

    Up to ``inline_limit`` symbols are inlined in the query plan as literals, which avoids a join. A longer
    list remains a DataFrame and is joined with the character n-grams of each text.
    """

    def __init__(self, tracked_symbols: DataFrame, inline_limit: int = 1_000):
        self._table = tracked_symbols.filter("watch_rank IS NOT NULL").select(
            *_WATCH_ORDER
        )
        top_symbols = [
            row.symbol
            for row in self._table.orderBy(*_WATCH_ORDER).take(inline_limit + 1)
        ]
        self._inline = top_symbols if len(top_symbols) <= inline_limit else None

    def first(self, count: int) -> Column:
        """Return the first ``count`` symbols as an array literal."""
        if self._inline is not None:
            return string_array_literal(self._inline[:count])
        return string_array_literal(
            [row.symbol for row in self._table.orderBy(*_WATCH_ORDER).take(count)]
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``symbol`` is on the watch list."""
        if self._inline is not None:
            return df.filter(F.col("symbol").isin(self._inline))
        return df.join(self._table, "symbol", "left_semi").select(*df.columns)

    def add_mentions(
        self, df: DataFrame, id_col: str, text_col: str, ignore_case: bool = False
    ) -> DataFrame:
        """Add a ``symbols`` column with the watch list symbols found in ``text_col``, even inside a word."""

        def normalize_case(value: Column) -> Column:
            return F.lower(value) if ignore_case else value

        texts = evaluate_once(df, _text=normalize_case(F.coalesce(text_col, F.lit(""))))
        if self._inline is not None:
            matches = F.filter(
                string_array_literal(self._inline),
                lambda symbol: F.contains("_text", normalize_case(symbol)),
            )
            return texts.select(*df.columns, matches.alias("symbols"))

        symbol_lookup = self._table.withColumn(
            "_piece", normalize_case(F.col("symbol"))
        )
        lengths = [
            length
            for (length,) in symbol_lookup.select(F.length("_piece"))
            .distinct()
            .collect()
        ]
        ngrams = F.concat(
            *(
                F.regexp_extract_all("_text", F.lit(f"(?s)(?=(.{{{n}}}))"))
                for n in lengths
            )
        )
        matches = (
            texts.select(id_col, F.explode(F.array_distinct(ngrams)).alias("_piece"))
            .join(symbol_lookup, "_piece")
            .groupBy(id_col)
            .agg(
                F.sort_array(F.collect_set(F.struct(*_WATCH_ORDER)))["symbol"].alias(
                    "symbols"
                )
            )
        )
        symbols = F.coalesce("symbols", string_array_literal([]))
        return df.join(matches, id_col, "left").select(
            *df.columns, symbols.alias("symbols")
        )


def filter_whole_word_mentions(text: Column, mentions: Column) -> Column:
    """Keep the ``mentions`` that occur in ``text`` as whole words."""
    return F.filter(
        mentions, lambda symbol: contains_word(F.coalesce(text, F.lit("")), symbol)
    )
