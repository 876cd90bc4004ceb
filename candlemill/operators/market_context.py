"""Build the market context (recent bars) that the assistant passes to the model with a question.

Questions about the same symbols share the same bars, so the context is computed once per distinct symbol
list and only the final result is joined back to the questions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import fixed_text, fill_not_available, format_price
from candlemill.functions.text import fill_template, concat_ordered
from candlemill.functions.times import format_to_minute
from candlemill.operators.ranking import get_latest_n_per_series, get_top_n_per_group
from candlemill.operators.skew import LookupTable
from candlemill.operators.watch_list import WatchList
from candlemill.schemas import OHLCV, PRICES

# Number of fallback symbols when a question mentions none, bars fetched per question, and bars displayed per symbol.
DEFAULT_SYMBOL_COUNT = 4
MAX_FETCHED_BARS = 50
MAX_DISPLAYED_BARS = 5

# Templates for the context text.
CONTEXT_HEADER_TEMPLATE = (
    "Recent stock data available for analysis ({record_count} records):\n"
)
SYMBOL_HEADING_TEMPLATE = "\n== {symbol} ==\n"
BAR_LINE_TEMPLATE = (
    "{time}: open={open}, high={high}, low={low}, close={close}, volume={volume}\n"
)
CHANGE_LINE_TEMPLATE = (
    "Period change: {change_pct}% (from ${first_close} to ${last_close})\n"
)


def add_question_symbols(questions: DataFrame, watch_list: WatchList) -> DataFrame:
    """Add the ``symbols`` mentioned in each question. If there are none, use the defaults and set ``is_default``."""
    mentions = watch_list.add_mentions(
        questions, "question_id", "question", ignore_case=True
    )
    is_default = F.size("symbols") == 0
    symbols = F.when(is_default, watch_list.first(DEFAULT_SYMBOL_COUNT)).otherwise(
        F.col("symbols")
    )
    return mentions.withColumns({"symbols": symbols, "is_default": is_default})


def get_latest_bars_per_symbol_list(
    questions: DataFrame,
    watch_list: WatchList,
    bars: DataFrame,
    limit: int = MAX_FETCHED_BARS,
) -> DataFrame:
    """Return the latest bars for each distinct ``symbols`` list. ``limit`` applies per list, not per symbol."""
    valid_bars = (
        watch_list.restrict(bars)
        .filter("ts IS NOT NULL")
        .select("symbol", "ts", *OHLCV)
    )
    latest_bars = get_latest_n_per_series(
        valid_bars, ["symbol"], limit
    ).withColumnRenamed("rank", "symbol_rank")
    exploded_symbols = (
        questions.select("symbols")
        .distinct()
        .withColumn("symbol", F.explode("symbols"))
    )
    return get_top_n_per_group(
        exploded_symbols.join(latest_bars, "symbol"),
        ["symbols"],
        [F.desc("ts"), "symbol"],
        limit,
    )


def compute_period_changes(symbol_list_bars: DataFrame) -> DataFrame:
    """Compute the percent change from earliest to latest close for each symbol with at least two bars."""
    return _aggregate_per_symbol(symbol_list_bars).filter("bar_count >= 2")


def build_context_texts(symbol_list_bars: DataFrame) -> DataFrame:
    """Build the ``context`` text and ``record_count`` for each list from :func:`get_latest_bars_per_symbol_list`."""
    bar_line = fill_template(
        BAR_LINE_TEMPLATE,
        {
            "time": format_to_minute(F.col("ts")),
            **{name: format_price(F.col(name)) for name in PRICES},
            "volume": fill_not_available(fixed_text(F.col("volume"), 1)),
        },
    )
    sections = _aggregate_per_symbol(
        symbol_list_bars,
        F.min("rank").alias("position"),
        concat_ordered(
            "rank", F.when(F.col("symbol_rank") <= MAX_DISPLAYED_BARS, bar_line)
        ).alias("lines"),
    )
    change_values = {
        name: fixed_text(F.col(name))
        for name in ("change_pct", "first_close", "last_close")
    }
    section = F.concat_ws(
        "",
        fill_template(SYMBOL_HEADING_TEMPLATE, {"symbol": F.col("symbol")}),
        "lines",
        F.when(
            F.col("bar_count") >= 2, fill_template(CHANGE_LINE_TEMPLATE, change_values)
        ),
    )
    record_count = F.sum("bar_count")
    header = fill_template(CONTEXT_HEADER_TEMPLATE, {"record_count": record_count})
    return sections.groupBy("symbols").agg(
        record_count.alias("record_count"),
        F.concat(header, concat_ordered("position", section)).alias("context"),
    )


def join_to_questions(
    questions: DataFrame, symbol_list_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each question to the results for its ``symbols`` list, handling skew when many questions share a list."""
    return (
        LookupTable(symbol_list_results, ["symbols"])
        .join(questions, how, ["question_id"])
        .drop("symbols")
    )


def _aggregate_per_symbol(
    symbol_list_bars: DataFrame, *extra_aggs: Column
) -> DataFrame:
    return (
        symbol_list_bars.groupBy("symbols", "symbol")
        .agg(
            F.count("*").alias("bar_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("close", "ts").alias("first_close"),
            F.max_by("close", "ts").alias("last_close"),
            *extra_aggs,
        )
        .withColumn(
            "change_pct",
            F.expr("try_divide(last_close - first_close, first_close) * 100"),
        )
    )
