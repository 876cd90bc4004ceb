"""Queries for saved analyses, answer tagging and horizon reports."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import analyses, horizons
from candlemill.operators.exchanges import add_tags
from candlemill.operators.offline_models import rule_based_commentator
from candlemill.operators.watch_list import WatchList
from candlemill.plans.assistant import write_commentaries
from candlemill.queries.settings import to_comma_separated
from candlemill.session import create_workspace
from candlemill.sources.inputs import read_table

HISTORY_PAGE_SIZE = 10
PAGE_PHRASES = ("Support Zone", "ĐOVÊN", "%", "")
HISTORY_PHRASES = ("Support Zone", "ĐOVÊN", "5%", "n_p", "")


def recent_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest analyses."""
    return analyses.get_latest_analyses(
        read_table(spark, data_dir, "stock_analyses")
    ).select(
        "rank",
        "id",
        "chat_id",
        "title",
        "content",
        to_comma_separated("symbols"),
        "time_period",
        "created_at",
    )


def analysis_history_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the ten latest analyses for ``PAGE_PHRASES``."""
    latest_page = analyses.get_latest_analyses(
        read_table(spark, data_dir, "stock_analyses"), HISTORY_PAGE_SIZE
    )
    return analyses.search_analyses(
        latest_page, PAGE_PHRASES, ["id", "rank", "title", "content", "created_at"]
    )


def search_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all analyses for ``HISTORY_PHRASES``."""
    all_analyses = read_table(spark, data_dir, "stock_analyses")
    return analyses.search_analyses(
        all_analyses, HISTORY_PHRASES, ["id", "title", "created_at"]
    )


def analyses_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses tagged with each tracked symbol, ranked newest first."""
    symbol_analyses = analyses.analyses_by_symbol(
        read_table(spark, data_dir, "stock_analyses"),
        read_table(spark, data_dir, "tracked_symbols"),
    )
    return symbol_analyses.select(
        "symbol", "id", "rank", "chat_id", "title", "time_period", "created_at"
    )


def tag_bot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each stored bot message with the watch list symbols and time period it mentions."""
    bot_messages = read_table(spark, data_dir, "chat_messages").filter("is_bot")
    tagged = add_tags(
        bot_messages,
        "id",
        "message_text",
        WatchList(read_table(spark, data_dir, "tracked_symbols")),
    )
    return tagged.select(
        "id",
        to_comma_separated("symbols"),
        to_comma_separated("whole_word_symbols"),
        "time_period",
    )


def horizon_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build short-, mid- and long-term reports for each symbol, with its latest moving averages."""
    reports = horizons.add_reports(
        horizons.compute_horizon_metrics(read_table(spark, data_dir, "stock_data_v2"))
    )
    return reports.select(
        "symbol",
        "horizon",
        "timeframe",
        "ts",
        "close",
        "sma_20",
        "sma_50",
        "sma_200",
        "report",
    )


def horizon_report_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate commentary per symbol and horizon with the offline model, returning the full text and its sections."""
    bars = read_table(spark, data_dir, "stock_data_v2")
    commentaries = write_commentaries(
        bars, rule_based_commentator, create_workspace(spark, "commentaries")
    )
    return commentaries.select(
        "symbol",
        "horizon",
        "prompt",
        "commentary",
        *horizons.COMMENTARY_SECTIONS,
        "error"
    )
