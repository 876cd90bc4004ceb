"""DuckDB reference queries for :mod:`candlemill.queries.analyses`."""

from candlemill.queries.bars_sql import BAR_INDICATORS

WATCH_LIST = """(
    SELECT coalesce(list(symbol ORDER BY watch_rank, symbol), []) AS watched
    FROM tracked_symbols WHERE watch_rank IS NOT NULL
)"""

_RANKED_ANALYSES = "(SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INT AS rank, * FROM stock_analyses)"


def time_period_sql(text_column: str) -> str:
    """Build a SQL expression that classifies the time period mentioned in ``text_column``."""
    return f"""CASE WHEN contains(lower({text_column}), 'hourly') THEN 'hourly'
        WHEN contains(lower({text_column}), 'daily') THEN 'daily' ELSE 'short-term' END"""


def matching_symbols_sql(condition: str) -> str:
    """Build a SQL expression for the comma-separated watch list symbols ``s`` that satisfy ``condition``."""
    return f"coalesce(array_to_string(list_filter(watched, lambda s: {condition}), ','), '')"


RECENT_ANALYSES = f"""
SELECT rank, id, chat_id, title, content,
       CASE WHEN symbols IS NOT NULL THEN coalesce(array_to_string(symbols, ','), '') END AS symbols,
       time_period, created_at
FROM {_RANKED_ANALYSES} WHERE rank <= 5
"""

LATEST_PAGE_MATCHES = f"""
SELECT phrase, id, rank, title, content, created_at, count(*) OVER (PARTITION BY phrase) AS hit_count
FROM {_RANKED_ANALYSES}, (VALUES ('Support Zone'), ('ĐOVÊN'), ('%')) phrases(phrase)
WHERE rank <= 10 AND contains(lower(content), lower(phrase))
"""

ALL_ANALYSES_MATCHES = """
SELECT phrase, id, title, created_at, count(*) OVER (PARTITION BY phrase) AS hit_count
FROM stock_analyses, (VALUES ('Support Zone'), ('ĐOVÊN'), ('5%'), ('n_p')) phrases(phrase)
WHERE contains(lower(content), lower(phrase))
"""

ANALYSES_BY_SYMBOL = """
SELECT symbol, id, row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, id DESC)::INT AS rank,
       chat_id, title, time_period, created_at
FROM tracked_symbols JOIN stock_analyses ON list_contains(symbols, symbol)
"""

_WHOLE_WORD_CONDITION = "regexp_matches(message_text, '(^|[^A-Za-z0-9])' || regexp_escape(s) || '($|[^A-Za-z0-9])')"

TAGGED_ANSWERS = f"""
SELECT id, {matching_symbols_sql("contains(message_text, s)")} AS symbols,
       {matching_symbols_sql(_WHOLE_WORD_CONDITION)} AS whole_word_symbols, {time_period_sql("message_text")} AS time_period
FROM chat_messages, {WATCH_LIST} WHERE is_bot
"""

HORIZON_FIGURES = f"""
SELECT symbol, horizon, timeframe, ts, close,
       CASE WHEN horizon = 'short' THEN sma_20 END AS sma_20,
       CASE WHEN horizon != 'long' THEN sma_50 END AS sma_50,
       CASE WHEN horizon = 'mid' THEN sma_200 END AS sma_200
FROM ({BAR_INDICATORS}) JOIN (VALUES
    ('short', 'hourly'), ('short', 'daily'), ('mid', 'daily'),
    ('mid', 'weekly'), ('long', 'weekly'), ('long', 'monthly')
) horizons(horizon, timeframe) USING (timeframe)
QUALIFY ts = max(ts) OVER (PARTITION BY symbol, timeframe)
"""
