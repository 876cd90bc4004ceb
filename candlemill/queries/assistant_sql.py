"""DuckDB reference queries for :mod:`candlemill.queries.assistant`."""

from candlemill.queries.analyses_sql import (
    WATCH_LIST,
    time_period_sql,
    matching_symbols_sql,
)
from candlemill.queries.bars_sql import NON_NULL_KEY_LEGACY_BARS, PRICE_COLUMNS
from candlemill.queries.vectors_sql import VECTOR_CONTEXT
from candlemill.schemas import PRICES

QUESTION_SYMBOLS = f"""
WITH about AS (
    SELECT question_id, list_filter(watched, lambda s: contains(lower(question), lower(s))) AS named,
           len(named) = 0 AS is_default, CASE WHEN len(named) = 0 THEN watched[:4] ELSE named END AS symbols
    FROM chat_questions, {WATCH_LIST}
)
SELECT question_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1)::INT AS symbol_no, is_default
FROM about
"""

QUESTION_BARS = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY ts DESC, symbol)::INT AS rank,
       symbol, row_number() OVER (PARTITION BY question_id, symbol ORDER BY ts DESC)::INT AS symbol_rank,
       ts, {PRICE_COLUMNS}
FROM ({QUESTION_SYMBOLS}) JOIN {NON_NULL_KEY_LEGACY_BARS} USING (symbol)
QUALIFY rank <= 50
"""

PERIOD_CHANGES = f"""
SELECT question_id, symbol, count(*) AS bar_count, min(ts) AS first_ts, max(ts) AS last_ts,
       first(close ORDER BY ts) AS first_close, last(close ORDER BY ts) AS last_close,
       (last_close - first_close) / nullif(first_close, 0) * 100 AS change_pct
FROM ({QUESTION_BARS}) GROUP BY question_id, symbol HAVING count(*) >= 2
"""

_PRICE_TEXTS = ", ".join(f"coalesce(printf('$%.2f', {name}), 'n/a')" for name in PRICES)

MARKET_CONTEXT = rf"""
WITH sections AS (
    SELECT question_id, symbol, min(rank) AS place, count(*) AS bars,
           string_agg(
               printf(e'%s: open=%s, high=%s, low=%s, close=%s, volume=%s\n', strftime(ts, '%Y-%m-%d %H:%M'),
                      {_PRICE_TEXTS}, coalesce(printf('%.1f', volume), 'n/a')),
               '' ORDER BY rank
           ) FILTER (symbol_rank <= 5) AS lines
    FROM ({QUESTION_BARS}) GROUP BY question_id, symbol
)
SELECT question_id, sum(bars)::BIGINT AS record_count,
       printf(e'Recent stock data available for analysis (%d records):\n', sum(bars)::BIGINT) || string_agg(
           concat(e'\n== ', symbol, e' ==\n', lines,
                  printf(e'Period change: %.2f%% (from $%.2f to $%.2f)\n', change_pct, first_close, last_close)),
           '' ORDER BY place
       ) AS context
FROM sections LEFT JOIN ({PERIOD_CHANGES}) USING (question_id, symbol) GROUP BY question_id
"""

_TRANSCRIPT = r"""coalesce(string_agg(
    concat(CASE WHEN m.is_bot THEN 'AI: ' ELSE 'User: ' END, m.message_text), e'\n' ORDER BY m.id
) FILTER (m.id IS NOT NULL), '')"""

CONVERSATION_HISTORY = f"""
SELECT u.id, u.chat_id, count(m.id) AS turn_count, {_TRANSCRIPT} AS history
FROM chat_messages u LEFT JOIN chat_messages m ON m.chat_id = u.chat_id AND m.id < u.id
WHERE NOT u.is_bot AND u.chat_id IS NOT NULL
GROUP BY u.id, u.chat_id
"""

PROMPTS = rf"""
WITH histories AS (
    SELECT question_id, question, {_TRANSCRIPT} AS history
    FROM chat_questions q LEFT JOIN chat_messages m ON m.chat_id = q.chat_id AND m.created_at < q.asked_at
    GROUP BY question_id, question
)
SELECT question_id,
       CASE WHEN v.context IS NOT NULL THEN 'vectors' WHEN b.context IS NOT NULL THEN 'bars' ELSE 'none' END
           AS context_source,
       context_source != 'none' AS used_crawled_data,
       coalesce(e'Market data:\n' || coalesce(v.context, b.context), 'No market data is available.')
           || e'\n\nConversation:\n' || history || e'\n\nQuestion:\n' || question AS prompt,
       to_json({{'contents': [{{'parts': [{{'text': prompt}}]}}]}})::VARCHAR AS request_body
FROM histories
LEFT JOIN ({VECTOR_CONTEXT}) v USING (question_id)
LEFT JOIN ({MARKET_CONTEXT}) b USING (question_id)
"""

ANSWERED_QUESTIONS = """(
    SELECT *,
           CASE WHEN reply IS NULL THEN 'failed'
                WHEN json_type(reply, '$.candidates[0].content.parts[0].text') = 'VARCHAR' THEN 'text'
                ELSE 'raw' END AS status,
           CASE status WHEN 'text' THEN json_extract_string(reply, '$.candidates[0].content.parts[0].text')
                       WHEN 'raw' THEN reply_body END AS answer
    FROM (
        SELECT *, CASE WHEN reply_status < 400 AND json_valid(reply_body) THEN reply_body END::JSON AS reply
        FROM chat_questions
    )
)"""

REPLY_TEXTS = f"SELECT question_id, status, answer FROM {ANSWERED_QUESTIONS}"

ANSWERS = f"""
SELECT question_id, chat_id, context_source, used_crawled_data, prompt, answer, asked_at AS answered_at
FROM {ANSWERED_QUESTIONS} JOIN ({PROMPTS}) USING (question_id)
"""

ECHOED_QUESTIONS = """
SELECT question_id, 'Read ' || length(question) || ' characters: ' || nullif(question, '') AS answer,
       question = '' AS failed
FROM chat_questions
"""

DIGESTED_CHATS = r"""
WITH RECURSIVE turns AS (
    SELECT question_id, chat_id, question,
           row_number() OVER (PARTITION BY chat_id ORDER BY asked_at, question_id)::INT AS turn
    FROM chat_questions
), played(question_id, chat_id, turn, answer, memory) AS (
    SELECT DISTINCT NULL::BIGINT, chat_id, 0, NULL::VARCHAR, NULL::VARCHAR FROM turns
    UNION ALL
    SELECT t.question_id, t.chat_id, t.turn,
           sha256(concat(e'Conversation:\n', p.memory, e'\n\nQuestion:\n', question)) AS digest,
           concat_ws(e'\n', p.memory, 'User: ' || question, 'AI: ' || digest)
    FROM played p JOIN turns t ON t.chat_id = p.chat_id AND t.turn = p.turn + 1
)
SELECT question_id, chat_id, turn, answer FROM played WHERE turn > 0
"""

NEW_MESSAGES = f"""
SELECT question_id, unnest([false, true]) AS is_bot, chat_id, coalesce(user_id, 'anonymous') AS user_id,
       unnest([question, coalesce(answer, 'Error generating response')]) AS message_text,
       asked_at AS created_at
FROM {ANSWERED_QUESTIONS}
"""

NEW_ANALYSES = f"""
SELECT question_id, chat_id, 'Stock Analysis - ' || strftime(asked_at, '%Y-%m-%d %H:%M') AS title,
       answer AS content, {matching_symbols_sql("contains(answer, s)")} AS symbols,
       {time_period_sql("answer")} AS time_period, asked_at AS created_at,
       strftime(asked_at, '%Y%m%d_%H%M%S') AS file_stamp
FROM {ANSWERED_QUESTIONS}, {WATCH_LIST}
WHERE status != 'failed' AND save_analysis IS NOT false
"""
