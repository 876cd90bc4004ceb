"""Compare each query expressible in SQL with its DuckDB reference query on the same tables."""

import pytest

from candlemill.queries import (
    analyses,
    analyses_sql,
    assistant,
    assistant_sql,
    bars,
    bars_sql,
    lake,
    lake_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
    vendors,
    vendors_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    vendors.ingest_requests: vendors_sql.INGEST_REQUESTS,
    vendors.vendor_history_bars: vendors_sql.HISTORY_BARS,
    vendors.vendor_intraday_bars: vendors_sql.INTRADAY_BARS,
    vendors.vendor_daily_bars: vendors_sql.DAILY_BARS,
    vendors.payload_triage: vendors_sql.PAYLOAD_STATUSES,
    vendors.json_intraday_bars: vendors_sql.JSON_INTRADAY_BARS,
    vendors.json_daily_bars: vendors_sql.JSON_DAILY_BARS,
    vendors.multi_symbol_ingest: vendors_sql.SELECTED_VENDOR_BARS,
    vendors.symbols_without_bars: vendors_sql.SYMBOLS_WITHOUT_BARS,
    vendors.scheduled_ingest: vendors_sql.INGESTED_BARS,
    vendors.ingest_and_serve: vendors_sql.SERVED_INGESTED_BARS,
    lake.lake_listing: lake_sql.LISTED_OBJECTS,
    lake.lake_inventory: lake_sql.FOLDER_INVENTORY,
    lake.lake_file_triage: lake_sql.SNAPSHOT_STATUSES,
    lake.lake_csv_scan: lake_sql.SNAPSHOT_BARS,
    lake.lake_rejects: lake_sql.SNAPSHOT_REJECTS,
    lake.lake_load_check: lake_sql.SNAPSHOT_RECONCILIATION,
    lake.data_check_report: lake_sql.WAREHOUSE_LAKE_COMPARISON,
    lake.load_snapshots: lake_sql.BARS_WITH_SNAPSHOT_COLUMNS,
    lake.lake_backfill: lake_sql.BACKFILLED_TABLES,
    lake.backfill_and_restate: lake_sql.BARS_RECOMPUTED_FROM_LAKE,
    lake.coin_snapshot_ingest: lake_sql.COIN_RECORDS,
    lake.coin_records_on_date: lake_sql.RUN_DATE_COIN_RECORDS,
    lake.recent_analysis_files: lake_sql.RECENT_ANALYSIS_FILES,
    lake.import_analysis_files: lake_sql.ANALYSIS_FILES,
    lake.object_round_trip: lake_sql.OBJECT_DIGESTS,
    lake.export_formats_round_trip: lake_sql.MESSAGES_PER_FORMAT,
    bars.resample_ticks: bars_sql.RESAMPLED_TICKS,
    bars.rollup_bars: bars_sql.ROLLED_UP_BARS,
    bars.latest_hourly_indicators: bars_sql.LATEST_HOURLY_INDICATORS,
    bars.bar_indicators: bars_sql.BAR_INDICATORS,
    bars.bar_features: bars_sql.BAR_FEATURES,
    bars.upsert_bars_v1: bars_sql.LEGACY_BARS_WITH_VENDOR_PRICES,
    bars.upsert_ohlcv_only: bars_sql.BARS_WITH_VENDOR_PRICES,
    bars.relabel_timeframes: bars_sql.RELABELLED_BARS,
    serving.serve_series_requests: serving_sql.SERVED_BARS,
    serving.dashboard_series: serving_sql.CHART_BARS,
    serving.request_fetch_settings: serving_sql.FETCH_SETTINGS,
    serving.series_filter: serving_sql.WATCHED_DAILY_BARS,
    serving.latest_bars: serving_sql.LATEST_BARS,
    serving.recent_bars: serving_sql.RECENT_BARS,
    serving.preview_rows: serving_sql.FIRST_ROWS,
    serving.bar_records_json: serving_sql.CLIENT_RECORDS,
    serving.available_symbols: serving_sql.AVAILABLE_SYMBOLS,
    serving.data_status: serving_sql.DATA_STATUS,
    serving.table_counts: serving_sql.TABLE_COUNTS,
    serving.series_counts: serving_sql.SERIES_COUNTS,
    serving.lookback_ranges: serving_sql.LOOKBACK_RANGES,
    serving.last_year_bars: serving_sql.LAST_YEAR_BARS,
    serving.warehouse_sql_query: serving_sql.SYMBOL_ACTIVITY,
    analyses.recent_analyses: analyses_sql.RECENT_ANALYSES,
    analyses.analysis_history_search: analyses_sql.LATEST_PAGE_MATCHES,
    analyses.search_all_analyses: analyses_sql.ALL_ANALYSES_MATCHES,
    analyses.analyses_by_symbol: analyses_sql.ANALYSES_BY_SYMBOL,
    analyses.tag_bot_messages: analyses_sql.TAGGED_ANSWERS,
    analyses.horizon_reports: analyses_sql.HORIZON_FIGURES,
    assistant.question_symbols: assistant_sql.QUESTION_SYMBOLS,
    assistant.question_bars: assistant_sql.QUESTION_BARS,
    assistant.question_period_change: assistant_sql.PERIOD_CHANGES,
    assistant.market_context: assistant_sql.MARKET_CONTEXT,
    assistant.conversation_history: assistant_sql.CONVERSATION_HISTORY,
    assistant.build_prompts: assistant_sql.PROMPTS,
    assistant.llm_reply_texts: assistant_sql.REPLY_TEXTS,
    assistant.batch_generate: assistant_sql.ECHOED_QUESTIONS,
    assistant.answer_chats_turn_by_turn: assistant_sql.DIGESTED_CHATS,
    assistant.append_messages: assistant_sql.NEW_MESSAGES,
    assistant.save_analyses: assistant_sql.NEW_ANALYSES,
    assistant.answer_questions: assistant_sql.ANSWERS,
    vectors.similarity_topk: vectors_sql.MOST_SIMILAR_DOCUMENTS,
    vectors.vector_context: vectors_sql.VECTOR_CONTEXT,
    vectors.nearest_documents_exact: vectors_sql.NEAREST_DOCUMENTS,
    streams.stream_snapshot_ingest: lake_sql.BARS_WITH_SNAPSHOT_COLUMNS,
    streams.stream_restate_indicators: streams_sql.BARS_RECOMPUTED_FROM_VENDOR,
    streams.stream_payload_ingest: streams_sql.LATEST_PAYLOAD_BARS,
    streams.stream_hourly_bars: streams_sql.HOURLY_BARS,
    streams.stream_closed_bars: streams_sql.CLOSED_BARS,
    streams.stream_save_exchanges: streams_sql.CHAT_ACTIVITY,
}

# Compare these columns as parsed JSON because the engines serialize numbers and escape sequences differently.
JSON_COLUMNS = ("roi", "record", "request_body")

# Exclude free text and generated IDs from the comparison; the operator tests cover them.
COLUMNS_NOT_IN_SQL = {
    analyses.horizon_reports: ["report"],
    assistant.batch_generate: ["error"],
    assistant.answer_questions: ["error"],
    assistant.append_messages: ["id"],
}


def assert_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        REFERENCE_SQL[query],
        JSON_COLUMNS,
        COLUMNS_NOT_IN_SQL.get(query, ()),
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_sql(spark, data_dir, query)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_with_nulls_and_duplicates(spark, odd_dir, query):
    assert_query_matches_sql(spark, odd_dir, query)
