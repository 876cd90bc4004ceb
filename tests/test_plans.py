"""Tests for physical plan properties that determine whether queries scale to large datasets."""

import re

import pytest

from candlemill.queries import get_all_queries, assistant, bars, lake, serving, vendors
from tests.support import simulate_large_data, get_physical_plan

# Queries allowed to use Python UDFs for vector arithmetic, recurrences, small linear systems or file I/O.
PYTHON_UDF_QUERIES = {
    "approx_nearest_documents",
    "build_prompts",
    "close_model_walk_forward",
    "momentum_indicators",
    "nearest_documents_exact",
    "search_saved_index",
    "similar_bars",
    "similarity_topk",
    "snapshot_audit",
    "vector_context",
}
SINGLE_MODEL_QUERIES = {
    "boosted_close_model",
    "predict_close",
    "retrain_close_model",
    "stream_predict_close",
}


def get_scanned_columns(plan):
    return [
        {field.split(":")[0] for field in schema.split(",")}
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", sorted(SINGLE_MODEL_QUERIES))
def test_model_training_raises_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no complete bars"):
        get_all_queries()[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", sorted(get_all_queries().keys() - SINGLE_MODEL_QUERIES)
)
def test_query_runs_on_empty_tables_without_cross_joins_or_unexpected_udfs(
    spark, empty_dir, name
):
    result = get_all_queries()[name](spark, empty_dir)
    plan = get_physical_plan(result)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert name in PYTHON_UDF_QUERIES or not re.search("Python|InArrow|InPandas", plan)
    assert len(result.collect()) == (5 if name == "table_counts" else 0)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (bars.bar_indicators, 1),
        (bars.rollup_bars, 1),
        (vendors.vendor_history_bars, 1),
        (serving.latest_bars, 1),
        (serving.lookback_ranges, 1),
        (serving.bar_records_json, 0),
        (serving.series_filter, 0),
        (lake.lake_file_triage, 0),
        (assistant.question_symbols, 0),
        (assistant.llm_reply_texts, 0),
    ],
)
def test_hash_partitioning_shuffle_count_is_minimal(spark, small_dir, query, shuffles):
    with simulate_large_data(spark):
        assert (
            get_physical_plan(query(spark, small_dir)).count(
                "Exchange hashpartitioning"
            )
            == shuffles
        )


def test_latest_bars_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_physical_plan(serving.latest_bars(spark, small_dir)),
    )
    assert "TakeOrderedAndProject(limit=50" in get_physical_plan(
        serving.recent_bars(spark, small_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "In(symbol" in get_physical_plan(serving.series_filter(spark, small_dir))
    assert "StringStartsWith(object_key" in get_physical_plan(
        lake.lake_listing(spark, small_dir)
    )
    assert all(
        "content" not in columns
        for columns in get_scanned_columns(
            get_physical_plan(lake.lake_inventory(spark, small_dir))
        )
    )
    assert get_scanned_columns(
        get_physical_plan(bars.bar_indicators(spark, small_dir))
    ) == [{"symbol", "timeframe", "ts", "close", "volume"}]


@pytest.mark.parametrize(
    ("query", "parse"),
    [
        (vendors.payload_triage, "parseJson("),
        (lake.coin_records_on_date, "parseJson("),
        (assistant.llm_reply_texts, "parseJson("),
        (lake.lake_file_triage, "split(content"),
    ],
)
def test_text_is_parsed_once(spark, small_dir, query, parse):
    assert get_physical_plan(query(spark, small_dir)).count(parse) == 1
