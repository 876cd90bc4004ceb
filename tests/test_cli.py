import pytest

from candlemill import cli
from candlemill.queries import vendors_sql
from candlemill.queries.settings import stored_bars
from candlemill.sources import layouts
from candlemill.sources.published import read_published
from tests.support import assert_matches_sql, values


@pytest.fixture
def run(spark, small_dir, warehouse):
    common_args = [
        "--input",
        small_dir,
        "--warehouse",
        warehouse.root,
        "--loaded-at",
        "2025-03-15",
    ]
    return lambda *args: cli.main([*args, *common_args])


def test_reloading_ingested_lake_leaves_bars_unchanged(
    run, small_dir, warehouse, capsys
):
    run("ingest")
    assert "stored_rows" in capsys.readouterr().out
    for command in ("load", "backfill", "check"):
        run(command, "--lake", warehouse.lake)
    assert_matches_sql(
        stored_bars(warehouse.table(layouts.BARS)), small_dir, vendors_sql.INGESTED_BARS
    )


def test_sql_reads_tables_written_by_earlier_commands(run, capsys):
    run("restate")
    run("relabel")
    run(
        "sql",
        "SELECT concat('found ', count(*)) FROM stock_data_v2 WHERE timeframe = :code",
        "--parameter",
        "code",
        "1d",
    )
    assert "found 0" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="TABLE_OR_VIEW_NOT_FOUND"):
        run("sql", "SELECT * FROM nowhere")


def test_predict_requires_trained_model(spark, run, warehouse):
    with pytest.raises(SystemExit, match="No close model"):
        run("predict")
    run("retrain", "--boosted")
    run("predict")
    assert (
        read_published(spark, warehouse.report("predictions"))
        .filter("predicted_close > 0")
        .count()
        > 0
    )


def test_answer_uses_specified_model(run, warehouse):
    run("embed")
    run("answer", "--model", "candlemill.operators.offline_models:digest_model")
    assert {
        len(answer)
        for answer in values(warehouse.table(layouts.ANSWERS).read(), "answer")
    } == {64}


def test_json_objects_are_imported(run, warehouse):
    run("import-json")
    assert all(
        warehouse.table(layout).read().count()
        for layout in (layouts.COINS, layouts.IMPORTED_ANALYSES)
    )


def test_json_import_from_directory_is_idempotent(run, warehouse, tmp_path, capsys):
    # Synthetic files, one of which is intentionally malformed.
    files = {
        "coin-data/.X/1.json": '{"id": "x"}',
        "coin-data/X/2.json": "",
        "analyses/_a.json": '{"title": "t"}',
    }
    for name, content in files.items():
        (tmp_path / "lake" / name).parent.mkdir(parents=True)
        (tmp_path / "lake" / name).write_text(content)
    for _ in range(2):
        run("import-json", "--lake", str(tmp_path / "lake"))
    assert "rejected" in capsys.readouterr().out
    column_by_table = {
        layouts.COINS.name: "id",
        layouts.IMPORTED_ANALYSES.name: "title",
        layouts.QUARANTINE.name: "item",
    }
    tables = map(
        warehouse.table, (layouts.COINS, layouts.IMPORTED_ANALYSES, layouts.QUARANTINE)
    )
    assert [
        values(table.read(), column_by_table[table.layout.name]) for table in tables
    ] == [["x"], ["t"], ["X/2.json"]]


def test_serve_returns_ingested_bars(spark, run, small_dir, warehouse, capsys):
    run("ingest", "--symbol-buckets", "2")
    run("serve")
    served_df = read_published(spark, warehouse.report("served_bars"))
    assert_matches_sql(served_df, small_dir, vendors_sql.SERVED_INGESTED_BARS)
    capsys.readouterr()
    run("serve", "--symbol", "ZORV", "--timeframe", "hourly", "--limit", "3")
    assert capsys.readouterr().out.count("stock_data_v2") == 3


def test_all_streams_process_available_data_and_terminate(spark, run, warehouse):
    run("retrain")
    for job in cli.STREAM_JOBS:
        run("stream", job)
    output_layouts = (
        layouts.BARS,
        layouts.PAYLOAD_BARS,
        layouts.TRADE_BARS,
        layouts.PREDICTIONS,
        layouts.MESSAGES,
    )
    assert all(warehouse.table(layout).read().count() for layout in output_layouts)
    assert spark.streams.active == []


def test_query_prints_result(spark, small_dir, capsys):
    cli.main(["query", "table_counts", "--input", small_dir])
    assert "stock_embeddings" in capsys.readouterr().out
