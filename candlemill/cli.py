"""Command-line interface: ``python -m candlemill <command> --input <folder> --warehouse <folder>``."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.object_keys import BAR_BUCKET
from candlemill.operators import close_model
from candlemill.operators.prompts import KnowledgeSources
from candlemill.operators.watch_list import WatchList
from candlemill.plans import (
    assistant,
    bar_updates,
    embeddings,
    health,
    ingest,
    lake_loads,
    training,
)
from candlemill.plans.serving import serve_stored_bars
from candlemill.plans.warehouse_sql import StatementError, run_sql
from candlemill.queries import get_all_queries
from candlemill.schemas import INPUT_TABLES
from candlemill.session import build_session
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table, stream_table
from candlemill.sources.object_folders import read_object_folder
from candlemill.sources.published import publish_rows
from candlemill.sources.saved_models import load_model
from candlemill.sources.stored_table import Grain, TableLayout, StoredTable
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import bar_feeds, exchanges, scoring, trade_bars
from candlemill.streaming.closed_bars import ClosedBars
from candlemill.streaming.triggers import await_all, utc_now

SQL_TABLES = (
    layouts.LEGACY_BARS,
    layouts.BARS,
    layouts.BAR_VECTORS,
    layouts.MESSAGES,
    layouts.ANALYSES,
)
STREAM_JOBS = (
    "snapshots",
    "restate",
    "payloads",
    "hourly-bars",
    "closed-bars",
    "predictions",
    "exchanges",
)


@dataclass(frozen=True)
class CommandContext:
    """Spark session, parsed options and warehouse for a single command."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        num_buckets = self.options.symbol_buckets
        fine_periods = self.options.fine_periods
        grain = (
            Grain(num_buckets or 1, fine_periods)
            if num_buckets or fine_periods
            else None
        )
        return Warehouse(self.spark, self.options.warehouse, self.options.input, grain)

    def table(self, layout: TableLayout) -> StoredTable:
        return self.warehouse.table(layout)

    def read(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.options.input, table_name)

    def stream(self, table_name: str) -> DataFrame:
        return stream_table(
            self.spark, self.options.input, table_name, self.options.files_per_batch
        )

    def snapshots(self) -> DataFrame:
        lake_dir = self.options.lake
        return (
            read_object_folder(self.spark, lake_dir, BAR_BUCKET)
            if lake_dir
            else self.read("lake_objects")
        )

    def now(self) -> datetime:
        return self.options.loaded_at or utc_now()


def _ingest(run: CommandContext) -> DataFrame:
    """land the vendor's runs as snapshots and upsert them into the main bar table"""
    return ingest.scheduled_ingest(
        run.read("tracked_symbols"),
        _resolve_callable(run.options.fetcher) or run.read("vendor_bars"),
        run.now(),
        run.options.lake or run.warehouse.lake,
        run.table(layouts.MANIFEST),
        run.table(layouts.BARS),
        run.warehouse.report("stored_rows"),
    )


def _load(run: CommandContext) -> DataFrame:
    """upsert the lake's snapshots, indicators included, into the main bar table"""
    bars = run.table(layouts.BARS)
    quarantine = run.table(layouts.QUARANTINE)
    return lake_loads.load_snapshots(
        run.snapshots(),
        bars,
        quarantine,
        run.now(),
        run.warehouse.report("stored_rows"),
    )


def _backfill(run: CommandContext) -> DataFrame:
    """replay the lake's prices into both bar tables"""
    tables = map(run.table, (layouts.LEGACY_BARS, layouts.BARS, layouts.QUARANTINE))
    return lake_loads.backfill_from_lake(
        run.snapshots(), *tables, run.now(), run.warehouse.report("table_counts")
    )


def _restate(run: CommandContext) -> None:
    """replay the lake's prices into the main bar table and recompute indicators"""
    lake_loads.backfill_and_recompute_indicators(
        run.snapshots(),
        run.table(layouts.BARS),
        run.table(layouts.QUARANTINE),
        run.now(),
    )


def _relabel(run: CommandContext) -> None:
    """move bars stored under a vendor code to its label"""
    bar_updates.relabel_timeframes(
        run.table(layouts.BARS), run.table(layouts.QUARANTINE)
    )


def _import_json(run: CommandContext) -> DataFrame | None:
    """load the lake's coin snapshots and analysis files into tables"""
    coins, analyses, quarantine = map(
        run.table, (layouts.COINS, layouts.IMPORTED_ANALYSES, layouts.QUARANTINE)
    )
    if run.options.lake:
        files = lake_loads.import_json_folder(
            run.options.lake, coins, analyses, quarantine
        )
        return files.groupBy("bucket", "status").count().orderBy("bucket", "status")
    lake_loads.ingest_coin_snapshots(run.read("lake_objects"), coins, quarantine)
    lake_loads.import_analysis_files(run.read("lake_objects"), analyses, quarantine)
    return None


def _serve(run: CommandContext) -> DataFrame:
    """answer the series requests, or one for a given symbol, from the stored bar tables"""
    options = run.options
    tables = (run.table(layouts.BARS), run.table(layouts.LEGACY_BARS))
    if options.symbol is None:
        return publish_rows(
            serve_stored_bars(run.read("series_requests"), *tables),
            run.warehouse.report("served_bars"),
        )
    request = {
        "request_id": 1,
        "symbol": options.symbol,
        "timeframe": options.timeframe,
        "row_limit": options.limit,
    }
    requests = run.spark.createDataFrame([request], INPUT_TABLES["series_requests"])
    return serve_stored_bars(requests, *tables).orderBy("bar_no")


def _check(run: CommandContext) -> DataFrame:
    """report what the warehouse and the lake hold"""
    bars = run.table(layouts.LEGACY_BARS).read()
    report = health.run_health_checks(
        bars, run.snapshots(), run.warehouse.report("health")
    )
    report.newest_bars.show()
    return report.symbols.orderBy("symbol")


def _answer(run: CommandContext) -> DataFrame:
    """answer the waiting questions and save their messages and analyses"""
    output_tables = assistant.ExchangeTables.of(run.warehouse)
    knowledge = KnowledgeSources(
        WatchList(run.read("tracked_symbols")),
        run.table(layouts.LEGACY_BARS).read(),
        run.table(layouts.BAR_VECTORS).read(),
        output_tables.messages.read(),
    )
    model = _resolve_callable(run.options.model)
    answers = run.table(layouts.ANSWERS)
    return assistant.answer_questions(
        run.read("chat_questions"), knowledge, model, answers, output_tables
    ).drop("prompt")


def _embed(run: CommandContext) -> DataFrame:
    """give every bar a vector and rebuild the vector index"""
    vector_table = run.table(layouts.BAR_VECTORS)
    bars = run.table(layouts.LEGACY_BARS).read()
    changes = embeddings.refresh_bar_embeddings(
        bars, vector_table, run.now(), _resolve_callable(run.options.encoder)
    )
    embeddings.build_vector_index(
        vector_table.read(), run.warehouse.model("vector_index")
    )
    return changes.groupBy("action").count()


def _retrain(run: CommandContext) -> None:
    """refit the close model on the main bar table and save it"""
    fit_fn = close_model.fit_boosted if run.options.boosted else close_model.fit_linear
    training.retrain_close_model(
        run.table(layouts.BARS).read(), run.warehouse.model("close"), fit_fn
    )


def _predict(run: CommandContext) -> DataFrame:
    """score every legacy bar with the saved close model"""
    model = load_model(run.spark, run.warehouse.model("close"))
    scored_bars = close_model.predict_close(
        run.table(layouts.LEGACY_BARS).read(), model
    )
    predictions = scored_bars.select("symbol", "ts", "close", "predicted_close")
    return publish_rows(predictions, run.warehouse.report("predictions"))


def _sql(run: CommandContext) -> DataFrame:
    """run a statement over the warehouse tables"""
    tables = {layout.name: run.table(layout).read() for layout in SQL_TABLES}
    return run_sql(
        run.spark, run.options.statement, tables, dict(run.options.parameter or ())
    )


def _query(run: CommandContext) -> DataFrame:
    """run a ready-made query over the input tables"""
    return get_all_queries()[run.options.name](run.spark, run.options.input)


def _stream(run: CommandContext) -> None:
    """run a streaming job until it has caught up, or on a schedule"""
    await_all(
        _start_streams(
            run,
            checkpoint=run.warehouse.checkpoint(run.options.job),
            every=run.options.every,
        )
    )


def _start_streams(
    run: CommandContext, **stream_options: str | None
) -> list[StreamingQuery]:
    bars = run.table(layouts.BARS)
    quarantine = run.table(layouts.QUARANTINE)
    match run.options.job:
        case "snapshots" if run.options.lake:
            lake_dir = run.options.lake
            trigger_interval = run.options.every
            batch_size = run.options.files_per_batch
            return bar_feeds.ingest_snapshot_folder(
                lake_dir, bars, quarantine, trigger_interval, run.now, batch_size
            )
        case "snapshots":
            return [
                bar_feeds.ingest_snapshots(
                    run.stream("lake_objects"),
                    bars,
                    quarantine,
                    clock=run.now,
                    **stream_options,
                )
            ]
        case "restate":
            return [
                bar_feeds.restate_indicators(
                    run.stream("vendor_bars"), bars, clock=run.now, **stream_options
                )
            ]
        case "payloads":
            payload_bars = run.table(layouts.PAYLOAD_BARS)
            return [
                bar_feeds.ingest_payloads(
                    run.stream("vendor_payloads"),
                    payload_bars,
                    quarantine,
                    **stream_options,
                )
            ]
        case "hourly-bars":
            trades = run.table(layouts.TRADES)
            hourly_bars = run.table(layouts.TRADE_BARS)
            return [
                trade_bars.maintain_bars(
                    run.stream("trade_ticks"), trades, hourly_bars, **stream_options
                )
            ]
        case "closed-bars":
            return ClosedBars.of(run.warehouse).publish(
                run.stream("trade_ticks"), **stream_options
            )
        case "predictions":
            model_path = run.warehouse.model("close")
            predictions = run.table(layouts.PREDICTIONS)
            return [
                scoring.score_vendor_bars(
                    run.stream("vendor_bars"), model_path, predictions, **stream_options
                )
            ]
        case _:
            watch_list = WatchList(run.read("tracked_symbols"))
            output_tables = assistant.ExchangeTables.of(run.warehouse)
            return [
                exchanges.save_exchanges(
                    run.stream("chat_questions"),
                    watch_list,
                    output_tables,
                    **stream_options,
                )
            ]


def _resolve_callable(import_path: str | None) -> Callable | None:
    return pkgutil.resolve_name(import_path) if import_path else None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "candlemill", description="Market-data jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[CommandContext], DataFrame | None],
        lake: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        if handler is not _query:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="the root of tables, reports and models",
            )
            subparser.add_argument(
                "--loaded-at",
                type=datetime.fromisoformat,
                help="the load time in UTC; now by default",
            )
            subparser.add_argument(
                "--symbol-buckets",
                type=int,
                metavar="N",
                help="cut new bar tables N ways by symbol",
            )
            subparser.add_argument(
                "--fine-periods",
                action="store_true",
                help="cut new bar tables into shorter periods",
            )
        if lake:
            subparser.add_argument("--lake", help="a folder of CSV snapshots")
        return subparser

    add_command("ingest", _ingest, lake=True).add_argument(
        "--fetcher", metavar="MODULE:NAME", help="fetch live with this"
    )
    add_command("load", _load, lake=True)
    add_command("backfill", _backfill, lake=True)
    add_command("restate", _restate, lake=True)
    add_command("relabel", _relabel)
    add_command("import-json", _import_json).add_argument(
        "--lake", help="a folder that holds a folder for each bucket"
    )
    add_command("check", _check, lake=True)
    add_command("answer", _answer).add_argument(
        "--model", metavar="MODULE:NAME", help="recorded replies by default"
    )
    add_command("embed", _embed).add_argument(
        "--encoder", metavar="MODULE:NAME", help="hashed words by default"
    )
    add_command("retrain", _retrain).add_argument(
        "--boosted", action="store_true", help="fit boosted trees"
    )
    add_command("predict", _predict)
    add_command("query", _query).add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name"
    )

    serve_parser = add_command("serve", _serve)
    serve_parser.add_argument(
        "--symbol", help="serve this symbol instead of the table of requests"
    )
    serve_parser.add_argument("--timeframe", help="daily by default")
    serve_parser.add_argument(
        "--limit", type=int, help="how many of the newest bars; 100 by default"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameter",
        nargs=2,
        action="append",
        metavar=("NAME", "VALUE"),
        help="a value for :NAME",
    )

    stream_parser = add_command("stream", _stream, lake=True)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 hour' or the like",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        result = options.handler(
            CommandContext(SparkSession.getActiveSession() or build_session(), options)
        )
        if result is not None:
            result.show(options.show, truncate=40)
    except (StatementError, FileNotFoundError, PySparkException) as exc:
        raise SystemExit(f"candlemill: {exc}") from exc
