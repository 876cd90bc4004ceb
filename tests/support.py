"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.operators.watch_list import WatchList
from candlemill.schemas import INPUT_TABLES

at = datetime.fromisoformat

CREATED_AT = at("2020-01-01")
LOADED_AT = at("2025-03-15")


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def table(spark, table_name, rows):
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def frame(spark, ddl, rows):
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_lake_rows(bucket, content_by_key):
    """Build ``lake_objects`` rows from a mapping of object keys to content."""
    return [
        {
            "bucket": bucket,
            "object_key": key,
            "content": text,
            "size_bytes": len(text),
            "last_modified": LOADED_AT,
        }
        for key, text in content_by_key.items()
    ]


def make_vendor_bar_row(
    row_id, ts, close=1.0, symbol="A", code="1d", run_at="2025-03-14 21:00"
):
    """Build a ``vendor_bars`` row."""
    return {
        "row_id": row_id,
        "symbol": symbol,
        "bar_interval": code,
        "run_at": at(run_at),
        "bar_date": ts and at(ts),
        "close": close,
    }


def make_payload_row(
    payload_id, body, symbol="A", interval="60min", fetched_at="2025-03-14"
):
    """Build a ``vendor_payloads`` row, serializing ``body`` to JSON unless it is a string or None."""
    return {
        "payload_id": payload_id,
        "symbol": symbol,
        "bar_interval": interval,
        "fetched_at": at(fetched_at),
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_question_row(
    question_id,
    question="?",
    answer="ok",
    chat_id="chat",
    asked_at="2025-03-14 12:00",
    **overrides,
):
    """Build a ``chat_questions`` row whose recorded reply contains ``answer``."""
    return {
        "question_id": question_id,
        "chat_id": chat_id,
        "question": question,
        "asked_at": at(asked_at),
        "reply_status": 200,
        "reply_body": json.dumps(
            {"candidates": [{"content": {"parts": [{"text": answer}]}}]}
        ),
        **overrides,
    }


def make_watch_list(spark, *symbols, **options):
    """Build a watch list of ``symbols`` in order, from a table that also tracks one unwatched symbol."""
    rows = [
        {"symbol": symbol, "watch_rank": rank} for rank, symbol in enumerate(symbols)
    ]
    return WatchList(
        table(spark, "tracked_symbols", [{"symbol": "UNWATCHED"}, *reversed(rows)]),
        **options,
    )


def get_data_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def values(rows: DataFrame, *columns):
    """Collect rows as sorted tuples, or as scalars if exactly one column is requested."""
    sorted_rows = _sort_rows(
        _to_tuples((rows.select(*columns) if columns else rows).toArrow())
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def simulate_large_data(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins to simulate large inputs."""
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan before adaptive query execution rewrites it."""
    return rows._jdf.queryExecution().executedPlan().toString()


def run_duckdb(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        values(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        if not all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(rows: DataFrame, data_dir, sql, json_columns=(), unstated=()):
    """Assert that ``rows``, excluding the ``unstated`` columns, matches the DuckDB query's schema and values."""
    actual = rows.drop(*unstated).toArrow()
    expected = run_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        _to_tuples(actual, json_columns), _to_tuples(expected, json_columns)
    )


def _to_tuples(rows: pa.Table, json_columns=()):
    columns = [
        (
            [_normalize_json(text) for text in column.to_pylist()]
            if name in json_columns
            else column.to_pylist()
        )
        for name, column in zip(rows.schema.names, rows.columns)
    ]
    return list(zip(*columns))


def _normalize_json(text):
    return (
        None
        if text is None
        else json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    )


def _sort_rows(rows):
    rows = [tuple(row) for row in rows]
    num_columns = len(rows[0]) if rows else 0
    indices_floats_last = sorted(
        range(num_columns),
        key=lambda index: any(isinstance(row[index], float) for row in rows),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in indices_floats_last
        ],
    )


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
