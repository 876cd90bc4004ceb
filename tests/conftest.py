import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from candlemill.session import build_session
from candlemill.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")

NON_NULL_COLUMNS = {
    "tracked_symbols": {"symbol"},
    "vendor_bars": {"row_id", "symbol", "bar_interval", "run_at"},
    "vendor_payloads": {"payload_id", "symbol", "bar_interval", "fetched_at"},
    "payload_arrivals": {
        "payload_id",
        "arrival_no",
        "symbol",
        "bar_interval",
        "fetched_at",
        "payload",
    },
    "trade_ticks": {"tick_id", "received_at"},
    "lake_objects": {"object_key", "bucket", "size_bytes", "last_modified", "content"},
    "stock_data": {"id", "created_at"},
    "stock_data_v2": {"id", "created_at"},
    "series_requests": {"request_id", "symbol", "requested_at"},
    "chat_messages": {"id", "is_bot", "created_at"},
    "chat_questions": {"question_id", "chat_id", "question", "asked_at"},
    "stock_analyses": {"id", "created_at"},
    "stock_embeddings": {"id", "created_at"},
}
REDELIVERED_TABLES = {"vendor_bars", "vendor_payloads", "trade_ticks"}


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Write the small tables in random order, with about 10% nulls in nullable columns and many redelivered rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(7)
    for name, required_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if name in REDELIVERED_TABLES:
            # Rows with the same ID must stay identical, so deduplicate and inject nulls before adding duplicates.
            table = table.take(np.unique(table[0], return_index=True)[1])
        for index, field in enumerate(table.schema):
            if field.name not in required_columns:
                with_nulls = pc.if_else(
                    rng.random(len(table)) < 0.1,
                    pa.scalar(None, field.type),
                    table[index],
                )
                table = table.set_column(index, field.name, with_nulls)
        copies = rng.integers(1, 4 if name in REDELIVERED_TABLES else 2, len(table))
        pq.write_table(
            table.take(rng.permutation(np.arange(len(table)).repeat(copies))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))
