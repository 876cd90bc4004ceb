"""Read and write lake snapshots: one CSV file with a header per series and run.

Spark's CSV writer does not support custom file names and commits files sequentially in a single process. Each
run has one file per series, so tasks write the files directly. Writes are atomic and file content depends only
on the input rows, so task retries and reruns are idempotent.
"""

import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.object_keys import snapshot_key, snapshot_path
from candlemill.functions.times import format_run_timestamp
from candlemill.operators.skew import get_shuffle_partitions
from candlemill.operators.vendor_frames import RUN_KEY
from candlemill.schemas import BAR_VALUES, LONG, TEXT, TIME, double_fields, build_schema
from candlemill.sources.folders import FileSystemFolder
from candlemill.sources.task_files import TaskFileSystems, resolve_task_uri, whole_file

SNAPSHOT_HEADER = ("symbol", "timestamp", "timeframe", *BAR_VALUES)
# CSV fields are unquoted, so symbols that are empty or contain a comma or line break cannot be written.
UNWRITABLE_SYMBOL_PATTERN = r"^$|[,\r\n]"

_HEADER_LINE = ",".join(SNAPSHOT_HEADER).encode() + b"\n"
_COLUMN_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    **dict.fromkeys(BAR_VALUES, pa.float64()),
}
_MANIFEST_SCHEMA = build_schema(
    symbol=TEXT, timeframe=TEXT, run_at=TIME, file_path=TEXT, row_count=LONG
)
_BLOCK_BYTES = 2 << 20


def write_snapshots(bars_df: DataFrame, lake_path: str) -> DataFrame:
    """Return a lazy manifest that writes ``bars_df`` to snapshot files in ascending timestamp order.

    The files are written as a side effect of evaluating the manifest, so evaluate it only once.

    Symbols matching :data:`UNWRITABLE_SYMBOL_PATTERN` are written as empty fields and recorded only in the
    manifest. Loading directly from the folder quarantines those rows.
    """
    root = resolve_task_uri(bars_df.sparkSession, lake_path)
    FileSystemFolder(bars_df.sparkSession, root).create()
    sorted_df = bars_df.repartition(*RUN_KEY).sortWithinPartitions(*RUN_KEY, "ts")
    output_df = sorted_df.selectExpr(
        *RUN_KEY, "concat(string(ts), '+00:00') AS timestamp", *BAR_VALUES
    )
    output_df = output_df.withColumn("path", snapshot_path(*map(F.col, RUN_KEY)))
    return output_df.mapInArrow(partial(_write_files, root), _MANIFEST_SCHEMA).select(
        *RUN_KEY,
        format_run_timestamp(F.col("run_at")).alias("execution_date"),
        snapshot_key(*map(F.col, RUN_KEY)).alias("object_key"),
        "file_path",
        "row_count",
    )


def read_snapshots(manifest_df: DataFrame) -> DataFrame:
    """Read the bars in each ``file_path`` with an explicit schema, keeping the other manifest columns.

    This avoids listing the lake or collecting file paths to the driver.
    """
    passthrough_fields = {
        field.name: field.dataType
        for field in manifest_df.schema
        if field.name != "file_path"
    }
    files_df = manifest_df.repartition(get_shuffle_partitions(manifest_df), "file_path")
    return files_df.mapInArrow(
        _read_files,
        build_schema(**passthrough_fields, ts=TIME, **double_fields(*BAR_VALUES)),
    )


def _split_batches_by_run(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches at run boundaries and yield (snapshot path, batch slice) pairs."""
    for batch in batches:
        boundaries = (
            np.flatnonzero(pc.not_equal(batch["path"][1:], batch["path"][:-1])) + 1
        )
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            yield batch["path"][start].as_py(), batch[start:end]


def _write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_systems = TaskFileSystems()
    for path, chunks in groupby(_split_batches_by_run(batches), key=itemgetter(0)):
        uri, row_count = f"{root}/{path}", 0
        with whole_file(*file_systems.locate(uri)) as out:
            out.write(_HEADER_LINE)
            for _, chunk in chunks:
                out.write(_to_csv_lines(chunk))
                row_count += chunk.num_rows
        yield pa.record_batch(
            [*chunk[:1].select(RUN_KEY).columns, [uri], [row_count]],
            _MANIFEST_SCHEMA.names,
        )


def _to_csv_lines(bars: pa.RecordBatch) -> bytes:
    symbol = bars["symbol"][0].as_py()
    buffer = io.BytesIO()
    symbol_prefix = (
        b"," if re.search(UNWRITABLE_SYMBOL_PATTERN, symbol) else symbol.encode() + b","
    )
    write_options = arrow_csv.WriteOptions(include_header=False, quoting_style="none")
    arrow_csv.write_csv(bars.select(SNAPSHOT_HEADER[1:]), buffer, write_options)
    return symbol_prefix + symbol_prefix.join(
        buffer.getvalue().splitlines(keepends=True)
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the snapshots in each manifest batch, parsing many at once since they are small and share a header."""
    file_systems = TaskFileSystems()
    for manifest in batches:
        blocks, buffered_bytes = [], 0
        for row_index, uri in enumerate(manifest["file_path"].to_pylist()):
            for lines in _read_line_blocks(*file_systems.locate(uri)):
                blocks.append((row_index, lines))
                buffered_bytes += len(lines)
                if buffered_bytes >= _BLOCK_BYTES:
                    yield from _parse_blocks(manifest, blocks)
                    blocks, buffered_bytes = [], 0
        if blocks:
            yield from _parse_blocks(manifest, blocks)


def _read_line_blocks(file_system: arrow_fs.FileSystem, path: str) -> Iterator[bytes]:
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None)
    ) as source:
        if source.readline() != _HEADER_LINE:
            raise ValueError(f"{path} does not have the header of a snapshot")
        while lines := source.read(_BLOCK_BYTES) + source.readline():
            yield lines


def _parse_blocks(
    manifest: pa.RecordBatch, blocks: list[tuple[int, bytes]]
) -> list[pa.RecordBatch]:
    row_indices, chunks = zip(*blocks)
    bars = arrow_csv.read_csv(
        pa.py_buffer(b"".join(chunks)),
        arrow_csv.ReadOptions(column_names=SNAPSHOT_HEADER, use_threads=False),
        arrow_csv.ParseOptions(quote_char=False),
        arrow_csv.ConvertOptions(
            column_types=_COLUMN_TYPES, include_columns=list(_COLUMN_TYPES)
        ),
    )
    metadata = manifest.drop_columns("file_path").take(
        np.repeat(row_indices, [chunk.count(b"\n") for chunk in chunks])
    )
    columns = [
        *metadata.columns,
        bars["timestamp"].cast(pa.timestamp("us")),
        *bars.select(BAR_VALUES).columns,
    ]
    return pa.table(columns, [*metadata.column_names, "ts", *BAR_VALUES]).to_batches()
