"""File-backed lake objects, listed and read on executors so that no single process holds the full listing."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.object_keys import first_segment, is_plain_name
from candlemill.operators.skew import get_shuffle_partitions
from candlemill.schemas import LONG, TEXT, TIME, build_schema
from candlemill.session import materialize
from candlemill.sources.folders import FileSystemFolder
from candlemill.sources.task_files import (
    TaskFileSystems,
    resolve_task_uri,
    is_temp_file,
    whole_file,
)

# A null size marks a directory that has not been listed yet.
_LISTING_SCHEMA = build_schema(path=TEXT, size_bytes=LONG, last_modified=TIME)
_ARROW_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "last_modified": pa.timestamp("us")}
)
# Keys that cannot be used as file paths are hex-encoded and stored under this directory.
_ESCAPED_CHARS = "%/"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``path``, ``size_bytes`` and ``last_modified`` of every file under ``folder``.

    Includes empty and hidden files. Only temporary files from this library's incomplete writes are excluded.
    """
    root = resolve_task_uri(spark, folder)
    if not FileSystemFolder(spark, root).has():
        raise FileNotFoundError(f"There is no folder {root}")
    listing_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS size_bytes"
    )
    # Distribute the top two levels (symbols and timeframes) across tasks before listing recursively.
    for recursive in (False, False, True):
        listing_df = listing_df.mapInArrow(
            partial(_expand_directories, root, recursive), _LISTING_SCHEMA
        ).repartition(get_shuffle_partitions(listing_df), "path")
    return materialize(listing_df)


def read_files(
    listing_df: DataFrame, folder: str, bucket: Column | str, key: Column | None = None
) -> DataFrame:
    """Convert :func:`list_files` rows to lake objects, keyed by path by default. Content is only read if used."""
    root = resolve_task_uri(listing_df.sparkSession, folder)

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = TaskFileSystems().locate(root)
        for path in (path for paths in batches for path in paths.to_pylist()):
            with fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                yield pa.array([stream.read()], pa.binary())

    return listing_df.select(
        (F.col("path") if key is None else key).alias("object_key"),
        F.lit(bucket).alias("bucket"),
        "size_bytes",
        "last_modified",
        read_content("path").cast("string").alias("content"),
    )


def read_object_folder(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """Read the files under ``folder`` as lake objects in a single bucket, keyed by relative path."""
    return read_files(list_files(spark, folder), folder, bucket)


def read_bucket_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``<bucket>/<key>`` files under ``folder`` as lake objects. Top-level files get an empty bucket name."""
    path = F.col("path")
    hex_name = F.replace(
        F.regexp_extract(path, rf"^{_ESCAPED_CHARS}([0-9A-F/]+)\.key$", 1), F.lit("/")
    )
    name = F.when(hex_name != "", F.unhex(hex_name).cast("string")).otherwise(path)
    bucket = F.when(name.contains("/"), first_segment(name)).otherwise("")
    return read_files(
        list_files(spark, folder),
        folder,
        bucket,
        F.substr(name, F.instr(name, "/") + 1),
    )


def write_bucket_folders(objects_df: DataFrame, folder: str) -> None:
    """Write each lake object's ``content`` to a file, in the layout that :func:`read_bucket_folders` expects."""
    root = resolve_task_uri(objects_df.sparkSession, folder)
    FileSystemFolder(objects_df.sparkSession, root).create()
    files_df = objects_df.selectExpr(
        "concat(bucket, '/', object_key) AS name", "binary(content) AS content"
    )
    segments = F.split("name", "/")
    parent_dirs = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    dirs_df = files_df.select(
        F.explode(parent_dirs).alias("name"), F.lit(True).alias("is_folder")
    ).distinct()
    hex_path = F.concat(
        F.lit(_ESCAPED_CHARS),
        F.regexp_replace(F.hex("name"), "(.{200})(?=.)", "$1/"),
        F.lit(".key"),
    )
    path = F.when(
        F.forall(segments, is_plain_name) & F.isnull("is_folder"), F.col("name")
    ).otherwise(hex_path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = TaskFileSystems().locate(root)
        for batch in batches:
            for relative_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                with whole_file(fs, f"{base_path}/{relative_path}") as stream:
                    stream.write(content.as_py() or b"")
            yield batch.select(["path"])

    joined_df = files_df.repartition(get_shuffle_partitions(files_df), "name").join(
        dirs_df, "name", "left"
    )
    joined_df.select(path.alias("path"), "content").mapInArrow(
        write_partition, "path string"
    ).count()


def _expand_directories(
    root: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = TaskFileSystems().locate(root)
    for batch in batches:
        is_file = batch["size_bytes"].is_valid()
        if is_file.true_count:
            yield batch.filter(is_file)
        for folder in batch.filter(batch["size_bytes"].is_null())["path"].to_pylist():
            listing = fs.get_file_info(
                arrow_fs.FileSelector(
                    f"{base_path}/{folder}".rstrip("/"), recursive=recursive
                )
            )
            entries = [
                {
                    "path": entry.path[len(base_path) + 1 :],
                    "size_bytes": entry.size,
                    "last_modified": entry.mtime,
                }
                for entry in listing
                if (
                    not is_temp_file(entry.base_name)
                    if entry.is_file
                    else entry.type == arrow_fs.FileType.Directory
                )
                and (entry.is_file or not recursive)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ARROW_LISTING_SCHEMA)
