"""Direct access to shared storage from Spark tasks.

Tasks use PyArrow, which reads credentials from the executor environment rather than the Spark configuration.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from candlemill.sources.folders import FileSystemFolder

# Supported Hadoop URI schemes, mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a qualified URI for :class:`TaskFileSystems`, failing fast on unsupported schemes."""
    uri = (
        path
        if re.match(r"\w+:", path)
        else FileSystemFolder(spark, path).qualified_path()
    )
    if uri.split(":")[0] not in _ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot open {uri}; use a folder with one of the schemes {', '.join(_ARROW_SCHEMES)}"
        )
    return FileSystemFolder(spark, uri).qualified_path().rstrip("/")


class TaskFileSystems:
    """A per-task cache with one connection per file system."""

    def __init__(self):
        self._connected = {}

    def locate(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve a Hadoop-style ``uri`` to a PyArrow file system and a path within it."""
        scheme, host, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
        ).groups()
        base_uri = f"{_ARROW_SCHEMES[scheme]}://{host or ''}/"
        if base_uri not in self._connected:
            self._connected[base_uri] = arrow_fs.FileSystem.from_uri(base_uri)
        file_system, base_path = self._connected[base_uri]
        return file_system, base_path.rstrip("/") + path


@contextmanager
def whole_file(files: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write atomically through a hidden temporary file, unique to this attempt and renamed to ``path`` on success."""
    parent_dir = posixpath.dirname(path)
    files.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    out = files.open_output_stream(temp_path, compression=None)
    try:
        with out:
            yield out
    except BaseException:
        files.delete_file(temp_path)
        raise
    files.move(temp_path, path)


def is_temp_file(name: str) -> bool:
    """Return whether ``name`` matches the temporary file pattern used by :func:`whole_file`."""
    return re.fullmatch(r"\.[0-9a-f]{32}\.part", name) is not None
