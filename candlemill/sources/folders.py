"""Marker files and versioned outputs on any file system that Spark can write to."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

_PUBLISHED = "_PUBLISHED"


def escape_pattern(path: str) -> str:
    """Escape the glob metacharacters in ``path`` so that it matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class FileSystemFolder:
    """A thin Hadoop FileSystem wrapper scoped to one directory. It has no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path including the scheme, so that it resolves identically on every node."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str = ".") -> bool:
        """Return whether the named file or subdirectory exists. Checks this directory by default."""
        return self._files.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = (
            self._files.globStatus(
                self._path_class(f"{escape_pattern(self._root.toString())}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._child(name), True).close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. The destination must not already exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Could not move {name} to {target.toString()}")

    def _child(self, name: str):
        return self._path_class(self._root, name)


class HighWaterMarks:
    """Named, monotonically increasing values. Each is encoded in an empty file's name, so updates are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = FileSystemFolder(spark, path)

    def get(self, name: str, default: int | None = None) -> int | None:
        """Return the current value of a high-water mark, or ``default`` if it is not set."""
        return max(
            (int(marker.split("@")[1]) for marker in self._folder.find(f"{name}@*")),
            default=default,
        )

    def advance(self, name: str, value: int) -> None:
        """Advance a high-water mark to ``value``, unless it is already at or above that value."""
        current = self.get(name)
        if current is None:
            self._folder.mark(f"{name}@{value}")
        elif value > current:
            self._folder.move(f"{name}@{current}", f"{name}@{value}")


def publish_version(
    spark: SparkSession, location: str, write_fn: Callable[[str], None]
) -> str:
    """Write a new version directory with ``write_fn``, mark it as current and return its path.

    Readers continue to see the previous version until ``write_fn`` succeeds.
    """
    folder = FileSystemFolder(spark, location)
    existing_versions = [
        int(name.removeprefix("version-")) for name in folder.find("version-[0-9]*")
    ]
    version = f"version-{max(existing_versions, default=0) + 1:08d}"
    write_fn(f"{location}/{version}")
    folder.mark(f"{version}/{_PUBLISHED}")
    return f"{location}/{version}"


def get_current_version_path(
    spark: SparkSession, location: str, description: str
) -> str:
    """Return the path of the latest version committed by :func:`publish_version`."""
    markers = FileSystemFolder(spark, location).find(f"version-[0-9]*/{_PUBLISHED}")
    if not markers:
        raise FileNotFoundError(f"No {description} has been saved at {location}")
    return f"{location}/{markers[-1].split('/')[0]}"
