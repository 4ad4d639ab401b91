"""File system operations missing from the DataFrame API. This is the only module that calls into the JVM."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Readers rely on the _SUCCESS marker to detect completed writes, and clusters may have it disabled.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join_uri(folder: str, *names: str) -> str:
    """Append path segments to the ``folder`` URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    file_system, path = _resolve(spark, uri)
    return file_system.exists(path)


def absolute_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` fully qualified, with a scheme and an absolute path."""
    file_system, path = _resolve(spark, uri)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, uri: str) -> str:
    """Create a folder and its parents if missing, and return its fully qualified, percent-encoded URI."""
    file_system, path = _resolve(spark, uri)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if missing and return a URI compatible with Arrow's file systems."""
    return make_folder(spark, folder).replace("s3a://", "s3://", 1)


def timestamp() -> str:
    """Return the current UTC time as a sortable string for use in paths."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.uri = join_uri(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._path = _resolve(spark, self.uri)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs that match a Hadoop glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_into_place(spark: SparkSession, source: str, folder: str, name: str) -> None:
    """Rename ``source`` to ``<folder>/<name>``, archiving any existing target under ``<folder>/_retired``."""
    target = join_uri(folder, name)
    if exists(spark, target):
        archive_dir = join_uri(folder, "_retired", timestamp())
        make_folder(spark, archive_dir)
        move(spark, target, join_uri(archive_dir, name))
    move(spark, source, target)


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest source of ``df``. Spark reports a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
