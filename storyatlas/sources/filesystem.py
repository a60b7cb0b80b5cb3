"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Remote file system requests are latency-bound, so several are issued concurrently.
_MAX_CONCURRENT_REQUESTS = 16
_MAX_QUEUED_REQUESTS = 1_024


class File(NamedTuple):
    """A file's full path, size in bytes, and modification time in microseconds since the Unix epoch."""

    path: str
    size: int
    modified: int


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches exactly this path."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    hadoop_fs, hadoop_path = _open(spark, pattern)
    if not (statuses := hadoop_fs.globStatus(hadoop_path)):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory. Raises ``FileNotFoundError`` if it does not exist."""
    hadoop_fs, hadoop_path = _open(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return hadoop_fs.getFileStatus(hadoop_path).isFile()


def walk(
    spark: SparkSession, path: str, wants: Callable[[str, bool], bool]
) -> Iterator[File]:
    """Recursively yield the files at or under a path. Raises if a directory cannot be listed.

    The predicate ``wants(path, is_dir)`` decides whether to include a file or descend into a directory.
    """
    hadoop_fs, hadoop_path = _open(spark, path)

    def list_directory(directory: object) -> tuple[list, list[File]]:
        subdirs, files = [], []
        for status in hadoop_fs.listStatus(directory):
            entry = status.getPath()
            is_dir = status.isDirectory()
            if not wants(entry_path := entry.toString(), is_dir):
                continue
            if is_dir:
                subdirs.append(entry)
            else:
                files.append(
                    File(
                        entry_path,
                        status.getLen(),
                        1_000 * status.getModificationTime(),
                    )
                )
        return subdirs, files

    pending = [hadoop_path]
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        while pending:
            batch, pending = (
                pending[-_MAX_QUEUED_REQUESTS:],
                pending[:-_MAX_QUEUED_REQUESTS],
            )
            for subdirs, files in pool.map(list_directory, batch):
                pending += subdirs
                yield from files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    hadoop_fs, hadoop_path = _open(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def get_input_bytes(table: DataFrame) -> int:
    """Return the total input file size of a freshly read DataFrame, using Spark's existing file listing."""
    return int(str(table._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a directory."""
    hadoop_fs, hadoop_path = _open(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if it already exists."""
    hadoop_fs, hadoop_path = _open(spark, path)
    hadoop_fs.create(hadoop_path, False).close()
