"""List and read every file in a directory tree, on any file system the cluster can access.

Spark's built-in file sources skip empty files, as well as files and directories whose names start with ``_`` or
``.``. Scraper output may contain all of these. If Arrow can access the file system, tasks list and read the tree
directly. Otherwise it is listed through Hadoop, and that listing is used to detect the files Spark's reader
skipped. Both approaches return the same rows, and a file that cannot be listed or opened fails the job.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, regexp_replace, struct

from storyatlas.execution import (
    broadcast_if_small,
    materialize,
    register_pickle_by_value,
    prevent_broadcast,
)
from storyatlas.sources import csv_parts, filesystem
from storyatlas.sources.csv_parts import SplitSpec
from storyatlas.sources.selection import DateRange, Selection

register_pickle_by_value(__name__)

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, modified bigint"
_FILE_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_FOLDERS_PER_TASK = 1_000
_FILES_PER_BATCH = 10_000
_BYTES_PER_TASK = 128 * 1024 * 1024
_BYTES_PER_BATCH = 16 * 1024 * 1024
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST = 16 * 1024
_UP_TO_LAST_HIDDEN_FOLDER = re.compile(r".*/[_.][^/]*(?=/)", re.DOTALL)


@dataclass(frozen=True)
class Tree:
    """A recursive file listing, computed once so that a job can filter files before opening any.

    Attributes:
        entries: the ``path, size, modified`` of each file.
        system: the Arrow file system, or ``None`` if only Hadoop can access the files.
        roots: the directories passed to Spark's reader in the Hadoop fallback.
        narrowed: whether ``roots`` may contain files that were filtered out of ``entries``.
    """

    entries: DataFrame
    selection: Selection
    system: fs.FileSystem | None = None
    roots: frozenset[str] = frozenset()
    narrowed: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        suffix: str = "",
        days: DateRange | None = None,
    ) -> "Tree":
        """List the files whose names end in ``suffix``. Raises ``FileNotFoundError`` if the path does not exist.

        With ``days``, only date directories in that range are included; the others are pruned without being listed.
        """
        qualified_path = filesystem.qualify_path(spark, path)
        try:
            arrow_fs, root = fs.FileSystem.from_uri(
                _as_uri(qualified_path).replace("s3a://", "s3://", 1)
            )
            root_info = arrow_fs.get_file_info(root)
        except (OSError, pa.ArrowException):
            selection = Selection.at(
                qualified_path, filesystem.is_file(spark, qualified_path), suffix, days
            )
            entries, roots = _list_through_hadoop(spark, qualified_path, selection)
            return cls(entries, selection, roots=roots)
        if root_info.type == fs.FileType.NotFound:
            raise FileNotFoundError(path)
        selection = Selection.at(root, root_info.is_file, suffix, days)
        return cls(
            _list_tree(spark, arrow_fs, root_info, selection), selection, arrow_fs
        )

    def listing(self) -> DataFrame:
        """Return ``file_path, modified_at`` for every file, with millisecond precision.

        ``file_path`` is relative to the root directory. If the root is a single file, it is ``<parent>/<file name>``.
        """
        return self.entries.select(_relative_path(self.selection), _modified_at())

    def only(self, selected_files: DataFrame) -> "Tree":
        """Filter to the given ``file_path`` values. No other files are opened, except siblings by Spark's reader."""
        keyed_entries = self.entries.select("*", _relative_path(self.selection))
        entries = materialize(
            keyed_entries.join(
                prevent_broadcast(selected_files), "file_path", "left_semi"
            ).drop("file_path")
        )
        if self.system:
            return replace(self, entries=entries)
        parent_dirs = entries.select(
            regexp_replace("path", r"/[^/]*\z", "/")
        ).distinct()
        roots = frozenset(directory for (directory,) in parent_dirs.toLocalIterator())
        return replace(self, entries=entries, roots=roots, narrowed=True)

    def read(self, split_spec: SplitSpec | None = None) -> DataFrame:
        """Return the :meth:`listing` with each file's ``content``, which is read only if the column is used.

        With ``split_spec``, each row is a file part with its ``first_record``, and large files are scanned eagerly.
        """
        files = (
            self._read_by_tasks(split_spec)
            if self.system
            else self._read_by_spark(split_spec)
        )
        return files.select(
            _relative_path(self.selection),
            "modified_at",
            "content",
            *["first_record"] * bool(split_spec),
        )

    def _read_by_tasks(self, split_spec: SplitSpec | None) -> DataFrame:
        arrow_fs = self.system
        files = self.entries
        read_args = struct("path")
        if split_spec:
            files = csv_parts.split_files(arrow_fs, files, *split_spec)
            read_args = struct("path", "heading_size", "start", "size")
        cost_bytes = files.agg(F.sum(col("size") + _OPEN_COST)).first()[0] or 0

        def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for parts in batches:
                contents, buffered_bytes = [], 0
                for part_no, part in enumerate(parts.to_pylist(), 1):
                    contents.append(_read_part(arrow_fs, **part))
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= _BYTES_PER_BATCH or part_no == len(parts):
                        yield pa.array(contents, pa.binary())
                        contents, buffered_bytes = [], 0

        content = arrow_udf(read_contents, "binary")(read_args).alias("content")
        return _repartition_entries(files, cost_bytes // _BYTES_PER_TASK).select(
            "*", _modified_at(), content
        )

    def _read_by_spark(self, split_spec: SplitSpec | None) -> DataFrame:
        """Read with Spark's file sources. Only line reads can start mid-file, so parts are built from lines."""
        if not split_spec:
            return self._whole_files(lit(True))
        spark = self.entries.sparkSession
        is_small = col("size") <= split_spec.part_bytes
        files = self._whole_files(is_small).withColumn("first_record", lit(0))
        large_files = self.entries.filter(~is_small)
        line_dfs = [
            _load(spark, "text", paths, {"lineSep": "\n", **mount_options}).select(
                _decode_mounted_path("_metadata.file_name"),
                col("_metadata.file_block_start").alias("split"),
                "value",
            )
            for paths, mount_options in _mount_with_hex_names(large_files)
        ]
        if line_dfs:
            parts = csv_parts.split_lines(
                reduce(DataFrame.union, line_dfs), large_files, *split_spec
            )
            files = files.union(
                parts.select("path", _modified_at(), "content", "first_record")
            )
        return files

    def _whole_files(self, size_filter: Column) -> DataFrame:
        """Read the files matching ``size_filter`` with Spark's reader, and add the listed files that it skips.

        The reader handles hidden directories passed to it explicitly, and empty files need no read. The remaining
        files, non-empty with hidden names, are mounted under visible names so that all content is read by tasks.
        """
        spark = self.entries.sparkSession
        expected_files = self.entries.filter(size_filter)
        if not self.roots:
            return expected_files.select(
                "path", _modified_at(), lit(b"").alias("content")
            )
        visible_files = _read_binary_files(
            spark, sorted(self.roots), {"pathGlobFilter": f"*{self.selection.suffix}"}
        ).filter(size_filter)
        skipped_files = materialize(
            expected_files.join(prevent_broadcast(visible_files), "path", "left_anti")
        )
        if self.narrowed:
            visible_files = visible_files.join(
                broadcast_if_small(expected_files.select("path")), "path", "left_semi"
            )
        all_files = visible_files.union(
            skipped_files.filter("size = 0").select(
                "path", "size", _modified_at(), lit(b"")
            )
        )
        for paths, mount_options in _mount_with_hex_names(
            skipped_files.filter("size > 0")
        ):
            all_files = all_files.union(
                _read_binary_files(spark, paths, mount_options).withColumn(
                    "path", _decode_mounted_path("path")
                )
            )
        return all_files.drop("size")


def _as_uri(path: str) -> str:
    return quote(path, safe="/:@")


def _read_part(
    arrow_fs: fs.FileSystem,
    path: str,
    heading_size: int = 0,
    start: int = 0,
    size: int | None = None,
) -> bytes:
    with arrow_fs.open_input_file(path) as file:
        header = file.read(heading_size)
        file.seek(start)
        return header + file.read(size)


def _relative_path(selection: Selection) -> Column:
    return expr(f"substring(path, {len(selection.base) + 2}) AS file_path")


def _modified_at() -> Column:
    """Return the modification time, truncated to milliseconds so that Arrow matches Hadoop's precision."""
    return expr("timestamp_millis(modified DIV 1000) AS modified_at")


def _repartition_entries(entries: DataFrame, num_partitions: int) -> DataFrame:
    return entries.repartition(
        max(num_partitions, entries.sparkSession.sparkContext.defaultParallelism),
        *entries.columns,
    )


def _entries(file_infos: list[fs.FileInfo], selection: Selection) -> pa.RecordBatch:
    selected_entries = [
        {
            "path": info.path,
            "is_folder": not info.is_file,
            "size": info.size,
            "modified": (info.mtime_ns or 0) // 1_000,
        }
        for info in file_infos
        if info.type in (fs.FileType.Directory, fs.FileType.File)
        and selection.wants(info.path, not info.is_file)
    ]
    return pa.RecordBatch.from_pylist(selected_entries, _ENTRY_ARROW_SCHEMA)


def _list_tree(
    spark: SparkSession,
    arrow_fs: fs.FileSystem,
    root_info: fs.FileInfo,
    selection: Selection,
) -> DataFrame:
    """List files breadth-first, distributing each level's directories across tasks."""

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for directory in batch["path"].to_pylist():
                yield _entries(
                    arrow_fs.get_file_info(fs.FileSelector(directory)), selection
                )

    levels = [
        spark.createDataFrame(pa.Table.from_batches([_entries([root_info], selection)]))
    ]
    while num_dirs := (directories := levels[-1].filter("is_folder")).count():
        repartitioned = _repartition_entries(directories, num_dirs // _FOLDERS_PER_TASK)
        levels.append(
            materialize(repartitioned.mapInArrow(list_directories, _ENTRY_SCHEMA))
        )
    return reduce(DataFrame.union, levels).filter("NOT is_folder")


def _list_through_hadoop(
    spark: SparkSession, root_path: str, selection: Selection
) -> tuple[DataFrame, frozenset[str]]:
    """Return the file entries and the roots to read them from. Like Spark's own listing, this runs on the driver."""
    batches, roots = [], set()
    for files in batched(
        filesystem.walk(spark, root_path, selection.wants), _FILES_PER_BATCH
    ):
        batches.append(
            pa.record_batch(list(map(list, zip(*files))), _FILE_ARROW_SCHEMA)
        )
        roots.update(_get_read_root(file.path, root_path, selection) for file in files)
    return spark.createDataFrame(
        pa.Table.from_batches(batches, _FILE_ARROW_SCHEMA)
    ), frozenset(roots)


def _get_read_root(path: str, root_path: str, selection: Selection) -> str:
    """Return a root from which Spark reaches a file without crossing a hidden directory or listing other dates."""
    candidates = [root_path]
    if selection.days:
        candidates.append(selection.dated_folder(path)[0])
    if hidden_match := _UP_TO_LAST_HIDDEN_FOLDER.match(
        path, len(root_path.rstrip("/"))
    ):
        candidates.append(path[: hidden_match.end()])
    return max(candidates, key=len)


def _mount_with_hex_names(
    files: DataFrame,
) -> Iterator[tuple[list[str], dict[str, str]]]:
    """Yield batches of ViewFs paths and reader options that mount each file under its hex-encoded path."""
    for rows in batched(files.select("path").toLocalIterator(), _FILES_PER_BATCH):
        mount_table, targets = f"v{uuid.uuid4().hex}", {
            path.encode().hex(): _as_uri(path) for (path,) in rows
        }
        mount_options = {
            f"fs.viewfs.mounttable.{mount_table}.link./{name}": target
            for name, target in targets.items()
        }
        yield [f"viewfs://{mount_table}/{name}" for name in targets], mount_options


def _decode_mounted_path(path_col: str) -> Column:
    return expr(f"string(unhex(substring_index({path_col}, '/', -1))) AS path")


def _load(
    spark: SparkSession, file_format: str, roots: list[str], options: dict[str, str]
) -> DataFrame:
    """Load files with Spark's reader, failing on corrupt or missing files regardless of session settings."""
    reader = spark.read.format(file_format).options(
        recursiveFileLookup=True,
        ignoreCorruptFiles=False,
        ignoreMissingFiles=False,
        **options,
    )
    return reader.load([filesystem.escape_glob(root) for root in roots])


def _read_binary_files(
    spark: SparkSession, roots: list[str], options: dict[str, str]
) -> DataFrame:
    files = _load(spark, "binaryFile", roots, options)
    return files.selectExpr(
        "path", "length AS size", "modificationTime AS modified_at", "content"
    )
