"""Atomic, idempotent storage for job outputs: a rerun cannot corrupt or duplicate data.

A job writes its datasets to a new numbered folder, then commits it by creating an empty marker file::

    output/00000003-9f2c41d7/records/part-*.json
    output/00000003-9f2c41d7/quarantine/part-*.parquet
    output/_commits/00000/00000003-9f2c41d7.replaces          (or .appends, or .gathers-00000001)

A commit overwrites all earlier commits, appends to them, or compacts and supersedes those from a given
number onward. Readers therefore find the active folders with a single listing of the markers. A folder
without a marker is an uncommitted write. Nothing is renamed or deleted, so this also works on object
stores; superseded folders are left to the owner's retention policy. Only one job may write at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from storyatlas.execution import run_concurrently
from storyatlas.sources import filesystem

_APPENDS = "appends"
_REPLACES = "replaces"
_GATHERS = "gathers"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"/(?P<folder>(?P<number>\d+)-\w+)\.(?P<kind>{_APPENDS}|{_REPLACES}|{_GATHERS}-(?P<since>\d+))$"
)
_MARKERS_PER_FOLDER = 1_000
_COMPACTED_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark file format and the options needed for a lossless write/read round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON = FileFormat(
    "json",
    {
        "dateFormat": "yyyy-MM-dd",
        "ignoreNullFields": "false",
        "maxStringLen": str(2**31 - 1),
    },
)
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "multiLine": "true",
        "quoteAll": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
    },
)


@dataclass(frozen=True, eq=False)
class Dataset:
    """One output table of a job.

    Attributes:
        name: the folder name.
        schema: the schema, as a DDL string.
        format: the file format.
        partition_by: the partition columns, which need not be part of the schema.
        merge: merges rows with the same key into one. Must be associative and commutative.
        gathered: whether the input is already partitioned by ``partition_by``, so the write needs no shuffle.
    """

    name: str
    schema: str
    format: FileFormat = PARQUET
    partition_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    gathered: bool = False

    @classmethod
    def like(
        cls,
        df: DataFrame,
        name: str,
        file_format: FileFormat = PARQUET,
        partition_by: tuple[str, ...] = (),
    ) -> "Dataset":
        """Create a dataset with the schema of ``df``, for outputs whose id type depends on the input."""
        return cls(name, df.schema.toNullable().toDDL(), file_format, partition_by)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def single_row(self, spark: SparkSession, *values: object) -> DataFrame:
        """Create a single-row DataFrame with this dataset's schema."""
        fields = zip(StructType.fromDDL(self.schema), values, strict=True)
        return spark.range(1, numPartitions=1).select(
            *(
                lit(value).cast(column.dataType).alias(column.name)
                for column, value in fields
            )
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` under a folder that does not already contain this dataset."""
        output_df = df.select(*dict.fromkeys([*self.columns, *self.partition_by]))
        if self.partition_by and not self.gathered:
            # Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks.
            output_df = output_df.hint("rebalance", *self.partition_by)
        writer = output_df.write.format(self.format.name).options(**self.format.options)
        writer.partitionBy(*self.partition_by).save(f"{folder}/{self.name}")

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Read this dataset from the given folders."""
        if not folders:
            return spark.createDataFrame([], self.schema).limit(0)
        reader = (
            spark.read.format(self.format.name)
            .options(**self.format.options)
            .schema(self.schema)
        )
        reader.option(
            "recursiveFileLookup", set(self.partition_by).isdisjoint(self.columns)
        )
        df = reader.load(
            [filesystem.escape_glob(f"{folder}/{self.name}") for folder in folders]
        )
        return (self.merge(df) if self.merge and len(folders) > 1 else df).select(
            *self.columns
        )


@dataclass(frozen=True)
class CompactionPolicy:
    """Controls when appended folders are compacted, so a long-running stream does not leave one folder per batch.

    With ``every=20``, every 20th commit compacts the previous 19, every 400th compacts the previous 399, and so on.
    The number of active folders and the write amplification thus grow logarithmically with the commit count. No commit
    compacts more than ``most_bytes``, which bounds its latency and means folders of that size are never rewritten.
    """

    every: int = 20
    most_bytes: int = 1024 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.every < 2:
            raise ValueError("It takes at least two commits to gather them.")

    def reach(self, commit_number: int) -> int:
        """Return the earliest commit that the given commit may compact, or ``commit_number`` if there is none."""
        span = 1
        while (commit_number + 1) % (span * self.every) == 0:
            span *= self.every
        return commit_number + 1 - span


DEFAULT_COMPACTION_POLICY = CompactionPolicy()


class _Commit(NamedTuple):
    """A committed folder containing the output of commits ``since`` through ``number``."""

    folder: str
    number: int
    since: int

    @classmethod
    def of(cls, marker: re.Match) -> "_Commit":
        since = (
            0 if marker["kind"] == _REPLACES else marker["since"] or marker["number"]
        )
        return cls(marker["folder"], int(marker["number"]), int(since))


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later one."""
    active: list[_Commit] = []
    for commit in commits:
        while active and active[-1].number >= commit.since:
            active.pop()
        active.append(commit)
    return active


@dataclass(frozen=True)
class Store:
    """The output folder of a job."""

    spark: SparkSession
    path: str

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the current snapshot of a dataset. Later commits do not affect the returned DataFrame."""
        return dataset.read(self.spark, self.current_folders())

    def replace(self, outputs: Mapping[Dataset, DataFrame]) -> None:
        """Overwrite the entire output with the given datasets."""
        self._commit(outputs, _REPLACES, None)

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite the entire output with a single dataset and read it back."""
        self.replace({dataset: df})
        return self.read(dataset)

    def append(
        self,
        outputs: Mapping[Dataset, DataFrame],
        commit_number: int | None = None,
        gathering: CompactionPolicy = DEFAULT_COMPACTION_POLICY,
    ) -> None:
        """Append rows and compact small folders when due. ``outputs`` must include every dataset in the store.

        Pass a ``commit_number``, such as a batch id, to make retries idempotent.
        """
        commit_number = self.next_number() if commit_number is None else commit_number
        # Partition columns outside the schema are not read back, so datasets that have them cannot be compacted.
        can_compact = all(
            set(dataset.partition_by) <= set(dataset.columns) for dataset in outputs
        )
        to_compact, total_bytes = (
            self._to_gather(commit_number, gathering) if can_compact else ([], 0)
        )
        if not to_compact:
            self._commit(outputs, _APPENDS, commit_number)
            return
        folders = self._folders(to_compact)
        num_files = total_bytes // _COMPACTED_FILE_BYTES + 1
        compacted = {
            dataset: df.select(*dataset.columns).unionByName(
                dataset.read(self.spark, folders).coalesce(num_files)
            )
            for dataset, df in outputs.items()
        }
        self._commit(compacted, f"{_GATHERS}-{to_compact[0].since:08d}", commit_number)

    def merge(
        self,
        outputs: Mapping[Dataset, DataFrame],
        commit_number: int | None = None,
        compact_every: int = 20,
    ) -> None:
        """Upsert rows. ``outputs`` must include every dataset in the store.

        Only the changes are written, and they are merged on read. Every ``compact_every`` commits the
        merged result is written in full, which bounds the read cost.
        """
        commit_number = self.next_number() if commit_number is None else commit_number
        should_compact = commit_number % compact_every == 0
        if should_compact and commit_number > 0:
            outputs = {
                dataset: self.read(dataset).unionByName(df.select(*dataset.columns))
                for dataset, df in outputs.items()
            }
        merged = {
            dataset: dataset.merge(df) if dataset.merge else df
            for dataset, df in outputs.items()
        }
        self._commit(merged, _REPLACES if should_compact else _APPENDS, commit_number)

    def current_folders(self) -> list[str]:
        """Return the folders in the current snapshot, oldest first."""
        return self._folders(_get_active_commits(self._commits("*/*")))

    def superseded_folders(self) -> list[str]:
        """Return the committed folders that are no longer active. Only readers of older snapshots need them."""
        commits = self._commits("*/*")
        return self._folders(sorted(set(commits) - set(_get_active_commits(commits))))

    def next_number(self) -> int:
        """Return the next commit number, or 0 if there are no commits."""
        commits = self._commits("*/*")
        return commits[-1].number + 1 if commits else 0

    def has(self, commit_number: int) -> bool:
        """Return whether the given commit is complete. The cost does not depend on the number of commits."""
        return bool(self._commits(f"{self._marker_prefix(commit_number)}-*"))

    @staticmethod
    def _marker_prefix(commit_number: int) -> str:
        return f"{commit_number // _MARKERS_PER_FOLDER:05d}/{commit_number:08d}"

    def _folders(self, commits: list[_Commit]) -> list[str]:
        return [f"{self.path}/{commit.folder}" for commit in commits]

    def _to_gather(
        self, commit_number: int, gathering: CompactionPolicy
    ) -> tuple[list[_Commit], int]:
        """Return the commits to compact into the given commit, oldest first, and their total size in bytes."""
        earliest_number = gathering.reach(commit_number)
        to_compact = []
        total_bytes = 0
        active = (
            _get_active_commits(self._commits("*/*"))
            if earliest_number < commit_number and not self.has(commit_number)
            else []
        )
        while active and active[-1].number >= earliest_number:
            folder_bytes = filesystem.get_folder_bytes(
                self.spark, f"{self.path}/{active[-1].folder}"
            )
            if total_bytes + folder_bytes >= gathering.most_bytes:
                break
            to_compact = [active.pop(), *to_compact]
            total_bytes = total_bytes + folder_bytes
        return to_compact, total_bytes

    def _commits(self, pattern: str) -> list[_Commit]:
        """List the commits whose markers match the glob pattern, oldest first."""
        markers = filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/_commits/{pattern}"
        )
        return [
            _Commit.of(marker)
            for marker in map(_COMMIT_MARKER_PATTERN.search, markers)
            if marker
        ]

    def _commit(
        self, outputs: Mapping[Dataset, DataFrame], kind: str, commit_number: int | None
    ) -> None:
        if commit_number is None:
            commit_number = self.next_number()
        elif self.has(commit_number):
            return
        attempt_id = uuid.uuid4().hex[:8]
        folder = f"{self.path}/{commit_number:08d}-{attempt_id}"
        run_concurrently(
            *(partial(dataset.write, df, folder) for dataset, df in outputs.items())
        )
        filesystem.touch(
            self.spark,
            f"{self.path}/_commits/{self._marker_prefix(commit_number)}-{attempt_id}.{kind}",
        )
