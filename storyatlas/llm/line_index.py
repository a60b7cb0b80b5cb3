"""On-disk index of all line hashes seen so far, as levelled sorted runs (O'Neil et al., "The LSM-tree", 1996).

A run is a bucketed Parquet directory sorted by hash, and hashes are unique across runs. Each batch is shuffled into
the same buckets and sort-merge anti-joined against every run, without shuffling the runs. The remaining hashes are
written as a new level 0 run. Every ``period`` batches, those runs are compacted into the single level 1 run, which
in turn cascades into the next level. Both the runs read per batch and the write amplification are thus logarithmic.

Duplicate line counts are stored in count runs (``tallies``), which use the same bucketing and compaction. A hash may
appear in several of them. Counts are cumulative, so the maximum is the current value.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from storyatlas.execution import (
    new_scratch_dir,
    get_shuffle_partitions,
    prevent_broadcast,
)
from storyatlas.sources.buckets import BucketSpec
from storyatlas.sources.filesystem import escape_glob

# Lines are keyed by a 128-bit hash. With 64 bits, a 100 TB corpus would have thousands of collisions.
LINE_KEY_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high bigint, hash_low bigint, doc_id bigint"
_COUNTS_SCHEMA = "hash_high bigint, hash_low bigint, repeats bigint, sightings bigint"


class IndexRun(NamedTuple):
    """The path of a sorted run and the number of batches it covers."""

    path: str
    batches: int


@dataclass(frozen=True)
class LineIndex:
    """Immutable index snapshot. Updates write new runs and return a new snapshot, so a failed job cannot corrupt it.

    Attributes:
        folder: directory for new runs. The caller is responsible for deleting runs superseded by compaction.
        buckets: number of bucket files per run.
        period: number of batches between compactions, and the size ratio between adjacent levels.
        runs: active runs, oldest first.
        tallies: active count runs (see :meth:`repeat_counts`), oldest first.
    """

    spark: SparkSession
    folder: str
    buckets: int
    period: int = 3
    runs: tuple[IndexRun, ...] = ()
    tallies: tuple[IndexRun, ...] = ()

    def __post_init__(self) -> None:
        if self.period < 2:
            raise ValueError("A compaction must merge at least two runs.")

    @classmethod
    def empty(cls, spark: SparkSession, folder: str | None = None) -> "LineIndex":
        """Create an empty index with one bucket per shuffle partition, by default in the shared scratch space."""
        return cls(
            spark, folder or new_scratch_dir(spark), get_shuffle_partitions(spark)
        )

    def read(self, *runs: IndexRun) -> DataFrame:
        """Read the hashes in the given runs, each with the ``doc_id`` that retains the line."""
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(escape_glob(run.path) for run in runs)
        )

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the batch's distinct hashes that are not yet indexed, each with its maximum ``doc_id``.

        Lines are pre-aggregated before the shuffle, so even one shared by a third of all documents causes no skew.
        """
        distinct_hashes = lines.groupBy(LINE_KEY_COLUMNS).agg(
            F.max("doc_id").alias("doc_id")
        )
        # observe() is an optimizer barrier. Without it, the join with a small run would be pushed below the aggregation.
        new_hashes = self._layout.deal(distinct_hashes).observe(
            "batch", count("*").alias("distinct_lines")
        )
        for run in self.runs:
            new_hashes = new_hashes.join(
                prevent_broadcast(self._layout.read(self.spark, run.path, _RUN_SCHEMA)),
                LINE_KEY_COLUMNS,
                "left_anti",
            )
        return new_hashes

    def add(self, lines: DataFrame) -> "LineIndex":
        """Compact the runs if needed, then append the batch's :meth:`unseen` hashes as a new run."""
        index = replace(self, runs=self._compacted(self.runs, self.read))
        run = IndexRun(self._new_path(), 1)
        self._layout.write(index.unseen(lines), run.path)
        return replace(index, runs=(*index.runs, run))

    def tallied(self, duplicates: DataFrame) -> "LineIndex":
        """Compact the count runs if needed, then append a new one that counts these dropped duplicate lines.

        The new run contains only their hashes. Previous counts are joined in without being shuffled, so shuffle and
        write volume scale with the batch size rather than the index size.
        """
        count_runs = self._compacted(self.tallies, self.repeat_counts)
        new_run = IndexRun(self._new_path(), 1)
        per_doc_counts = duplicates.groupBy(*LINE_KEY_COLUMNS, "doc_id").count()
        counts = per_doc_counts.groupBy(LINE_KEY_COLUMNS).agg(
            count("*").alias("own"), F.sum("count").alias("sightings")
        )
        counts = self._layout.deal(counts).withColumn("repeats", col("own"))
        for run in count_runs:
            previous_counts = self._layout.read(
                self.spark, run.path, _COUNTS_SCHEMA
            ).selectExpr(*LINE_KEY_COLUMNS, "repeats AS earlier")
            counts = counts.join(
                prevent_broadcast(previous_counts), LINE_KEY_COLUMNS, "left"
            )
            counts = counts.withColumn(
                "repeats", expr("greatest(repeats, own + earlier)")
            ).drop("earlier")
        self._layout.write(counts.drop("own"), new_run.path)
        return replace(self, tallies=(*count_runs, new_run))

    def repeat_counts(self, *count_runs: IndexRun) -> DataFrame:
        """Read each hash's ``repeats`` (documents with a duplicate) and ``sightings`` (most duplicates in one batch)."""
        counts = self.spark.read.schema(_COUNTS_SCHEMA).parquet(
            *(escape_glob(run.path) for run in count_runs)
        )
        if len(count_runs) > 1:
            return counts.groupBy(LINE_KEY_COLUMNS).agg(
                *(F.max(name).alias(name) for name in ("repeats", "sightings"))
            )
        return counts

    def with_buckets(self, num_buckets: int) -> "LineIndex":
        """Rebucket the index, merging its hashes into one run and its counts into one count run."""
        index = replace(self, buckets=num_buckets)
        runs = index._merged(self.runs, self.read)
        count_runs = index._merged(self.tallies, self.repeat_counts)
        return replace(index, runs=runs, tallies=count_runs)

    def level(self, num_batches: int) -> int:
        """Return the LSM level of a run that covers ``num_batches`` batches."""
        return (
            0
            if num_batches < self.period
            else 1 + self.level(num_batches // self.period)
        )

    def _compacted(
        self, runs: tuple[IndexRun, ...], read_runs: Callable[..., DataFrame]
    ) -> tuple[IndexRun, ...]:
        """If level 0 is full, merge it with the run of each level that the compaction cascades into."""
        retained = list(runs[: -self.period])
        to_merge = list(runs[-self.period :])
        if sum(run.batches == 1 for run in to_merge) < self.period:
            return runs
        while retained and self.level(retained[-1].batches) <= self.level(
            sum(run.batches for run in to_merge)
        ):
            to_merge.append(retained.pop())
        return (*retained, *self._merged(to_merge, read_runs))

    def _merged(
        self, runs: Sequence[IndexRun], read_runs: Callable[..., DataFrame]
    ) -> tuple[IndexRun, ...]:
        """Merge the given runs, if any, into a single new run."""
        if not runs:
            return ()
        merged_run = IndexRun(self._new_path(), sum(run.batches for run in runs))
        self._layout.write(read_runs(*runs), merged_run.path)
        return (merged_run,)

    @property
    def _layout(self) -> BucketSpec:
        return BucketSpec(self.buckets, tuple(LINE_KEY_COLUMNS))

    def _new_path(self) -> str:
        return f"{self.folder}/run-{uuid.uuid4().hex}"
