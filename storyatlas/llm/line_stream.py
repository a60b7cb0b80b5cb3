"""Incremental line deduplication for a streaming crawl. Each batch is cleaned, written and counted exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storyatlas.execution import get_shuffle_partitions
from storyatlas.llm import saved
from storyatlas.llm.line_dedup import DEFAULT_CONFIG, LineRules, dedup_against_index
from storyatlas.llm.line_index import LineIndex
from storyatlas.sources.filesystem import escape_glob
from storyatlas.sources.store import Dataset, Store

_DOCUMENTS = "documents"


def open_index(spark: SparkSession, folder: str) -> tuple[LineIndex, Store]:
    """Load or create the index in ``folder``, and return it with its state store.

    If the session has at least twice as many shuffle partitions as the index has buckets, the index is rebucketed
    to match. It therefore scales with the cluster configuration, but is only rewritten when that setting doubles.
    """
    state_store = Store(spark, f"{folder}/state")
    target_buckets = get_shuffle_partitions(spark)
    index = (
        saved.load_line_index(state_store)
        if state_store.next_number()
        else LineIndex.empty(spark, f"{folder}/runs")
    )
    return (
        index.with_buckets(target_buckets)
        if target_buckets >= 2 * index.buckets
        else index
    ), state_store


@dataclass(frozen=True)
class IncrementalLineDeduplicator:
    """Applies :func:`~storyatlas.llm.line_dedup.dedup_against_index` to numbered batches, with the same edge cases.

    ``folder`` holds the ``cleaned`` store, the index's ``runs`` and ``state``, and the streaming ``checkpoint``.
    Reuse it to resume. All batches must have the same columns.
    """

    spark: SparkSession
    folder: str
    rules: LineRules = DEFAULT_CONFIG

    @property
    def output(self) -> Store:
        """The output store for cleaned documents."""
        return Store(self.spark, f"{self.folder}/cleaned")

    def take(self, docs: DataFrame, batch_id: int) -> None:
        """Deduplicate one batch. Batch IDs start at 0, and replaying a committed batch is a no-op.

        The documents are committed before the index. If the job fails between the two commits, the retry sees the
        same index as the first attempt, so its lines are not treated as duplicates of themselves.
        """
        index, state_store = open_index(self.spark, self.folder)
        next_batch_id = state_store.next_number()
        if batch_id > next_batch_id:
            raise ValueError(
                f"Delivery {next_batch_id} must be taken before delivery {batch_id}."
            )
        if batch_id == next_batch_id:
            cleaned, index = dedup_against_index(index, docs, self.rules)
            self.output.append({Dataset.like(cleaned, _DOCUMENTS): cleaned}, batch_id)
            saved.save_line_index(state_store, index)

    def follow(self, stream: DataFrame, interval: str | None = None) -> None:
        """Process all available micro-batches, or run indefinitely at a trigger ``interval`` such as ``"1 hour"``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.take).trigger(**trigger)
        query = writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def cleaned(self) -> DataFrame:
        """Read the cleaned documents of all committed batches. Raises ``FileNotFoundError`` before the first commit."""
        if not (folders := self.output.current_folders()):
            raise FileNotFoundError(f"Nothing has been delivered to {self.folder}.")
        return self.spark.read.parquet(
            *(escape_glob(f"{folder}/{_DOCUMENTS}") for folder in folders)
        )
