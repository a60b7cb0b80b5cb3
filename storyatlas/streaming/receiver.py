"""Shared logic for feed jobs: message deduplication and idempotent batch commits."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit

from storyatlas.execution import AQE_ENABLED_KEY, run_concurrently, materialize
from storyatlas.operators import messages, scraped_csv
from storyatlas.operators.skew import materialize_balanced
from storyatlas.sources.feed import Topic
from storyatlas.sources.store import (
    DEFAULT_COMPACTION_POLICY,
    Dataset,
    CompactionPolicy,
    Store,
)

QUARANTINE = Dataset(
    "rejected",
    "message_id bigint, sent_at timestamp, record_no int, reason string, rejected_text binary",
)

BatchFunction = Callable[[DataFrame], Mapping[Dataset, DataFrame]]


def _deduplicate_deliveries(batch_df: DataFrame) -> DataFrame:
    """Merge each message's deliveries and ``is_new`` marker into one row, partially aggregating before the shuffle."""
    return batch_df.groupBy("message_id").agg(
        expr("any_value(sent_at, true) AS sent_at"),
        expr("any_value(msg_value, true) AS msg_value"),
        expr("sum(deliveries) AS deliveries"),
        expr("count(is_new) > 0 AS is_new"),
    )


@dataclass(frozen=True)
class Receiver:
    """A feed subscription and the folder that stores a job's results and checkpoint.

    Attributes:
        spark: the Spark session.
        topic: the source topic.
        output: the root folder for ``results``, ``quarantine``, ``model`` and ``checkpoint``. Reuse it to resume.
        interval: the processing-time trigger interval, such as ``"1 minute"``. If unset,
            the job processes all available messages and stops.
        redelivery_horizon: how long after its arrival a message can be redelivered, such as
            ``"7 days"``. Bounds the deduplication state. Late messages are processed either way.
        gathering: the compaction policy for appended batches.
    """

    spark: SparkSession
    topic: Topic
    output: str
    interval: str | None = None
    redelivery_horizon: str | None = None
    gathering: CompactionPolicy = DEFAULT_COMPACTION_POLICY

    def store(self, name: str = "results") -> Store:
        """Return the named store under the output folder."""
        return Store(self.spark, f"{self.output}/{name}")

    def run(self, process_batch: Callable[[DataFrame, int], None]) -> None:
        """Call ``process_batch`` with each micro-batch and its id until the stream ends or fails.

        A batch has one row per message, with its ``deliveries`` count for this batch and an ``is_new`` flag.
        ``process_batch`` must evaluate the whole batch exactly once, even on replay, so the ids are saved to state.
        """

        def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful stream disables adaptive query execution in its own session, but batch processing needs it.
            conf = batch_df.sparkSession.conf
            previous_aqe = conf.get(AQE_ENABLED_KEY)
            conf.set(AQE_ENABLED_KEY, self.spark.conf.get(AQE_ENABLED_KEY))
            try:
                process_batch(
                    (
                        _deduplicate_deliveries(batch_df)
                        if self.topic.redelivers
                        else batch_df
                    ),
                    batch_id,
                )
            finally:
                conf.set(AQE_ENABLED_KEY, previous_aqe)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            self._stream()
            .writeStream.foreachBatch(process_batch_with_aqe)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", f"{self.output}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _stream(self) -> DataFrame:
        """Return a stream of all deliveries, plus a marker row for each id not yet in Spark's state store.

        Only ids pass through the state store, so duplicate payloads are never shuffled to a single task.
        """
        deliveries_df = self.topic.subscribe(self.spark).selectExpr(
            "*", "1L AS deliveries"
        )
        if not self.topic.redelivers:
            return deliveries_df.withColumn("is_new", lit(True))
        ids_df = deliveries_df.select("message_id")
        if self.redelivery_horizon is None:
            new_ids_df = ids_df.dropDuplicates()
        else:
            timestamped_df = ids_df.withColumn("arrived_at", current_timestamp())
            new_ids_df = timestamped_df.withWatermark(
                "arrived_at", self.redelivery_horizon
            ).dropDuplicatesWithinWatermark(["message_id"])
        return deliveries_df.unionByName(
            new_ids_df.selectExpr("message_id", "true AS is_new"),
            allowMissingColumns=True,
        )

    def commit(self, results: Mapping[Dataset, DataFrame], batch_id: int) -> None:
        """Upsert a batch's results if they are keyed, otherwise append them. Replaying a batch is a no-op."""
        if any(dataset.merge for dataset in results):
            self.store().merge(results, batch_id)
        else:
            self.store().append(results, batch_id, self.gathering)

    def process_articles(
        self, transform: BatchFunction, rebalance: bool = True
    ) -> Store:
        """Apply ``transform`` to each batch of new articles, commit the results, and quarantine unparseable input.

        For cheap transforms, such as just writing the articles, disable ``rebalance`` to save a Spark job.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = messages.parse_messages(batch_df.filter("is_new"))
            parsed_df = (
                materialize_balanced(parsed_df, "message_id", "record_no")
                if rebalance
                else materialize(parsed_df)
            )
            articles_df = scraped_csv.as_articles(
                scraped_csv.good_records(parsed_df), "message_id"
            )
            rejected = {QUARANTINE: scraped_csv.bad_records(parsed_df)}
            run_concurrently(
                lambda: self.store("quarantine").append(
                    rejected, batch_id, self.gathering
                ),
                lambda: self.commit(transform(articles_df), batch_id),
            )

        self.run(process_batch)
        return self.store()
