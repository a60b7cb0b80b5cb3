"""Message transports. A subscription is a stream of ``message_id, sent_at, msg_value``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from storyatlas.sources import filesystem, tables


class Topic(Protocol):
    """A publish/subscribe channel for unkeyed messages, with at-least-once delivery.

    Attributes:
        redelivers: whether a subscription can contain duplicate message ids.
    """

    redelivers: bool

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``msg_value`` of each row."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest. A redelivered message keeps its id."""


@dataclass(frozen=True)
class FolderTopic:
    """A directory of Parquet files that emulates or replays a topic. Supports one producer at a time.

    ``options`` are passed to the file stream reader and control the micro-batch size.
    """

    path: str
    options: Mapping[str, str] = field(
        default_factory=lambda: {"maxBytesPerTrigger": str(64 * 1024**3)}
    )
    redelivers: bool = True

    def publish(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        next_id = 0
        if filesystem.glob(spark, filesystem.escape_glob(self.path)):
            existing_messages = tables.read_table(
                spark, self.path, tables.FEED_MESSAGES_SCHEMA
            )
            next_id = existing_messages.selectExpr(
                "coalesce(max(message_id) + 1, 0)"
            ).first()[0]
        messages.selectExpr(
            f"{next_id}L + monotonically_increasing_id() AS message_id",
            "current_timestamp() AS sent_at",
            "msg_value",
        ).write.mode("append").parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # The file stream reader accepts a single file only when it is given as a glob pattern.
        parent, _, name = filesystem.escape_glob(
            filesystem.qualify_path(spark, self.path)
        ).rpartition("/")
        return (
            spark.readStream.schema(tables.FEED_MESSAGES_SCHEMA)
            .options(**self.options)
            .parquet(f"{parent}/{{{name}}}")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to its reader and writer."""

    servers: str
    name: str
    options: Mapping[str, str] = field(
        default_factory=lambda: {"maxOffsetsPerTrigger": "1000000"}
    )
    # Ids are derived from the partition and offset, and Spark reads each offset once.
    redelivers: bool = False

    def publish(self, messages: DataFrame) -> None:
        writer = messages.selectExpr("msg_value AS value").write.format("kafka")
        writer.options(
            **{
                "kafka.bootstrap.servers": self.servers,
                "topic": self.name,
                **self.options,
            }
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**{**source_options, **self.options})
            .load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The id has the offset in its high bits and the partition in its low 16."""
    return records.selectExpr(
        "offset * 65536 + partition AS message_id",
        "timestamp AS sent_at",
        "value AS msg_value",
    )


def open_topic(address: str) -> Topic:
    """Return the topic at ``kafka://host:port[,host:port]/name``; any other address is treated as a directory."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(
            f"A Kafka address needs servers and a topic, as in kafka://host:9092/news; got {address}."
        )
    return KafkaTopic(servers, name)
