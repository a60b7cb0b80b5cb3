"""Test that streaming jobs match batch results regardless of message order, batching and restarts."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from storyatlas.queries.inputs import Inputs
from storyatlas.sources.feed import FolderTopic
from storyatlas.streaming import aggregates
from storyatlas.streaming.receiver import Receiver
from tests.support import rows_of


class CrashingReceiver(Receiver):
    """Receiver that fails after writing a batch but before Spark checkpoints it, forcing a replay."""

    def commit(self, results, batch_id):
        super().commit(results, batch_id)
        raise OSError("power cut")


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return Inputs(spark, folder)


@pytest.fixture
def deliver(folder, tmp_path):
    """Return a function that publishes the given parts (0, 1, 2) of the randomly ordered feed to a topic."""
    feed = pq.read_table(f"{folder}/feed_messages.parquet")
    order = random.Random(3).sample(range(len(feed)), len(feed))
    (tmp_path / "topic").mkdir()

    def publish_parts(*parts: int) -> FolderTopic:
        for part in parts:
            pq.write_table(
                feed.take(order[part::3]), tmp_path / "topic" / f"{part}.parquet"
            )
        return FolderTopic(str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})

    return publish_parts


def test_episodes_merge_across_exact_one_day_gap_and_nested_late_interval(spark):
    micros_per_hour = 3600 * 10**6
    intervals = [
        (0, 100 * micros_per_hour),
        (10 * micros_per_hour, 11 * micros_per_hour),
        (124 * micros_per_hour, 124 * micros_per_hour),
        (148 * micros_per_hour + 1, 150 * micros_per_hour),
    ]
    df = spark.createDataFrame(intervals, "first bigint, last bigint").selectExpr(
        "'x' AS focus_location",
        "timestamp_micros(first) AS first_sent_at",
        "timestamp_micros(last) AS last_sent_at",
        "1L AS articles",
    )
    assert rows_of(aggregates.EPISODES.merge(df), "articles") == [(1,), (3,)]
