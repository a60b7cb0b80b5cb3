"""Tests for bucketed tables, partition counts and per-plan config overrides."""

import pytest

from storyatlas.execution import (
    AQE_ENABLED_KEY,
    materialize_by,
    choose_num_partitions,
    with_session_conf,
)
from storyatlas.sources.buckets import BucketSpec
from tests.support import get_shuffle_columns, rows_of


@pytest.mark.parametrize(
    "layout", [BucketSpec(4, ("id",)), BucketSpec(4, ("piece",), then_by=("id",))]
)
def test_join_in_new_session_does_not_shuffle_bucketed_table(spark, tmp_path, layout):
    df = spark.range(100).selectExpr("id", "id % 7 AS piece", "string(id) AS body")
    layout.write(df, f"{tmp_path}/table")
    new_session = spark.newSession()
    bucketed = layout.read(
        new_session, f"{tmp_path}/table", "id bigint, piece bigint, body string"
    )
    facts = new_session.range(0, 100, 2).selectExpr(
        "id", "id % 7 AS piece", "-id AS fact"
    )
    joined = layout.join(
        bucketed, facts.select(*layout.keys, *layout.then_by, "fact"), "left"
    )
    assert ["body" in columns for columns in get_shuffle_columns(joined)] == [False]
    assert rows_of(joined, "id", "body", "fact") == [
        (n, str(n), None if n % 2 else -n) for n in range(100)
    ]
    assert new_session.catalog.listTables() == []


def test_config_overrides_do_not_leak_into_session(spark):
    def is_adaptive(query_df) -> bool:
        return (
            "AdaptiveSparkPlan"
            in query_df.distinct()._jdf.queryExecution().executedPlan().toString()
        )

    df = spark.range(10).selectExpr("id % 3 AS key")
    assert not is_adaptive(with_session_conf(df, {AQE_ENABLED_KEY: "false"}))
    assert is_adaptive(df) and is_adaptive(materialize_by(df, "key").repartition(2))


def test_partition_count_is_clamped_between_parallelism_and_shuffle_partitions(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "200")
    actual = [
        choose_num_partitions(new_session.range(1_000, numPartitions=splits))
        for splits in (1, 20, 500)
    ]
    assert actual == [spark.sparkContext.defaultParallelism, 20, 200]
