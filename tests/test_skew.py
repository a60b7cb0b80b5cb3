import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from storyatlas.operators.lookup import Lookup
from storyatlas.operators.skew import (
    select_hot_keys,
    materialize_balanced,
    with_group_stats,
)
from tests.support import assert_same_table


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_group_stats_join_avoids_partition_skew_on_hot_key(spark):
    df = spark.range(9000, numPartitions=6).selectExpr(
        "id", "IF(id % 10 > 0, -1, id % 70) AS key"
    )
    stats = df.groupBy("key").count()
    joined = with_group_stats(df, stats, ["key"], "count")
    assert_same_table(joined.toArrow(), df.join(stats, "key").toArrow())
    assert max_partition_rows(joined) <= 1500


def test_repartitions_only_skewed_input(spark):
    balanced = spark.range(9000, numPartitions=3)
    assert materialize_balanced(balanced, "id").collect() == balanced.collect()
    repartitioned = materialize_balanced(spark.range(9000, numPartitions=1), "id")
    assert repartitioned.count() == 9000 and max_partition_rows(repartitioned) < 4000


def test_hot_key_broadcast_respects_byte_limit(spark, broadcast_limit):
    stats = spark.range(10).selectExpr(
        "id AS key", "5000 + id AS count", "repeat('x', 1000) AS wide"
    )
    broadcast_limit(3_500)
    assert sorted(row.key for row in select_hot_keys(stats, "count").collect()) == [
        7,
        8,
        9,
    ]
    assert with_group_stats(stats.select("key"), stats, ["key"], "count").count() == 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = spark.range(3_000).selectExpr(
        "id % 2 AS side", "IF(id % 3 > 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(90).selectExpr("nullif(id % 30, 7) AS key", "id AS value")
    expected = df.join(
        lookup_df.toDF("other", "value"), expr("key = other AND value > 40 * side"), how
    ).drop("other")
    for small in (True, False):
        joined = Lookup(lookup_df, small).join(df, how, "value > 40 * side", key="key")
        assert_same_table(joined.toArrow(), expected.toArrow())
    assert (
        Lookup(lookup_df, small=False).join(df.limit(0), how, key="key").collect() == []
    )


def test_large_lookup_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(16_000).selectExpr("IF(id % 4 > 0, 0, id) AS key")
    joined = Lookup(session.range(16_000), small=False).join(df, id="key")
    assert joined.count() == 16_000 and max_partition_rows(joined) < 3_000
