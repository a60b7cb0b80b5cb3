"""Utilities for mitigating data skew caused by hot keys or very large files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from storyatlas.execution import (
    get_broadcast_limit,
    materialize,
    row_bytes,
    prevent_broadcast,
)

_HOT_KEY_MIN_ROWS = 1_000
_MAX_HOT_KEYS = 10_000
_MAX_SKEW_RATIO = 2


def skew_join(
    df: DataFrame,
    hot_lookup: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    partitioned_by: str | None = None,
) -> DataFrame:
    """Inner join to a lookup table with unique keys, without shuffling rows that match its ``hot_lookup`` subset.

    ``hot_lookup`` is broadcast, so the caller must bound its size. ``df`` is scanned twice. If it is
    ``partitioned_by`` a column, the shuffled rows are repartitioned by that column to preserve the partitioning.
    """
    shuffle_joined = df.join(broadcast(hot_lookup), join_keys, "left_anti").join(
        prevent_broadcast(lookup), join_keys
    )
    if partitioned_by:
        shuffle_joined = shuffle_joined.repartition(partitioned_by)
    return df.join(broadcast(hot_lookup), join_keys).unionByName(shuffle_joined)


def select_hot_keys(stats: DataFrame, size_column: str) -> DataFrame:
    """Return the top rows by ``size_column`` that qualify as hot keys, capped by count and the broadcast limit."""
    sort_order = [desc(size_column), xxhash64(*stats.columns)]
    candidates = (
        stats.filter(col(size_column) >= _HOT_KEY_MIN_ROWS)
        .orderBy(*sort_order)
        .limit(_MAX_HOT_KEYS)
    )
    cumulative_window = Window.partitionBy(isnull(size_column)).orderBy(*sort_order)
    with_cumulative_bytes = candidates.withColumn(
        "bytes_so_far", F.sum(row_bytes()).over(cumulative_window)
    )
    return with_cumulative_bytes.filter(
        col("bytes_so_far") <= get_broadcast_limit(stats.sparkSession)
    ).drop("bytes_so_far")


def build_hot_key_filter(
    stats: DataFrame, key: str, size_column: str, row_size: Column, byte_budget: int
) -> tuple[Column, bool]:
    """Return a predicate for the top rows by ``size_column`` that fit in ``byte_budget``, and whether all rows fit.

    Rows are bucketed by the logarithm of their size and a hash of their key, so only the byte totals of
    a few thousand buckets are collected to the driver.
    """
    bucket = expr(
        f"bigint(4 * log2({size_column} + 1)) * 16 + pmod(xxhash64({key}), 16)"
    )
    for bucket_id, bucket_bytes in sorted(
        stats.groupBy(bucket).agg(F.sum(row_size)).collect(), reverse=True
    ):
        byte_budget -= bucket_bytes
        if byte_budget < 0:
            return bucket > bucket_id, False
    return lit(True), True


def with_group_stats(
    df: DataFrame, stats: DataFrame, join_keys: list[str], size_column: str
) -> DataFrame:
    """Join each row to its group's statistics, where ``size_column`` holds the group's row count.

    The largest groups use a broadcast join. Each remaining group holds only a small fraction of the rows.
    """
    stats = materialize(stats)
    return skew_join(df, select_hot_keys(stats, size_column), stats, join_keys)


def materialize_balanced(
    df: DataFrame,
    *key_columns: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Materialize rows that are expensive to process into balanced, reasonably sized partitions.

    Repartitions by ``key_columns``, which must form a unique key, only if the partition sizes are skewed.
    """
    df = store(df)
    partition_sizes = df.groupBy(spark_partition_id()).count()
    max_rows, total_rows, num_nonempty = (
        n or 0
        for n in partition_sizes.selectExpr(
            "max(count)", "sum(count)", "count(*)"
        ).first()
    )
    num_partitions = max(
        min(num_nonempty, total_rows // _HOT_KEY_MIN_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if max_rows > max(_MAX_SKEW_RATIO * total_rows / num_partitions, _HOT_KEY_MIN_ROWS):
        return store(df.repartition(num_partitions, *key_columns))
    return (
        df.coalesce(num_partitions)
        if total_rows < num_nonempty * _HOT_KEY_MIN_ROWS
        else df
    )
