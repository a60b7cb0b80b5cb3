"""Bucketed, sorted Parquet directories that can be joined without a shuffle.

Spark stores bucketing metadata in its catalog. A directory is registered as an external table only while it is
being written or opened, so no catalog entry is left behind and any later session can reopen it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storyatlas.execution import (
    with_session_conf,
    new_scratch_dir,
    get_shuffle_partitions,
    prevent_broadcast,
)

_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class BucketSpec:
    """A bucket layout: rows are hashed by ``keys`` into ``count`` buckets, and sorted by ``keys`` and ``then_by``."""

    count: int
    keys: tuple[str, ...]
    then_by: tuple[str, ...] = ()

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Data already partitioned this way is not shuffled."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet to a new directory. The catalog rejects paths containing glob metacharacters."""
        writer = (
            self.deal(df)
            .write.bucketBy(self.count, *self.keys)
            .sortBy(*self.keys, *self.then_by)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a directory that was written with this bucket layout."""
        bucket_cols = ", ".join(self.keys)
        sort_cols = ", ".join([*self.keys, *self.then_by])
        bucket_clause = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.count} BUCKETS"
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION ?",
                [path],
            )
            return spark.table(table_name)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the shared scratch directory. Downstream reads benefit from column pruning."""
        path = new_scratch_dir(df.sparkSession)
        self.write(df, path)
        return self.read(df.sparkSession, path, df.schema.toNullable().toDDL())

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join two DataFrames bucket by bucket on all bucket and sort columns. The result keeps the bucket layout."""
        joined = self.deal(left).join(
            prevent_broadcast(self.deal(right)), [*self.keys, *self.then_by], how
        )
        # By default, Spark reshuffles inputs that are partitioned by only a subset of the join keys,
        # or that have fewer partitions than the session's shuffle partition count.
        settings = {_ALL_KEYS_SETTING: "false"} if self.then_by else {}
        if self.count < get_shuffle_partitions(left.sparkSession):
            settings["spark.sql.shuffle.partitions"] = str(self.count)
        return with_session_conf(joined, settings) if settings else joined


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames remain usable."""
    table_name = f"storyatlas_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
