"""Spark execution helpers: shared scratch space, checkpointing and size-checked broadcasts."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit

BROADCAST_LIMIT_KEY = "spark.storyatlas.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storyatlas-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/storyatlas-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage, so that the result is reused and survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def with_session_conf(frame: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Bind ``frame`` to a cloned session with config overrides, leaving jobs in other threads unaffected.

    DataFrames derived from the result are also planned in the cloned session.
    """
    jvm_session = frame.sparkSession._jsparkSession.cloneSession()
    for key, value in overrides.items():
        jvm_session.conf().set(key, value)
    return _bind_to_session(frame, jvm_session)


def _bind_to_session(frame: DataFrame, jvm_session: Any) -> DataFrame:
    spark = frame.sparkSession
    plan = frame._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(jvm_session, plan), spark
    )


def materialize_by(frame: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``frame`` partitioned and sorted by ``key``, so later joins on that key need not shuffle or sort it."""
    # A checkpoint preserves its partitioning only if it was planned with adaptive query execution (AQE) disabled.
    partitioned_df = with_session_conf(
        frame.repartition(key).sortWithinPartitions(key), {AQE_ENABLED_KEY: "false"}
    )
    return _bind_to_session(
        materialize(partitioned_df), frame.sparkSession._jsparkSession
    )


def materialize_columns(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in a scratch directory, so that downstream reads scan only the data they need."""
    path = new_scratch_dir(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(frame: DataFrame) -> int:
    """Choose a partition count for a shuffle Spark cannot coalesce: the session setting, or fewer for few input splits."""
    shuffle_partitions = get_shuffle_partitions(frame.sparkSession)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        shuffle_partitions
        if shuffle_partitions <= parallelism
        else min(
            shuffle_partitions, max(parallelism, frame.select().rdd.getNumPartitions())
        )
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def row_bytes() -> Column:
    """Estimate a row's size in bytes as the length of its string representation plus a fixed overhead."""
    return expr("octet_length(string(struct(*))) + 32L")


def total_bytes() -> Column:
    """Return an aggregate expression that estimates a table's size in bytes."""
    return coalesce(F.sum(row_bytes()), lit(0))


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and hint a broadcast join if it is within the limit, else a sort-merge join."""
    size_bytes = frame.agg(total_bytes()).first()[0]
    return (
        broadcast(frame)
        if size_bytes <= get_broadcast_limit(frame.sparkSession)
        else prevent_broadcast(frame)
    )


def prevent_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, so a size estimate never triggers a broadcast."""
    return frame.hint("merge")


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
