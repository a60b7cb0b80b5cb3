"""Reshard a corpus to a new shard count or new shard sizes while moving as few bytes as possible.

Spark aggregates the rows into a bounded number of blocks per shard, a minimum-cost flow assigns the
blocks to shards, and Spark rewrites the files that lose rows. All other files are reused, and no
existing file is modified or deleted.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from storyatlas.execution import broadcast_if_small, materialize, prevent_broadcast
from storyatlas.llm.min_cost_flow import assign_blocks_to_shards
from storyatlas.operators.skew import with_group_stats
from storyatlas.sources.filesystem import escape_glob

ROW_OVERHEAD_BYTES = 8

_BYTES_PER_RUN = 64 * 1024 * 1024
_MAX_ROWS_PER_RUN = 100_000


class ShardFile(NamedTuple):
    """A Parquet file belonging to one shard. ``uri`` is the file path as reported by Spark."""

    shard: int
    uri: str
    rows: int


@dataclass(frozen=True)
class Layout:
    """File manifest of a sharded corpus. Each shard is the concatenation of its files in list order."""

    schema: StructType
    files: list[ShardFile]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> Self:
        """Create a layout with one shard per non-empty file of a Parquet table, numbered in file name order."""
        df = spark.read.option("recursiveFileLookup", True).parquet(escape_glob(path))
        return cls(
            df.schema,
            [
                ShardFile(shard, *file)
                for shard, file in enumerate(_count_rows_by_file(df))
            ],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows with their ``shard`` and ``slot``, a contiguous 0-based index per shard. Needs no sort."""
        rows = _scan_files(spark, self.schema, self.files).withColumn(
            "slot", expr("first_slot + at")
        )
        data_columns = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        return rows.select(
            *(col("row")[name].alias(name) for name in data_columns), "shard", "slot"
        )


class ReshardResult(NamedTuple):
    """The new layout and the total size of the rows that changed shard."""

    layout: Layout
    moved_bytes: int


def row_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus a fixed per-row overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: int | Sequence[int],
    output: str,
    text: str = "text",
    blocks_per_shard: int = 256,
) -> ReshardResult:
    """Reshard a corpus to the given byte capacities or, given an integer, into that many equally sized shards.

    New files are written to ``output``, which must not exist. A shard may deviate from its target size by about one
    block, or by one row if that is larger. Duplicate texts are colocated in one shard, so readers of different shards
    do not overlap; a duplicate group is split only if it overflows its shard. Null and empty texts are grouped like
    any other value. Duplicate rows are preserved, as is every column regardless of its name, and an empty corpus
    stays empty. Shards and slots are deterministic for the same input files, regardless of parallelism.
    """
    if (capacities if isinstance(capacities, int) else len(capacities)) < 1:
        raise ValueError("There must be at least one shard.")
    if not layout.files:
        return ReshardResult(layout, 0)
    text_col = col("row")[text]
    rows = materialize(
        _scan_files(spark, layout.schema, layout.files).select(
            "file_no",
            "at",
            col("shard").alias("old_shard"),
            row_size(text_col).alias("size"),
            xxhash64(text_col).alias("group"),
        )
    )
    total_bytes, row_count = rows.agg(F.sum("size"), count("*")).first()
    if isinstance(capacities, int):
        capacities = [-(-total_bytes // capacities)] * capacities
    assignments = materialize(
        _assign_shards(
            rows, capacities, total_bytes // (len(capacities) * blocks_per_shard) + 1
        )
    )
    moved_bytes = dict(
        assignments.filter("shard != old_shard")
        .groupBy("file_no")
        .agg(F.sum("size"))
        .collect()
    )
    unchanged_files = [
        file for file_no, file in enumerate(layout.files) if file_no not in moved_bytes
    ]
    runs_per_shard = (
        max(total_bytes // _BYTES_PER_RUN, row_count // _MAX_ROWS_PER_RUN)
        // len(capacities)
        + 1
    )
    new_files = (
        _rewrite_files(layout, assignments, set(moved_bytes), runs_per_shard, output)
        if moved_bytes
        else []
    )
    files = sorted(unchanged_files + new_files, key=lambda file: file.shard)
    return ReshardResult(Layout(layout.schema, files), sum(moved_bytes.values()))


def _count_rows_by_file(table: DataFrame) -> list[tuple[str, int]]:
    return sorted(
        map(
            tuple,
            table.groupBy(table.metadataColumn("_metadata")["file_path"])
            .count()
            .collect(),
        )
    )


def _scan_files(
    spark: SparkSession,
    schema: StructType,
    files: list[ShardFile],
    only: set[int] | None = None,
) -> DataFrame:
    """Read the files as ``row, at, file_no, shard, first_slot``, optionally limited to the file numbers in ``only``."""
    manifest, next_slot = [], defaultdict(int)
    for file_no, file in enumerate(files):
        if only is None or file_no in only:
            manifest.append(
                {
                    "uri": file.uri,
                    "file_no": file_no,
                    "shard": file.shard,
                    "first_slot": next_slot[file.shard],
                }
            )
        next_slot[file.shard] += file.rows
    manifest_schema = pa.schema(
        {
            "uri": pa.string(),
            "file_no": pa.int32(),
            "shard": pa.int32(),
            "first_slot": pa.int64(),
        }
    )
    df = spark.read.schema(schema).parquet(
        *(escape_glob(unquote(file["uri"])) for file in manifest)
    )
    metadata = df.metadataColumn("_metadata")
    rows = df.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("at"),
    )
    return rows.join(
        broadcast_if_small(
            spark.createDataFrame(pa.Table.from_pylist(manifest, manifest_schema))
        ),
        "uri",
    )


def _assign_shards(
    rows: DataFrame, capacities: Sequence[int], block_bytes: int
) -> DataFrame:
    """Add each row's new ``shard``, and a ``strays`` flag for rows outside the regular blocks of their old shard.

    Duplicate texts move as a group, whose ``home`` is the old shard holding most of them. A group too large for any
    shard moves row by row. If ``heavy`` groups together overflow a shard, the smallest are split and the assignment
    is recomputed.
    """
    home_expr = f"min_by(old_shard, struct(old_shard >= {len(capacities)}, -bytes, xxhash64(group, old_shard))) AS home"
    group_stats = (
        rows.groupBy("group", "old_shard")
        .agg(F.sum("size").alias("bytes"), count("*").alias("copies"))
        .groupBy("group")
        .agg(
            expr(home_expr),
            F.sum("bytes").alias("bytes"),
            F.sum("copies").alias("copies"),
        )
    )
    rows_with_stats = with_group_stats(rows, group_stats, ["group"], "copies")
    block_keys = ["home", "heavy", "part"]
    block_counts = rows.groupBy(col("old_shard").alias("home")).agg(
        expr(f"sum(size) DIV {block_bytes} + 1 AS parts")
    )
    block_counts = broadcast_if_small(materialize(block_counts))
    granularity = 2 * block_bytes
    split_groups: list[int] = []
    while True:
        keep_together = (col("bytes") <= max(capacities)) & ~col("group").isin(
            split_groups
        )
        block_rows = materialize(
            _assign_blocks(
                rows_with_stats.withColumn("whole", keep_together),
                block_counts,
                block_bytes,
            )
        )
        blocks = block_rows.groupBy(block_keys).agg(
            F.sum("size").alias("bytes"), F.max("size").alias("largest_row")
        )
        blocks = blocks.toArrow().sort_by([(name, "ascending") for name in block_keys])
        shards = assign_blocks_to_shards(
            blocks["home"].to_pylist(),
            blocks["bytes"].to_pylist(),
            capacities,
            granularity,
        )
        if not (
            overflow_groups := _groups_to_split(
                blocks, np.array(shards), capacities, granularity
            )
        ):
            break
        split_groups += overflow_groups
    block_shards = blocks.select(block_keys).append_column(
        "shard", pa.array(shards, pa.int32())
    )
    assignments = block_rows.join(
        broadcast_if_small(rows.sparkSession.createDataFrame(block_shards)), block_keys
    )
    return assignments.withColumn("strays", expr("heavy OR home != old_shard")).drop(
        *block_keys
    )


def _groups_to_split(
    blocks: pa.Table, shards: np.ndarray, capacities: Sequence[int], granularity: int
) -> list[int]:
    """Select ``heavy`` groups to split, smallest first.

    A group is selected if its shard's remaining overflow exceeds both ``granularity`` and the group's largest row.
    """
    block_sizes = blocks["bytes"].to_numpy()
    max_row_sizes = blocks["largest_row"].to_numpy()
    overflow = np.bincount(shards, block_sizes, len(capacities)) - capacities
    group_ids = []
    for block in sorted(
        np.flatnonzero(blocks["heavy"].to_numpy() & (block_sizes > max_row_sizes)),
        key=block_sizes.__getitem__,
    ):
        if overflow[shards[block]] > max(granularity, max_row_sizes[block]):
            overflow[shards[block]] -= block_sizes[block]
            group_ids.append(blocks["part"][block].as_py())
    return group_ids


def _assign_blocks(
    rows_with_stats: DataFrame, block_counts: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each row to a block, keyed by ``home, heavy, part``.

    The unit of movement is a group marked ``whole``, or a single row of a split group. A unit larger than a block
    is ``heavy`` and gets its own block. Other units are hash-partitioned across the blocks of their home shard.
    """
    units = rows_with_stats.selectExpr(
        "file_no",
        "at",
        "old_shard",
        "size",
        "IF(whole, home, old_shard) AS home",
        f"IF(whole, bytes, size) > {block_bytes} AS heavy",
        "IF(whole, group, xxhash64(file_no, at)) AS mover",
    )
    part_expr = expr("IF(heavy, mover, pmod(mover, parts))")
    return (
        units.join(block_counts, "home")
        .withColumn("part", part_expr)
        .drop("mover", "parts")
    )


def _with_address_ranges(df: DataFrame) -> DataFrame:
    """Add each row's global ``address`` and ``stretch``, the start address of its fixed-size row range."""
    address = "shiftleft(bigint(file_no), 32) + at"
    return df.selectExpr(
        "*", f"{address} AS address", f"{address} - at % {_MAX_ROWS_PER_RUN} AS stretch"
    )


def _run_starts(assignments: DataFrame) -> DataFrame:
    """Split each row range (``stretch``) into runs of bounded byte size and return their start addresses."""
    byte_offset = "sum(size) OVER (PARTITION BY stretch ORDER BY at) - size"
    return (
        _with_address_ranges(assignments)
        .selectExpr(
            "stretch", "address", f"({byte_offset}) DIV {_BYTES_PER_RUN} AS run_no"
        )
        .groupBy("stretch", "run_no")
        .agg(F.min("address").alias("start"))
        .groupBy("stretch")
        .agg(collect_list("start").alias("starts"))
    )


def _rewrite_files(
    layout: Layout,
    assignments: DataFrame,
    affected_files: set[int],
    shuffle_buckets: int,
    output: str,
) -> list[ShardFile]:
    """Rewrite the rows of the affected files, partitioned by new shard and piece number.

    Shard assignments are joined to long runs of consecutive rows. A run's blocks map to only a few shards, so it is
    written without another shuffle, as one piece per shard. Only rows flagged ``strays``, mostly those being
    colocated with their duplicates, are shuffled again.
    """
    spark = assignments.sparkSession
    run_starts = broadcast_if_small(materialize(_run_starts(assignments)))

    def with_run_id(df: DataFrame) -> DataFrame:
        run_id = expr("array_max(filter(starts, start -> start <= address))")
        return (
            _with_address_ranges(df)
            .join(run_starts, "stretch")
            .withColumn("run", run_id)
        )

    run_assignments = expr(
        "sort_array(collect_list(struct(at, shard, strays))) AS places"
    )
    prefix = "new"
    while any(name.lower().startswith(prefix) for name in layout.schema.names):
        prefix += "_"
    partition_cols = [f"{prefix}_shard", f"{prefix}_piece"]
    rows = (
        with_run_id(_scan_files(spark, layout.schema, layout.files, affected_files))
        .join(
            prevent_broadcast(
                with_run_id(assignments).groupBy("run").agg(run_assignments)
            ),
            "run",
        )
        .selectExpr(
            "row",
            "run",
            f"inline(array(places[int(address - run)])) AS (at, {partition_cols[0]}, strays)",
        )
        .withColumn(
            partition_cols[1],
            expr(f"IF(strays, -1 - pmod(xxhash64(run), {shuffle_buckets}), run)"),
        )
    )
    partitioned_rows = rows.filter("NOT strays").union(
        rows.filter("strays").repartition(*partition_cols)
    )
    sorted_rows = partitioned_rows.sortWithinPartitions(
        *partition_cols, "run", "at"
    ).select("row.*", *partition_cols)
    sorted_rows.write.partitionBy(partition_cols).parquet(output, compression="zstd")
    output_df = (
        spark.read.schema(layout.schema)
        .option("recursiveFileLookup", True)
        .parquet(escape_glob(output))
    )
    files = [
        (_parse_partition_values(uri), uri, row_count)
        for uri, row_count in _count_rows_by_file(output_df)
    ]
    return [
        ShardFile(shard, uri, row_count) for (shard, _), uri, row_count in sorted(files)
    ]


def _parse_partition_values(uri: str) -> list[int]:
    return [int(segment.rpartition("=")[2]) for segment in uri.split("/")[-3:-1]]
