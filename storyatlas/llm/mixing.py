"""Interleave sources so that every contiguous range of the output matches the target proportions.

Each source's rows are randomly ordered and split into blocks, which :mod:`storyatlas.llm.pfair` assigns to slots.
Sources and weights stay in DataFrames, so any number of sources is supported, each with its own fairness bound.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from types import EllipsisType

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from storyatlas.execution import (
    broadcast_if_small,
    materialize,
    get_shuffle_partitions,
    prevent_broadcast,
)
from storyatlas.llm.pfair import assign_block_slots
from storyatlas.operators.lookup import Lookup

Source = str | None | EllipsisType
# A mapping of source to weight, or a ``source, weight`` DataFrame with integer weights. Weights are relative.
Weights = Mapping[Source, float] | DataFrame

# Catch-all weights key that treats all unlisted sources as a single source.
OTHER_SOURCES = ...

# Each source is scheduled in a lane, keyed by ":<source>" or by one of these reserved names.
_RESERVED_LANE_NAMES = {OTHER_SOURCES: "", None: "-"}
_DECIMAL_PRECISION = 38
_ROWS_PER_STRIPE = 100_000
_STRIPES_PER_PARTITION = 8
_STRIPES_PER_BAND = 64


@dataclass(frozen=True)
class MixConfig:
    """Configuration for splitting sources into blocks.

    Attributes:
        block_size: number of rows per block, or total ``size`` per block if that is set.
        size: row size column, such as a token count, that the weights apply to. Nulls and values below 1 count as 1.
        epochs: maximum number of times a row may be used.
        seed: determines the row order within each source, together with the ``key`` column.
        source: the column that the weights are keyed by.
    """

    block_size: int = 4
    size: str | None = None
    epochs: int = 1
    seed: int = 0
    key: str = "doc_id"
    source: str = "source"

    def __post_init__(self) -> None:
        if self.block_size < 1 or self.epochs < 1:
            raise ValueError(
                "The block size and the number of epochs must be at least 1."
            )


DEFAULT_CONFIG = MixConfig()


def schedule_mix(
    docs: DataFrame, weights: Weights, rules: MixConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each row once per epoch, adding ``weight, epoch, block, release, deadline, slot, position, in_mix``.

    ``weight`` is the source's share of the slots. The mix is the largest that matches the target proportions to
    the nearest row, and rows beyond a source's quota have ``in_mix`` set to false. When size is measured in rows,
    positions are contiguous until a source reaches its quota.

    The null source and ``OTHER_SOURCES`` may have a weight. Sources without a positive weight are dropped, and
    the weight of an empty source is redistributed among the rest. Rows with duplicate or null keys get distinct,
    adjacent positions. Texts may be null or of any length, and empty input yields empty output.
    Other columns are preserved, unless replaced by a new one of the same name. They are shuffled twice, so
    pass only keys and sources, and use :func:`mix` to reorder full documents.
    """
    scheduled, _ = _assign_positions(docs, struct("*"), weights, rules)
    added_columns = scheduled.drop("row").columns
    return scheduled.select(
        *(col("row")[name].alias(name) for name in docs.drop(*added_columns).columns),
        *added_columns,
    )


def mix(
    docs: DataFrame, weights: Weights, rules: MixConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows that :func:`schedule_mix` includes in the mix, in mix order, with only their original columns.

    Written files preserve that order by part number and within each file. The schedule is built from keys and sizes
    only. Texts are shuffled once to their target partition, and once before that if the positions are too large to
    broadcast. If keys are not unique, rows are joined on a hash of all columns, and identical rows are deduplicated
    before the join, which restores them.
    """
    row = struct("*")
    key = struct(col(rules.key).alias("key"))
    has_duplicate_keys = not docs.groupBy(key).count().filter("count > 1").isEmpty()
    join_key = (
        sha2(concat(to_json(row), row.cast("string")), 256)
        if has_duplicate_keys
        else key
    )
    scheduled, mix_length = _assign_positions(docs, join_key, weights, rules)
    positions = broadcast_if_small(
        materialize(
            scheduled.filter("in_mix").selectExpr("row AS identity", "position")
        )
    )
    rows = docs.select(row.alias("row"), join_key.alias("identity"))
    mixed = (rows.dropDuplicates(["identity"]) if has_duplicate_keys else rows).join(
        positions, "identity"
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    # Positions are uniformly distributed, so the range boundaries are known without a global sort's sampling pass.
    partition_id = expr(
        f"int(least(position DIV {mix_length // num_partitions + 1}, {num_partitions - 1}))"
    )
    return (
        mixed.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("position")
        .select("row.*")
    )


def with_positions(docs: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to a mix read back from Parquet, since Spark does not guarantee read order.

    The position is null if the rows were not read from Parquet files.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        rows = docs.select(
            struct("*").alias("row"),
            metadata.file_path.alias("file"),
            metadata.row_index.alias("at"),
        )
    except AnalysisException:
        return docs.withColumn("position", lit(None).cast("bigint"))
    file_window = Window.partitionBy(isnull("file")).orderBy(length("file"), "file")
    file_offsets = (
        rows.groupBy("file")
        .count()
        .withColumn("before", F.sum("count").over(file_window) - col("count"))
    )
    row_with_position = col("row").withField("position", col("before") + col("at"))
    return (
        rows.join(broadcast_if_small(materialize(file_offsets)), "file")
        .select(row_with_position.alias("row"))
        .select("row.*")
    )


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, source: str = "source"
) -> DataFrame:
    """Return ``source, weight`` rows that downweight large sources without oversampling any source.

    A source's weight equals its row count, up to the row-weighted geometric mean of the source sizes. Above that,
    it grows only as the row count raised to ``exponent``. The null source is treated like any other.
    """
    counts = materialize(
        docs.groupBy(col(source).cast("string").alias("source")).count()
    )
    geometric_mean = (
        counts.selectExpr("exp(sum(count * ln(count)) / sum(count))").first()[0] or 1
    )
    weight_expr = f"least(count, bigint(round({geometric_mean}D * pow(count / {geometric_mean}D, {exponent}D))))"
    return counts.selectExpr("source", f"{weight_expr} AS weight")


def compute_slot_shares(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Return the slots per period for each source with a positive weight. Weights are treated as exact decimals."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight > 0
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    return {
        name: int(weight / total * period) for name, weight in exact_weights.items()
    }


def _lane_name(source: Source) -> str:
    return _RESERVED_LANE_NAMES.get(source, f":{source}")


def _lane_column(source: str, weights: Weights) -> Column:
    source_lane = coalesce(
        concat(lit(":"), col(source).cast("string")), lit(_lane_name(None))
    )
    if isinstance(weights, DataFrame) or OTHER_SOURCES not in weights:
        return source_lane
    return when(source_lane.isin(*map(_lane_name, weights)), source_lane).otherwise(
        _lane_name(OTHER_SOURCES)
    )


def _build_shares_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Build a ``lane, share`` DataFrame for the sources with a positive weight."""
    if not isinstance(weights, DataFrame):
        shares = [
            {"lane": _lane_name(name), "share": Decimal(share)}
            for name, share in compute_slot_shares(weights).items()
        ]
        schema = pa.schema(
            {"lane": pa.string(), "share": pa.decimal128(_DECIMAL_PRECISION)}
        )
        return spark.createDataFrame(pa.Table.from_pylist(shares, schema))
    if not isinstance(weights.schema["weight"].dataType, IntegralType):
        raise ValueError(
            "The weights in a table must be whole numbers. Scale them up and round them."
        )
    share = F.sum(col("weight").cast(f"decimal({_DECIMAL_PRECISION})")).alias("share")
    return (
        weights.filter("weight > 0")
        .groupBy(_lane_column("source", weights).alias("lane"))
        .agg(share)
    )


def _assign_positions(
    docs: DataFrame, payload: Column, weights: Weights, rules: MixConfig
) -> tuple[DataFrame, int]:
    """Return the schedule for all rows of weighted sources, with ``payload`` as ``row``, and the length of the mix."""
    rows = docs.select(
        payload.alias("row"),
        _lane_column(rules.source, weights).alias("lane"),
        shiftrightunsigned(xxhash64(lit(rules.seed), rules.key), 1).alias("draw"),
        greatest(rules.size or lit(1), lit(1)).cast("bigint").alias("size"),
    )
    source_stats = Lookup.measured(
        rows.groupBy("lane")
        .agg(count("*").alias("rows"), F.sum("size").alias("total"))
        .join(prevent_broadcast(_build_shares_df(docs.sparkSession, weights)), "lane")
        .withColumn(
            "blocks", expr(f"(total * {rules.epochs} - 1) DIV {rules.block_size} + 1")
        )
    )
    bottleneck_exprs = [
        f"min(struct(total / double(share), total, share)).{name}"
        for name in ("total", "share")
    ]
    agg_exprs = [
        "sum(share)",
        "sum(rows)",
        "sum(blocks)",
        *bottleneck_exprs,
        "max(blocks / double(share))",
    ]
    *aggregates, max_periods = (
        value or 1 for value in source_stats.table.selectExpr(*agg_exprs).first()
    )
    period, num_rows, num_blocks, bottleneck_total, bottleneck_share = map(
        int, aggregates
    )
    if (
        max_periods * period * rules.block_size >= 2**62
        or 4 * period * num_blocks * rules.block_size >= 10**_DECIMAL_PRECISION
    ):
        raise ValueError(
            "A weight is so small, or has so many digits, that the positions of the rows would overflow."
        )
    bottleneck_capacity = bottleneck_total * rules.epochs
    scheduled = (
        _with_start_offsets(source_stats.join(rows, lane="lane"), num_rows)
        .withColumn("epoch", explode(sequence(lit(0), lit(rules.epochs - 1))))
        .withColumn("start", expr("epoch * total + start"))
        .withColumn("block", expr(f"start DIV {rules.block_size}"))
        .join(
            prevent_broadcast(
                assign_block_slots(source_stats.table, period, num_blocks)
            ),
            ["lane", "block"],
        )
        .selectExpr(
            "row",
            f"share / {period}D AS weight",
            "epoch",
            "block",
            "release",
            "deadline",
            "slot",
            f"slot * {rules.block_size} + start % {rules.block_size} AS position",
            # The source's quota is share * bottleneck_capacity / bottleneck_share, rounded half-even to whole rows.
            f"(2 * start + 1) * {bottleneck_share}BD < share * {2 * bottleneck_capacity}BD + start % 2 AS in_mix",
        )
    )
    return scheduled, bottleneck_capacity * period // bottleneck_share


def _with_start_offsets(rows: DataFrame, num_rows: int) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of row sizes within each source, ordered by ``draw``.

    Each source is range-partitioned on ``draw`` into stripes, whose number scales with its ``rows`` count. Sums run
    over rows within a stripe, stripes within a band, and only bands within a source, so no source becomes a hot key.
    """

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    rows_per_stripe = min(
        _ROWS_PER_STRIPE,
        num_rows // (_STRIPES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
        + 1,
    )
    stripe = expr(
        f"shiftright(draw, 63 - int(ceil(log2(rows DIV {rows_per_stripe} + 1))))"
    )
    striped = rows.withColumn("stripe", stripe)
    stripe_keys = ["lane", "stripe"]
    stripe_totals = striped.groupBy(
        *stripe_keys, expr(f"stripe DIV {_STRIPES_PER_BAND} AS band")
    ).agg(F.sum("size").alias("size"))
    bands = stripe_totals.groupBy("lane", "band").agg(F.sum("size").alias("size"))
    bands = bands.withColumn(
        "base", sum_preceding_sizes(Window.partitionBy("lane").orderBy("band"))
    ).drop("size")
    offset_in_band = sum_preceding_sizes(
        Window.partitionBy("lane", "band").orderBy("stripe")
    )
    stripe_offsets = stripe_totals.join(
        prevent_broadcast(bands), ["lane", "band"]
    ).select(*stripe_keys, (col("base") + offset_in_band).alias("base"))
    # Break ties between duplicate keys by row content, so the order is deterministic across task retries.
    stripe_window = Window.partitionBy(stripe_keys).orderBy(
        "draw", xxhash64(col("row").cast("string"))
    )
    rows_with_offsets = striped.join(
        broadcast_if_small(materialize(stripe_offsets)), stripe_keys
    )
    return rows_with_offsets.withColumn(
        "start", col("base") + sum_preceding_sizes(stripe_window)
    )
