"""Skew-resistant joins from a large table to a lookup table of any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from storyatlas.execution import (
    get_broadcast_limit,
    materialize,
    total_bytes,
    prevent_broadcast,
)

# Salt buckets are hash-partitioned and may collide, so keep each much smaller than an average partition.
_SALT_BUCKETS_PER_PARTITION = 4
# Target number of keys per 64-bit bitmap row (subject to the broadcast limit), and the row's size in bytes.
_KEYS_PER_BITMAP_ROW = 4
_BITMAP_ROW_BYTES = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if it was measured as ``small``, and a salted join otherwise."""

    table: DataFrame
    small: bool

    @classmethod
    def measured(cls, lookup_df: DataFrame) -> "Lookup":
        """Materialize a table and check whether it fits within the broadcast limit."""
        lookup_df = materialize(lookup_df)
        return cls(
            lookup_df,
            lookup_df.agg(total_bytes()).first()[0]
            <= get_broadcast_limit(lookup_df.sparkSession),
        )

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        condition: str = "true",
        **join_keys: str,
    ) -> DataFrame:
        """Join ``df`` to the lookup table, adding the table's non-key columns.

        Each keyword maps a key column of the lookup table to a SQL expression over ``df`` of the same type.
        ``condition`` may reference columns from both sides. ``how`` must be ``inner`` or a left join type.
        """
        key_aliases = {key: f"lookup_{key}" for key in join_keys}
        lookup_df = self.table.withColumnsRenamed(key_aliases)
        join_condition = " AND ".join(
            [
                *(f"{key_aliases[key]} = {expr}" for key, expr in join_keys.items()),
                f"({condition})",
            ]
        )
        if self.small:
            return df.join(broadcast(lookup_df), F.expr(join_condition), how).drop(
                *key_aliases.values()
            )
        salted_df, replicated_df = _salt_skewed_keys(
            df, list(join_keys.values()), lookup_df, list(key_aliases.values())
        )
        joined_df = salted_df.join(
            prevent_broadcast(replicated_df),
            F.expr(f"row_salt = lookup_salt AND {join_condition}"),
            how,
        )
        return joined_df.drop("row_salt", "lookup_salt", *key_aliases.values())


def _salt_skewed_keys(
    df: DataFrame, key_exprs: list[str], lookup_df: DataFrame, lookup_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each hot key into evenly sized salt buckets and replicate its lookup rows for every bucket.

    A key is hot if it needs more than one bucket. The partition count therefore bounds the number of hot keys at
    any table size, so their hashes can be broadcast. Salts are materialized to keep task retries deterministic.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    df = materialize(df.withColumn("row_salt", xxhash64(monotonically_increasing_id())))
    rows_per_bucket = df.count() // num_buckets + 1
    row_hash, lookup_hash = (
        xxhash64(*map(F.expr, keys)) for keys in (key_exprs, lookup_keys)
    )
    bucket_counts_df = df.groupBy(row_hash.alias("common_key")).agg(
        ceil(count("*") / rows_per_bucket).alias("key_pieces")
    )
    hot_keys_df = broadcast(materialize(bucket_counts_df.filter("key_pieces > 1")))
    salted_df = df.join(hot_keys_df, row_hash == col("common_key"), "left").withColumn(
        "row_salt", F.expr("pmod(row_salt, coalesce(key_pieces, 1))")
    )
    replicated_df = lookup_df.join(
        hot_keys_df, lookup_hash == col("common_key"), "left"
    ).withColumn(
        "lookup_salt", F.expr("explode(sequence(0L, coalesce(key_pieces, 1) - 1))")
    )
    return salted_df.drop("common_key", "key_pieces"), replicated_df.drop(
        "common_key", "key_pieces"
    )


def sparse_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join to a table of any size, using a Bloom filter so that most unmatched rows skip the shuffle.

    ``join_key`` must have the same type on both sides. Each key in ``right_df`` sets one bit in a size-limited
    broadcast bitmap, so a row whose bit is unset has no match. ``left_df`` is scanned twice.
    """
    right_df = materialize(right_df)
    num_bitmap_rows = (
        min(
            right_df.count() // _KEYS_PER_BITMAP_ROW,
            get_broadcast_limit(left_df.sparkSession) // _BITMAP_ROW_BYTES,
        )
        or 1
    )
    bitmap_row = F.expr(f"pmod(shiftright(xxhash64({join_key}), 6), {num_bitmap_rows})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({join_key}) & 63))")
    bitmap_df = materialize(
        right_df.groupBy(bitmap_row.alias("mark_row")).agg(
            bit_or(bit_mask).alias("marks")
        )
    )
    with_bitmap_df = left_df.join(
        broadcast(bitmap_df), bitmap_row == col("mark_row"), "left"
    )
    may_match = coalesce("marks", lit(0)).bitwiseAND(bit_mask) != 0
    joined_df = (
        with_bitmap_df.filter(may_match)
        .select(*left_df.columns)
        .join(prevent_broadcast(right_df), join_key, "left")
    )
    return (
        with_bitmap_df.filter(~may_match)
        .select(*left_df.columns)
        .unionByName(joined_df, allowMissingColumns=True)
    )
