"""Split conversations into bounded-size rows, so the trie can handle heavily skewed conversation lengths.

A long conversation is split by depth into bands. Each band after the first starts its path with a hash of all
preceding turns, so these bands form a separate trie whose depth-1 nodes are the split points. The subtree
statistics of a split point are attributed to its member with the smallest id. That conversation passes through
every ancestor node, so the ancestors' statistics remain plain sums over their members.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lag,
    lit,
    lpad,
    monotonically_increasing_id,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from storyatlas.execution import materialize, prevent_broadcast
from storyatlas.llm.trie_shards import DESCENDANT_COLUMNS
from storyatlas.operators.numbering import with_row_index
from storyatlas.operators.skew import select_hot_keys, with_group_stats

BAND_KEYS = ["conv_id", "band"]


@dataclass(frozen=True)
class Bands:
    """Rows keyed by ``conv_id, band``, with concatenated turn digests in ``path`` and turn sizes in ``sizes``.

    ``goes_on`` is true if more turns follow the band. ``DESCENDANT_COLUMNS`` are 0 until :meth:`book` populates them.

    Attributes:
        whole: conversations shorter than one band, each stored as band 0.
        cut: the bands of all other conversations, or ``None`` if there are none.
    """

    whole: DataFrame
    cut: DataFrame | None

    @classmethod
    def of(cls, entries: DataFrame, band_size: int) -> "Bands":
        """Group ``conv_id, entry`` rows into bands of up to ``band_size`` turns.

        Entries must sort in turn order. A null entry does not count as a turn.
        """
        entries = materialize(entries)
        turn_counts = entries.groupBy("conv_id").agg(count("entry").alias("n_turns"))
        long_convs = materialize(turn_counts.filter(col("n_turns") >= band_size))
        unsplit = entries.withColumns(
            {"band": lit(0).cast("bigint"), "goes_on": lit(False)}
        )
        if long_convs.isEmpty():
            return cls(_aggregate_band_entries(unsplit), None)
        for excluded in (
            broadcast(select_hot_keys(long_convs, "n_turns")),
            prevent_broadcast(long_convs),
        ):
            unsplit = unsplit.join(excluded, "conv_id", "left_anti")
        return cls(
            _aggregate_band_entries(unsplit),
            _with_prefix_hashes(
                _aggregate_band_entries(
                    _split_into_bands(entries, long_convs, band_size)
                )
            ),
        )

    def book(self, split_points: DataFrame) -> DataFrame:
        """Return the ``cut`` bands with descendant totals rolled up from the per-band stats in ``split_points``."""
        bottom_up = Window.partitionBy("conv_id").orderBy(desc("band"))
        deeper_bands = bottom_up.rowsBetween(Window.unboundedPreceding, -1)
        # A split point is already counted as one leaf in the preceding band.
        stats = (
            lag("n_children").over(bottom_up),
            F.sum(col("n_leaves") - 1).over(deeper_bands),
            F.sum("saved_tokens").over(deeper_bands),
        )
        stat_cols = (
            coalesce(stat, lit(0)).alias(name)
            for name, stat in zip(DESCENDANT_COLUMNS, stats)
        )
        totals = (
            self.cut.select(BAND_KEYS)
            .join(prevent_broadcast(split_points), BAND_KEYS, "left")
            .select(*BAND_KEYS, *stat_cols)
        )
        return materialize(
            self.cut.drop(*DESCENDANT_COLUMNS).join(
                prevent_broadcast(totals), BAND_KEYS
            )
        )


def _aggregate_band_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*BAND_KEYS, "goes_on")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .selectExpr(
            "* EXCEPT (entries)",
            "unhex(array_join(transform(entries, entry -> hex(entry.step)), '')) AS path",
            "entries.size AS sizes",
            *(f"0L AS {name}" for name in DESCENDANT_COLUMNS),
        )
    )


def _split_into_bands(
    entries: DataFrame, long_convs: DataFrame, band_size: int
) -> DataFrame:
    """Assign the turns of long conversations to bands, numbering them in sorted ranges spread across tasks.

    A conversation that ends exactly on a band boundary gets an empty last band, as it also belongs to that split point.
    """
    long_entries = with_group_stats(
        entries.filter("entry IS NOT NULL"), long_convs, ["conv_id"], "n_turns"
    )
    keyed = long_entries.select(
        struct("conv_id", "entry", monotonically_increasing_id().alias("copy")).alias(
            "key"
        )
    )
    indexed = with_row_index(materialize(keyed), "key", "place").select(
        "key.conv_id", "key.entry", "place"
    )
    conv_stats = indexed.groupBy("conv_id").agg(
        F.min("place").alias("first"), count("*").alias("n_turns")
    )
    with_stats = with_group_stats(indexed, conv_stats, ["conv_id"], "n_turns")
    return (
        with_stats.selectExpr(
            "conv_id", "n_turns", f"(place - first) DIV {band_size} AS band", "entry"
        )
        .unionByName(
            long_convs.selectExpr("*", f"n_turns DIV {band_size} AS band"),
            allowMissingColumns=True,
        )
        .withColumn("goes_on", (col("band") + 1) * band_size < col("n_turns"))
    )


def _with_prefix_hashes(bands: DataFrame) -> DataFrame:
    """Prepend a zero-size step to each band after the first: a 128-bit hash of all earlier band numbers and paths."""
    bands = materialize(bands)
    preceding_bands = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def hex_hash64(seed: int) -> Column:
        return lpad(F.hex(bit_xor(col("hashes")[seed]).over(preceding_bands)), 16, "0")

    hashes = array(*(xxhash64(lit(seed), "band", "path") for seed in range(2))).alias(
        "hashes"
    )
    prefixes = bands.select(*BAND_KEYS, hashes).select(
        *BAND_KEYS, unhex(concat(hex_hash64(0), hex_hash64(1))).alias("opening")
    )
    updates = {
        "path": "IF(band > 0, concat(opening, path), path)",
        "sizes": "IF(band > 0, array(0L) || sizes, sizes)",
    }
    joined = bands.join(prevent_broadcast(prefixes), BAND_KEYS)
    return materialize(
        joined.withColumns({name: expr(sql) for name, sql in updates.items()}).drop(
            "opening"
        )
    )
