"""Prefix trie over conversations, used to measure the savings from storing or encoding each shared prefix once.

Turns are hashed map-side, so no text is shuffled. The sorted conversations are range-partitioned into shards by
sampled splitters, and the trie of those splitters (the skeleton) is broadcast. One task sorts each shard and fully
computes every node outside the skeleton. For skeleton nodes it emits partial aggregates, which are then summed.
This avoids one iteration per depth, and a first turn shared by all conversations does not become a hot key. Very
long conversations do not cause skew either, as they are split into bands (see :mod:`~storyatlas.llm.trie_bands`).
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    length,
    lit,
    ntile,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from storyatlas.execution import (
    get_broadcast_limit,
    materialize,
    get_shuffle_partitions,
    prevent_broadcast,
)
from storyatlas.llm.batches import sanitize_utf8
from storyatlas.llm.trie_bands import BAND_KEYS, Bands
from storyatlas.llm.trie_shards import (
    PART_COLUMNS,
    STEP_BYTES,
    SUM_COLUMNS,
    Skeleton,
    Splitter,
)

NODE_KEY_COLUMNS = ["conv_id", "depth"]
TURNS_PER_BAND = 256

_CELLS_PER_SHARD = 1_000_000
_SAMPLES_PER_SHARD = 16
_SAMPLE_HASH_RANGE = 2**52
# Upper bound on the size of one splitter turn or id, in the skeleton or in the broadcast table of its nodes.
_SKELETON_ENTRY_BYTES = 64


@dataclass(frozen=True)
class PrefixTrie:
    """Trie of conversation prefixes. Each node is keyed by its ``depth`` and the smallest ``conv_id`` sharing it.

    Attributes:
        nodes: One row per node. ``step`` is the digest of its last turn, and ``parent_conv_id`` is null for the
            root. ``n_convs`` counts the conversations sharing the prefix, ``n_ends`` those that end there, and
            ``n_children`` the child nodes. ``n_leaves`` and ``saved_tokens`` are subtree totals, where each node
            saves the size of its last turn for all but one of its conversations.
        endings: ``conv_id, depth, ends``, listing the conversations that end at each node in ascending order.
            Long lists are split across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        size: Column | None = None,
        shards: int | None = None,
        band_turns: int = TURNS_PER_BAND,
    ) -> "PrefixTrie":
        """Build the trie from ``conv_id, turn, role, text`` rows. Turns are equal if both role and text match.

        Args:
            conversations: The ``conv_id`` of conversations to include even if they have no turns.
            size: Token count of a turn, which must be the same for equal turns. Null is treated as 0. Defaults to
                the text length in code points.
            shards: Number of shards. Does not affect the result. By default it is derived from the input size.
            band_turns: Maximum turns per intermediate row, at 24 bytes each. Does not affect the result.

        A null role or text is treated as empty, and a null ``turn`` sorts first. Rows with the same ``turn`` are all
        kept, including duplicates, and are ordered by digest. Rows with a null ``conv_id`` are dropped. Empty input
        produces no nodes, not even a root. Other columns are ignored regardless of their names. There is no limit
        on text length or on the number of turns per conversation.
        """
        if band_turns < 1:
            raise ValueError("A band needs at least one turn.")
        size = length(sanitize_utf8("text")) if size is None else size
        bands = Bands.of(_entries(turns, conversations, size), band_turns)
        if bands.cut is None:
            return cls(
                *(df.drop("band") for df in _build_trie_tables(bands.whole, shards))
            )

        unadjusted_nodes, _ = _build_trie_tables(bands.cut.filter("band > 0"), shards)
        adjusted_paths = bands.book(unadjusted_nodes.filter("depth = 1"))
        first_band_tables = _build_trie_tables(
            bands.whole.unionByName(adjusted_paths.filter("band = 0")), shards
        )
        global_depth = col("band") * band_turns + col("depth") - 1
        later_band_tables = _build_trie_tables(
            adjusted_paths.filter("band > 0"), shards
        )
        rebased_tables = (
            df.filter("depth > 1").withColumn("depth", global_depth)
            for df in later_band_tables
        )
        return cls(
            *(
                df.unionByName(rest).drop("band")
                for df, rest in zip(first_band_tables, rebased_tables)
            )
        )

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Add the ``role`` and ``text`` of each node's last turn (null for the root). Each prefix appears once."""
        texts = turns.select(
            "conv_id",
            _turn_digest(),
            sanitize_utf8("role").alias("role"),
            sanitize_utf8("text").alias("text"),
        )
        return self.nodes.join(
            prevent_broadcast(texts.dropDuplicates(["conv_id", "step"])),
            ["conv_id", "step"],
            "left",
        )


def _turn_digest() -> Column:
    """Hash a turn's role and text. The role is length-prefixed to keep the boundary between them unambiguous."""
    role = sanitize_utf8("role")
    digest = sha2(concat_ws(":", octet_length(role), role, sanitize_utf8("text")), 256)
    return unhex(substring(digest, 1, 2 * STEP_BYTES)).alias("step")


def _entries(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Return ``conv_id`` and an ``entry`` (number, digest, size) per turn, plus a null entry per given conversation."""
    entry = struct(
        "turn", _turn_digest(), coalesce(size.cast("bigint"), lit(0)).alias("size")
    )
    entries = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    return entries.filter("conv_id IS NOT NULL").withColumn(
        "conv_id", col("conv_id").cast("bigint")
    )


def _build_trie_tables(
    paths: DataFrame, shards: int | None
) -> tuple[DataFrame, DataFrame]:
    """Build the nodes and endings tables for the given paths, each including the node's ``band``."""
    paths = materialize(paths)
    shard_nodes = materialize(
        _shard_nodes(paths, Skeleton.of(_choose_splitters(paths, shards)))
    )
    skeleton_nodes = materialize(
        shard_nodes.filter("joint IS NOT NULL")
        .groupBy("joint", "parent_joint", "band", "depth", "step")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
    )
    id_lookup = broadcast(
        skeleton_nodes.selectExpr("joint AS named_joint", "conv_id AS name")
    )
    nodes = (
        shard_nodes.filter("joint IS NULL")
        .unionByName(skeleton_nodes, allowMissingColumns=True)
        .join(id_lookup, expr("parent_joint = named_joint"), "left")
        .select(
            *NODE_KEY_COLUMNS,
            coalesce("name", "parent_conv_id").alias("parent_conv_id"),
            *SUM_COLUMNS,
            "step",
            "band",
        )
    )
    endings = shard_nodes.filter("n_ends > 0").join(
        id_lookup, expr("joint = named_joint"), "left"
    )
    return nodes, endings.select(
        coalesce("name", "conv_id").alias("conv_id"), "depth", "ends", "band"
    )


def _choose_splitters(paths: DataFrame, shards: int | None) -> list[Splitter]:
    """Choose the conversations that range-partition the sorted paths into shards with similar turn counts.

    A single task sorts a sample of 16 paths per shard. If the splitters exceed the broadcast limit, the longest are
    dropped, which makes some shards larger but does not affect the result.
    """
    spark = paths.sparkSession
    weight = F.size("sizes") + 1
    total_cells = paths.agg(F.sum(weight)).first()[0] or 1
    shards = shards or max(
        get_shuffle_partitions(spark), total_cells // _CELLS_PER_SHARD
    )
    uniform_hash = (
        pmod(xxhash64(*BAND_KEYS), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    running_entries = F.sum(length("path") / STEP_BYTES + F.size("ids")).over(
        Window.orderBy(length("path"), "path")
    )
    splitters = (
        paths.filter(
            uniform_hash < weight * (_SAMPLES_PER_SHARD * shards / total_cells)
        )
        .withColumn("shard", ntile(shards).over(Window.orderBy("path", "conv_id")))
        .filter(col("shard") < shards)
        .groupBy("shard")
        .agg(F.max(struct("path", "conv_id")).alias("last"))
        .groupBy(col("last.path").alias("path"))
        .agg(collect_list("last.conv_id").alias("ids"))
        .withColumn("bytes", running_entries * _SKELETON_ENTRY_BYTES)
        .filter(col("bytes") <= get_broadcast_limit(spark))
    )
    return [
        (path, conv_id)
        for path, ids in splitters.select("path", "ids").collect()
        for conv_id in ids
    ]


def _shard_nodes(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Repartition the paths by shard and compute the trie nodes of each shard."""
    # Broadcasts do not ship code, so broadcast the raw fields to avoid needing the class installed on executors.
    skeleton_broadcast = paths.sparkSession.sparkContext.broadcast(
        (skeleton.splitters, skeleton.joints)
    )

    def assign_shards(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return Skeleton(*skeleton_broadcast.value).shards_of(path, conv_id)

    def build_nodes(key: tuple, rows: pa.Table) -> pa.Table:
        return Skeleton(*skeleton_broadcast.value).nodes_of(key[0].as_py(), rows)

    return (
        paths.withColumn("shard", arrow_udf(assign_shards, "int")("path", "conv_id"))
        .repartitionById(len(skeleton.splitters) + 1, "shard")
        .groupBy("shard")
        .applyInArrow(build_nodes, PART_COLUMNS)
    )
