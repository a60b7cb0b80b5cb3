"""Tests for the prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, size, split

from storyatlas.llm.prefix_trie import PrefixTrie
from storyatlas.llm.trie_bands import Bands
from storyatlas.llm.trie_shards import STEP_BYTES, Skeleton
from tests.llm.brute_force import build_trie_nodes
from tests.support import make_df, rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_STATS_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def random_conversations(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    messages = [
        ("user", "hi"),
        ("user", "héllo 😀"),
        ("assistant", "hi"),
        ("use", "rhi"),
    ]
    ids = rng.sample(range(-500, 500), count)
    return {
        conv_id: rng.choices(messages, [6, 2, 1, 1], k=rng.randrange(7))
        for conv_id in ids
    }


def make_turns(spark, conversations: dict):
    rows = [
        (conv_id, 3 * i, *message)
        for conv_id, turns in conversations.items()
        for i, message in enumerate(turns)
    ]
    return make_df(spark, TURNS_SCHEMA, rows)


def build_trie(spark, conversations: dict, **options) -> PrefixTrie:
    ids = make_df(spark, "conv_id bigint", [(conv_id,) for conv_id in conversations])
    return PrefixTrie.build(make_turns(spark, conversations), ids, **options)


def nodes_of(trie: PrefixTrie) -> list[tuple]:
    endings_by_node = defaultdict(list)
    for conv_id, depth, ending_ids in rows_of(trie.endings):
        endings_by_node[conv_id, depth] += ending_ids
    nodes = rows_of(trie.nodes, *NODE_STATS_COLUMNS, "n_ends")
    assert all(node[-1] == len(endings_by_node[node[:2]]) for node in nodes)
    return [(*node[:-1], endings_by_node[node[:2]]) for node in nodes]


def test_small_trie_matches_hand_computed_nodes(spark):
    hello = ("user", "Hello")
    sure = ("assistant", "Sure")
    refusal = ("assistant", "No")
    assert nodes_of(
        build_trie(
            spark,
            {
                7: [hello, sure],
                3: [hello, sure],
                5: [hello, refusal],
                9: [hello],
                8: [],
            },
        )
    ) == [
        (3, 0, None, 5, 1, 2, 3 * 5 + 4, [8]),
        (3, 1, 3, 4, 2, 2, 3 * 5 + 4, [9]),
        (3, 2, 3, 2, 0, 1, 4, [3, 7]),
        (5, 2, 3, 1, 0, 1, 0, [5]),
    ]


@pytest.mark.parametrize("shards, count", [(1, 200), (7, 200), (40, 400), (30, 25)])
def test_nodes_match_brute_force_for_any_shard_count(spark, shards, count):
    conversations = random_conversations(shards, count)
    assert nodes_of(
        build_trie(spark, conversations, shards=shards)
    ) == build_trie_nodes(conversations)


@pytest.mark.parametrize(
    "band_turns, shards, count", [(1, 9, 300), (2, 1, 40), (3, 12, 300)]
)
def test_nodes_match_brute_force_for_any_band_depth(spark, band_turns, shards, count):
    conversations = random_conversations(band_turns, count)
    assert nodes_of(
        build_trie(spark, conversations, shards=shards, band_turns=band_turns)
    ) == build_trie_nodes(conversations)


def test_skewed_conversation_is_split_even_if_its_rows_are_duplicates(spark):
    entry = "named_struct('turn', 0, 'step', unhex(md5('again')), 'size', 5L) AS entry"
    bands = Bands.of(
        spark.range(9_000).selectExpr("IF(id % 3 = 0, -1, id) AS conv_id", entry), 100
    )
    assert bands.whole.count() == 6_000
    assert rows_of(
        bands.cut.selectExpr("conv_id", "band", "size(sizes) AS steps", "goes_on")
    ) == [(-1, band, (band > 0) + 100 * (band < 30), band < 29) for band in range(31)]
    assert bands.cut.select("path").distinct().count() == 31


def test_nodes_match_brute_force_when_splitters_exceed_broadcast_limit(
    spark, broadcast_limit
):
    broadcast_limit(1_000)
    conversations = random_conversations(5, 200)
    assert nodes_of(build_trie(spark, conversations, shards=50)) == build_trie_nodes(
        conversations
    )


def test_heavily_duplicated_conversation_is_spread_across_shards(spark):
    conversations = {
        n: [("system", "Be brief"), ("user", "same" if n % 2 else str(n))]
        for n in range(4_000)
    }
    trie = build_trie(spark, conversations, shards=16)
    assert nodes_of(trie) == build_trie_nodes(conversations)
    assert trie.endings.agg(F.max(size("ends"))).first()[0] < 500


def test_skeleton_assigns_one_id_per_shared_prefix():
    a, b, c = (letter * STEP_BYTES for letter in (b"a", b"b", b"c"))
    skeleton = Skeleton.of([(b, 1), (a + c, 2), (a + b, 4), (a + b, 3), (b"", 5)])
    assert [node_ids.tolist() for node_ids in skeleton.joints] == [
        [0],
        [0, 1, 2],
        [0, 1, 2],
        [0, 1, 3],
        [0, 4],
    ]


def test_conversations_can_be_reconstructed_from_nodes(spark):
    conversations = random_conversations(9, 100)
    trie = build_trie(spark, conversations, shards=5)
    nodes = {
        (row.conv_id, row.depth): row
        for row in trie.with_texts(make_turns(spark, conversations)).collect()
    }

    def reconstruct(conv_id: int, depth: int) -> list:
        node = nodes[conv_id, depth]
        return (
            [*reconstruct(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    assert {
        conv_id: reconstruct(*node)
        for *node, ends in trie.endings.collect()
        for conv_id in ends
    } == conversations


def test_savings_support_custom_size_expression(spark):
    turns = make_turns(
        spark, {n: [("user", "one two three"), ("user", "x")] for n in range(3)}
    )
    trie = PrefixTrie.build(turns, size=nullif(size(split("text", " ")), lit(1)))
    assert rows_of(trie.nodes, "depth", "saved_tokens") == [(0, 6), (1, 6), (2, 0)]


def test_handles_very_long_conversations(spark):
    turns = spark.range(60_000).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    nodes = PrefixTrie.build(turns, shards=3).nodes
    assert nodes.count() == 20_001
    assert nodes.filter(
        "n_convs != 3 OR n_leaves != 1 OR saved_tokens != 10 * least(20001 - depth, 20000)"
    ).isEmpty()


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 4, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "user", "twice")] * 2
    turns = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {name: lit(1) for name in ("depth", "step", "entry", "path")}
    )
    prefix = [("", ""), ("user", long_text)]
    assert nodes_of(PrefixTrie.build(turns)) == build_trie_nodes(
        {1: prefix, 2: prefix, 3: [("user", "twice")] * 2}
    )
    assert nodes_of(PrefixTrie.build(turns.filter("conv_id > 9"))) == []


def test_turn_number_ties_are_broken_consistently_across_conversations(spark):
    tied_rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abc", "cba", "bca"])
        for text in texts
    ]
    nodes = PrefixTrie.build(make_df(spark, TURNS_SCHEMA, tied_rows)).nodes
    assert rows_of(nodes, "depth", "n_convs") == [(depth, 3) for depth in range(4)]
