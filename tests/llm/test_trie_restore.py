"""Tests for restoring conversations from a prefix trie. All chat turns are synthetic."""

import pytest
from pyspark.sql.functions import lit

from storyatlas.llm import trie_restore
from storyatlas.llm.prefix_trie import PrefixTrie
from storyatlas.llm.trie_restore import restore_turns
from tests.llm.test_prefix_trie import (
    TURNS_SCHEMA,
    random_conversations,
    build_trie,
    make_turns,
)
from tests.support import make_df, rows_of


def assert_round_trip(spark, conversations: dict) -> None:
    trie = build_trie(spark, conversations, shards=5)
    restored_df = restore_turns(
        trie.with_texts(make_turns(spark, conversations)), trie.endings
    )
    expected = [
        (conv_id, i, *message)
        for conv_id, turns in conversations.items()
        for i, message in enumerate(turns)
    ]
    assert rows_of(restored_df) == sorted(expected)


@pytest.mark.parametrize("limit", [10**8, 0])
def test_conversations_round_trip_with_and_without_broadcasts(
    spark, broadcast_limit, limit
):
    broadcast_limit(limit)
    assert_round_trip(spark, random_conversations(9, 300))


def test_branch_chain_needs_a_logarithmic_number_of_joins(spark, monkeypatch):
    calls, materialize = [], trie_restore.materialize
    monkeypatch.setattr(
        trie_restore,
        "materialize",
        lambda chains: calls.append(chains) or materialize(chains),
    )
    assert_round_trip(
        spark,
        {
            length: [("user", f"turn {i}") for i in range(length)]
            for length in range(1, 33)
        },
    )
    assert len(calls) == 1 + 5


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    long_text = "é" * 1_000_000
    colliding_columns = dict.fromkeys(
        ("branch", "chain", "member", "top", "turn"), lit("x")
    )
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (1, 7, "user", long_text),
            (1, None, None, None),
            *[(-3, 0, "user", "twice")] * 2,
        ],
    )
    trie = PrefixTrie.build(turns)
    nodes = trie.with_texts(turns).withColumns(colliding_columns)
    endings = trie.endings.withColumns(colliding_columns)
    expected = [
        (-3, 0, "user", "twice"),
        (-3, 1, "user", "twice"),
        (1, 0, "", ""),
        (1, 1, "user", long_text),
    ]
    assert rows_of(restore_turns(nodes, endings)) == expected
    assert restore_turns(nodes.limit(0), endings.limit(0)).collect() == []
