import itertools
import random
import zlib
from collections import Counter, defaultdict
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies

from storyatlas.llm import queries, sharding
from storyatlas.llm.min_cost_flow import (
    assign_blocks_to_shards,
    compute_byte_flows,
    min_cost_flow,
)
from storyatlas.llm.sharding import Layout, reshard
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows
from tests.support import data_folder


def make_layout(
    spark, folder, shards: list[list[str | None]], **extra_columns
) -> Layout:
    (folder := folder / "old shards [1]").mkdir()
    for shard, texts in enumerate(shards):
        columns = {
            "origin": pa.array([shard] * len(texts), pa.int32()),
            "text": pa.array(texts, pa.string()),
        }
        columns |= {name: [value] * len(texts) for name, value in extra_columns.items()}
        pq.write_table(pa.table(columns), folder / f"{shard}.parquet")
    return Layout.of_files(spark, str(folder))


def distinct_texts(count: int, prefix: str) -> list[str]:
    """Return distinct texts that each have a row size of 20 bytes."""
    return [f"{prefix}{i:011d}" for i in range(count)]


def shard_sizes(rows) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 8
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def assert_slots_have_no_gaps(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_finds_optimal_assignment(seed):
    rng, nodes = random.Random(seed), range(5)
    costs = [[rng.randrange(20) for _ in nodes] for _ in nodes]
    arcs = [(("from", a), ("to", b), 1, costs[a][b]) for a in nodes for b in nodes]
    terminal_arcs = [("source", ("from", n), 1, 0) for n in nodes] + [
        (("to", n), "sink", 1, 0) for n in nodes
    ]
    flow = min_cost_flow(arcs + terminal_arcs, "source", "sink")
    min_cost = min(
        sum(costs[a][b] for a, b in enumerate(order))
        for order in itertools.permutations(nodes)
    )
    assert sum(flow[tail, head] * cost for tail, head, _, cost in arcs) == min_cost
    assert all(flow[tail, head] == 1 for tail, head, _, _ in terminal_arcs)


@given(*[strategies.lists(strategies.integers(0, 100), min_size=1, max_size=8)] * 2)
def test_only_bytes_over_capacity_are_moved(sizes, capacities):
    if sum(sizes) > sum(capacities):
        with pytest.raises(ValueError):
            compute_byte_flows(dict(enumerate(sizes)), capacities)
        return
    retained_bytes, incoming_bytes = compute_byte_flows(
        dict(enumerate(sizes)), capacities
    )
    assert (
        sum(retained_bytes)
        == sum(map(min, sizes, capacities))
        == sum(sizes) - sum(incoming_bytes)
    )
    assert all(
        retained + incoming <= capacity
        for retained, incoming, capacity in zip(
            retained_bytes, incoming_bytes, capacities
        )
    )


@pytest.mark.parametrize("seed", range(30))
def test_block_assignment_is_close_to_brute_force_optimum(seed):
    rng = random.Random(seed)
    equal_sizes = seed % 2 == 0
    origins = rng.choices(range(4), [5, 1, 1, 2], k=8)
    sizes = [10 if equal_sizes else rng.randint(1, 10) for _ in origins]

    def compute_loads(shards) -> list[int]:
        return [
            sum(size for size, assigned in zip(sizes, shards) if assigned == shard)
            for shard in range(3)
        ]

    def count_moved_bytes(shards) -> int:
        return sum(
            size
            for size, origin, shard in zip(sizes, origins, shards)
            if origin != shard
        )

    capacities = compute_loads(rng.choices(range(3), k=len(origins)))
    min_moved = min(
        count_moved_bytes(plan)
        for plan in itertools.product(range(3), repeat=len(origins))
        if compute_loads(plan) == capacities
    )
    # Equal-sized blocks need no rounding. Otherwise, a load may differ from its capacity by less than one block.
    tolerance = 0 if equal_sizes else max(sizes)
    for granularity in (0, 20):
        plan = assign_blocks_to_shards(origins, sizes, capacities, granularity)
        assert all(
            abs(load - capacity) <= tolerance
            for load, capacity in zip(compute_loads(plan), capacities)
        )
        assert count_moved_bytes(plan) <= min_moved + 2 * tolerance


def test_reshard_minimizes_moved_bytes_and_reuses_unaffected_files(spark, tmp_path):
    old_layout = make_layout(
        spark,
        tmp_path,
        [
            distinct_texts(2_500, "a"),
            distinct_texts(1_000, "b"),
            distinct_texts(500, "c"),
        ],
    )
    new_layout, moved_bytes = reshard(spark, old_layout, 4, str(tmp_path / "new"))
    rows = new_layout.read(spark).collect()
    assert shard_sizes(rows) == [pytest.approx(20_000, rel=0.01)] * 4
    assert (
        moved_bytes
        == 20 * sum(row.shard != row.origin for row in rows)
        == pytest.approx(1_500 * 20, rel=0.01)
    )
    assert set(old_layout.files) & set(new_layout.files) == set(old_layout.files[1:])
    assert (
        len({row.text for row in rows})
        == len(rows)
        == old_layout.read(spark).count()
        == 4_000
    )
    assert_slots_have_no_gaps(rows)
    assert reshard(spark, new_layout, [21_000] * 4, str(tmp_path / "unused")) == (
        new_layout,
        0,
    )


def test_removed_shards_are_redistributed_across_uneven_capacities(
    spark, tmp_path, broadcast_limit
):
    broadcast_limit(0)
    old_layout = make_layout(
        spark, tmp_path, [distinct_texts(500, prefix) for prefix in "abcd"]
    )
    new_layout, moved_bytes = reshard(
        spark, old_layout, [28_000, 12_000], str(tmp_path / "new")
    )
    assert moved_bytes == 20_000
    assert shard_sizes(new_layout.read(spark).collect()) == pytest.approx(
        [28_000, 12_000], rel=0.01
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    shards = [
        distinct_texts(900, prefix) + distinct_texts(100, "z") + ["twelve bytes"] * 500
        for prefix in "abc"
    ]
    rows = (
        reshard(spark, make_layout(spark, tmp_path, shards), 6, str(tmp_path / "new"))
        .layout.read(spark)
        .collect()
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["twelve bytes"]
    assert shard_sizes(rows) == [pytest.approx(15_000, rel=0.01)] * 6


def test_unpackable_duplicate_groups_are_split_to_meet_capacities(spark, tmp_path):
    old_layout = make_layout(spark, tmp_path, [distinct_texts(3, "a") * 200])
    assert (
        shard_sizes(
            reshard(spark, old_layout, 2, str(tmp_path / "new"))
            .layout.read(spark)
            .collect()
        )
        == [6_000] * 2
    )


def test_only_the_unpackable_group_is_split(spark, tmp_path):
    texts = (
        distinct_texts(3, "a") * 200
        + distinct_texts(6, "b") * 10
        + distinct_texts(60, "c")
    )
    random.Random(0).shuffle(texts)
    old_layout = make_layout(spark, tmp_path, [texts[:400], texts[400:]])
    rows = (
        reshard(spark, old_layout, 2, str(tmp_path / "new"))
        .layout.read(spark)
        .collect()
    )
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert [text[0] for text, count in shard_counts.items() if count > 1] == ["a"]
    assert shard_sizes(rows) == [pytest.approx(7_200, rel=0.01)] * 2


def test_consecutive_long_texts_are_rewritten_in_size_bounded_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_BYTES_PER_RUN", 20_000)
    texts = [text * 100 for text in distinct_texts(100, "a")] + distinct_texts(
        2_000, "b"
    )
    new_layout = reshard(
        spark,
        make_layout(spark, tmp_path, [texts]),
        2,
        str(tmp_path / "new"),
        blocks_per_shard=16,
    ).layout
    runs = [
        pq.read_table(unquote(file.uri).removeprefix("file:"))["text"].to_pylist()
        for file in new_layout.files
    ]
    assert sorted(text for run in runs for text in run) == texts
    assert max(sum(len(text) + 8 for text in run) for run in runs) <= 20_000 + 1_208


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, tmp_path):
    colliding_columns = dict.fromkeys(
        ["shard", "slot", "row", "at", "size", "new_shard", "_metadata"], "old"
    )
    old_layout = make_layout(
        spark, tmp_path, [EDGE_CASE_TEXTS, [], EDGE_CASE_TEXTS], **colliding_columns
    )
    rows = (
        reshard(spark, old_layout, 24, str(tmp_path / "new"))
        .layout.read(spark)
        .collect()
    )
    assert Counter(row.text for row in rows) == Counter(EDGE_CASE_TEXTS * 2)
    assert {(row.row, row.size, row.new_shard, row["_metadata"]) for row in rows} == {
        ("old",) * 4
    }
    assert_slots_have_no_gaps(rows)


def test_handles_empty_corpus(spark, tmp_path):
    new_layout, moved_bytes = reshard(
        spark, make_layout(spark, tmp_path, [[]]), 3, str(tmp_path / "new")
    )
    assert (
        new_layout.read(spark).select("text", "shard", "slot").collect(),
        moved_bytes,
    ) == ([], 0)


def test_equal_shards_query_distributes_all_documents_evenly(spark):
    rows = queries.equal_shards(spark, data_folder("sf0.01")).collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_table_rows("documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(24)]
    assert max(sizes) <= 1.02 * min(sizes)
    assert_slots_have_no_gaps(rows)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    assert sorted(
        queries.equal_shards(other_session, data_folder("sf0.01")).collect()
    ) == sorted(rows)
