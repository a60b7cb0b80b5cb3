import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import expr, lit

from storyatlas.llm import mixing, pfair, queries
from storyatlas.llm.mixing import MixConfig
from tests.llm.brute_force import pfair_schedule
from tests.llm.support import read_table_rows
from tests.support import data_folder, make_df, capture_query_plans, rows_of

SCHEMA = "doc_id bigint, source string"
WEIGHTS = {"web": 0.5, "books": 0.3, "code": 0.15, None: 0.05}


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter({"web": 2_000, "books": 301, "code": 400, None: 90, "junk": 9})
    return make_df(spark, SCHEMA, enumerate(sources.elements()))


def max_lag(sources: list, weights: dict) -> float:
    counts, largest_lag = Counter(), 0
    for length, source in enumerate(sources, 1):
        counts[source] += 1
        largest_lag = max(
            largest_lag,
            *(abs(counts[name] - weight * length) for name, weight in weights.items()),
        )
    return largest_lag


@given(strategies.lists(strategies.integers(1, 60), min_size=1, max_size=12))
def test_source_lag_is_always_below_one_block(shares):
    expected = sorted(pfair_schedule(shares, shares), key=lambda block: block[3])
    period = sum(shares)
    actual = pfair.earliest_deadline_first(
        np.array([block[2] for block in expected])
    ).tolist()
    assert actual == [block[4] for block in expected]
    slots = [
        [slot for slot, block in zip(actual, expected) if block[0] == source]
        for source in range(len(shares))
    ]
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    for share, source_slots in zip(shares, slots):
        assert all(
            abs(sum(slot < time for slot in source_slots) * period - share * time)
            < period
            for time in range(period + 1)
        )


def test_weights_convert_to_exact_slot_shares():
    assert mixing.compute_slot_shares(WEIGHTS | {"off": 0}) == {
        None: 1,
        "books": 6,
        "code": 3,
        "web": 10,
    }
    shares = mixing.compute_slot_shares({"a": 2**0.5, "b": 1, "c": 1e-9})
    assert shares == {"a": 14_142_135_623_730_951, "b": 10**16, "c": 10**7}
    with pytest.raises(ValueError):
        mixing.compute_slot_shares({"a": -1})


def test_mix_follows_weights_until_a_source_is_exhausted(docs):
    scheduled = sorted(
        mixing.schedule_mix(docs, WEIGHTS).collect(), key=lambda row: row.position
    )
    assert len({row.doc_id for row in scheduled}) == len(scheduled) == 2_791
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    mixed = [row for row in scheduled if row.in_mix]
    assert Counter(row.source for row in mixed) == {
        name: round(weight * 301 / 0.3) for name, weight in WEIGHTS.items()
    }
    first_exhausted_at = min(
        max(row.position for row in mixed if row.source == name) for name in WEIGHTS
    )
    assert [row.position for row in mixed[:first_exhausted_at]] == list(
        range(first_exhausted_at)
    )
    assert max_lag([row.source for row in mixed], WEIGHTS) < 4


def test_lag_is_below_one_block_in_long_mix_with_rare_source(spark):
    sources = Counter({"web": 40_009, "books": 12_003, "code": 8_001, "rare": 2})
    weights = {name: row_count / sources.total() for name, row_count in sources.items()}
    docs = make_df(spark, SCHEMA, enumerate(sources.elements()))
    scheduled = (
        mixing.schedule_mix(docs, sources, MixConfig(block_size=1))
        .toArrow()
        .sort_by("slot")
        .to_pydict()
    )
    assert max_lag(scheduled["source"], weights) < 1
    assert scheduled["slot"] == list(range(sources.total())) and all(
        scheduled["in_mix"]
    )
    assert dict(zip(scheduled["source"], scheduled["weight"])) == weights


@pytest.mark.parametrize("runs_out", [False, True])
@pytest.mark.parametrize("sources, windows", [(30, 7), (120, 25)])
def test_windowed_schedule_matches_single_pass(
    spark, monkeypatch, sources, windows, runs_out
):
    rng = random.Random(sources)
    shares = [
        rng.randint(1, rng.choice([1, 3, 3, 10, 10, 200])) for _ in range(sources)
    ]
    counts = [rng.randint(1, 2 * share) for share in shares] if runs_out else shares
    monkeypatch.setattr(pfair, "_BLOCKS_PER_WINDOW", sum(counts) // windows)
    lanes = [f"{source:03d}" for source in range(sources)]
    lanes_df = make_df(
        spark, "lane string, share bigint, blocks bigint", zip(lanes, shares, counts)
    )
    expected = [
        (lanes[source], *fields) for source, *fields in pfair_schedule(shares, counts)
    ]
    assert (
        rows_of(pfair.assign_block_slots(lanes_df, sum(shares), sum(counts)))
        == expected
    )


def test_lag_is_below_one_block_with_twelve_thousand_sources(spark, broadcast_limit):
    broadcast_limit(100_000)
    sources = Counter({f"host {i}": 1 + i % 5 for i in range(12_000)} | {"hot": 18_000})
    docs = make_df(spark, SCHEMA, enumerate(sources.elements()))
    total = sources.total()
    weights = make_df(spark, "source string, weight int", sources.items())
    scheduled = rows_of(
        mixing.schedule_mix(docs, weights, MixConfig(block_size=1)),
        "slot",
        "source",
        "weight",
    )
    seen = Counter()
    assert [slot for slot, _, _ in scheduled] == list(range(total))
    for slot, source, weight in scheduled:
        # A source is furthest behind just before one of its slots, and furthest ahead just after.
        assert sources[source] * slot < (seen[source] + 1) * total and seen[
            source
        ] * total < sources[source] * (slot + 1)
        assert weight == sources[source] / total
        seen[source] += 1


@pytest.mark.parametrize("limit, shuffles", [(10**6, 1), (0, 2)])
def test_mix_follows_schedule_order_with_at_most_two_shuffles(
    spark, broadcast_limit, limit, shuffles
):
    docs = spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
    weights = mixing.compute_tempered_weights(docs)
    mixed = []
    expected = [
        row[1:]
        for row in rows_of(
            mixing.schedule_mix(docs, weights).filter("in_mix"),
            "position",
            *docs.columns,
        )
    ]
    broadcast_limit(limit)
    plans = capture_query_plans(
        spark, lambda: mixed.extend(mixing.mix(docs, weights).collect())
    )
    assert mixed == expected
    (text_plan,) = [
        plan for plan in plans if any("text#" in details for _, details in plan)
    ]
    assert (
        sum(kind == "Exchange" and "row#" in details for kind, details in text_plan)
        == shuffles
    )


def test_written_files_preserve_mix_order(docs, tmp_path):
    mixing.mix(docs, WEIGHTS, MixConfig(block_size=1, epochs=2)).write.parquet(
        str(tmp_path / "mix")
    )
    rows = [
        row
        for path in sorted((tmp_path / "mix").glob("*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert max_lag([row["source"] for row in rows], WEIGHTS) < 1
    assert set(
        Counter(row["doc_id"] for row in rows if row["source"] == "books").values()
    ) == {2}


def test_order_depends_on_seed_but_not_on_query_plan(docs, broadcast_limit):
    baseline = rows_of(mixing.schedule_mix(docs, WEIGHTS))
    assert rows_of(mixing.schedule_mix(docs, WEIGHTS, MixConfig(seed=1))) != baseline
    broadcast_limit(0)
    assert rows_of(mixing.schedule_mix(docs.repartition(7), WEIGHTS)) == baseline


def test_weights_can_apply_to_a_size_column(docs):
    sized_df = docs.withColumn("size", expr("IF(source = 'web', 2, 10)"))
    mixed_df = mixing.mix(
        sized_df, {"web": 1, "code": 1}, MixConfig(block_size=20, size="size")
    )
    assert rows_of(mixed_df.groupBy("source").sum("size")) == [
        ("code", 4_000),
        ("web", 4_000),
    ]


def test_tempering_downsamples_only_the_dominant_source(spark):
    sources = Counter({"web": 3_000, "books": 500, "code": 500, "one stray row": 1})
    docs = make_df(spark, SCHEMA, enumerate(sources.elements()))
    weights = mixing.compute_tempered_weights(docs)
    assert dict(weights.collect()) == dict(sources) | {"web": 2_396}
    for weight_spec in (
        weights,
        {"web": 2_396, "books": 500, mixing.OTHER_SOURCES: 501},
    ):
        assert Counter(
            row.source for row in mixing.mix(docs, weight_spec).collect()
        ) == dict(weights.collect())


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (1, None), (1, None), (2, None)]
    colliding_columns = ["row", "draw", "start", "name", "slot", "a.b"]
    docs = make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(colliding_columns, lit(7))
    )
    weights = mixing.compute_tempered_weights(docs).union(
        make_df(spark, "source string, weight int", [("absent", 5)])
    )
    mixed_df = mixing.mix(docs, weights)
    assert mixed_df.columns == docs.columns and Counter(mixed_df.collect()) == Counter(
        docs.collect()
    )
    scheduled_df = mixing.schedule_mix(docs, weights, MixConfig(block_size=1))
    assert rows_of(scheduled_df, "slot", "start") == [(slot, 7) for slot in range(6)]
    empty_df = make_df(spark, SCHEMA, [])
    assert (
        mixing.mix(empty_df, mixing.compute_tempered_weights(empty_df)).collect() == []
    )
    assert mixing.schedule_mix(empty_df, WEIGHTS).collect() == []


def test_source_mix_query_matches_brute_force(spark):
    scheduled = queries.source_mix(spark, data_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in scheduled) == sorted(
        row["doc_id"] for row in read_table_rows("documents")
    )
    assert len({row.position for row in scheduled}) == len(scheduled)
    names, sizes = zip(
        *sorted(Counter(row["source"] for row in read_table_rows("documents")).items())
    )
    typical_size = math.exp(sum(size * math.log(size) for size in sizes) / sum(sizes))
    shares = [min(size, round(math.sqrt(size * typical_size))) for size in sizes]
    expected = [
        (
            names[source],
            shares[source] / sum(shares),
            0,
            block,
            *times,
            slot,
            4 * slot + i % 4,
            i < shares[source],
        )
        for source, block, *times, slot in pfair_schedule(
            shares, [math.ceil(size / 4) for size in sizes]
        )
        for i in range(4 * block, min(4 * block + 4, sizes[source]))
    ]
    assert sorted(row[1:] for row in scheduled) == expected
