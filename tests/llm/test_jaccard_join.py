import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from storyatlas.llm import queries
from storyatlas.llm.chunk_join import ChunkJoin
from storyatlas.llm.jaccard_join import (
    JoinRules,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from storyatlas.llm.skipping_index import OrderedSet, SkippingIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    random_words,
)
from tests.support import assert_same_table, data_folder, make_df, rows_of

SMALL_CHUNK_OPTIONS = {
    "block_bytes": 5_000,
    "chunk_set_bits": 4,
    "chunk_shingle_bits": 9,
}


def brute_force(texts: list[str | None], rules: JoinRules = JoinRules()) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[pos : pos + rules.words])
            for pos in range(max(len(words) - rules.words + 1, bool(words)))
        }
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= rules.ratio * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    groups = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in groups:
                groups[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id], len(neighbors[doc_id]))
        for doc_id in range(len(texts))
    ]


def make_mutated_corpus(seed: int) -> list[str]:
    """Generate clusters of randomly edited texts. One cluster holds a third of the corpus, and many texts share a suffix."""
    rng = random.Random(seed)
    shared_suffix = random_words(rng, 25)
    large_cluster_base = random_words(rng, 70)
    texts = [
        random_words(rng, rng.choice([3, 8, 30, 200])) + shared_suffix * (n % 2)
        for n in range(40)
    ]

    def mutate(words: list[str]) -> list[str]:
        words = list(words)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(3), 50
            )
        return words

    for _ in range(260):
        texts.append(mutate(rng.choice(texts)))
    texts += [mutate(large_cluster_base) for _ in range(150)]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def to_ordered_sets(sets: list[set[int]]) -> list[OrderedSet]:
    counts = Counter(element for elements in sets for element in elements)
    shared = [
        sorted(
            (counts[element], element) for element in elements if counts[element] > 1
        )
        for elements in sets
    ]
    return [
        OrderedSet(len(elements), np.array([element for _, element in ranked]))
        for elements, ranked in zip(sets, shared)
    ]


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.sets(strategies.integers(1, 60), max_size=7), min_size=2, max_size=25
    ),
    strategies.integers(1, 30),
    strategies.sampled_from(
        [Fraction(1, 3), Fraction(7, 10), Fraction(4, 5), Fraction(1)]
    ),
)
def test_skipping_index_join_matches_brute_force(changes, size, threshold):
    sets = [set(range(size)) ^ change for change in changes]
    results = SkippingIndex(to_ordered_sets(sets)).join(
        to_ordered_sets(sets), threshold
    )
    for i, (left, actual) in enumerate(zip(sets, results, strict=True)):
        expected = {
            j
            for j, right in enumerate(sets)
            if len(left & right) >= threshold * len(left | right)
        }
        assert set(actual) - {i} == expected - {i}


def test_near_duplicate_matches_are_derived_without_probing():
    sets = to_ordered_sets([set(range(200)) - {missing} for missing in range(100)])
    index = SkippingIndex(sets)
    assert [len(matches) for matches in index.join(sets, Fraction(4, 5))] == [100] * 100
    assert (index.probed, index.derived) == (1, 99)


@pytest.mark.parametrize(
    "rules",
    [
        JoinRules(),
        JoinRules(**SMALL_CHUNK_OPTIONS),
        JoinRules(2, 0.55, **SMALL_CHUNK_OPTIONS),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, rules):
    texts = make_mutated_corpus(rules.words + rules.chunk_set_bits)
    assert rows_of(
        find_near_duplicate_groups(make_documents(spark, texts), rules)
    ) == brute_force(texts, rules)


def test_keeps_one_document_per_group(spark, broadcast_limit):
    broadcast_limit(0)
    texts = make_mutated_corpus(0)
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts), JoinRules(**SMALL_CHUNK_OPTIONS)
    )
    assert rows_of(deduplicated_df) == [
        (doc_id, texts[doc_id])
        for doc_id, _, group_id, _ in brute_force(texts)
        if doc_id == group_id
    ]
    assert "LeftAnti" in get_executed_plan(
        deduplicated_df
    ) and "Union" not in get_executed_plan(deduplicated_df)


def test_large_cluster_is_grouped_exactly_with_fewer_join_rows(spark, monkeypatch):
    rng = random.Random(7)
    texts = [random_words(rng, 100)]
    for _ in range(900):
        texts.append(list(texts[0]))
        for pos in rng.sample(range(100), rng.choice([1] * 30 + [2] * 30 + [3])):
            texts[-1][pos] = f"new{len(texts)}"
    texts = list(map(" ".join, texts))
    join_results = []
    original_join = ChunkJoin._join
    monkeypatch.setattr(
        ChunkJoin,
        "_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    docs = make_documents(spark, texts)
    rules = JoinRules(**SMALL_CHUNK_OPTIONS)
    expected = brute_force(texts)
    assert rows_of(find_near_duplicate_groups(docs, rules)) == expected
    assert rows_of(find_near_duplicate_groups(docs, rules, count_links=False)) == [
        row[:3] for row in expected
    ]
    baseline_count, first_pass_count, second_pass_count = (
        df.count() for df in join_results
    )
    assert first_pass_count + second_pass_count < baseline_count / 3


def test_handles_edge_cases_and_threshold_boundary(spark):
    at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    below_threshold = ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    texts = [
        *at_threshold,
        *below_threshold,
        "ONE\t",
        "É",
        "é",
        "x\xa0y",
        "x y",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    actual = rows_of(find_near_duplicate_groups(make_documents(spark, texts)))
    assert actual[:4] == [(0, 4, 0, 1), (1, 5, 0, 1), (2, 3, 2, 0), (3, 4, 3, 0)]
    assert actual == brute_force(texts)


def test_handles_null_keys_duplicate_keys_and_column_collisions(spark):
    rows = [
        (None, "a b"),
        (4, "A B"),
        (4, "A B"),
        (4, "a  b"),
        (4, "other"),
        (None, "alone"),
        (5, None),
        (5, None),
    ]
    colliding_columns = dict.fromkeys(
        ["id", "row", "text_key", "size", "own_id"], lit(0)
    )
    docs = make_df(spark, "doc_id bigint, text string", rows).withColumns(
        colliding_columns
    )
    assert rows_of(find_near_duplicate_groups(docs)) == [
        (None, 1, None, 0),
        (None, 1, 4, 3),
        (4, 1, 4, 0),
        *[(4, 1, 4, 3)] * 3,
        *[(5, 0, 5, 0)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and rows_of(
        deduplicated_df, "doc_id"
    ) == [(None,), (4,), (4,), (5,), (5,)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_folder('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_table(
        queries.near_duplicate_groups(spark, data_folder("sf0.01")).toArrow(), expected
    )
