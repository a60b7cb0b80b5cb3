import random
from collections import defaultdict

import numpy as np
import pytest

from storyatlas.operators.graph import connected_components, page_rank
from storyatlas.operators.neighbours import find_nearest_neighbours
from storyatlas.operators.numbering import with_row_index
from tests.support import make_df, rows_of


def test_connected_components_of_chain_and_hub_exceeding_task_edge_limit(spark):
    chain = [(n, n + 1) for n in range(300)]
    hub = [(1000, n) for n in range(1001, 1200)]
    edges = make_df(
        spark,
        "a bigint, b bigint",
        [*chain, *hub, (2000, 2001), (2001, 2000), (3000, 3000)],
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows_of(connected_components(edges, edges_at_once=25)):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
        [3000],
    ]


def test_small_graph_is_contracted_before_single_partition_step(spark, monkeypatch):
    edges = make_df(spark, "a bigint, b bigint", [(n, n + 1) for n in range(300)])
    original_repartition = type(edges).repartition
    single_partition_counts = []

    def repartition_spy(df, num_partitions, *keys):
        if num_partitions == 1:
            single_partition_counts.append(df.count())
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(type(edges), "repartition", repartition_spy)
    nodes, components = zip(*rows_of(connected_components(edges)))
    assert sorted(nodes) == list(range(301)) and len(set(components)) == 1
    assert sum(single_partition_counts) < 300


def exact_pagerank(nodes: list, edges: list[tuple]) -> np.ndarray:
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    weights[~weights.any(axis=1)] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )


def test_page_rank_matches_exact_solution_for_star_path_and_isolated_node(spark):
    nodes = list(range(30))
    edges = [(0, n, n) for n in range(1, 10)] + [(n, n + 1, 2) for n in range(10, 28)]
    ranks = page_rank(
        make_df(spark, "node int", [(n,) for n in nodes]),
        make_df(spark, "a int, b int, weight int", edges),
    )
    rows = rows_of(ranks)
    assert [rank for _, _, rank in rows] == pytest.approx(
        exact_pagerank(nodes, edges), rel=1e-8
    )
    assert (rows[0][1], rows[29][1]) == (9, 0)


def test_page_rank_when_nodes_exceed_broadcast_limit(spark, broadcast_limit):
    broadcast_limit(0)
    nodes = list(range(12))
    edges = [
        (a, b, 1 + a * b % 5) for a in nodes for b in nodes[a + 1 :] if (a + b) % 3
    ]
    nodes_df = make_df(spark, "node int", zip(nodes))
    edges_df = make_df(spark, "a int, b int, weight int", edges)
    ranks = [
        rank for _, _, rank in rows_of(page_rank(nodes_df, edges_df, tolerance=1e-4))
    ]
    assert ranks == pytest.approx(exact_pagerank(nodes, edges), rel=1e-3)


@pytest.mark.parametrize("tile_size", [1, 7, 2000])
def test_nearest_neighbours_match_brute_force(spark, tile_size):
    rng = random.Random(5)
    term_vectors = [
        {f"t{int(300 ** rng.random())}": rng.random() for _ in range(rng.randint(1, 6))}
        for _ in range(120)
    ]
    articles = [
        (
            article_id,
            min(rng.randrange(40), 3),
            rng.choice([None, "hot", "hot", f"l{article_id % 50}"]),
            vector,
        )
        for article_id, vector in enumerate(
            rng.choice(
                [term_vectors[0], rng.choice(term_vectors), rng.choice(term_vectors)]
            )
            for _ in range(260)
        )
    ]
    vectors_df = make_df(
        spark,
        "article_id bigint, place int, link string, terms array<string>, weights array<double>",
        [
            (article_id, place, link, list(vector), list(vector.values()))
            for article_id, place, link, vector in articles
        ],
    )
    expected = []
    for article_id, place, link, vector in articles:
        candidates = sorted(
            (
                -round(
                    sum(
                        vector[term] * other_vector[term]
                        for term in vector.keys() & other_vector
                    ),
                    9,
                ),
                other_id,
            )
            for other_id, other_place, other_link, other_vector in articles
            if other_id != article_id
            and other_place == place
            and (link is None or link != other_link)
            and vector.keys() & other_vector
        )
        for rank, (neg_score, other_id) in enumerate(candidates[:3], start=1):
            expected.append(
                (article_id, rank, other_id, pytest.approx(-neg_score, abs=1e-9))
            )
    assert (
        rows_of(find_nearest_neighbours(vectors_df, ["place"], tile_size=tile_size))
        == expected
    )


def test_row_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = with_row_index(
        session.range(500).selectExpr("string(id) AS word"), "word", "index"
    )
    assert rows_of(indexed_df) == [
        (word, index) for index, word in enumerate(sorted(map(str, range(500))))
    ]
