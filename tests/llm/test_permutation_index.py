import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from storyatlas.llm import queries
from storyatlas.llm.permutation_index import PermutationIndex, Segment, compute_recall
from tests.llm.support import read_table_rows
from tests.support import data_folder, make_df, rows_of

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(
    ids: np.ndarray, vectors: np.ndarray, query_selector: np.ndarray
) -> list[tuple]:
    neighbours = []
    for query_id, query in zip(ids[query_selector].tolist(), vectors[query_selector]):
        candidates = [
            (math.dist(query, vector), vec_id)
            for vec_id, vector in zip(ids.tolist(), vectors)
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:10], 1):
            neighbours.append((query_id, rank, vec_id, pytest.approx(score, rel=1e-12)))
    return neighbours


@pytest.fixture(scope="module")
def crowded(spark):
    """Return an array, a DataFrame and a multi-segment index of vectors, a third of which are identical."""
    vectors = np.random.default_rng(0).normal(5, 1, (3_000, 16))
    vectors[::3] = vectors[0]
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    return (
        vectors,
        df,
        PermutationIndex.build(df, pivots=200, depth=24, segment_values=30_000),
    )


def test_exhaustive_search_is_exact_and_default_has_high_recall(crowded):
    vectors, df, index = crowded
    query_df = df.filter("vec_id % 50 = 0")
    ids = np.arange(len(vectors))
    exact_df = index.search(query_df, first_wave=1)
    assert rows_of(exact_df) == brute_force(ids, vectors, ids % 50 == 0)
    assert compute_recall(index.search(query_df), exact_df) >= 0.95


def test_search_probes_only_nearby_segments(spark, monkeypatch):
    rng = np.random.default_rng(1)
    ids = np.arange(12_000)
    vectors = rng.normal(0, 3, (40, 16))[rng.integers(40, size=len(ids))] + rng.normal(
        0, 1, (len(ids), 16)
    )
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = PermutationIndex.build(df, pivots=300, depth=24, segment_values=6_000)
    probe_counts = []
    original_probe = PermutationIndex._probe

    def counting_probe(self, routed_df, *args):
        probe_counts.append(routed_df.agg(F.sum(size("segments"))).first()[0])
        return original_probe(self, routed_df, *args)

    monkeypatch.setattr(PermutationIndex, "_probe", counting_probe)
    actual = rows_of(index.search(df.filter("vec_id % 100 = 0")), "query_id", "vec_id")
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(ids, vectors, ids % 100 == 0)
    }
    assert len(expected.intersection(actual)) >= 0.97 * len(expected)
    assert sum(probe_counts) / 120 < 0.15 * index.segments.count()


def test_search_compares_only_vectors_of_the_same_dimension(spark):
    rng = np.random.default_rng(2)
    groups = {
        0: rng.normal(size=(600, 4)),
        1_000: rng.normal(size=(5, 2)),
        2_000: rng.normal(size=(40, 11)),
    }
    df = make_df(
        spark,
        SCHEMA,
        [
            row
            for start, group in groups.items()
            for row in enumerate(group.tolist(), start)
        ],
    )
    index = PermutationIndex.build(df, pivots=50, depth=10, segment_values=1_500)
    expected = [
        row
        for start, group in groups.items()
        for row in brute_force(start + np.arange(len(group)), group, np.arange(3))
    ]
    query_df = df.filter("vec_id % 1000 < 3")
    exact_df = index.search(query_df, first_wave=1)
    approx_df = index.search(query_df)
    assert rows_of(exact_df) == expected
    assert (
        approx_df.count() == len(expected)
        and compute_recall(approx_df, exact_df) >= 0.9
    )


def test_search_answers_all_queries_across_multiple_blocks(crowded):
    _, df, index = crowded
    assert (
        index.search(df.filter("vec_id < 1600"), k=1).count()
        == 1_600
        > 2 * index.segment_rows
    )


def test_inverted_files_cover_all_rows_and_compute_footrule_distance(crowded):
    vectors, _, index = crowded
    segments = [Segment(*map(np.array, row[1:])) for row in index.segments.collect()]
    assert sorted(np.concatenate([segment.ids for segment in segments])) == list(
        range(len(vectors))
    )
    assert max(len(segment.ids) for segment in segments) < 1.2 * index.segment_rows
    ranks = (
        np.linalg.norm(vectors[:, None] - index.pivots.points, axis=2)
        .argsort(axis=1)
        .argsort(axis=1)
        .clip(max=24)
    )
    footrules = segments[0].footrules(
        index.pivots.permutations(pa.array([vectors[1]]))[0]
    )
    assert (
        footrules.tolist()
        == np.abs(ranks[segments[0].ids] - ranks[1]).sum(axis=1).tolist()
    )


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (1, [1.0, -3.0]),
        (1, [1.0, -3.0]),
        (3, [9.0, 9.0]),
        (3, [5.0, 0.0]),
    ]
    unusable_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 0.1]),
        *enumerate(unusable_vectors, 10),
    ]
    df = make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["id", "vector", "score", "segment"], lit("old"))
    )
    result_df = PermutationIndex.build(df).search(
        df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert rows_of(result_df) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, 4.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    assert PermutationIndex.build(df).search(df).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_embeddings_query_has_at_least_90_percent_recall(spark, scale):
    rows = read_table_rows("embeddings", scale)
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force(ids, vectors, ids % 100 == 0)
    }
    actual = queries.nearest_embeddings(spark, data_folder(scale)).collect()
    assert len(actual) == len(expected)
    assert sum(
        expected.get((row.query_id, row.vec_id)) == row.score for row in actual
    ) >= 0.9 * len(expected)
