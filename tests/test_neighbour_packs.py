"""Test that nearest-neighbour search batches small groups without matching across groups."""

from storyatlas.operators import neighbours
from tests.support import make_df, rows_of


def test_small_groups_are_batched_without_cross_group_matches(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_dot_products = neighbours._dot_products

    def dot_products_spy(left, right):
        call_count.add(1)
        return original_dot_products(left, right)

    monkeypatch.setattr(neighbours, "_dot_products", dot_products_spy)
    schema = "article_id bigint, place int, link string, terms array<string>, weights array<double>"
    vectors_df = make_df(
        spark,
        schema,
        [(n, n // 2, None, ["rain", f"town{n}"], [0.5, 0.75]) for n in range(200)],
    )
    assert rows_of(neighbours.find_nearest_neighbours(vectors_df, ["place"])) == [
        (n, 1, n ^ 1, 0.25) for n in range(200)
    ]
    assert 0 < call_count.value < 20
