"""Tests that weighting bag-of-words terms within each row exactly matches the join-based implementation."""

import random
from dataclasses import replace

import pytest

from storyatlas.operators.terms import Corpus, Vocabulary
from tests.support import get_shuffle_columns, make_df, rows_of


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    prefixes = "zé\N{DESERET SMALL LETTER LONG I}\N{FULLWIDTH DIGIT ONE}"
    words = [f"{prefix}{n}" for prefix in prefixes for n in range(9)]
    rows = enumerate(
        [
            None,
            [],
            ["all"],
            *(["all", *rng.choices(words, k=n % 12)] for n in range(60)),
        ]
    )
    bags = make_df(
        spark, "article_id bigint, terms array<string>", rows
    ).localCheckpoint()
    return Corpus(bags, Vocabulary.fit(bags))


def test_vectors_avoid_shuffle_and_match_join_fallback(corpus, broadcast_limit):
    vectors = corpus.vectors()
    assert not get_shuffle_columns(vectors)
    broadcast_limit(0)
    assert rows_of(vectors) == rows_of(corpus.vectors()) != []


def test_keywords_avoid_shuffle_and_match_join_fallback(corpus, broadcast_limit):
    keywords = corpus.keywords()
    assert not get_shuffle_columns(keywords)
    broadcast_limit(0)
    assert rows_of(keywords) == rows_of(corpus.keywords()) != []


def test_keywords_aggregate_multiple_bags_per_article(corpus):
    splits = corpus.bags.selectExpr(
        "article_id", "explode(array(slice(terms, 1, 4), slice(terms, 5, 99))) AS terms"
    )
    assert rows_of(replace(corpus, bags=splits).keywords()) == rows_of(
        corpus.keywords()
    )
