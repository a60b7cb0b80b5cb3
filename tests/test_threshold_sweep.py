"""Test that a threshold sweep avoids redundant computation."""

from storyatlas.functions import similarity
from storyatlas.operators import places
from storyatlas.operators.fuzzy_join import fuzzy_join, build_segment_index
from storyatlas.operators.lookup import Lookup
from storyatlas.reports.matching import sweep_thresholds
from tests.support import make_articles, make_df, rows_of


def test_article_is_scored_once_per_distinct_match_set(spark, gazetteer, monkeypatch):
    calls, drop_overlaps = [], places.drop_overlaps
    monkeypatch.setattr(
        places,
        "drop_overlaps",
        lambda matches: calls.append(matches) or drop_overlaps(matches),
    )
    articles = make_articles(spark, ["Lahore", "Lahor", "Lahor. Lahor. Karachi"])
    expected = [
        (85, 5, 3, 1, 0, 1),
        (90, 5, 3, 1, 0, 1),
        (95, 2, 2, 0, 0, 0),
        (100, 2, 2, 0, 0, 0),
    ]
    assert rows_of(sweep_thresholds(articles, gazetteer)) == expected
    assert rows_of(calls[0].select("article_id.*").distinct()) == [
        (0, 100),
        (1, 90),
        (2, 90),
        (2, 100),
    ]


def test_letter_mask_filter_runs_before_edit_distance_check(spark, monkeypatch):
    monkeypatch.setattr(
        similarity,
        "edits_allow",
        lambda a, b, _: f"assert_true({b} != 'lantzig') IS NULL",
    )
    index = Lookup(
        build_segment_index(
            make_df(spark, "word string", [("lahore",), ("lantzig",)]), 85
        ),
        small=True,
    )
    joined = fuzzy_join(make_df(spark, "token string", [("lahor",)]), index, 85)
    assert rows_of(joined, "word", "ratio") == [("lahore", 91)]
