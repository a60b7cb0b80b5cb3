import random

import pytest
from pyspark.sql.functions import col, lit

from storyatlas.operators import places, tokens
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.places import MatchRules
from storyatlas.operators.terms import build_term_bags
from storyatlas.sources import tables
from tests.support import make_articles, make_df, rows_of
from tests.test_similarity import misspell, reference_ratio

# (body, expected score per label, expected focus location), given the header "Budget talks".
CASES = [
    (
        "Karachi port. Lahore rail. Karachi road.",
        {"karachi": 2, "lahore": 1},
        "karachi",
    ),
    (
        "Karachi port Karachi road rail budget Lahore",
        {"karachi": 2, "lahore": 3},
        "lahore",
    ),
    ("Lahore budget rail", {"lahore": 1}, "lahore"),
    ("Lahore rail talks", {"lahore": 3}, "lahore"),
    ("budget. Lahore", {"lahore": 1}, "lahore"),
    (
        "Karachi port Lahore road Islamabad rail",
        {"karachi": 1, "lahore": 1, "islamabad": 1},
        "karachi",
    ),
    (
        "New road New port Karachi rail Lahore",
        {"new": 2, "karachi": 1, "lahore": 1},
        "lahore",
    ),
    ("North road", {"north": 1}, None),
    ("Rawalpndi", {"rawalpindi": 1}, "rawalpindi"),
    ("Islamabd and karachi", {}, None),
    ("Rawalpindi Cantt", {"rawalpindi cantt": 1}, "rawalpindi cantt"),
    ("Dera Ismael Khan Garh", {"dera ismail khan": 1}, "dera ismail khan"),
    ("Dera town Khan Garh", {"dera khan": 1, "khan garh": 1}, "khan garh"),
    ("Sto\N{SOFT HYPHEN}ke on the Falls", {"stoke fall": 1}, "stoke-on-the-falls"),
    (None, {}, None),
]


def test_location_scores_and_focus_match_expected_values(spark, gazetteer):
    articles = make_articles(
        spark, [body for body, _, _ in CASES], header="Budget talks"
    )
    scores = places.score_locations(
        places.extract_place_mentions(articles, gazetteer), gazetteer
    )
    expected = sorted(
        (article_id, *score)
        for article_id, (_, labels, _) in enumerate(CASES)
        for score in labels.items()
    )
    assert rows_of(scores, "article_id", "label", "score") == expected
    focus = rows_of(
        places.with_focus_location(articles, gazetteer), "article_id", "focus_location"
    )
    assert [place for _, place in focus] == [place for _, _, place in CASES]


def test_dropped_overlap_does_not_suppress_later_matches(spark):
    rows = [(0, 0, pos, "n", "l", span) for pos, span in [(0, 2), (1, 2), (2, 1)]] + [
        (0, 1, 0, "n", "l", 1)
    ]
    matches = make_df(
        spark,
        "article_id int, seg int, pos int, name string, label string, span int",
        rows,
    )
    assert rows_of(places.drop_overlaps(matches), "seg", "pos") == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]


def test_match_rules_are_configurable(spark, gazetteer):
    articles = make_articles(spark, ["lahore. Budget"], header="Budget")
    rules = MatchRules(
        echo_points=5,
        right_gap=0,
        by_segment=False,
        is_candidate=lambda word: lit(True),
    )
    assert rows_of(
        places.extract_place_mentions(articles, gazetteer, rules), "label", "points"
    ) == [("lahore", 5)]
    with pytest.raises(ValueError):
        MatchRules(first_word_ratio=0)


def test_candidates_can_come_from_a_tagger(spark, gazetteer):
    articles = make_articles(spark, ["Lahore then rawalpindi cantt"])
    tagged = tokens.clean_tokens(
        articles.select("article_id", "detail"), gazetteer.lexicon
    ).withColumn("is_candidate", col("pos") == 2)
    assert rows_of(
        places.find_article_locations(articles, gazetteer, tokens=tagged)
    ) == [(0, "rawalpindi cantt")]


def reference_mentions(
    words: list[str], names: list[str], header: list[str], first_ratio: int
) -> list[tuple]:
    """Find the mentions in one segment by brute force, trying every name at every position."""
    lowered = [word.lower() for word in words]
    mentions = []
    next_free_pos = 0
    for pos, token in enumerate(lowered):
        candidates = [
            [
                word
                for word, text_word in zip(name.split(), lowered[pos:])
                if reference_ratio(text_word, word) >= 70
            ]
            for name in names
            if words[pos].istitle()
            and name[0] == token[0]
            and reference_ratio(token, name.split()[0]) >= first_ratio
        ]
        if candidates and pos >= next_free_pos:
            best = max(candidates, key=lambda candidate: len(" ".join(candidate)))
            next_free_pos = pos + len(best)
            neighbours = (
                lowered[max(pos - 1, 0) : pos]
                + lowered[next_free_pos + 1 : next_free_pos + 2]
            )
            mentions.append(
                (
                    pos,
                    " ".join(best),
                    len(best),
                    3 if set(neighbours) & set(header) else 1,
                )
            )
    return mentions


@pytest.mark.parametrize("first_ratio", [85, 95])
def test_mentions_match_brute_force_with_ambiguous_gazetteer(
    spark, lexicon, first_ratio
):
    rng = random.Random(first_ratio)
    stems = ["".join(rng.choices("bcd", k=length)) for length in (4, 6, 10, 11)]
    vocabulary = sorted(
        {misspell(stem, edits, rng, "bcd") for stem in stems for edits in (0, 1, 1, 2)}
    )
    names = sorted(
        {
            " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 3, 4, 4, 7])))
            for _ in range(250)
        }
    )
    texts = [
        [rng.choice([word, word.title()]) for word in rng.choices(vocabulary, k=12)]
        for _ in range(40)
    ]
    gazetteer = Gazetteer.load(
        make_df(spark, "locations string", [(name,) for name in names]), lexicon
    )
    articles = make_articles(
        spark, map(" ".join, texts), header=" ".join(vocabulary[:3])
    )
    mentions = places.extract_place_mentions(
        articles, gazetteer, MatchRules(first_word_ratio=first_ratio)
    )
    assert rows_of(mentions, "article_id", "pos", "label", "span", "points") == [
        (article_id, *mention)
        for article_id, words in enumerate(texts)
        for mention in reference_mentions(words, names, vocabulary[:3], first_ratio)
    ]


def test_shuffles_only_matches_and_tokenizes_text_once(spark, folder, gazetteer):
    articles = tables.read_table(
        spark, f"{folder}/articles.parquet", tables.ARTICLES_SCHEMA
    )
    plan = (
        places.find_article_locations(articles, gazetteer)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning(article_id") == 1
    assert plan.count("regexp_extract_all(segment") == 1
    assert "ReadSchema: struct<article_id:bigint,header:string,detail:string>" in plan


def test_counts_all_mentions_in_very_long_segment(spark, gazetteer):
    articles = make_articles(spark, ["Karachi, Dera Ismail Khan, " * 20_000 + "Lahore"])
    scores = places.score_locations(
        places.extract_place_mentions(articles, gazetteer), gazetteer
    )
    assert rows_of(scores, "label", "mentions") == [
        ("dera ismail khan", 20_000),
        ("karachi", 20_000),
        ("lahore", 1),
    ]
