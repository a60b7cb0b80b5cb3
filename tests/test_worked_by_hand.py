"""Test term weights, keywords, batch unions and revisions against hand-computed results.

All articles, files and messages here are synthetic test data.
"""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from storyatlas.operators.terms import Corpus, select_top_terms
from storyatlas.plans import ingest, revisions
from storyatlas.sources import tables
from storyatlas.sources.store import Store
from tests.odd_rows import CSV_HEADER
from tests.support import make_articles, make_df, rows_of

# Ten articles, one with a null body. "news" appears in exactly nine, and "flood" in two.
BODIES = [
    "Flood, FLOOD and news in the delta, he said\nPublished in Gazette",
    "x news; flood",
    *["News"] * 7,
    None,
]


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month, tzinfo=UTC)


def with_day_numbers(df, *columns: str):
    return df.withColumns({column: F.day(column) for column in columns})


@pytest.fixture(params=[10**6, 0], ids=["broadcast", "shuffled"])
def either_plan(request, broadcast_limit):
    broadcast_limit(request.param)


def test_tfidf_counts_null_bodies_and_keeps_term_at_max_document_frequency(
    spark, lexicon, either_plan
):
    # The IDF values are ln(11/2) + 1 = 2.704748, ln(11/3) + 1 = 2.299283 and ln(11/10) + 1 = 1.095310.
    # The L2 norm is sqrt(2 * 2.704748^2 + 4.598566^2 + 1.095310^2) = 6.080941 for article 0 and 2.546843 for article 1.
    expected = [
        (0, "delta", 1, 0.444791),
        (0, "flood", 2, 0.756226),
        (0, "he", 1, 0.444791),
        (0, "news", 1, 0.180122),
        (1, "flood", 1, 0.902798),
        (1, "news", 1, 0.430066),
        *((article_id, "news", 1, 1.0) for article_id in range(2, 9)),
    ]
    actual = rows_of(
        Corpus.fit(make_articles(spark, BODIES), lexicon).weights(),
        "article_id",
        "term",
        "tf",
        "weight",
    )
    assert actual == [
        (*row, pytest.approx(weight, abs=1e-6)) for *row, weight in expected
    ]


def test_term_above_max_document_frequency_is_dropped_before_normalization(
    spark, lexicon, either_plan
):
    # The IDF values are now ln(6) + 1 = 2.791759 and ln(4) + 1 = 2.386294, and article 0 has L2 norm 6.193985.
    expected = [
        (0, "delta", 0.450721),
        (0, "flood", 0.770520),
        (0, "he", 0.450721),
        (1, "flood", 1.0),
    ]
    weights = Corpus.fit(make_articles(spark, [*BODIES, "news"]), lexicon).weights()
    actual = rows_of(weights, "article_id", "term", "weight")
    assert actual == [
        (*row, pytest.approx(weight, abs=1e-6)) for *row, weight in expected
    ]


def test_keywords_break_ties_by_code_point_and_allow_fewer_than_three(
    spark, lexicon, either_plan
):
    # UTF-16 order would put the Deseret letters before the full-width ones, and dictionary order "éa" before "zz".
    fullwidth = "\N{FULLWIDTH LATIN SMALL LETTER A}" * 2
    deseret = "\N{DESERET SMALL LETTER LONG I}" * 2
    bodies = [
        f"{deseret} {fullwidth} éa ZZ",
        "_a b1 9z 10 yy yy",
        "rare shared",
        "shared",
        "the a x",
        None,
    ]
    corpus = Corpus.fit(make_articles(spark, bodies), lexicon)
    expected = [
        (0, ["zz", "éa", fullwidth]),
        (1, ["yy", "10", "9z"]),
        (2, ["rare", "shared"]),
        (3, ["shared"]),
    ]
    assert rows_of(corpus.keywords()) == expected
    ranked = rows_of(
        select_top_terms(corpus.weights(), ["article_id"], 3),
        "article_id",
        "term_rank",
        "term",
        "weight",
    )
    assert [row[:3] for row in ranked] == [
        (key, *entry) for key, terms in expected for entry in enumerate(terms, 1)
    ]
    assert [row[3] for row in ranked[:6]] == pytest.approx(
        [1 / 2] * 3 + [2 / 8**0.5, 1 / 8**0.5, 1 / 8**0.5]
    )


def test_unions_all_sources_and_schemas_by_name_and_deduplicates_redeliveries(spark):
    csv_with_pic_url = ",Pic_url,Detail,Header,Link\n4,p.jpg,body,title,l\n"
    stored = [
        (
            7,
            "r/2024/2024-01-02/x.csv",
            3,
            " h ",
            "s",
            "d",
            "l",
            "c",
            "2024-01-05",
            None,
            day(1),
        ),
        (
            -8,
            "r/2024/2024-01-02/x.csv",
            0,
            None,
            "",
            "d",
            None,
            None,
            "2024-02-30",
            "p.jpg",
            None,
        ),
    ]
    files = [
        (
            "r/2024/2024-01-03/a.csv",
            day(2),
            f"{CSV_HEADER}bad,h,s,d,l,c,\n1,h,,d,l,c,2024-01-06\n",
        ),
        ("r/2024/2024-01-03/b.csv", day(3), csv_with_pic_url),
        ("r/2024/2024-01-03/c.csv.tmp", day(4), csv_with_pic_url),
    ]
    dated, redelivered = (
        json.dumps(text).encode()
        for text in (f"{CSV_HEADER}0,h,s,d,l,c,2024-01-07\n", csv_with_pic_url)
    )
    messages = [(1, day(5), redelivered)] * 2 + [
        (2, day(6), redelivered),
        (3, day(7), dated),
        (4, day(8), b'"cut'),
    ]
    combined = ingest.union_batches(
        make_df(spark, tables.ARTICLES_SCHEMA, stored),
        make_df(spark, tables.ARCHIVE_FILES_SCHEMA, files),
        make_df(spark, tables.FEED_MESSAGES_SCHEMA, messages),
    )
    assert rows_of(with_day_numbers(combined, "seen_at")) == [
        (
            "archive",
            files[0][0],
            1,
            2,
            1,
            "h",
            None,
            "d",
            "l",
            "c",
            date(2024, 1, 6),
            None,
        ),
        (
            "archive",
            files[1][0],
            0,
            3,
            4,
            "title",
            None,
            "body",
            "l",
            None,
            date(2024, 1, 3),
            "p.jpg",
        ),
        ("feed", "1", 0, 5, 4, "title", None, "body", "l", None, None, "p.jpg"),
        ("feed", "2", 0, 6, 4, "title", None, "body", "l", None, None, "p.jpg"),
        ("feed", "3", 0, 7, 0, "h", "s", "d", "l", "c", date(2024, 1, 7), None),
        (
            "stored",
            "-8",
            0,
            None,
            0,
            None,
            "",
            "d",
            None,
            None,
            date(2024, 1, 2),
            "p.jpg",
        ),
        ("stored", "7", 0, 1, 3, " h ", "s", "d", "l", "c", date(2024, 1, 5), None),
    ]


def test_revision_closes_on_text_change_and_reverted_text_opens_new_revision(
    spark, gazetteer, tmp_path
):
    schema = "link string, seen_at timestamp, origin string, source_id string, summary string, detail string"
    snapshots = [
        ("a", None, "stored", "1", None, "Lahore on May 2"),
        ("a", day(1), "feed", "1", "", "Lahore on May 2"),
        ("a", day(2), "archive", "z", "A new teaser", "Lahore on May 2"),
        ("a", day(2), "feed", "10", None, "Karachi on May 2"),
        ("a", day(2), "feed", "9", None, "Lahore on May 2"),
        ("a", day(5), "feed", "11", None, "Lahore"),
        ("b", day(3), "stored", "2", None, "Lahore"),
        ("b", day(4), "stored", "3", None, "Nowhere on May 2"),
        ("b", day(6), "stored", "4", None, None),
        ("b", day(7), "stored", "5", None, ""),
        (None, day(8), "stored", "6", None, "Lahore"),
    ]
    published = date(2024, 3, 1)
    may_2 = date(2024, 5, 2)
    df = make_df(spark, schema, snapshots).withColumns(
        {"record_no": lit(0), "header": lit("h"), "creation_date": lit(published)}
    )
    history = revisions.write_history(df, gazetteer, Store(spark, str(tmp_path)))
    assert rows_of(with_day_numbers(history, "valid_from", "valid_to")) == [
        ("a", 1, 2, None, 2, False, "lahore", may_2, False),
        ("a", 2, 1, 2, 2, False, "lahore", may_2, False),
        ("a", 3, 1, 2, 2, False, "karachi", may_2, True),
        ("a", 4, 1, 2, 5, False, "lahore", may_2, True),
        ("a", 5, 1, 5, None, True, "lahore", published, True),
        ("b", 1, 1, 3, 4, False, "lahore", published, False),
        ("b", 2, 1, 4, 6, False, None, None, True),
        ("b", 3, 2, 6, None, True, None, None, False),
    ]
