from storyatlas.functions import text
from storyatlas.operators import tokens
from storyatlas.operators.lexicon import load_lexicon
from storyatlas.sources import tables
from tests.support import make_articles, make_df, rows_of


def evaluate(spark, column_fn, values):
    results = make_articles(spark, values).select(
        "article_id", column_fn("detail").alias("result")
    )
    return [result for _, result in rows_of(results)]


def test_segments_preserve_empty_strings(spark):
    assert evaluate(spark, text.segments, ["a. b? c! d.", "", None]) == [
        ["a", " b", " c! d", ""],
        [""],
        None,
    ]


def test_footer_must_be_last_line_and_unindented(spark):
    cases = {
        "a\nPublished in X\r\n \N{EM SPACE}\n": ("a\n", "Published in X"),
        "Published in X": ("", "Published in X"),
        "Published in X\nPublished in Y\r": ("Published in X\n", "Published in Y\r"),
        "a\nPublished in X\nmore": ("a\nPublished in X\nmore", None),
        "a\n Published in X": ("a\n Published in X", None),
        "a\rPublished in X": ("a\rPublished in X", None),
        None: (None, None),
    }
    bodies = evaluate(spark, text.without_footer, cases)
    footers = evaluate(spark, text.footer, cases)
    assert list(zip(bodies, footers)) == list(cases.values())


def test_dropping_second_last_line_matches_python_slicing(spark):
    bodies = ["", "a", "\n", "\n\n", "a\nb", "a\nb\n", "a\n\nc", "a\r\nb\r\n$1\\"]
    expected = [
        "\n".join(body.split("\n")[:-2] + body.split("\n")[-1:]) for body in bodies
    ]
    assert evaluate(spark, text.without_second_last_line, bodies) == expected


def test_extracts_datelines(spark):
    cases = {
        "PORT\N{SOFT HYPHEN}ELM/VALE 2: a: b": "PORTELM/VALE 2",
        "A" * 80 + ":": "A" * 80,
        "A" * 81 + ":": None,
        "Port: x": None,
        "12: X": None,
        "A\nB: x": None,
        "NO COLON": None,
    }
    assert evaluate(spark, text.dateline, cases) == list(cases.values())


def test_common_word_is_kept_only_with_punctuation_attached(spark):
    body = "Said\N{NO-BREAK SPACE}he said. A b2 unsaid said"
    assert evaluate(spark, text.topic_words, [body]) == [
        ["he", "said.", "b2", "unsaid"]
    ]
    assert evaluate(spark, text.terms, [body]) == [["he", "said", "b2", "unsaid"]]


def test_stop_words_are_removed_before_single_pass_lemmatization(spark):
    lemmas = [
        ("axes", "axis"),
        ("axes", "axe"),
        ("axe", "ax"),
        ("was", "wa"),
        ("its", "it"),
    ]
    stop_words = make_df(
        spark, tables.STOP_WORDS_SCHEMA, [("was",), ("it",), ("o'clock\\",)]
    )
    for inline_limit in (100, 0):
        lexicon = load_lexicon(
            stop_words, make_df(spark, tables.LEMMAS_SCHEMA, lemmas), inline_limit
        )
        texts = tokens.lemmatize_texts(
            make_articles(spark, ["Axes WAS its it"]), lexicon
        )
        assert rows_of(texts) == [(0, None, "axe it", 2)]
