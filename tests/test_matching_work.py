"""Test that matching avoids unnecessary lemmatization and lowercasing."""

from dataclasses import replace

from storyatlas.operators import places
from storyatlas.operators.lexicon import InlineLexicon
from tests.support import make_articles, rows_of


class LookupGuardLexicon(InlineLexicon):
    def lemma(self, word: str) -> str:
        return f"IF({word} = 'idle', raise_error('An idle word was looked up.'), {super().lemma(word)})"


def test_lemmatizes_only_candidates_and_tokens_near_matches(spark, gazetteer):
    lexicon = LookupGuardLexicon(
        [("the", None), ("on", None), ("talks", "talk"), ("falls", "fall")]
    )
    articles = make_articles(
        spark, ["Nobody idle? idle talks on Lahore. Stoke on the Falls"], header="Talk"
    )
    mentions = places.extract_place_mentions(
        articles, replace(gazetteer, lexicon=lexicon)
    )
    assert rows_of(mentions, "seg", "pos", "label", "points") == [
        (1, 2, "lahore", 3),
        (2, 0, "stoke fall", 1),
    ]


def test_tokenization_lowercases_each_word_once(spark, lexicon):
    articles = make_articles(spark, ["The TALKS on fallsé_2x, Falls"]).select("detail")
    tokenized = lexicon.with_tokens(articles, "tokens", "detail")
    assert rows_of(tokenized, "tokens") == [(["talk", "fallsé_2x", "fall"],)]
    assert (
        tokenized._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
    )
