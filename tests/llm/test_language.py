import math
import random
import string
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from storyatlas.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    read_table_rows,
)
from tests.support import data_folder, make_df, rows_of

# Synthetic training sentences.
EXAMPLES = {
    "de": "der hund und die katze schlafen nicht",
    "en": "the dog and the cat are not sleeping",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "sans étiquette"), ("xx", None), ("xx", "123")]
    return language.fit(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*EXAMPLES.items(), *EXAMPLES.items(), *ignored_rows],
        )
    )


def features(word: str, order: int) -> list[str]:
    ngrams = [f" {word} "[pos : pos + order] for pos in range(len(word) + 3 - order)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def backoff_scores(word: str) -> list[float]:
    for order in (0, 4, 3, 2, 1):
        counts_by_language = [
            Counter(f for token in text.split() for f in features(token, order))
            for text in EXAMPLES.values()
        ]
        unseen_prob = 0.05 / max(counts.total() for counts in counts_by_language)
        if known_features := [
            f
            for f in features(word, order)
            if any(f in counts for counts in counts_by_language)
        ]:
            return [
                np.mean(
                    [
                        math.log(counts[f] / counts.total() or unseen_prob)
                        for f in known_features
                    ]
                )
                for counts in counts_by_language
            ]
    return [0, 0]


def test_unknown_words_back_off_to_longest_known_ngrams(model):
    words = ["the", "und", "katzen", "xndx", "xhex", "zzz", "ñ", "é", "a", "sleepy"]
    assert model.languages == list(EXAMPLES)
    scores = model.word_scores(pa.array(words)).to_pylist()
    np.testing.assert_allclose(scores, list(map(backoff_scores, words)), rtol=1e-5)


def test_predictions_and_scores_match_brute_force(spark, model):
    rng = random.Random(1)
    vocabulary = " ".join(EXAMPLES.values()).split() + ["katzen", "sleepy", "xhex", "ñ"]
    texts = [rng.choices(vocabulary, k=rng.randrange(1, 9)) for _ in range(200)]
    expected = []
    for words in texts:
        logits = [
            sum(word_scores) / math.sqrt(len(words))
            for word_scores in zip(*map(backoff_scores, words))
        ]
        score = math.exp(max(logits)) / sum(map(math.exp, logits))
        # On a tie, the predicted language depends on floating-point rounding.
        expected_lang = (
            list(EXAMPLES)[logits.index(max(logits))] if score > 0.5001 else mock.ANY
        )
        expected.append((expected_lang, pytest.approx(score, rel=1e-4)))
    predictions_df = language.identify(
        make_documents(spark, [", 1".join(words).upper() for words in texts]), model
    )
    assert [
        row[1:] for row in rows_of(predictions_df, "doc_id", "lang_pred", "score")
    ] == expected


def test_handles_batches_with_no_words_or_no_new_words(model):
    predict = model.start_kernel()
    for words, expected in (([], "und"), (["the"], "en"), (["the"], "en"), ([], "und")):
        assert (
            predict(pa.array([words], pa.list_(pa.string())))[0]["lang_pred"].as_py()
            == expected
        )


def test_long_text_is_scored_without_truncation(spark, model):
    docs = make_documents(spark, ["the dog " * 10_000 + "DER HUND " * 30_000])
    assert rows_of(language.identify(docs, model), "lang_pred") == [("de",)]


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "Привет", "the cat"] * 2
    docs = make_documents(spark, texts).withColumns(
        dict.fromkeys(["lang", "lang_pred", "score", "row"], lit("old"))
    )
    predictions = [
        row[1:]
        for row in rows_of(
            language.identify(docs, model), "doc_id", "lang_pred", "score"
        )
    ]
    assert predictions[:11] == predictions[11:] and all(
        0 <= score <= 1 for _, score in predictions
    )
    assert (
        predictions[:3] + predictions[8:10] == [("und", 0)] * 4 + [("de", 0.5)]
        and predictions[10][0] == "en"
    )
    identified_df = language.keep_identified(docs, model)
    assert (
        identified_df.columns == docs.columns
        and get_executed_plan(identified_df).count("ArrowEvalPython") == 1
    )
    assert rows_of(identified_df, "doc_id", "lang", "score") == [
        (doc_id, lang, "old")
        for doc_id, (lang, score) in enumerate(predictions)
        if score > 0.5
    ]


def test_drops_unknown_languages_and_gibberish_despite_high_scores_and_keeps_clean_text(
    spark,
):
    rows = read_table_rows("documents")
    rng = random.Random(0)
    fitted_model = language.fit(
        make_df(
            spark, LABELLED_SCHEMA, [(row["lang"], row["text"]) for row in rows[::2]]
        )
    )
    # Synthetic texts that match none of the languages in the documents table.
    finnish = (
        "Satama avattiin maanantaina uudelleen kolmen viikon korjausten jälkeen. " * 20
    )
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(200)
    )
    clean_texts = [row["text"] for row in rows[1::2] if len(row["text"].split()) >= 10]
    docs = make_documents(spark, [finnish, gibberish, *clean_texts])
    predictions = rows_of(
        language.identify(docs, fitted_model), "doc_id", "score", "familiarity"
    )
    assert all(
        score > 0.5 and familiarity < 0.1 for _, score, familiarity in predictions[:2]
    )
    assert rows_of(language.keep_identified(docs, fitted_model), "doc_id") == [
        (doc_id,) for doc_id in range(2, len(predictions))
    ]


def test_familiarity_is_ratio_of_known_to_expected_words_unless_recurrence_is_low(
    spark,
):
    fitted_model = language.fit(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [("en", "the the the dog"), ("zh", "港口 重新开放 渔民")],
        )
    )
    assert fitted_model.recurrence.tolist() == [0.75, 0]
    texts = pa.array(
        [
            ["the"] * 2 + ["then"] * 34,
            ["the", "dog"],
            ["then"],
            ["渔民开放港口"] * 500,
            [],
        ]
    )
    assert fitted_model.start_kernel()(texts).field("familiarity").to_pylist() == [
        5 / 30,
        1,
        3 / 3.75,
        1,
        0,
    ]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.fit(make_df(spark, LABELLED_SCHEMA, []))
    docs = make_documents(spark, ["words", "12"])
    assert (
        rows_of(language.identify(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows_of(language.keep_identified(docs, empty_model)) == [(0, "words")]
    assert language.identify(make_documents(spark, []), model).collect() == []


def test_fit_caps_sample_and_model_size_but_keeps_rare_languages(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    train_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [("common", a + b) for a in letters for b in letters] + [("rare", "ζω")],
    )
    sampled_model = language.fit(train_df, texts_per_language=20)
    assert (
        sampled_model.languages == ["common", "rare"]
        and len(sampled_model.features[0]) == 21
    )
    with pytest.warns(UserWarning, match="texts of each language fit"):
        size_capped_model = language.fit(
            train_df, texts_per_language=20, most_model_bytes=5_000
        )
    assert (
        10
        < size_capped_model.texts_per_language
        < sampled_model.texts_per_language
        == 20
    )
    assert (
        len(size_capped_model.features[0]) == size_capped_model.texts_per_language + 1
    )


def test_predicts_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows("documents")}
    predictions = queries.document_languages(spark, data_folder("sf0.01")).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
