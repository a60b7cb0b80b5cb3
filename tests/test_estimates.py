"""Tests that estimates stay within their error bounds and trained models beat baselines on held-out articles."""

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, expr, lit, lower

from storyatlas.models.classifier import TextClassifier, text_features
from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.operators.tokens import clean_tokens
from storyatlas.plans import classify
from storyatlas.queries import dates, text, topics
from storyatlas.queries.inputs import Inputs
from tests.support import make_articles, data_folder, make_df, rows_of


@pytest.fixture(scope="module")
def larger(spark):
    return Inputs(spark, data_folder("sf0.01"))


def test_category_accuracy_is_at_least_twice_baseline(larger):
    store = larger.new_store()
    predictions = classify.classify_categories(
        larger.articles, larger.stop_words, store
    )
    report = store.read(classify.ACCURACY).first()
    assert report.accuracy >= 2 * report.baseline > 0
    features = text_features(
        larger.articles.withColumn("label", lit("")), larger.stop_words
    )
    reloaded_predictions = classify.load_classifier(store).predict(features)
    assert rows_of(reloaded_predictions, "article_id", "predicted") == rows_of(
        predictions, "article_id", "predicted"
    )


def test_province_accuracy_beats_baseline_without_place_words(larger):
    store = larger.new_store()
    classify.infer_provinces(larger.articles, larger.gazetteer, store)
    report = store.read(classify.ACCURACY).first()
    assert report.accuracy > report.baseline > 0
    place_words = {
        word
        for (words,) in larger.gazetteer.names.select("words").collect()
        for word in words
    }
    assert place_words.isdisjoint(
        token for (token,) in rows_of(classify.load_classifier(store).counts, "token")
    )


def test_predicts_province_for_every_article_without_label_leakage(spark, folder):
    inputs = Inputs(spark, folder)
    predictions = topics.infer_missing_province(spark, folder)
    assert (
        predictions.filter(
            "predicted IS NOT NULL AND confidence BETWEEN 0 AND 1"
        ).count()
        == inputs.articles.count()
    )
    by_text = predictions.join(inputs.articles, "article_id").groupBy(
        "header", "summary", "detail"
    )
    counts = by_text.agg(
        count("*").alias("copies"),
        count_distinct("predicted", "confidence").alias("answers"),
    )
    assert set(rows_of(counts.filter("copies > 1"), "answers")) == {(1,)}
    # Place words are excluded from the features, so adding them to test articles changes only their labels.
    new_body = expr(
        "IF(article_id % 5 = 0, repeat('Lahore.\\n', 500) || detail, detail)"
    )
    rerun = classify.infer_provinces(
        inputs.articles.withColumn("detail", new_body),
        inputs.gazetteer,
        inputs.new_store(),
    )
    assert rows_of(rerun, "article_id", "label") != rows_of(
        predictions, "article_id", "label"
    )
    assert rows_of(rerun, "article_id", "predicted") == rows_of(
        predictions, "article_id", "predicted"
    )


def test_rare_token_determines_prediction_among_thousands_of_labels(
    spark, broadcast_limit
):
    train_df = spark.range(5_000).selectExpr(
        "string(id) AS label", "array('common', 'rare' || id, '') AS tokens"
    )
    bags = [["common", "rare4321", ""], ["new", ""]]
    test_df = make_df(spark, "article_id bigint, tokens array<string>", enumerate(bags))
    classifier = TextClassifier.fit(train_df)
    expected = [
        (0, "4321", pytest.approx(1.3 / (1.3 + 4_999 * 0.3))),
        (1, "0", pytest.approx(1 / 5_000)),
    ]
    assert rows_of(classifier.predict(test_df)) == expected
    for limit in (100_000, 0):
        broadcast_limit(limit)
        assert rows_of(classifier.predict(test_df)) == expected


def test_predicts_category_for_every_article_without_label_leakage(spark, folder):
    inputs = Inputs(spark, folder)
    predictions = topics.category_classifier(spark, folder)
    assert (
        predictions.filter(
            "predicted IS NOT NULL AND confidence BETWEEN 0 AND 1"
        ).count()
        == inputs.articles.count()
    )
    relabelled = inputs.articles.withColumn(
        "category", expr("IF(article_id % 5 = 0, 'other', category)")
    )
    rerun = classify.classify_categories(
        relabelled, inputs.stop_words, inputs.new_store()
    )
    assert rows_of(rerun, "article_id", "predicted") == rows_of(
        predictions, "article_id", "predicted"
    )


def test_tagger_recovers_capitalisation_in_held_out_lowercase_text(larger):
    test_df = larger.articles.filter("article_id % 5 = 0")
    train_df = larger.articles.filter("article_id % 5 != 0")
    lowercased = test_df.select("article_id", lower("detail").alias("detail"))
    tagged = ProperNounTagger.fit(train_df, larger.lexicon).tag(
        lowercased, larger.lexicon
    )
    ground_truth = clean_tokens(test_df.select("article_id", "detail"), larger.lexicon)
    precision, recall, first_token_recall = (
        tagged.join(
            ground_truth.withColumnRenamed("is_candidate", "capital"),
            ["article_id", "seg", "pos"],
        )
        .selectExpr(
            "avg(int(capital)) FILTER (WHERE is_candidate AND pos > 0)",
            "avg(int(is_candidate)) FILTER (WHERE capital AND pos > 0)",
            "avg(int(is_candidate)) FILTER (WHERE capital AND pos = 0)",
        )
        .first()
    )
    assert precision > 0.9 and recall > 0.85 and first_token_recall < recall - 0.1


def test_tags_rare_proper_noun_regardless_of_broadcast_limit(
    spark, lexicon, broadcast_limit
):
    filler = "Crews cleared roads near Lahore today. " * 50_000
    train_df = make_articles(
        spark, [filler, filler, "Rain hit Zhob hard. Snow hit Zhob too."]
    )
    tagger = ProperNounTagger.fit(train_df, lexicon)
    body = "crews cleared roads near lahore. storms struck zhob again"
    test_df = make_articles(spark, [body]).select("article_id", "detail")
    tagged = rows_of(tagger.tag(test_df, lexicon))
    assert [token for _, _, _, token, _, is_proper, _ in tagged if is_proper] == [
        "lahore",
        "zhob",
    ]
    for limit in (500, 0):
        broadcast_limit(limit)
        assert rows_of(tagger.tag(test_df, lexicon)) == tagged
