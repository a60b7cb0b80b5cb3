"""Jobs that predict a missing section or province from an article's text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

from storyatlas.execution import materialize, materialize_columns, prevent_broadcast
from storyatlas.functions.text import WHITE_SPACE
from storyatlas.models.classifier import TextClassifier, text_features
from storyatlas.operators import places
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon, load_lexicon
from storyatlas.sources.store import JSON, Dataset, Store

PREDICTIONS = Dataset(
    "predictions",
    "article_id bigint, role string, label string, predicted string, confidence double",
)
ACCURACY = Dataset(
    "accuracy",
    "train_articles bigint, test_articles bigint, accuracy double, baseline double",
    JSON,
)
MODEL = Dataset("model", "token string, label string, count bigint")


def load_classifier(store: Store) -> TextClassifier:
    """Load the model fitted by the latest run in this store."""
    return TextClassifier(store.read(MODEL))


def _train_and_predict(
    features: DataFrame, unlabelled_role: str, output: Store
) -> DataFrame:
    """Hold out every fifth id, train on the rest, and write the ``model``, ``predictions`` and ``accuracy``.

    The ``baseline`` is the accuracy of always predicting the majority class.
    """
    role = f"CASE WHEN label IS NULL THEN '{unlabelled_role}' WHEN article_id % 5 = 0 THEN 'test' ELSE 'train' END"
    examples = materialize_columns(features.withColumn("role", expr(role)))
    classifier = TextClassifier.fit(examples.filter("role = 'train'"))
    predictions = materialize(
        examples.drop("tokens").join(
            prevent_broadcast(classifier.predict(examples)), "article_id"
        )
    )
    is_test = col("role") == "test"
    metrics = predictions.agg(
        expr("count_if(role = 'train') AS train_articles"),
        count_if(is_test).alias("test_articles"),
        avg(when(is_test, (col("label") == col("predicted")).cast("int"))).alias(
            "accuracy"
        ),
        avg(
            when(is_test, (col("label") == classifier.commonest_label).cast("int"))
        ).alias("baseline"),
    )
    output.replace(
        {MODEL: classifier.counts, PREDICTIONS: predictions, ACCURACY: metrics}
    )
    return output.read(PREDICTIONS)


def classify_categories(
    articles: DataFrame, lexicon: Lexicon, output: Store
) -> DataFrame:
    """Train a classifier on the trimmed, lowercased newspaper section, and predict it for every article."""
    label = nullif(
        lower(regexp_replace("category", rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")),
        lit(""),
    )
    return _train_and_predict(
        text_features(articles.withColumn("label", label), lexicon),
        "unlabelled",
        output,
    )


def infer_provinces(
    articles: DataFrame, gazetteer: Gazetteer, output: Store
) -> DataFrame:
    """Train a classifier on articles with a known location, and predict the province of every article.

    Words in place names are excluded from the features, since the articles that need a prediction have none.
    """
    locations = places.find_article_locations(articles, gazetteer)
    provinces = gazetteer.lookup("name", "province AS label").join(
        locations, name="focus_location"
    )
    place_words = load_lexicon(
        gazetteer.names.selectExpr("explode(words) AS word").distinct()
    )
    labelled_articles = articles.join(
        prevent_broadcast(provinces), "article_id", "left"
    )
    return _train_and_predict(
        text_features(labelled_articles, gazetteer.lexicon, place_words),
        "unlocated",
        output,
    )
