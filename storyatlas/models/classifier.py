"""Naive Bayes classification of articles by their text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, desc, expr

from storyatlas.execution import materialize, register_pickle_by_value
from storyatlas.functions import text
from storyatlas.models.blocks import Block, look_up_terms, iter_lookup_results
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.tree_sum import Batches

register_pickle_by_value(__name__)

# Log probabilities use fixed-point integers so that sums are exact regardless of order.
_FIXED_POINT_SCALE = 2**24


def text_features(
    articles: DataFrame, lexicon: Lexicon, extra_stop_words: Lexicon | None = None
) -> DataFrame:
    """Tokenize the combined header, summary and body, returning ``article_id, label, tokens``.

    Stop words from ``extra_stop_words`` are also removed. One empty token is appended to every
    article so that it has a feature even if it has no text.
    """
    full_text = concat_ws(" ", "header", "summary", text.without_footer("detail"))
    tokens = lexicon.with_tokens(
        articles.select("article_id", "label", full_text.alias("text")),
        "tokens",
        "text",
    )
    if extra_stop_words is not None:
        filtered_tokens = expr(
            f"filter(tokens, token -> NOT {extra_stop_words.is_stop_word('token')})"
        )
        tokens = extra_stop_words.attach(tokens, "tokens").withColumn(
            "tokens", filtered_tokens
        )
    return tokens.selectExpr(
        "article_id", "label", "array_append(tokens, '') AS tokens"
    )


def _predict_block_labels(
    block: Block, gains: pa.StructArray, labels: pa.Table
) -> pa.RecordBatch:
    """Score a block of token counts one label at a time, keeping a running argmax per article.

    ``gains`` lists ``label_nos`` and ``gains`` per token. ``labels`` is sorted and has ``prior`` and ``unseen`` columns.
    """
    label_ids, flat_gains = (
        gains.field(name).flatten().to_numpy() for name in ("label_nos", "gains")
    )
    token_indices = np.repeat(
        np.arange(len(gains)), gains.field("gains").value_lengths()
    )
    order = np.argsort(label_ids)
    unique_label_ids, offsets = np.unique(label_ids[order], return_index=True)
    prior = labels["prior"].to_numpy()
    unseen = labels["unseen"].to_numpy()
    lengths = block.by_article(block.weights)
    best_label = np.full(len(lengths), -1)
    max_score = np.full(len(lengths), -np.inf)
    sum_exp = np.zeros(len(lengths))
    for label_id, entries in zip(unique_label_ids, np.split(order, offsets[1:])):
        token_gains = np.zeros(len(gains), np.int64)
        token_gains[token_indices[entries]] = flat_gains[entries]
        article_gains = block.by_article(block.weights * token_gains[block.columns])
        rows = np.flatnonzero(article_gains)
        score = (
            prior[label_id]
            + lengths[rows] * unseen[label_id]
            + article_gains[rows] / _FIXED_POINT_SCALE
        )
        new_max = np.maximum(max_score[rows], score)
        sum_exp[rows] = sum_exp[rows] * np.exp(max_score[rows] - new_max) + np.exp(
            score - new_max
        )
        best_label[rows[score > max_score[rows]]] = label_id
        max_score[rows] = new_max
    scored_rows = np.flatnonzero(best_label >= 0)
    predicted = labels["label"].take(best_label[scored_rows]).combine_chunks()
    return pa.record_batch(
        {
            "article_id": block.ids.take(scored_rows),
            "predicted": predicted,
            "confidence": 1 / sum_exp[scored_rows],
        }
    )


@dataclass(frozen=True)
class TextClassifier:
    """Multinomial naive Bayes, stored as a DataFrame to scale to any number of tokens and labels.

    Attributes:
        counts: ``token, label, count``. The empty token's count is the number of articles with that label.
        smoothing: the additive smoothing constant applied to every count.
    """

    counts: DataFrame
    smoothing: float = 0.3

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TextClassifier":
        """Count tokens per label in the output of :func:`text_features`. Raises ``ValueError`` if there are none."""
        counts = materialize(
            train_df.selectExpr("explode(tokens) AS token", "label")
            .groupBy("token", "label")
            .count()
        )
        if counts.isEmpty():
            raise ValueError("Need at least one labelled article to learn from.")
        return cls(counts)

    @property
    def commonest_label(self) -> str:
        """The most frequent label in the training set."""
        return (
            self.counts.filter("token = ''")
            .orderBy(desc("count"), "label")
            .first()
            .label
        )

    def predict(self, articles: DataFrame) -> DataFrame:
        """Classify ``tokens``, returning ``article_id, predicted, confidence``. Ties go to the label that sorts first.

        A label's score is a baseline that treats all tokens as unseen, plus a log-likelihood gain for each seen token.
        Each block is joined to the gains of its distinct tokens, which avoids a row per article, token and label.
        Only three values per label are broadcast. Rows with the same ``article_id`` are merged into one document.
        """
        spark, counts = articles.sparkSession, self.counts
        vocab_size = counts.select("token").distinct().count()
        label_stats = (
            counts.filter("label IS NOT NULL")
            .groupBy("label")
            .agg(
                expr("ln(sum(IF(token = '', count, 0))) AS prior"),
                expr(
                    f"ln({self.smoothing}D / (sum(count) + {self.smoothing * vocab_size}D)) AS unseen"
                ),
            )
        )
        labels = spark.sparkContext.broadcast(
            label_stats.toArrow().sort_by("label").combine_chunks()
        )
        label_ids = pa.table(
            {
                "label": labels.value["label"],
                "label_no": np.arange(len(labels.value), dtype=np.int32),
            }
        )
        gains = (
            counts.join(broadcast(spark.createDataFrame(label_ids)), "label", "left")
            .withColumn(
                "gain",
                expr(f"int(ln(1 + count / {self.smoothing}D) * {_FIXED_POINT_SCALE})"),
            )
            .groupBy(col("token").alias("term"))
            .agg(
                expr(
                    "collect_list(struct(label_no, gain)) FILTER (WHERE label IS NOT NULL) AS seen"
                )
            )
            .selectExpr("term", "seen.label_no AS label_nos", "seen.gain AS gains")
        )
        bags = articles.selectExpr("article_id", "tokens AS terms")
        if not bags.groupBy("article_id").count().filter("count > 1").isEmpty():
            bags = bags.groupBy("article_id").agg(
                expr("flatten(collect_list(terms)) AS terms")
            )

        def predict_partition(batches: Batches) -> Batches:
            for block, block_gains in iter_lookup_results(batches):
                yield _predict_block_labels(block, block_gains, labels.value)

        schema = f"article_id {bags.schema['article_id'].dataType.simpleString()}, predicted string, confidence double"
        return look_up_terms(bags, gains).mapInArrow(predict_partition, schema)
