"""Term extraction, corpus vocabulary and TF-IDF weighting."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode, expr

from storyatlas.execution import (
    get_broadcast_limit,
    materialize,
    materialize_columns,
    get_shuffle_partitions,
    prevent_broadcast,
)
from storyatlas.functions import text
from storyatlas.operators.bags import heaviest_terms, build_unit_vectors
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.numbering import with_row_index
from storyatlas.operators.skew import skew_join
from storyatlas.operators.tree_sum import Batches

# Size in bytes of a vocabulary row excluding its term, and the maximum size of a typical term.
_ROW_BYTES = 48
_TYPICAL_TERM_BYTES = 48
# Per-term overhead in an Arrow table, in bytes: a string offset and the weight.
_ARROW_ROW_BYTES = 12
# Target number of (article, term) pairs for one task to count and sort.
_USES_PER_TASK = 1_000_000


def with_terms(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``detail`` with its ``terms``, keeping duplicates and removing stop words and the footer."""
    passthrough_columns = articles.drop("detail").columns
    words = text.terms(
        text.without_footer("detail"), lexicon.unlisted(text.COMMON_WORDS)
    )
    return lexicon.attach(
        articles.select(*passthrough_columns, words.alias("words")), "words"
    ).selectExpr(
        *passthrough_columns,
        f"filter(words, word -> NOT {lexicon.is_stop_word('word')}) AS terms",
    )


def build_term_bags(
    articles: DataFrame, lexicon: Lexicon, key: str = "article_id"
) -> DataFrame:
    """Build a bag of words for each article: its ``key`` and its body's ``terms``."""
    return with_terms(articles.select(key, "detail"), lexicon)


def idf(df: str, articles: int) -> str:
    """Return a Spark SQL expression for the smoothed inverse document frequency."""
    return f"ln({1 + articles} / (1 + {df})) + 1"


def distinct_terms() -> Column:
    """Explode a bag into one row per distinct ``term``, plus an empty sentinel whose count is the corpus size."""
    return expr("explode(array_union(coalesce(terms, array()), array(''))) AS term")


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a corpus, which may be arbitrarily large.

    Attributes:
        terms: ``term, df, idf``.
        articles: the number of articles in the corpus, including those without text.
        uses: an upper bound on the sum of ``df``.
        size: an upper bound on the size of the terms in bytes.
    """

    terms: DataFrame
    articles: int
    uses: int
    size: int

    @classmethod
    def fit(
        cls, bags: DataFrame, max_df_percent: int = 90, min_df: int = 1
    ) -> "Vocabulary":
        """Compute document frequencies and drop the terms that are too common or too rare."""
        doc_freqs = materialize(
            bags.select(distinct_terms()).groupBy("term").agg(expr("count(*) AS df"))
        )
        totals = doc_freqs.selectExpr(
            "max(df)", "sum(df)", f"sum(octet_length(term) + {_ROW_BYTES}L)"
        ).first()
        num_articles, total_doc_freq, size_bytes = (total or 0 for total in totals)
        filtered_terms = doc_freqs.filter(
            f"term != '' AND df >= {min_df} AND df * 100 <= {num_articles * max_df_percent}"
        )
        return cls(
            filtered_terms.selectExpr("*", f"{idf('df', num_articles)} AS idf"),
            num_articles,
            total_doc_freq,
            size_bytes,
        )

    def size_with(self, bytes_per_term: int) -> int:
        """Return an upper bound on the size in bytes with ``bytes_per_term`` added to each term."""
        return self.size + self.size // _ROW_BYTES * bytes_per_term

    def broadcast(self) -> Broadcast | None:
        """Broadcast ``term, idf`` as a sorted Arrow table, or return ``None`` if it exceeds the broadcast limit."""
        spark = self.terms.sparkSession
        weights = self.terms.select("term", "idf")
        if self.size > (broadcast_limit := get_broadcast_limit(spark)):
            (size_bytes,) = weights.selectExpr(
                f"sum(octet_length(term) + {_ARROW_ROW_BYTES}L)"
            ).first()
            if size_bytes and size_bytes > broadcast_limit:
                return None
        return spark.sparkContext.broadcast(
            weights.toArrow().sort_by("term").combine_chunks()
        )

    def with_idf(
        self, term_rows: DataFrame, partitioned_by: str = "article_id"
    ) -> DataFrame:
        """Inner join to the vocabulary on ``term`` to add ``idf``, preserving the input partitioning.

        A vocabulary that is too large to broadcast is split by document frequency. At most ``n`` terms can
        each account for ``1/n`` of all (article, term) pairs, so those are broadcast; only rows with the
        remaining rare terms are shuffled, and none of those is a hot key.
        """
        broadcast_limit = get_broadcast_limit(term_rows.sparkSession)
        weights = self.terms.select("term", "idf")
        if self.size <= broadcast_limit:
            return term_rows.join(F.broadcast(weights), "term")
        max_broadcast_terms = max(
            broadcast_limit // (_ROW_BYTES + _TYPICAL_TERM_BYTES), 1
        )
        is_frequent = expr(
            f"df > {self.uses // max_broadcast_terms} AND octet_length(term) <= {_TYPICAL_TERM_BYTES}"
        )
        frequent_terms = self.terms.filter(is_frequent).select("term", "idf")
        return skew_join(term_rows, frequent_terms, weights, ["term"], partitioned_by)


@dataclass(frozen=True)
class Corpus:
    """Articles as ``article_id, terms`` bags of words, with the vocabulary used for TF-IDF weighting.

    The vocabulary may be fitted on other articles. Out-of-vocabulary terms are ignored.

    Weights are computed with the bags partitioned by the ``partitioned_by`` column, which weights and keywords retain.
    Bags already partitioned this way are not shuffled. ``partitions`` overrides a shuffle partition count that is too low.
    """

    bags: DataFrame
    vocabulary: Vocabulary
    partitioned_by: str = "article_id"
    partitions: int | None = None

    @classmethod
    def fit(
        cls,
        articles: DataFrame,
        lexicon: Lexicon,
        max_df_percent: int = 90,
        min_df: int = 1,
    ) -> "Corpus":
        """Tokenize the articles once and fit a vocabulary on them."""
        bags = materialize_columns(build_term_bags(articles, lexicon))
        vocabulary = Vocabulary.fit(bags, max_df_percent, min_df)
        min_partitions = vocabulary.uses // _USES_PER_TASK + 1
        return cls(
            bags,
            vocabulary,
            partitions=(
                min_partitions
                if min_partitions > get_shuffle_partitions(bags.sparkSession)
                else None
            ),
        )

    def term_statistics(self) -> DataFrame:
        """Return the vocabulary with each term's ``term_index``, in code point order, and total ``occurrences``."""
        occurrences = (
            self.bags.selectExpr("explode(terms) AS term")
            .groupBy("term")
            .agg(expr("count(*) AS occurrences"))
        )
        indexed_terms = with_row_index(
            self.vocabulary.terms.join(prevent_broadcast(occurrences), "term"),
            "term",
            "term_index",
        )
        return indexed_terms.select("term", "term_index", "df", "occurrences", "idf")

    def raw_weights(self) -> DataFrame:
        """Return ``article_id, term, tf, raw_weight``, where the raw weight is ``tf * idf``.

        Bags are repartitioned before exploding to keep the shuffle small, and later steps reuse the partitioning.
        """
        partition_args = [self.partitions] if self.partitions else []
        term_freqs = (
            self.bags.repartition(*partition_args, self.partitioned_by)
            .selectExpr(*self._key, "explode_outer(terms) AS term")
            .groupBy(*self._key, "term")
            .agg(expr("count(*) AS tf"))
        )
        terms_with_idf = self.vocabulary.with_idf(term_freqs, self.partitioned_by)
        return terms_with_idf.selectExpr(
            *self._key, "term", "tf", "tf * idf AS raw_weight"
        )

    def weights(self) -> DataFrame:
        """Return :meth:`raw_weights` with a ``weight`` column that is L2-normalized per article."""
        sum_of_squares = (
            f"sum(raw_weight * raw_weight) OVER (PARTITION BY {', '.join(self._key)})"
        )
        return self.raw_weights().selectExpr(
            "*", f"raw_weight / sqrt({sum_of_squares}) AS weight"
        )

    def vectors(self) -> DataFrame:
        """Return the sorted ``terms`` and their L2-normalized ``weights`` for each article that has terms."""
        if vocabulary := self._for_whole_bags():

            def vectorize_batches(batches: Batches) -> Batches:
                for batch in batches:
                    terms, weights = build_unit_vectors(
                        batch["terms"], vocabulary.value
                    )
                    yield pa.record_batch(
                        {
                            "article_id": batch["article_id"],
                            "terms": terms,
                            "weights": weights,
                        }
                    )

            id_type = self.bags.schema["article_id"].dataType.simpleString()
            schema = f"article_id {id_type}, terms array<string>, weights array<double>"
            return (
                self.bags.select("article_id", "terms")
                .mapInArrow(vectorize_batches, schema)
                .filter("size(terms) > 0")
            )
        return (
            self.raw_weights()
            .groupBy(self._key)
            .agg(expr("sort_array(collect_list(struct(term, raw_weight))) AS entries"))
            .selectExpr(
                "article_id",
                "entries.term AS terms",
                """aggregate(entries.raw_weight, 0D, (squares, raw) -> squares + raw * raw,
                    squares -> transform(entries.raw_weight, raw -> raw / sqrt(squares))) AS weights""",
            )
        )

    def keywords(self, count: int = 3) -> DataFrame:
        """Return ``article_id, topics``: the top terms by descending TF-IDF for each article that has terms."""
        if (top_terms := self.keyword_column(count)) is not None:
            # Explode a single-element array so the optimizer does not re-evaluate the UDF for the size filter.
            return self.bags.select(
                *self._key, explode(array(top_terms)).alias("topics")
            ).filter("size(topics) > 0")
        ranked_terms = select_top_terms(
            self.raw_weights(), self._key, count, "raw_weight DESC"
        )
        return ranked_terms.groupBy(self._key).agg(
            expr("sort_array(collect_list(struct(term_rank, term))).term AS topics")
        )

    def keyword_column(self, count: int = 3) -> Column | None:
        """Return a column computing :meth:`keywords` from ``terms``, or ``None`` if a join or aggregation is needed."""
        if not (vocabulary := self._for_whole_bags()):
            return None

        @arrow_udf("array<string>")
        def keywords(bags: pa.Array) -> pa.Array:
            return heaviest_terms(bags, vocabulary.value, count)

        return keywords("terms")

    def _for_whole_bags(self) -> Broadcast | None:
        """Broadcast the vocabulary for row-wise weighting if it fits and each article has one bag, else ``None``."""
        has_unique_keys = (
            self.bags.groupBy(self._key).count().filter("count > 1").isEmpty()
        )
        return self.vocabulary.broadcast() if has_unique_keys else None

    @property
    def _key(self) -> list[str]:
        return list(dict.fromkeys(["article_id", self.partitioned_by]))


def select_top_terms(
    term_rows: DataFrame,
    group_columns: list[str],
    count: int,
    order_by: str = "weight DESC",
) -> DataFrame:
    """Keep the top ``count`` rows per group in the given order, breaking ties by ascending ``term``.

    Adds a 1-based ``term_rank``. Spark limits each group before the shuffle, so large groups do not cause skew.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(group_columns)} ORDER BY {order_by}, term)"
    return term_rows.withColumn("term_rank", expr(rank)).filter(f"term_rank <= {count}")
