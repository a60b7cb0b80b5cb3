"""Stop word removal and lemmatization as Spark SQL expressions, so text is cleaned map-side."""

import json
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from storyatlas.execution import materialize
from storyatlas.functions import text

INLINE_LIMIT = 50_000


class Lexicon(ABC):
    """Stop word and lemma lookups for text cleaning.

    The lookups are used inside SQL lambdas, so they take and return Spark SQL expression strings.
    They are only valid on a DataFrame returned by :meth:`attach`.
    """

    @abstractmethod
    def attach(self, df: DataFrame, words_expr: str) -> DataFrame:
        """Prepare ``df`` for lookups on ``words_expr``, an array of words in any letter case."""

    @abstractmethod
    def is_stop_word(self, word: str) -> str:
        """Return a predicate that checks whether a lowercase word is a stop word."""

    @abstractmethod
    def lemma(self, word: str) -> str:
        """Return an expression for the lemma of a lowercase word, which is null for unknown forms."""

    def unlisted(self, words: Iterable[str]) -> list[str]:
        """Return the words that are not known to be stop words."""
        return list(words)

    def is_surely_stop_word(self, word: str) -> str:
        """Like :meth:`is_stop_word`, but valid on any DataFrame at the cost of possible false negatives."""
        return "false"

    def base_form(self, word: str) -> str:
        """Replace a lowercase word with its lemma, if it has one. The lookup is not recursive."""
        return f"coalesce({self.lemma(word)}, {word})"

    def content_words(self, words_expr: str) -> str:
        """Remove stop words from an array, preserving the case of the remaining words."""
        return f"filter({words_expr}, spelling -> NOT {self.is_stop_word('lower(spelling)')})"

    def base_forms(self, words_expr: str) -> str:
        """Lowercase each word in an array and apply :meth:`base_form`."""
        return f"transform(transform({words_expr}, spelling -> lower(spelling)), word -> {self.base_form('word')})"

    def with_tokens(self, df: DataFrame, output_col: str, input_col: str) -> DataFrame:
        """Tokenize ``input_col`` into ``output_col``, removing stop words and lemmatizing the rest."""
        tokenized_df = df.withColumn(
            output_col, text.words(text.remove_soft_hyphens(input_col))
        )
        filtered_expr = f"filter(transform({output_col}, spelling -> lower(spelling)), word -> NOT {self.is_stop_word('word')})"
        tokens_expr = f"transform({filtered_expr}, word -> {self.base_form('word')}) AS {output_col}"
        return self.attach(tokenized_df, output_col).selectExpr(
            *(
                tokens_expr if name == output_col else name
                for name in tokenized_df.columns
            )
        )


def load_lexicon(
    stop_words: DataFrame,
    lemmas: DataFrame | None = None,
    inline_limit: int = INLINE_LIMIT,
) -> Lexicon:
    """Build a lexicon from ``stop_words(word)`` and ``lemmas(form, lemma)``.

    If a form has several lemmas, the shortest is used, with ties broken lexicographically. Up to
    ``inline_limit`` entries are inlined as plan literals; larger lexicons use a join, with the same result.
    """
    entries = stop_words.dropna().selectExpr("word", "string(NULL) AS lemma")
    if lemmas is not None:
        entries = entries.union(lemmas.dropna().select("form", "lemma"))
    rows = entries.coalesce(1).take(inline_limit + 1)
    return InlineLexicon(rows) if len(rows) <= inline_limit else JoinedLexicon(entries)


def _to_sql_literal(value: str) -> str:
    """Return a SQL string literal. Non-alphanumeric values are hex-encoded to avoid escaping."""
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"


class InlineLexicon(Lexicon):
    """Small lexicon inlined in the query plan. ``entries`` are ``(word, lemma)``; a null lemma marks a stop word."""

    def __init__(self, entries: Iterable[tuple[str, str | None]]) -> None:
        entries = set(map(tuple, entries))
        self._stop_words = sorted(word for word, lemma in entries if lemma is None)
        # Hash into many small maps, because a Spark map lookup is a linear scan.
        buckets: list[dict[str, str]] = [{} for _ in range(len(entries) // 3 + 1)]
        for _, lemma, form in sorted(
            (len(lemma), lemma, form) for form, lemma in entries if lemma is not None
        ):
            buckets[zlib.crc32(form.encode()) % len(buckets)].setdefault(form, lemma)
        self._bucket_count = len(buckets)
        self._buckets = f"from_json({_to_sql_literal(json.dumps(buckets))}, 'array<map<string, string>>')"

    def attach(self, df: DataFrame, words_expr: str) -> DataFrame:
        return df

    def is_stop_word(self, word: str) -> str:
        return (
            f"({word} IN ({', '.join(map(_to_sql_literal, self._stop_words))}))"
            if self._stop_words
            else "false"
        )

    def unlisted(self, words: Iterable[str]) -> list[str]:
        return [word for word in words if word not in self._stop_words]

    def is_surely_stop_word(self, word: str) -> str:
        return self.is_stop_word(word)

    def lemma(self, word: str) -> str:
        return f"{self._buckets}[int(crc32({word}) % {self._bucket_count})][{word}]"


class JoinedLexicon(Lexicon):
    """Lexicon of any size. A join adds the ``stop_words`` and ``lemmas`` that apply to each row's words."""

    def __init__(self, entries: DataFrame) -> None:
        self._entries = entries.groupBy("word").agg(
            expr("bool_or(lemma IS NULL) AS is_stop_word"),
            expr(
                "min_by(lemma, struct(length(lemma), lemma)) FILTER (WHERE lemma IS NOT NULL) AS lemma"
            ),
        )

    def attach(self, df: DataFrame, words_expr: str) -> DataFrame:
        indexed_df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
        row_entries_df = (
            indexed_df.selectExpr(
                "row_id",
                f"explode(array_distinct(transform({words_expr}, word -> lower(word)))) AS word",
            )
            .join(self._entries, "word")
            .groupBy("row_id")
            .agg(
                expr("collect_list(word) FILTER (WHERE is_stop_word) AS stop_words"),
                expr("map_from_entries(collect_list(struct(word, lemma))) AS lemmas"),
            )
        )
        return indexed_df.join(row_entries_df, "row_id", "left").drop("row_id")

    def is_stop_word(self, word: str) -> str:
        return f"(array_contains(stop_words, {word}) IS TRUE)"

    def lemma(self, word: str) -> str:
        return f"lemmas[{word}]"
