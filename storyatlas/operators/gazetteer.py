"""Known place names, normalized the same way as article text and indexed for matching."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower

from storyatlas.execution import get_broadcast_limit, materialize, total_bytes
from storyatlas.functions import similarity, text
from storyatlas.operators.fuzzy_join import build_segment_index
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.lookup import Lookup

# Maximum size of the largest lookup table (the first-word index) as a multiple of the gazetteer's size.
_LOOKUP_GROWTH = 8
_MAX_PREFILTER_WORDS = 3


def _select_non_null_places(raw_df: DataFrame) -> DataFrame:
    """Select ``name, province, district`` from rows without nulls. Missing region columns become empty strings."""
    region_cols = (
        col(name) if name in raw_df.columns else lit("").alias(name)
        for name in ("province", "district")
    )
    return raw_df.dropna().select(
        text.normalize_whitespace(lower("locations")).alias("name"), *region_cols
    )


def collect_areas_by_name(raw_df: DataFrame) -> DataFrame:
    """Return ``name, areas``: the distinct ``province, district`` pairs for each place name."""
    return (
        _select_non_null_places(raw_df)
        .groupBy("name")
        .agg(expr("collect_set(struct(province, district)) AS areas"))
    )


def clean_names(raw_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Normalize and deduplicate place names into ``name, words, label, source_rows, province, district``.

    ``raw_df`` has ``locations`` and, optionally, ``province`` and ``district``. Rows with a null in
    any column are dropped, as are names with no tokens. A name that occurs in several districts is
    assigned the first one, ordered by province and then district.
    """
    aggregations = expr("count(*) AS source_rows"), expr(
        "min(struct(province, district)) AS region"
    )
    names = _select_non_null_places(raw_df).groupBy("name").agg(*aggregations)
    return (
        lexicon.with_tokens(names, "words", "name")
        .filter("size(words) > 0")
        .selectExpr(
            "name",
            "words",
            "array_join(words, ' ') AS label",
            "source_rows",
            "region.*",
        )
    )


@dataclass(frozen=True)
class Gazetteer:
    """Normalized place names, and the lexicon that must also be applied to articles before matching.

    Lookup tables use broadcast joins if the gazetteer is ``small``, and salted shuffle joins otherwise.
    """

    names: DataFrame
    lexicon: Lexicon
    most_words: int
    longest_first_word: int
    small: bool

    @classmethod
    def load(cls, raw_df: DataFrame, lexicon: Lexicon) -> "Gazetteer":
        """Clean the raw place names and compute their size statistics once, for reuse across batches."""
        names = materialize(clean_names(raw_df, lexicon))
        stats = names.agg(
            expr("max(size(words))"), expr("max(length(words[0]))"), total_bytes()
        )
        max_words, max_first_word_length, size_bytes = stats.first()
        can_broadcast = size_bytes * _LOOKUP_GROWTH <= get_broadcast_limit(
            raw_df.sparkSession
        )
        return cls(
            names, lexicon, max_words or 1, max_first_word_length or 0, can_broadcast
        )

    @property
    def screened_words(self) -> int:
        """Number of words to prefilter after the first. Longer names (``is_long``) are always compared in full."""
        return min(self.most_words - 1, _MAX_PREFILTER_WORDS)

    def lookup(self, *columns: str) -> Lookup:
        """Select the given SQL expressions from the names, as a lookup for joining to a large table."""
        return self._for_join(self.names.selectExpr(*columns))

    def places(self) -> Lookup:
        """Return a ``label, place`` lookup that maps each full label to its lexicographically first name."""
        return self._for_join(
            self.names.groupBy("label").agg(expr("min(name) AS place"))
        )

    def names_by_first_word(self) -> Lookup:
        """Return a ``word, names`` lookup of place names grouped by their first word."""
        return self._for_join(
            self.names.groupBy(expr("words[0] AS word")).agg(
                expr("collect_list(name) AS names")
            )
        )

    def first_word_index(self, threshold: int) -> Lookup:
        """Build a fuzzy join index of each name's first ``word``.

        Each word carries its lexicographically first name and the maximum number of words that follow it.
        """
        first_words = self.names.groupBy(expr("words[0] AS word")).agg(
            expr("min(name) AS first_name"), expr("max(size(words)) - 1 AS reach")
        )
        return self._for_join(build_segment_index(first_words, threshold))

    def continuations(self, include_all_names: bool) -> Lookup:
        """Index each multi-word ``name`` by ``first_word``, with ``later_words`` and their ``width_i`` and ``mask_i``.

        Names that share their first and last word all produce the same label when only those two
        match. Unless ``include_all_names`` is set, only the lexicographically first of them gets a
        character bitmask for its last word, so such a match doesn't fan out to all of them.
        """
        window_spec = "PARTITION BY words[0], size(words), element_at(words, -1)"
        include_last_word = (
            "true" if include_all_names else f"name = min(name) OVER ({window_spec})"
        )
        names = self.names.filter("size(words) > 1").selectExpr(
            "words[0] AS first_word",
            "name",
            "slice(words, 2, size(words)) AS later_words",
            f"size(words) - IF({include_last_word}, 1, 2) AS screened",
            f"size(words) - 1 > {self.screened_words} AS is_long",
        )
        signature_cols = similarity.word_signature_columns(
            "later_words", "screened", self.screened_words
        )
        return self._for_join(names.selectExpr("* EXCEPT (screened)", *signature_cols))

    def _for_join(self, df: DataFrame) -> Lookup:
        return Lookup(df, self.small)
