"""A self-supervised proper noun tagger that ignores letter case at prediction time.

Mid-sentence capitalisation almost always indicates a proper noun, so those positions provide the
training labels. The tagger learns log-odds shifts for the word, its suffix and its neighbours,
then scores every position using only those features. This lets it reject ordinary words at the
start of a sentence and detect names typed in lower case.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode_outer,
    expr,
    lit,
    lower,
    octet_length,
)

from storyatlas.execution import (
    get_broadcast_limit,
    materialize,
    total_bytes,
    prevent_broadcast,
)
from storyatlas.functions import text
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.lookup import sparse_left_join
from storyatlas.operators.skew import build_hot_key_filter
from storyatlas.operators.tokens import build_neighbour_exprs, tokenize_segments
from storyatlas.sources.store import Dataset, Store

SHIFTS = Dataset("shifts", "cue string, value string, seen bigint, shift double")
SUMMARY = Dataset("tagger", "prior double, size bigint")

# The features are correlated, so only the word itself gets full weight.
_FEATURE_WEIGHTS = {"word": 1.0, "ending": 0.3, "previous": 0.6, "following": 0.3}
# Log odds are quantized to multiples of 1 / scale so that sums are exact regardless of order.
_LOG_ODDS_SCALE = 2**24
_SUFFIX_LENGTH = 3
# Size in bytes of a model row with one shift per feature, excluding its value string.
_ROW_BYTES = 48 + 8 * len(_FEATURE_WEIGHTS)


def _extract_token_features(
    articles: DataFrame, lexicon: Lexicon, by_segment: bool = True, look_ahead: int = 0
) -> DataFrame:
    """Return the ``clean_tokens`` rows with their ``spelling`` and features. Context features include stop words."""
    content_indices = f"array_compact(transform(words, (word, i) -> IF({lexicon.is_stop_word('lower(word)')}, NULL, i)))"
    return (
        lexicon.attach(tokenize_segments(articles, by_segment), "words")
        .withColumn("content", expr(content_indices))
        .withColumn(
            "tokens", expr(lexicon.base_forms("transform(content, i -> words[i])"))
        )
        .selectExpr("*", "posexplode_outer(content) AS (pos, i)")
        .filter("pos IS NOT NULL")
        .selectExpr(
            *articles.drop("detail").columns,
            "seg",
            "pos",
            "tokens[pos] AS token",
            "words[i] AS spelling",
            *build_neighbour_exprs(look_ahead),
            "lower(words[i]) AS word",
            f"right(lower(words[i]), {_SUFFIX_LENGTH}) AS ending",
            "coalesce(lower(get(words, i - 1)), '') AS previous",
            "coalesce(lower(get(words, i + 1)), '') AS following",
        )
    )


def _with_rare_shifts(
    articles: DataFrame, lexicon: Lexicon, common_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Add ``rare_shifts``, which maps each article's candidate feature values in ``rare_df`` to their shifts."""
    # Skip stop word suffixes: stop words are never tagged, so these can be rare in the model yet occur in most articles.
    suffix_expr = (
        f"IF({lexicon.is_surely_stop_word('word')}, '', right(word, {_SUFFIX_LENGTH}))"
    )
    feature_values = (
        articles.select(
            "article_id",
            explode_outer(text.words(text.remove_soft_hyphens("detail"))).alias("word"),
        )
        .withColumn("word", lower("word"))
        .selectExpr("article_id", f"explode(array(word, {suffix_expr})) AS value")
        .join(common_df, "value", "left_anti")
    )
    article_shifts = (
        feature_values.join(prevent_broadcast(rare_df), "value")
        .groupBy("article_id")
        .agg(
            expr("map_from_entries(collect_set(struct(value, shifts))) AS rare_shifts")
        )
    )
    return sparse_left_join(articles, article_shifts, "article_id")


@dataclass(frozen=True)
class ProperNounTagger:
    """A proper noun tagger fitted on a corpus.

    Attributes:
        shifts: ``cue, value, seen, shift`` for every observed feature value, with no minimum frequency.
        prior: the log odds that a word is a proper noun.
        size: the size of the shifts in bytes.
    """

    shifts: DataFrame
    prior: float
    size: int

    @classmethod
    def fit(cls, articles: DataFrame, lexicon: Lexicon) -> "ProperNounTagger":
        """Fit the tagger using mid-sentence capitalisation as the training label."""
        stack_args = ", ".join(
            f"'{feature}', {feature}, {weight}D"
            for feature, weight in _FEATURE_WEIGHTS.items()
        )
        counts = materialize(
            _extract_token_features(articles.select("article_id", "detail"), lexicon)
            .filter("previous != ''")
            .selectExpr("*", r"int(spelling RLIKE r'^\p{Lu}') AS proper")
            .selectExpr(
                "proper",
                f"stack({len(_FEATURE_WEIGHTS)}, {stack_args}) AS (cue, value, trust)",
            )
            .groupBy("cue", "value", "trust")
            .agg(expr("count(*) AS seen"), expr("sum(proper) AS proper"))
        )
        word_aggs = (
            expr(f"sum({name}) FILTER (WHERE cue = 'word')")
            for name in ("seen", "proper")
        )
        word_count, proper_count, size = (
            total or 0 for total in counts.agg(*word_aggs, total_bytes()).first()
        )
        base_rate = (proper_count + 1) / (word_count + 2)
        prior = (
            round(math.log(base_rate / (1 - base_rate)) * _LOG_ODDS_SCALE)
            / _LOG_ODDS_SCALE
        )
        shift_expr = f"trust * (ln((proper + {base_rate}D) / (seen - proper + {1 - base_rate}D)) - ({prior}D))"
        shifts = counts.selectExpr(
            "cue",
            "value",
            "seen",
            f"rint({shift_expr} * {_LOG_ODDS_SCALE}) / {_LOG_ODDS_SCALE} AS shift",
        )
        return cls(shifts, prior, size)

    @classmethod
    def load(cls, store: Store) -> "ProperNounTagger":
        """Load a tagger written by :meth:`save`."""
        summary = store.read(SUMMARY).first()
        if summary is None:
            raise FileNotFoundError(f"No tagger has been saved in {store.path}.")
        return cls(store.read(SHIFTS), *summary)

    def save(self, store: Store) -> None:
        """Overwrite the store with this tagger."""
        store.replace(
            {
                SHIFTS: self.shifts,
                SUMMARY: SUMMARY.single_row(store.spark, self.prior, self.size),
            }
        )

    def tag(
        self,
        articles: DataFrame,
        lexicon: Lexicon,
        by_segment: bool = True,
        look_ahead: int = 0,
    ) -> DataFrame:
        """Return the ``clean_tokens`` rows with their ``spelling`` and an ``is_candidate`` flag for proper nouns.

        Also adds the proper noun ``probability``. If the model exceeds the broadcast limit, only its most frequent
        values are broadcast and the rest are joined to articles before tokenization. Token rows are therefore never
        shuffled, and an article's text is shuffled only if it may contain a rare value.
        """
        shift_aggs = ", ".join(
            f"coalesce(sum(shift) FILTER (WHERE cue = '{feature}'), 0D)"
            for feature in _FEATURE_WEIGHTS
        )
        model = self.shifts.groupBy("value").agg(
            expr("sum(seen) AS seen"), expr(f"array({shift_aggs}) AS shifts")
        )
        is_common, all_fit = lit(True), True
        if self.size > (limit := get_broadcast_limit(articles.sparkSession)):
            model = materialize(model)
            is_common, all_fit = build_hot_key_filter(
                model, "value", "seen", octet_length("value") + _ROW_BYTES, limit
            )
            # Always broadcast the empty value: it marks a segment boundary, so it occurs in every article.
            is_common |= col("value") == ""
        common_df = broadcast(model.filter(is_common).drop("seen"))
        if not all_fit:
            articles = _with_rare_shifts(
                articles, lexicon, common_df, model.filter(~is_common)
            )
        tokens = _extract_token_features(articles, lexicon, by_segment, look_ahead)
        output_cols = tokens.drop(*_FEATURE_WEIGHTS, "rare_shifts").columns
        log_odds = lit(self.prior)
        for index, feature in enumerate(_FEATURE_WEIGHTS):
            shifts_expr = (
                "shifts" if all_fit else f"coalesce(shifts, rare_shifts[{feature}])"
            )
            tokens = tokens.join(common_df, expr(f"value = {feature}"), "left")
            tokens = tokens.selectExpr(
                "* EXCEPT (value, shifts)", f"{shifts_expr}[{index}] AS {feature}_shift"
            )
            log_odds += coalesce(f"{feature}_shift", lit(0.0))
        return tokens.select(
            *output_cols,
            (log_odds > 0).alias("is_candidate"),
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )
