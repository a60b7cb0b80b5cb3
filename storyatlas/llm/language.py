"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the method of Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for
language identification" (2016). Features are counted in Spark, and texts are scored map-side without a shuffle.
"""

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from storyatlas.execution import (
    broadcast_if_small,
    materialize,
    register_pickle_by_value,
)
from storyatlas.llm.batches import (
    Kernel,
    MemoizedKernel,
    to_binary_array,
    character_offsets,
    flatten_binary_array,
    apply_in_batches,
    lengths_to_parent_indices,
    concat_ranges,
    sanitize_utf8,
)

register_pickle_by_value(__name__)

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1_000

_WORD = r"\p{L}[\p{L}\p{M}]*+"
# The order reserved for whole words. The order of a character n-gram is its length.
_WHOLE_WORD_ORDER = 0
# Count assigned to features unseen in a language. Well below 1, so that a word seen once is still strong evidence.
_SMOOTHING_PSEUDOCOUNT = 0.05
# Known-word pseudocount added to every text, so that short texts do not get a low familiarity by chance.
_FAMILIARITY_PRIOR = 3
# If most words are out of vocabulary, as in scripts without spaces, unknown words are not evidence against a language.
_MIN_RECURRENCE = 0.5
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "familiarity": "double"}
_BATCH_SCORES = 2 * 1024 * 1024
_HASH_RANGE = 2**62
_HUGE_TEXT_BYTES = 1024 * 1024
_NUM_SALTS = 32


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A feature vocabulary and a feature-by-language matrix of log relative frequencies for each order.

    ``seen_words`` flags the languages in which each word occurred. ``recurrence`` is the expected in-vocabulary
    word rate of a new text in each language, or 0 if the rate is too low to be informative.
    The model was trained on at most ``texts_per_language`` texts per language.
    """

    languages: list[str]
    features: list[pa.Array]
    log_frequencies: list[np.ndarray]
    seen_words: np.ndarray
    recurrence: np.ndarray
    texts_per_language: int

    def word_scores(self, words: pa.Array) -> pa.FixedSizeListArray:
        """Score each word per language. Unknown words back off to the mean score of their longest known n-grams.

        A word with no known characters scores 0 in every language, so it does not favour any of them.
        """
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        is_known, log_freqs = self._look_up(_WHOLE_WORD_ORDER, words)
        scores[is_known] = log_freqs
        pending = np.flatnonzero(~is_known)
        utf8, offsets = flatten_binary_array(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        )
        char_offsets = character_offsets(utf8)
        characters = to_binary_array(utf8, char_offsets).cast(pa.string())
        bounds = np.searchsorted(char_offsets, offsets)
        for order in range(len(self.features) - 1, _WHOLE_WORD_ORDER, -1):
            counts = np.maximum(bounds[pending + 1] - bounds[pending] - order + 1, 0)
            starts = concat_ranges(bounds[pending], counts)
            ngrams = pc.binary_join_element_wise(
                *(characters.take(starts + shift) for shift in range(order)), ""
            )
            is_known, log_freqs = self._look_up(order, ngrams)
            word_indices = lengths_to_parent_indices(counts)[is_known]
            hit_counts = np.bincount(word_indices, minlength=len(pending))
            scores[pending] = (
                _sum_rows_by_group(log_freqs, word_indices, len(pending))
                / np.maximum(hit_counts, 1)[:, None]
            )
            pending = pending[hit_counts == 0]
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))

    def start_kernel(self) -> Kernel:
        """Create a kernel that maps tokenized texts to ``lang_pred, score, familiarity``."""
        return partial(self._predict, MemoizedKernel(self._describe))

    def _describe(self, words: pa.Array) -> pa.StructArray:
        """Return the per-language ``scores`` and ``seen`` flags for each word."""
        vocab_indices = pc.index_in(words, self.features[_WHOLE_WORD_ORDER])
        seen = np.zeros((len(words), len(self.languages)), np.uint8)
        seen[np.asarray(vocab_indices.is_valid())] = self.seen_words[
            np.asarray(vocab_indices.drop_null())
        ]
        flags = pa.FixedSizeListArray.from_arrays(seen.ravel(), len(self.languages))
        return pa.StructArray.from_arrays(
            [self.word_scores(words), flags], ["scores", "seen"]
        )

    def _look_up(self, order: int, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocab_indices = pc.index_in(features, self.features[order])
        return (
            np.asarray(vocab_indices.is_valid()),
            self.log_frequencies[order][np.asarray(vocab_indices.drop_null())],
        )

    def _predict(self, describe_words: Kernel, texts: pa.ListArray) -> pa.StructArray:
        lengths = np.asarray(pc.list_value_length(texts))
        text_indices = lengths_to_parent_indices(lengths)
        word_stats = describe_words(texts.flatten())
        scores, seen = (
            np.asarray(field.flatten()).reshape(-1, len(self.languages))
            for field in word_stats.flatten()
        )
        # Words in a text are highly correlated, so evidence grows only with the square root of the word count.
        logits = (
            _sum_rows_by_group(scores, text_indices, len(texts))
            / np.sqrt(np.maximum(lengths, 1))[:, None]
        )
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        best = logits.argmax(axis=1)
        has_words = lengths > 0
        known_counts = np.bincount(
            text_indices,
            seen[np.arange(len(text_indices)), best[text_indices]],
            len(texts),
        )
        familiarity = (known_counts + _FAMILIARITY_PRIOR) / (
            self.recurrence[best] * lengths + _FAMILIARITY_PRIOR
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_words, best, len(self.languages))
        )
        metrics = confidence * has_words, np.minimum(familiarity, 1) * has_words
        return pa.StructArray.from_arrays([labels, *metrics], list(_PREDICTION_FIELDS))


def _sum_rows_by_group(
    rows: np.ndarray, group_indices: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_indices, column, num_groups) for column in rows.T], axis=1
    )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(sanitize_utf8(text)), lit(_WORD), 0)


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language and return ``lang, text, rank``.

    Sampling runs on hashes, prefiltered to about twice the sample size before they are shuffled, so a dominant
    language does not cause skew. One row per hash is then fetched by its ``tag``, so a heavily duplicated text
    is shuffled only once. Oversized texts rank last, so they are dropped first if the sample has to shrink.
    """
    hashed_docs = labelled.withColumn("draw", pmod(xxhash64("text"), lit(_HASH_RANGE)))
    hashes = materialize(
        hashed_docs.withColumn("is_huge", octet_length("text") > _HUGE_TEXT_BYTES).drop(
            "text"
        )
    )
    text_counts = materialize(
        hashes.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    sampled_keys = (
        hashes.join(broadcast_if_small(text_counts), "lang")
        .filter(col("draw") / _HASH_RANGE * col("texts") <= 2 * texts_per_language + 50)
        .groupBy("lang", "is_huge", "draw", spark_partition_id() % _NUM_SALTS)
        .agg(F.min("tag").alias("tag"))
        .groupBy("lang", "is_huge", "draw")
        .agg(F.min("tag").alias("tag"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy("is_huge", "draw")),
        )
        .filter(col("rank") <= texts_per_language)
    )
    sampled_docs = hashed_docs.join(
        broadcast_if_small(materialize(sampled_keys)), ["lang", "draw", "tag"]
    )
    return (
        sampled_docs.select("lang", "text", "rank")
        .distinct()
        .repartition("lang", "rank")
    )


def _count_features(sample: DataFrame, max_order: int) -> DataFrame:
    """Count words and the character n-grams of space-padded words as ``lang, order, feature, count``.

    ``rank`` is the lowest rank of any text that contains the feature.
    """
    return (
        sample.select("lang", "rank", explode(_tokenize("text")).alias("word"))
        .groupBy("lang", "word")
        .agg(count("*").alias("count"), F.min("rank").alias("rank"))
        .selectExpr("*", "split(concat(' ', word, ' '), '') AS characters")
        .selectExpr(
            "*",
            f"explode(sequence({_WHOLE_WORD_ORDER}, least({max_order}, size(characters)))) AS order",
        )
        .selectExpr(
            "lang",
            "count",
            "rank",
            "order",
            f"""explode(if(
                order = {_WHOLE_WORD_ORDER},
                array(word),
                transform(sequence(1, size(characters) - order + 1), at -> concat_ws('', slice(characters, at, order)))
            )) AS feature""",
        )
        .filter("feature != ' '")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"), F.min("rank").alias("rank"))
    )


def _max_texts_within_budget(
    counts: DataFrame, texts_per_language: int, max_bytes: int
) -> int:
    """Return the largest per-language sample size for which the model and its feature counts fit in ``max_bytes``."""
    growth_by_rank = (
        counts.groupBy("order", "feature")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, octet_length(feature || lang) + 20 AS bytes))) AS uses"
            )
        )
        .selectExpr("posexplode(uses) AS (turn, use)")
        .groupBy("use.rank")
        .agg(F.sum("use.bytes"), count_if(col("turn") == 0))
    )
    total_bytes = 0
    row_bytes = 4 * counts.select("lang").distinct().count()
    for rank, count_bytes, new_features in sorted(growth_by_rank.collect()):
        total_bytes += count_bytes + new_features * row_bytes
        if total_bytes > max_bytes:
            return rank - 1
    return texts_per_language


def _build_model(
    counts: pa.Table, max_order: int, texts_per_language: int
) -> LanguageModel:
    languages = pc.unique(counts["lang"]).sort()
    features, log_frequencies = [], []
    for order in range(max_order + 1):
        rows = counts.filter(pc.field("order") == order)
        encoded = rows["feature"].cast(pa.string()).combine_chunks().dictionary_encode()
        lang_indices = np.asarray(pc.index_in(rows["lang"], languages))
        feature_counts = np.asarray(rows["count"])
        totals = np.bincount(lang_indices, feature_counts, len(languages))
        penalty = np.log(_SMOOTHING_PSEUDOCOUNT / totals.max(initial=1))
        table = np.full((len(encoded.dictionary), len(languages)), penalty, np.float32)
        table[np.asarray(encoded.indices), lang_indices] = np.log(
            feature_counts / totals[lang_indices]
        )
        features.append(encoded.dictionary)
        log_frequencies.append(table)
    word_stats = _compute_word_stats(
        counts.filter(pc.field("order") == _WHOLE_WORD_ORDER),
        features[_WHOLE_WORD_ORDER],
        languages,
    )
    return LanguageModel(
        languages.to_pylist(),
        features,
        log_frequencies,
        *word_stats,
        texts_per_language,
    )


def _compute_word_stats(
    counts: pa.Table, words: pa.Array, languages: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``seen_words`` and ``recurrence``, estimating the unseen-word rate from singletons (Good-Turing)."""
    lang_indices = np.asarray(pc.index_in(counts["lang"], languages))
    word_counts = np.asarray(counts["count"])
    seen = np.zeros((len(words), len(languages)), bool)
    seen[np.asarray(pc.index_in(counts["feature"], words)), lang_indices] = True
    recurrence = np.bincount(
        lang_indices, word_counts * (word_counts > 1), len(languages)
    ) / np.bincount(lang_indices, word_counts, len(languages))
    return seen, np.where(recurrence >= _MIN_RECURRENCE, recurrence, 0)


def fit(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    max_order: int = 4,
    most_model_bytes: int = 64 * 1024 * 1024,
) -> LanguageModel:
    """Train a model on a sample of at most ``texts_per_language`` distinct, untruncated texts per label.

    The sample depends only on the texts. Rows with a null label or no letters are ignored.
    Features are never pruned. The model is shipped to every task, so its size is checked first. If it exceeds
    ``most_model_bytes``, a warning is issued, the largest sample that fits is used instead, and that sample size
    is recorded on the model. Raises ``ValueError`` if no sample fits. Other columns do not affect the result, and
    empty input produces a model with no languages.
    """
    tag = xxhash64(struct("*").dropFields(text).cast("string")).alias("tag")
    labelled = docs.select(
        col(label).cast("string").alias("lang"), sanitize_utf8(text).alias("text"), tag
    )
    sample = _sample_per_language(
        labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}")),
        texts_per_language,
    )
    counts = materialize(_count_features(sample, max_order))
    sample_size = _max_texts_within_budget(counts, texts_per_language, most_model_bytes)
    if sample_size == 0:
        raise ValueError(
            f"Even one text for each language gives a model of over {most_model_bytes} bytes."
        )
    if sample_size < texts_per_language:
        warnings.warn(
            f"Only {sample_size} texts of each language fit in {most_model_bytes} bytes.",
            stacklevel=2,
        )
        counts = _count_features(sample.filter(col("rank") <= sample_size), max_order)
    return _build_model(counts.drop("rank").toArrow(), max_order, sample_size)


def identify(
    docs: DataFrame, model: LanguageModel, text: Column | str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), using every word of the text. Does not shuffle.

    The score is relative to the trained languages only. ``familiarity`` (also 0 to 1) is the ratio of observed to
    expected in-vocabulary words for the predicted language. It is low for gibberish and unseen languages.

    Null texts and texts without letters get ``und`` and zeros, as do all texts if the model has no
    languages. Ties go to the language whose name sorts first. Rows are scored independently, so
    duplicates are preserved and empty input produces no rows. Other columns are kept, except that
    existing columns with an output column's name are overwritten.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0), "familiarity": lit(0.0)}
        )
    prediction = _predict_language(model, text)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    label: str = "lang",
    least_score: float = 0.5,
    least_familiarity: float = 0.1,
) -> DataFrame:
    """Keep rows with a prediction score above ``least_score`` and set ``label`` to the predicted language.

    Texts with no letters, no known features or a familiarity below ``least_familiarity`` are dropped.
    A model with no languages cannot make predictions, so in that case every row whose text contains
    a letter is returned unchanged.
    """
    if not model.languages:
        return docs.filter(sanitize_utf8(text).rlike(r"\p{L}"))
    # The generator blocks predicate pushdown, which would otherwise score each text twice.
    scored = docs.select(
        struct("*").alias("row"), inline(array(_predict_language(model, text)))
    )
    is_confident = (col("score") > least_score) & (
        col("familiarity") >= least_familiarity
    )
    identified = scored.filter((col("lang_pred") != UNDETERMINED) & is_confident)
    return identified.select(
        col("row").withField(label, col("lang_pred")).alias("row")
    ).select("row.*")


def _predict_language(model: LanguageModel, text: Column | str) -> Column:
    words_per_batch = _BATCH_SCORES // len(model.languages)
    return apply_in_batches(
        _tokenize(text),
        model.start_kernel,
        ", ".join(map(" ".join, _PREDICTION_FIELDS.items())),
        words_per_batch,
    )
