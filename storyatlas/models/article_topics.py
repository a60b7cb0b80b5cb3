"""Extract topic terms by fitting separate models to each article, treating its sentences as documents.

Articles are independent, so no shuffle is needed. Each task fits all articles in an Arrow batch
together as one block-diagonal matrix, dropping articles from the matrix as they converge.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline, split, transform

from storyatlas.execution import register_pickle_by_value
from storyatlas.functions import text
from storyatlas.models.blocks import Block
from storyatlas.models.solvers import Lda, digamma
from storyatlas.models.topics import intersect_terms, select_topic_terms
from storyatlas.operators.lexicon import Lexicon

register_pickle_by_value(__name__)

_NMF_TOLERANCE = 1e-4
_NMF_STEPS_BETWEEN_CHECKS = 5
_ARTICLES_PER_BATCH = 1024


@dataclass(frozen=True)
class _Matrices:
    """Sentence-level and article-level matrices for a batch, with one column per (article, term) pair.

    Attributes:
        sentences: TF-IDF weights, one row per sentence.
        articles: one row per article, listing its columns.
        sentence_counts: the number of sentences in each article.
    """

    sentences: Block
    articles: Block
    sentence_counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.ListArray) -> "_Matrices":
        sentence_counts = batch.value_lengths().to_numpy().astype(np.intp)
        sentences = batch.flatten()
        words = sentences.flatten()
        terms = words.unique().sort()
        sentence = np.repeat(np.arange(len(sentences)), sentences.value_lengths())
        article = np.repeat(np.arange(len(batch)), sentence_counts)[sentence]
        pairs, column = np.unique(
            article * len(terms) + pc.index_in(words, terms).to_numpy(),
            return_inverse=True,
        )
        cells, tf = np.unique(sentence * len(pairs) + column, return_counts=True)
        (rows, columns), (article_idx, term_idx) = np.divmod(
            cells, len(pairs)
        ), np.divmod(pairs, len(terms))
        tfidf = (
            tf
            * (
                np.log((1 + sentence_counts[article_idx]) / (1 + np.bincount(columns)))
                + 1
            )[columns]
        )
        weights = tfidf / np.sqrt(np.bincount(rows, tfidf * tfidf))[rows]
        terms = terms.take(term_idx)
        return cls(
            Block(pa.nulls(len(sentences)), terms, np.bincount(rows), columns, weights),
            Block(
                pa.nulls(len(batch)),
                terms,
                np.bincount(article_idx),
                np.arange(len(pairs)),
                np.ones(len(pairs)),
            ),
            sentence_counts,
        )

    def over_sentences(self, values: np.ndarray) -> np.ndarray:
        """Sum per-sentence values by article along the last axis."""
        return _segment_sums(values, self.sentence_counts)

    def first_mix(self, topics: int) -> np.ndarray:
        """Initialize topic mixtures deterministically by seeding each topic with its own span of the article."""
        counts = self.sentence_counts
        position = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        return 0.1 + (
            position * topics // np.repeat(counts, counts) == np.arange(topics)[:, None]
        )

    def pick(self, factors: np.ndarray, mix: np.ndarray, terms: int) -> pa.ListArray:
        """Return the top terms per topic for each article. Weights that are equal to five decimals count as ties."""
        return select_topic_terms(
            self.articles,
            factors.round(5),
            self.over_sentences(mix).round(5),
            len(factors),
            terms,
        )


@dataclass(frozen=True)
class _Axis:
    """The row or column axis of a block-diagonal matrix. Duplicate rows or columns share one index.

    Attributes:
        counts: the number of indices belonging to each article.
        lines: the row or column index of each matrix entry.
        copies: the number of original rows or columns each index represents.
    """

    counts: np.ndarray
    lines: np.ndarray
    copies: np.ndarray

    def only(self, articles: np.ndarray) -> tuple["_Axis", np.ndarray]:
        """Return the axis filtered by the boolean mask ``articles``, and a mask of the retained indices."""
        keep_mask = np.repeat(articles, self.counts)
        indices = (np.cumsum(keep_mask) - 1)[self.lines[keep_mask[self.lines]]]
        return _Axis(self.counts[articles], indices, self.copies[keep_mask]), keep_mask


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, counts.cumsum() - counts, axis=-1)


def _merge_duplicate_columns(
    matrices: _Matrices,
) -> tuple[_Axis, _Axis, np.ndarray, np.ndarray]:
    """Return the rows, deduplicated columns and weights of the sentence matrix, plus each original column's new index.

    Most terms occur in only one sentence. Those with the same sentence and weight have equal factors at every step.
    """
    sentences = matrices.sentences
    rows = np.repeat(np.arange(len(sentences.sizes)), sentences.sizes)
    singletons = np.flatnonzero(np.bincount(sentences.columns)[sentences.columns] == 1)
    singletons = singletons[
        np.lexsort((sentences.weights[singletons], rows[singletons]))
    ]
    is_first = (np.diff(rows[singletons], prepend=-1) != 0) | (
        np.diff(sentences.weights[singletons], prepend=0) != 0
    )
    canonical = np.arange(len(sentences.terms))
    canonical[sentences.columns[singletons]] = sentences.columns[singletons[is_first]][
        np.cumsum(is_first) - 1
    ]
    copies = np.bincount(canonical, minlength=len(canonical)).astype(float)
    column_mask = copies > 0
    new_index = np.cumsum(column_mask) - 1
    entry_mask = column_mask[sentences.columns]
    return (
        _Axis(
            matrices.sentence_counts, rows[entry_mask], np.ones(len(sentences.sizes))
        ),
        _Axis(
            matrices.articles.by_article(column_mask.astype(np.intp)),
            new_index[sentences.columns[entry_mask]],
            copies[column_mask],
        ),
        sentences.weights[entry_mask],
        new_index[canonical],
    )


def _sweep(
    solution: np.ndarray,
    own: _Axis,
    fixed: np.ndarray,
    other: _Axis,
    weights: np.ndarray,
) -> None:
    """Update ``solution`` in place one topic at a time, holding the others fixed. Gram matrices are per article."""
    weighted, grams = fixed * other.copies, {}
    for topic, other_topic in combinations_with_replacement(range(len(fixed)), 2):
        gram = _segment_sums(weighted[topic] * fixed[other_topic], other.counts).repeat(
            own.counts
        )
        grams[topic, other_topic] = grams[other_topic, topic] = gram
    for topic, values in enumerate(weighted):
        residual = np.bincount(own.lines, values[other.lines] * weights)
        for other_topic in range(len(fixed)):
            if other_topic != topic:
                residual -= grams[topic, other_topic] * solution[other_topic]
        residual /= grams[topic, topic]
        np.maximum(residual, 1e-9, out=solution[topic])


def _fit_nmf(
    matrices: _Matrices, topics: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit NMF factors and sentence topic mixtures by hierarchical alternating least squares (Cichocki and Phan, 2009).

    Each article's result is recorded when it converges. Converged articles are dropped from the working arrays
    once they make up at least an eighth of the remaining articles.
    """
    rows, columns, weights, column_mapping = _merge_duplicate_columns(matrices)
    mix = matrices.first_mix(topics)
    factors = np.stack(
        [np.bincount(columns.lines, topic[rows.lines] * weights) for topic in mix]
    )
    mix /= np.repeat(rows.counts, rows.counts)
    final_mix = mix.copy()
    final_factors = factors.copy()
    row_ids = np.arange(mix.shape[1])
    column_ids = np.arange(factors.shape[1])
    active = np.ones(len(rows.counts), bool)
    for steps_left in range(max_steps, 0, -_NMF_STEPS_BETWEEN_CHECKS):
        prev_factors = factors.copy()
        for _ in range(_NMF_STEPS_BETWEEN_CHECKS):
            _sweep(mix, rows, factors, columns, weights)
            _sweep(factors, columns, mix, rows, weights)
        delta_sq, norm_sq = (
            _segment_sums(
                np.square(values).sum(axis=0) * columns.copies, columns.counts
            )
            for values in (factors - prev_factors, factors)
        )
        unfinished = (delta_sq > _NMF_TOLERANCE**2 * norm_sq) & (
            steps_left > _NMF_STEPS_BETWEEN_CHECKS
        )
        done_rows, done_columns = (
            np.flatnonzero((active & ~unfinished).repeat(axis.counts))
            for axis in (rows, columns)
        )
        final_mix[:, row_ids[done_rows]] = mix[:, done_rows]
        final_factors[:, column_ids[done_columns]] = factors[:, done_columns]
        active &= unfinished
        if not active.any():
            break
        if 8 * active.sum() <= 7 * len(active):
            weights = weights[np.repeat(active, rows.counts)[rows.lines]]
            (rows, row_mask), (columns, column_mask) = rows.only(active), columns.only(
                active
            )
            mix, factors = mix.compress(row_mask, axis=1), factors.compress(
                column_mask, axis=1
            )
            row_ids, column_ids, active = (
                row_ids[row_mask],
                column_ids[column_mask],
                active[active],
            )
    factors = final_factors.take(column_mapping, axis=1)
    norms = np.sqrt(matrices.articles.by_article(factors * factors))
    return factors, final_mix * np.repeat(norms, matrices.sentence_counts, axis=1)


def _fit_lda(
    matrices: _Matrices, topics: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit LDA factors and sentence topic mixtures by variational Bayes, normalizing each topic per article."""
    sentences = matrices.sentences
    articles = matrices.articles
    solver = Lda(topics, max_mix_steps=max_steps)
    mix = matrices.first_mix(topics)
    factors = solver.prior + sentences.project_back(mix, sentences.weights)
    for _ in range(solver.max_passes):
        totals = np.repeat(
            digamma(articles.by_article(factors)), articles.sizes, axis=1
        )
        mix, term_sums = solver.assign(sentences, np.exp(digamma(factors) - totals))
        factors = solver.prior + term_sums
    return factors, mix


def with_own_topics(
    articles: DataFrame,
    lexicon: Lexicon,
    topics: int = 3,
    terms: int = 3,
    max_steps: int = 1000,
) -> DataFrame:
    """Replace ``detail`` with ``lda_terms, nmf_terms, topics``; the arrays are empty for articles with no terms.

    Each model lists the top ``terms`` terms for each of its ``topics`` topics, strongest topic first.
    The ``topics`` column holds the LDA terms that also appear in ``nmf_terms``. An article that has
    not converged after ``max_steps`` uses its latest estimate. The other columns never leave the JVM.
    """

    def fit_batch(batch: pa.Array) -> pa.Array:
        has_terms = np.asarray(batch.value_lengths().fill_null(0)) > 0
        non_empty = batch.filter(has_terms)
        empty_result = pa.array([[]], pa.list_(pa.string()))
        results = {_fit_lda: [empty_result], _fit_nmf: [empty_result]}
        for start in range(0, len(non_empty), _ARTICLES_PER_BATCH):
            matrices = _Matrices.of(non_empty.slice(start, _ARTICLES_PER_BATCH))
            for fit_model, chunks in results.items():
                chunks.append(
                    matrices.pick(*fit_model(matrices, topics, max_steps), terms)
                )
        columns = [
            pa.concat_arrays(chunks).take(np.cumsum(has_terms) * has_terms)
            for chunks in results.values()
        ]
        return pa.StructArray.from_arrays(columns, ["lda_terms", "nmf_terms"])

    other_cols = articles.drop("detail").columns
    sentences = split(text.without_footer("detail"), r"(?<=[.?\n])")
    words = transform(
        sentences,
        lambda sentence: text.terms(sentence, lexicon.unlisted(text.COMMON_WORDS)),
    )
    content_words = f"transform(sentences, words -> filter(words, word -> NOT {lexicon.is_stop_word('word')}))"
    fit_udf = arrow_udf(fit_batch, "lda_terms array<string>, nmf_terms array<string>")
    return (
        lexicon.attach(
            articles.select(*other_cols, words.alias("sentences")), "flatten(sentences)"
        )
        .select(
            *other_cols,
            inline(
                array(
                    fit_udf(expr(f"filter({content_words}, words -> size(words) > 0)"))
                )
            ),
        )
        .withColumn("topics", intersect_terms("lda_terms", "nmf_terms"))
    )


def per_article_topics(
    articles: DataFrame,
    lexicon: Lexicon,
    topics: int = 3,
    terms: int = 3,
    max_steps: int = 1000,
) -> DataFrame:
    """Return ``article_id`` and the columns added by :func:`with_own_topics` for every article."""
    return with_own_topics(
        articles.select("article_id", "detail"), lexicon, topics, terms, max_steps
    )
