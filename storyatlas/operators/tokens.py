"""Segment, tokenize and lemmatize article text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lower, posexplode

from storyatlas.functions import text
from storyatlas.operators.lexicon import Lexicon

CandidateRule = Callable[[Column], Column]


def split_segments(articles: DataFrame) -> DataFrame:
    """Split each body into sentence-like segments, leaving the text unchanged: ``article_id, seg, segment``."""
    return articles.select(
        "article_id", posexplode(text.segments("detail")).alias("seg", "segment")
    )


def tokenize_segments(articles: DataFrame, by_segment: bool = True) -> DataFrame:
    """Replace ``detail`` with one row per segment: ``seg`` and its raw ``words``.

    If ``by_segment`` is false, the whole body is treated as one segment.
    """
    body = text.remove_soft_hyphens("detail")
    passthrough_columns = [name for name in articles.columns if name != "detail"]
    segments = posexplode(text.segments(body) if by_segment else array(body)).alias(
        "seg", "segment"
    )
    return articles.select(*passthrough_columns, segments).select(
        *passthrough_columns, "seg", text.words("segment").alias("words")
    )


def build_neighbour_exprs(look_ahead: int) -> list[str]:
    """Build SQL expressions for the ``tokens`` ``before`` and ``after`` index ``pos``; empty if ``look_ahead`` is 0."""
    return (
        [
            "get(tokens, pos - 1) AS before",
            f"slice(tokens, pos + 2, {look_ahead}) AS after",
        ]
        if look_ahead
        else []
    )


def extract_candidate_tokens(
    articles: DataFrame,
    lexicon: Lexicon,
    by_segment: bool,
    is_candidate: CandidateRule,
    look_ahead: int,
) -> DataFrame:
    """Return only the candidate rows of :func:`clean_tokens`, without lemmatizing their neighbours.

    Only candidates get a lemma lookup. Call :func:`with_lemmatized_neighbours` on the rows left after filtering.
    """
    passthrough_columns = [name for name in articles.columns if name != "detail"]
    return (
        lexicon.attach(tokenize_segments(articles, by_segment), "words")
        .withColumn("tokens", F.expr(lexicon.content_words("words")))
        .selectExpr("*", "posexplode_outer(tokens) AS (pos, spelling)")
        .filter(col("pos").isNotNull() & is_candidate(col("spelling")))
        .withColumn("word", lower("spelling"))
        # Explode a single-element array so the optimizer does not repeat the lemma lookup for each token predicate.
        .selectExpr("*", f"explode(array({lexicon.base_form('word')})) AS token")
        .selectExpr(
            *passthrough_columns,
            "seg",
            "pos",
            "token",
            *build_neighbour_exprs(look_ahead),
        )
    )


def with_lemmatized_neighbours(candidates: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Lemmatize the ``before`` and ``after`` columns from :func:`extract_candidate_tokens`."""
    lemma_exprs = {
        "before": lexicon.base_form("lower(before)"),
        "after": lexicon.base_forms("after"),
    }
    with_lexicon = lexicon.attach(candidates, "array_append(after, before)")
    return with_lexicon.withColumns(
        {name: F.expr(expr) for name, expr in lemma_exprs.items()}
    ).select(*candidates.columns)


def clean_tokens(
    articles: DataFrame,
    lexicon: Lexicon,
    *,
    by_segment: bool = True,
    is_candidate: CandidateRule = text.is_capitalised,
    look_ahead: int = 0,
) -> DataFrame:
    """Replace ``detail`` with one row per word, excluding stop words: ``seg, pos, token, is_candidate``.

    ``token`` is the word's lemma. ``is_candidate`` checks the original spelling for whether it may start
    a place name. If ``look_ahead`` is set, each row also gets its neighbours in the segment: the token
    ``before`` it and an array of up to ``look_ahead`` tokens ``after`` it.
    """
    passthrough_columns = [name for name in articles.columns if name != "detail"]
    return (
        lexicon.attach(tokenize_segments(articles, by_segment), "words")
        .withColumn("words", F.expr(lexicon.content_words("words")))
        .withColumn("tokens", F.expr(lexicon.base_forms("words")))
        # Use posexplode_outer so the optimizer does not infer a non-empty filter that repeats the tokenization.
        .selectExpr("*", "posexplode_outer(words) AS (pos, spelling)")
        .filter("pos IS NOT NULL")
        .withColumn("is_candidate", is_candidate(col("spelling")))
        .selectExpr(
            *passthrough_columns,
            "seg",
            "pos",
            "tokens[pos] AS token",
            "is_candidate",
            *build_neighbour_exprs(look_ahead),
        )
    )


def with_neighbours(tokens: DataFrame, look_ahead: int) -> DataFrame:
    """Add ``before`` and ``after``, as defined in :func:`clean_tokens`, to an existing token table."""
    window = "OVER (PARTITION BY article_id, seg ORDER BY pos)"
    lead_exprs = ", ".join(
        f"lead(token, {offset + 1}) {window}" for offset in range(look_ahead)
    )
    return tokens.selectExpr(
        "*", f"lag(token) {window} AS before", f"array({lead_exprs}) AS after"
    )


def lemmatize_texts(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the cleaned header and body, and the number of body words changed by lemmatization."""
    texts = articles.select(
        "article_id",
        "header",
        text.words(text.remove_soft_hyphens("detail")).alias("words"),
    )
    changed_words = (
        "filter(arrays_zip(words, tokens), pair -> lower(pair.words) != pair.tokens)"
    )
    return (
        lexicon.attach(lexicon.with_tokens(texts, "header", "header"), "words")
        .withColumn("words", F.expr(lexicon.content_words("words")))
        .withColumn("tokens", F.expr(lexicon.base_forms("words")))
        .selectExpr(
            "article_id",
            "array_join(header, ' ') AS clean_header",
            "array_join(tokens, ' ') AS clean_detail",
            f"coalesce(array_size({changed_words}), 0L) AS lemmatized",
        )
    )


def extract_topic_tokens(articles: DataFrame) -> DataFrame:
    """Return one row per body word suitable for topic modelling: ``article_id, pos, token``."""
    words = text.topic_words(text.without_footer("detail"))
    return articles.select("article_id", posexplode(words).alias("pos", "token"))
