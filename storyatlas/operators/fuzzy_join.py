"""An exact similarity join that Spark can run as an equi-join."""

from pyspark.sql import DataFrame

from storyatlas.functions import similarity
from storyatlas.operators.lookup import Lookup


def _segment_count_sql(length: str, threshold: int) -> str:
    """Build SQL for the segment count: one more than the maximum edit distance from a token to any match."""
    total_length = f"{length} + {similarity.max_candidate_length(length, threshold)}"
    return f"{similarity.max_unmatched_characters(total_length, threshold)} + 1"


def build_segment_index(words: DataFrame, threshold: int) -> DataFrame:
    """Index each distinct ``word`` by the substrings that could match a segment of a similar token.

    Adds ``word_width, word_mask, initial, piece``, and produces about ten rows per word at a threshold of 95.
    """
    width = f"n / ({_segment_count_sql('n', threshold)})"
    token_lengths = f"""sequence({similarity.min_candidate_length("length(word)", threshold)},
                                 {similarity.max_candidate_length("length(word)", threshold)})"""
    segment_widths = f"array_distinct(flatten(transform({token_lengths}, n -> array(floor({width}), ceil({width})))))"
    segments = f"""flatten(transform(filter({segment_widths}, width -> width <= length(word)), width ->
        transform(sequence(1, length(word) - width + 1), start -> substring(word, start, width))))"""
    signatures = words.selectExpr(
        "*",
        "length(word) AS word_width",
        f"{similarity.alphabet_mask('word')} AS word_mask",
    )
    return signatures.selectExpr(
        "*", "left(word, 1) AS initial", f"explode(array_distinct({segments})) AS piece"
    )


def fuzzy_join(df: DataFrame, index: Lookup, threshold: int) -> DataFrame:
    """Join each row to the indexed words that share the first character of its ``token`` and meet the threshold.

    ``index`` must come from :func:`build_segment_index` with the same threshold. Adds the word's columns and ``ratio``.

    Each token is split into one more segment than its maximum edit distance, so at least one segment
    appears unchanged in any match (the pigeonhole filter of Li et al., "Pass-Join", 2011).
    A pair is emitted only for its first shared segment, which deduplicates pairs without a shuffle.
    Short segments match many candidate words, most of which are pruned by the character bitmask filter.
    """

    def segment_sql(segment_idx: str) -> str:
        start = f"{segment_idx} * width DIV pieces"
        stop = f"({segment_idx} + 1) * width DIV pieces"
        return f"substring(token, {start} + 1, {stop} - {start})"

    is_duplicate = f"piece_no > 0 AND exists(sequence(0, piece_no - 1), n -> contains(word, {segment_sql('n')}))"
    mask_filter = similarity.passes_mask_filter(
        "token_mask", "word_mask", "width + word_width", threshold
    )
    edit_distance_filter = f"IF(token = word, piece_no = 0, {similarity.edits_allow('token', 'word', threshold)})"
    return (
        df.selectExpr(
            "*",
            "bigint(length(token)) AS width",
            f"{_segment_count_sql('length(token)', threshold)} AS pieces",
        )
        # Explode a single-element array so the mask is computed once per token rather than once per segment.
        .selectExpr(
            "*", f"explode(array({similarity.alphabet_mask('token')})) AS token_mask"
        )
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece_no")
        .transform(index.join, initial="left(token, 1)", piece=segment_sql("piece_no"))
        .filter(f"IF({mask_filter}, {edit_distance_filter}, false)")
        # A plain filter on the ratio would be pushed down into the join and disable its code generation.
        .selectExpr(
            "* EXCEPT (width, pieces, piece_no, token_mask, word_width, word_mask)",
            f"explode(IF({is_duplicate}, NULL, array({similarity.ratio('token', 'word')}))) AS ratio",
        )
        .filter(f"ratio >= {threshold}")
    )
