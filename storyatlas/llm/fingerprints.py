"""Document fingerprints based on closed syncmers, implemented as column expressions that run in the JVM.

A k-mer is a sequence of ``k`` consecutive words. It is a closed syncmer if its s-mer (``s`` consecutive words)
with the minimum hash is the first or the last (Edgar, "Syncmers are more sensitive than minimizers", 2021).
Selection depends only on the k-mer, so a passage yields the same syncmers (anchors) at any position. About
``2 / (k - s + 1)`` of the k-mers are selected, and texts that share ``2k - s - 1`` consecutive words share one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    format_string,
    get,
    inline,
    lead,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from storyatlas.execution import prevent_broadcast
from storyatlas.llm.batches import sanitize_utf8

KMER_WORDS = 5
SMER_WORDS = 2

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = r"฀-໿぀-鿿"
# Other text without spaces is split into words of up to 32 characters so that it still yields anchors.
_WORD = rf"[^\x00-\x20{_UNSPACED_SCRIPTS}]{{1,32}}+|[{_UNSPACED_SCRIPTS}]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _positions(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def extract_syncmers(
    text: Column | str, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> Column:
    """Return the full text's fingerprint: a ``struct<positions, hashes>`` of its closed syncmers, in text order.

    Positions are zero-based word offsets. If s-mers tie for the minimum hash, the k-mer is selected when one of
    them is first or last. Text too short to contain a syncmer gets a single anchor that hashes all of its words.
    Text that is null or contains no words has no anchors.
    """
    if not 0 < s < k - 1:
        raise ValueError("The inner length must be between 1 and k - 2.")
    last_offset = k - s

    def fingerprint_from_smers(words: Column, smer_hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            interior = [smer_hashes[start + offset] for offset in range(1, last_offset)]
            return least(smer_hashes[start], smer_hashes[start + last_offset]) <= (
                least(*interior) if last_offset > 2 else interior[0]
            )

        def hash_kmer(start: Column) -> Column:
            return xxhash64(
                *(
                    smer_hashes[start + offset]
                    for offset in (*range(0, last_offset, s), last_offset)
                )
            )

        def build_fingerprint(starts: Column) -> Column:
            fallback = struct(
                array(lit(0)).alias("positions"), array(xxhash64(words)).alias("hashes")
            )
            syncmers = struct(
                starts.alias("positions"), transform(starts, hash_kmer).alias("hashes")
            )
            return when((size(starts) == 0) & (size(words) > 0), fallback).otherwise(
                syncmers
            )

        return _let(
            F.filter(_positions(size(smer_hashes) - last_offset), is_closed_syncmer),
            build_fingerprint,
        )

    def fingerprint_from_words(words: Column) -> Column:
        starts = _positions(size(words) - (s - 1))
        smer_hashes = transform(
            starts,
            lambda start: xxhash64(*(words[start + offset] for offset in range(s))),
        )
        return _let(smer_hashes, lambda hashes: fingerprint_from_smers(words, hashes))

    return _let(
        regexp_extract_all(sanitize_utf8(text), lit(_WORD), 0), fingerprint_from_words
    )


def add_fingerprint(
    docs: DataFrame,
    text: Column | str = "text",
    k: int = KMER_WORDS,
    s: int = SMER_WORDS,
) -> DataFrame:
    """Add an ``anchors`` column with :func:`extract_syncmers` of the full text, in linear time and without a shuffle.

    Duplicate rows are preserved, and empty input gives empty output. An existing ``anchors`` column is
    overwritten; other columns are unchanged.
    """
    return docs.withColumn("anchors", extract_syncmers(text, k, s))


def fingerprint_digest(fingerprint: Column) -> Column:
    """Return a deterministic 32-character hex digest of the fingerprint."""
    hashes = (xxhash64(lit(salt), fingerprint) for salt in range(2))
    return format_string("%016x%016x", *hashes)


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' k-mers, or 1 if both are empty."""
    total_size = size(array_distinct(left["hashes"])) + size(
        array_distinct(right["hashes"])
    )
    return coalesce(
        try_divide(total_size, size(array_union(left["hashes"], right["hashes"]))) - 1,
        lit(1.0),
    )


def aligned_anchors(left: Column, right: Column, shift: Column | int = 0) -> Column:
    """Count the anchors in ``left`` that also occur in ``right`` exactly ``shift`` words later."""

    def hash_with_positions(fingerprint: Column, offset: Column | int) -> Column:
        return zip_with(
            fingerprint["positions"],
            fingerprint["hashes"],
            lambda pos, kmer: xxhash64((pos + offset).cast("bigint"), kmer),
        )

    return size(
        array_intersect(hash_with_positions(left, shift), hash_with_positions(right, 0))
    )


def find_shared_spans(
    pairs: DataFrame,
    left: str,
    right: str,
    key: Sequence[str] = ("doc_id",),
    k: int = KMER_WORDS,
) -> DataFrame:
    """Return ``key, left_start, right_start, n_words`` for each passage shared by a row's two fingerprints.

    A span is a maximal run of anchors that occur in both texts with the same spacing. It extends from its first
    anchor to its last, so its boundaries are within ``k - s - 1`` words of the passage's.
    ``key`` must be unique; other columns are ignored. An empty fingerprint produces no spans.

    A passage that occurs m times in one text and n times in the other produces m * n spans, excluding those
    contained in a longer one. Spans are therefore returned as rows, which can be streamed and distributed across
    tasks. Only anchor pairs that start or end a span are generated, so cost scales with the anchor and span counts.
    """

    def group_by_context(side: str, column_name: str) -> DataFrame:
        """Group each anchor's positions by ``context``, a hash of the anchor at offset ``step`` and its distance."""

        def build_entry(fingerprint: Column, index: Column, step: int) -> Column:
            pos = fingerprint["positions"][index]
            gap = F.abs(get(fingerprint["positions"], index + step) - pos)
            context = when(
                gap <= k, xxhash64(get(fingerprint["hashes"], index + step), gap)
            ).alias(f"{side}_context")
            return struct(
                lit(step).alias("step"),
                fingerprint["hashes"][index].alias("kmer"),
                context,
                pos.alias("at"),
            )

        def build_entries(fingerprint: Column) -> Column:
            return flatten(
                transform(
                    fingerprint["hashes"],
                    lambda _, i: array(
                        build_entry(fingerprint, i, -1), build_entry(fingerprint, i, 1)
                    ),
                )
            )

        entries = pairs.select(
            struct(*key).alias("pair"), inline(_let(col(column_name), build_entries))
        )
        return entries.groupBy("pair", "step", "kmer", f"{side}_context").agg(
            collect_list("at").alias(f"{side}_start")
        )

    # Spans with the same shift never share an anchor, so each start row is directly followed by its end row.
    shift_window = Window.partitionBy("pair", expr("right_start - left_start")).orderBy(
        "left_start", "step"
    )
    return (
        group_by_context("left", left)
        .join(
            prevent_broadcast(group_by_context("right", right)),
            ["pair", "step", "kmer"],
        )
        .filter("(left_context = right_context) IS NOT TRUE")
        .withColumn("left_start", explode("left_start"))
        .withColumn("right_start", explode("right_start"))
        .withColumn(
            "n_words", lead("left_start").over(shift_window) + k - col("left_start")
        )
        .filter("step = -1")
        .select("pair.*", "left_start", "right_start", "n_words")
    )
