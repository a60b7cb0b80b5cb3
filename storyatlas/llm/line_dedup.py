"""Deduplicate boilerplate lines, such as menus, notices and signatures, across documents, keeping one copy of each.

Documents are added to a :class:`~storyatlas.llm.line_index.LineIndex` in batches. An anti join against the index's
runs finds the new lines, which their documents keep. Every other occurrence is a duplicate, and is removed once the
line appears in enough documents. Only hashes are shuffled to find duplicates. The text is shuffled at most once, to
join it with the line numbers to drop, and not at all if those are small enough to broadcast.
"""

import itertools
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from storyatlas.execution import (
    broadcast_if_small,
    materialize,
    materialize_columns,
    prevent_broadcast,
)
from storyatlas.llm.batches import sanitize_utf8
from storyatlas.llm.line_index import LINE_KEY_COLUMNS, LineIndex
from storyatlas.operators.skew import with_group_stats

DEFAULT_NUM_BATCHES = 4


@dataclass(frozen=True)
class LineRules:
    """Minimum key length in code points (``least_characters``) and document count (``least_documents``) to drop a line."""

    least_characters: int = 20
    least_documents: int = 3

    def __post_init__(self) -> None:
        if self.least_documents < 2:
            raise ValueError("It takes at least two documents to share a line.")


DEFAULT_CONFIG = LineRules()


def dedup_lines(
    docs: DataFrame,
    rules: LineRules = DEFAULT_CONFIG,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Remove shared lines from ``text``, adding ``n_lines`` (original count) and ``dropped_lines`` (line numbers).

    Text is split on line feeds, and line numbers are zero-based. A line's key is the line with ASCII whitespace
    trimmed and A-Z lowercased. Lines whose key meets the thresholds in ``rules`` are removed from every document
    except the one with the largest ``doc_id`` among them. The result does not depend on ``num_batches``.

    A null or empty text counts as one empty line and is returned as an empty string. There is no limit on text or line
    length. Rows with the same id count as one document and are all kept. This includes null ids, which sort lowest.
    Empty input produces no rows. Other columns are kept, except that existing columns with an output column's name
    are overwritten.
    """
    return dedup_against_index(
        LineIndex.empty(docs.sparkSession), docs, rules, num_batches
    )[0]


def dedup_against_index(
    index: LineIndex,
    docs: DataFrame,
    rules: LineRules = DEFAULT_CONFIG,
    num_batches: int = 1,
) -> tuple[DataFrame, LineIndex]:
    """Incrementally deduplicate new documents as in :func:`dedup_lines`, and return them with the updated index.

    Previously indexed documents count towards ``least_documents``, and a line is kept in the first document indexed
    with it. Earlier documents are not reprocessed when one of their lines reaches the threshold, and a
    redelivered document is counted again.
    """
    lines = materialize_columns(hash_lines(docs, rules))
    new_runs = []
    for batch_filter in _descending_id_range_filters(lines, num_batches):
        index = index.add(lines.filter(batch_filter))
        new_runs.append(index.runs[-1])
    first_occurrences = index.read(*new_runs).toDF("kept_high", "kept_low", "keeper")
    is_first_occurrence = expr(
        "hash_high = kept_high AND hash_low = kept_low AND doc_id <=> keeper"
    )
    duplicates = materialize(
        lines.join(
            prevent_broadcast(first_occurrences), is_first_occurrence, "left_anti"
        )
    )
    index = index.tallied(duplicates)
    frequent_lines = index.repeat_counts(index.tallies[-1]).filter(
        col("repeats") + 1 >= rules.least_documents
    )
    return (
        _remove_lines(
            docs,
            with_group_stats(duplicates, frequent_lines, LINE_KEY_COLUMNS, "sightings"),
        ),
        index,
    )


def hash_lines(docs: DataFrame, rules: LineRules = DEFAULT_CONFIG) -> DataFrame:
    """Return ``doc_id, text_hash, line_no`` and the key hash for each line whose key meets the minimum length."""
    key = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.select(
            col("doc_id").cast("bigint"),
            xxhash64("text").alias("text_hash"),
            _lines().alias("lines"),
        )
        .select(
            "doc_id", "text_hash", posexplode_outer("lines").alias("line_no", "line")
        )
        # Exploding a single-element array blocks predicate pushdown, which would otherwise trim each line twice.
        .withColumn("line", explode(array(btrim("line", lit(string.whitespace)))))
        .filter(length("line") >= rules.least_characters)
        .withColumns(
            {
                name: xxhash64(lit(seed), key)
                for seed, name in enumerate(LINE_KEY_COLUMNS)
            }
        )
        .drop("line")
    )


def _lines() -> Column:
    return split(sanitize_utf8("text"), "\n", -1)


def _descending_id_range_filters(lines: DataFrame, num_batches: int) -> list[Column]:
    """Return filters that split the lines into ``doc_id`` ranges of roughly equal size, in descending id order."""
    doc_id = col("doc_id")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = sorted(
        set(
            quantiles
            and lines.agg(percentile_approx(doc_id, quantiles)).first()[0]
            or []
        ),
        reverse=True,
    )
    if not bounds:
        return [lit(True)]
    inner_ranges = [
        (doc_id <= high) & (doc_id > low) for high, low in itertools.pairwise(bounds)
    ]
    return [doc_id > bounds[0], *inner_ranges, (doc_id <= bounds[-1]) | doc_id.isNull()]


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove ``lines`` from their documents. Intermediate columns reuse the output names to avoid name collisions."""
    lines_to_drop = lines.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )
    lines_to_drop = broadcast_if_small(
        materialize(lines_to_drop.select(struct("*").alias("dropped_lines")))
    )
    join_condition = expr(
        "doc_id <=> dropped_lines.doc_id AND xxhash64(text) = dropped_lines.text_hash"
    )
    dropped_line_nos = col("dropped_lines.numbers")

    def rebuild_text(doc_lines: Column) -> Column:
        remaining = array_except(
            sequence(lit(0), size(doc_lines) - 1), dropped_line_nos
        )
        return array_join(
            transform(remaining, lambda line_no: doc_lines[line_no]), "\n"
        )

    cleaned = when(dropped_line_nos.isNull(), sanitize_utf8("text")).otherwise(
        transform(array(_lines()), rebuild_text)[0]
    )
    return (
        docs.drop("dropped_lines")
        .join(lines_to_drop, join_condition, "left")
        .withColumns(
            {
                "text": cleaned,
                "n_lines": size(_lines()).cast("bigint"),
                "dropped_lines": coalesce(dropped_line_nos, array()),
            }
        )
    )
