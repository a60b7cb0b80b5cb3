"""Exact Jaccard similarity self-join of documents over their word shingles.

Rows are deduplicated by text, and texts are reduced to the distinct shingle sets that could have a match
(``shared_shingles``). Only those sets are joined (``chunk_join``), and the results are propagated back to the rows.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    expr,
    octet_length,
    struct,
)

from storyatlas.execution import broadcast_if_small, materialize, prevent_broadcast
from storyatlas.llm.batches import sanitize_utf8
from storyatlas.llm.chunk_join import ChunkJoin, find_components
from storyatlas.llm.shared_shingles import build_ordered_sets, text_key
from storyatlas.operators.skew import with_group_stats


@dataclass(frozen=True)
class JoinRules:
    """Join settings. Documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.

    ``words`` is the shingle size. The other fields size the text blocks and set chunks, and do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    block_bytes: int = 4 * 1024 * 1024
    chunk_set_bits: int = 11
    chunk_shingle_bits: int = 19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)


DEFAULT_CONFIG = JoinRules()


def find_near_duplicate_groups(
    docs: DataFrame,
    rules: JoinRules = DEFAULT_CONFIG,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Group near-duplicate documents and return ``key, n_shingles, component_id, n_links`` for each row.

    ``component_id`` is the smallest key in the row's connected component. Text is split on ASCII whitespace,
    and only A-Z is lowercased. A text shorter than the shingle size forms a single shingle, and long texts
    are never truncated. Shingles are compared by their 64-bit hashes.

    ``n_links`` is the number of other rows directly linked to a row. Computing it is quadratic in the number of
    distinct near-duplicates in a group. Set ``count_links=False`` to omit the column and skip that work.

    Null texts and texts without words have no links. The threshold is inclusive. Rows with duplicate keys are
    treated as separate documents, and ``component_id`` is null only if every key in the component is null.
    Other columns are ignored, and empty input produces no rows.
    """
    stat_cols = ["n_shingles", "component_id", *(["n_links"] if count_links else [])]
    return _assign_groups(docs, rules, key, text, count_links).select(
        col("id").alias(key), *stat_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    rules: JoinRules = DEFAULT_CONFIG,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each :func:`find_near_duplicate_groups` group, with all its columns.

    If several rows in the group share that key, exactly one is kept. Rows without words have no links and are all kept.

    The texts go through a single anti join against the rows to drop. They are scanned again only if a row
    to keep has exact duplicates (same key and text), in order to restore one copy.
    """
    linked = _assign_groups(docs, rules, key, text, count_links=False).filter(
        "group_rows > 1"
    )
    duplicates = (
        linked.groupBy("id", "text_key", "leads")
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count")
    )
    duplicates = broadcast_if_small(materialize(duplicates))
    rows = docs.select(
        struct("*").alias("row"),
        col(key).alias("own_id"),
        text_key(sanitize_utf8(text)).alias("own_text"),
    )
    join_condition = expr("own_id <=> id AND own_text <=> text_key")
    deduped = rows.join(duplicates, join_condition, "left_anti")
    duplicated_representatives = duplicates.filter("leads")
    if not duplicated_representatives.isEmpty():
        deduped = deduped.unionByName(
            rows.join(
                duplicated_representatives, join_condition, "left_semi"
            ).dropDuplicates(["own_text"])
        )
    return deduped.select("row.*")


def _assign_groups(
    docs: DataFrame, rules: JoinRules, key: str, text: str, count_links: bool
) -> DataFrame:
    """Return each row's group statistics. ``leads`` flags the ``(id, text_key)`` pair that represents the group."""
    docs = docs.select(col(key).alias("id"), sanitize_utf8(text).alias("text"))
    rows = materialize(
        docs.select(
            "id",
            text_key("text").alias("text_key"),
            octet_length("text").alias("bytes"),
        )
    )
    copy_counts = rows.groupBy("text_key").agg(
        count("*").alias("copies"), F.min("id").alias("id")
    )
    total_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    texts = materialize(
        build_ordered_sets(
            docs.select("text"),
            total_bytes,
            rules.words,
            rules.ratio,
            rules.block_bytes,
        )
        .join(prevent_broadcast(copy_counts), "text_key")
        .selectExpr(
            "* EXCEPT (id)", "struct(id IS NULL AS missing, id, text_key) AS first"
        )
    )
    pruned = texts.filter("set_key IS NULL").selectExpr(
        "text_key",
        "size",
        "copies",
        "first",
        "IF(size > 0, copies, 1) AS group_rows",
        "group_rows - 1 AS n_links",
    )
    candidates = texts.filter("set_key IS NOT NULL").select(
        "text_key", "size", "copies", "set_key"
    )
    candidates = with_group_stats(
        candidates, _compute_set_stats(texts, rules, count_links), ["set_key"], "rows"
    )
    text_stats = pruned.union(candidates.select(pruned.columns))
    return with_group_stats(rows, text_stats, ["text_key"], "copies").selectExpr(
        "*",
        "size AS n_shingles",
        "IF(size > 0, first.id, id) AS component_id",
        "id <=> first.id AND text_key = first.text_key AS leads",
    )


def _compute_set_stats(
    texts: DataFrame, rules: JoinRules, count_links: bool
) -> DataFrame:
    """Compute ``rows``, per-row ``n_links``, and the group's ``first`` row and ``group_rows`` for each ``set_key``."""
    join = ChunkJoin(rules.ratio, rules.chunk_set_bits, rules.chunk_shingle_bits)
    sets = join.arrange(
        texts.filter("set_key IS NOT NULL")
        .groupBy("set_key", "size")
        .agg(
            any_value("shared").alias("shared"),
            F.sum("copies").alias("rows"),
            F.min("first").alias("first"),
        )
    )
    links = join.links(sets) if count_links else join.forest(sets)
    node_stats = materialize(
        sets.selectExpr("node", "set_key", "rows", "first", "rows - 1 AS links")
        .unionByName(links, allowMissingColumns=True)
        .unionByName(find_components(links), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                any_value(name, True).alias(name)
                for name in ("set_key", "rows", "first")
            ),
            F.sum("links").alias("n_links"),
            coalesce(F.max("component"), col("node")).alias("component"),
        )
    )
    groups = node_stats.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("group_rows")
    )
    return with_group_stats(
        node_stats.drop("first"), groups, ["component"], "group_rows"
    ).drop("component", "node")
