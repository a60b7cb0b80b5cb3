"""Exact nearest-neighbour search over articles within groups of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from storyatlas.execution import (
    materialize,
    register_pickle_by_value,
    prevent_broadcast,
)
from storyatlas.operators.skew import with_group_stats

register_pickle_by_value(__name__)

_TERMS_PER_BATCH = 1024
_PAIRS_PER_BATCH = 4_000_000
# Use dense multiplication for terms shared by more than this fraction of all pairs.
_DENSITY_THRESHOLD = 1 / 400
# Split a group into up to this many tiles for parallelism; add more only when they reach their maximum size.
_SMALL_TILES = 4
_TILE_GROWTH = 16
# Groups of up to half this many articles are batched into packs of roughly this size.
_PACK_SIZE = 96


def _dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute the left-by-right matrix of dot products between sparse ``terms, weights`` vectors."""
    combined = pa.concat_tables([left, right])
    terms = combined["terms"].combine_chunks()
    term_idx = terms.flatten().dictionary_encode().indices.to_numpy()
    order = np.argsort(term_idx, kind="stable")
    term_idx = term_idx[order]
    row_idx = np.repeat(np.arange(len(combined)), terms.value_lengths())[order]
    weights = combined["weights"].combine_chunks().flatten().to_numpy()[order]
    is_left = row_idx < len(left)
    term_counts = np.bincount(term_idx)
    left_counts = np.bincount(term_idx[is_left], minlength=len(term_counts))
    right_counts = term_counts - left_counts
    products = np.zeros((len(left), len(right)))

    is_dense = left_counts * right_counts > products.size * _DENSITY_THRESHOLD
    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)[term_idx]
    for start in range(0, is_dense.sum(), _TERMS_PER_BATCH):
        in_batch = (dense_idx >= start) & (dense_idx < start + _TERMS_PER_BATCH)
        matrix = np.zeros(
            (len(combined), min(_TERMS_PER_BATCH, is_dense.sum() - start))
        )
        matrix[row_idx[in_batch], dense_idx[in_batch] - start] = weights[in_batch]
        products += matrix[: len(left)] @ matrix[len(left) :].T

    # Each term's entries are contiguous, left side first. Pair every left entry with every right entry.
    sparse_entries = np.flatnonzero(
        is_left & (dense_idx < 0) & (right_counts[term_idx] > 0)
    )
    right_offsets = np.cumsum(term_counts) - right_counts
    for batch in np.array_split(
        sparse_entries,
        1 + right_counts[term_idx[sparse_entries]].sum() // _PAIRS_PER_BATCH,
    ):
        pair_counts = right_counts[term_idx[batch]]
        left_idx = np.repeat(batch, pair_counts)
        right_idx = (
            right_offsets[term_idx[left_idx]]
            + np.arange(len(left_idx))
            - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
        )
        np.add.at(
            products.reshape(-1),
            row_idx[left_idx] * len(right) + row_idx[right_idx] - len(left),
            weights[left_idx] * weights[right_idx],
        )
    return products


def _find_top_candidates(
    queries: pa.Table, candidates: pa.Table, count: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the top ``2 * count`` candidates for each query, with at most ``count`` per story.

    Also returns each row's query index and each query's lowest selected score, or -1 if its shortlist is not full.
    """
    candidates = candidates.sort_by("article_id")
    similarity = _dot_products(queries, candidates)
    same_group = (
        queries["group_no"].to_numpy()[:, None] == candidates["group_no"].to_numpy()
    )
    scores = np.where(
        same_group & (similarity > 0), np.floor(similarity * 1e9 + 0.5), -1
    )
    story_ids = (
        candidates["story"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    all_query_idx = np.arange(len(queries))
    top_indices, top_scores = [], []
    for _ in range(min(2 * count, len(candidates))):
        best_idx = scores.argmax(axis=1)
        top_indices.append(best_idx)
        top_scores.append(scores[all_query_idx, best_idx])
        scores[all_query_idx, best_idx] = -1
        capped_queries = np.flatnonzero(
            (story_ids[top_indices] == story_ids[best_idx]).sum(axis=0) >= count
        )
        scores[capped_queries] = np.where(
            story_ids == story_ids[best_idx[capped_queries], None],
            -1,
            scores[capped_queries],
        )
    rank_idx, query_idx = np.nonzero(np.array(top_scores) >= 0)
    candidate_idx = np.array(top_indices)[rank_idx, query_idx]
    shortlist = pa.table(
        {
            "text_key": queries["text_key"].take(query_idx),
            "article_id": candidates["article_id"].take(candidate_idx),
            "story": candidates["story"].take(candidate_idx),
            "closeness": np.array(top_scores)[rank_idx, query_idx],
            "similarity": similarity[query_idx, candidate_idx],
        }
    )
    return (
        shortlist,
        query_idx,
        top_scores[-1] if len(top_scores) == 2 * count else np.full(len(queries), -1),
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, count: int, batch_size: int
) -> Iterator[pa.Table]:
    """Run :func:`_find_top_candidates` on tables of any size, using ``batch_size`` rows per side at a time.

    The lowest score in a full shortlist is a lower bound for that query, so candidates below it are pruned.
    """
    for query_start in range(0, len(queries), batch_size):
        query_batch = queries.slice(query_start, batch_size)
        results = [
            _find_top_candidates(
                query_batch, candidates.slice(start, batch_size), count
            )
            for start in range(0, len(candidates), batch_size)
        ]
        cutoffs = np.max([cutoff for _, _, cutoff in results], axis=0)
        yield from (
            shortlist.filter(shortlist["closeness"].to_numpy() >= cutoffs[query_idx])
            for shortlist, query_idx, _ in results
        )


def _shortlist_candidates(df: DataFrame, order_by: str, count: int) -> DataFrame:
    """Keep the top ``2 * count`` rows per ``text_key``, with at most ``count`` per story, ranked by ``list_no``.

    This guarantees that the top ``count`` remaining rows are present after any one story is excluded.
    """
    return (
        df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY text_key, story ORDER BY {order_by}) AS list_no",
        )
        .filter(f"list_no <= {count}")
        .selectExpr(
            "* EXCEPT (list_no)",
            f"row_number() OVER (PARTITION BY text_key ORDER BY {order_by}) AS list_no",
        )
        .filter(f"list_no <= {2 * count}")
    )


def find_nearest_neighbours(
    vectors: DataFrame, group_cols: list[str], count: int = 3, tile_size: int = 2000
) -> DataFrame:
    """Return each article's nearest neighbours in its group as ``article_id, peer_rank, related_id, similarity``.

    ``vectors`` must have ``article_id, link, terms, weights`` and non-null ``group_cols``. Neighbours must share
    a term and must not share a link. They are ranked by cosine similarity rounded to nine decimals, then by id.

    Duplicate texts are compared once. Large groups are split into tiles, and each pair of tiles is a task
    that multiplies two sparse matrices and emits only a shortlist. The search is therefore exhaustive, but
    only the top article pairs become rows. Each vector is shuffled once per tile, so tiles grow with the
    group, up to 16 times ``tile_size``, the number of rows multiplied per batch.
    Small groups are batched together because the per-call overhead exceeds the cost of comparing them.
    """

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        tiles = [
            tile_pair.filter(pc.equal(tile_pair["tile"], tile_id))
            for tile_id in {tile_pair["low"][0], tile_pair["high"][0]}
        ]
        results = []
        for query_tile, candidate_tile in zip(tiles, reversed(tiles)):
            if len(candidate_tile):
                results += _search_tile(
                    query_tile.filter(query_tile["is_seeker"]),
                    candidate_tile,
                    count,
                    tile_size,
                )
        return pa.concat_tables(
            results
            or [
                _find_top_candidates(
                    tile_pair.slice(0, 0), tile_pair.slice(0, 1), count
                )[0]
            ]
        )

    hash_inputs = f"{', '.join(group_cols)}, terms, weights"
    keyed_df = materialize(
        vectors.selectExpr(
            "* EXCEPT (link)",
            "coalesce('link ' || link, 'id ' || string(article_id)) AS story",
            f"xxhash64(1, {hash_inputs}) || ' ' || xxhash64(2, {hash_inputs}) AS text_key",
        )
    )
    representatives_df = materialize(
        _shortlist_candidates(keyed_df, "article_id", count)
    )
    group_stats_df = materialize(
        representatives_df.groupBy(*group_cols).count().filter("count > 1")
    )
    is_small_group = f"2 * count <= {min(_PACK_SIZE, tile_size)}"
    num_packs = (
        group_stats_df.filter(is_small_group).agg(F.sum("count")).first()[0] or 0
    ) // _PACK_SIZE + 1
    num_tiles_expr = f"greatest(least(ceil(count / {tile_size}), {_SMALL_TILES}), ceil(count / {tile_size * _TILE_GROWTH}))"
    group_stats_df = group_stats_df.withColumns(
        {"tiles": expr(num_tiles_expr), "group_no": monotonically_increasing_id()}
    )
    pack_id_expr = f"IF({is_small_group}, -1 - pmod(xxhash64({', '.join(group_cols)}), {num_packs}), group_no)"
    id_type = vectors.schema["article_id"].dataType.simpleString()
    candidates_df = (
        with_group_stats(
            representatives_df,
            group_stats_df.withColumn("pack", expr(pack_id_expr)),
            group_cols,
            "count",
        )
        .selectExpr(
            "*", "list_no = 1 AS is_seeker", "pmod(xxhash64(article_id), tiles) AS tile"
        )
        .selectExpr("*", "explode(sequence(0L, tiles - 1)) AS other")
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
        .groupBy("pack", "low", "high")
        .applyInArrow(
            compare_tiles,
            f"text_key string, article_id {id_type}, story string, closeness double, similarity double",
        )
    )
    shortlists_df = (
        _shortlist_candidates(candidates_df, "closeness DESC, article_id", count)
        .groupBy("text_key")
        .agg(
            expr(
                "sort_array(collect_list(struct(list_no, article_id, story, similarity))) AS peers"
            )
        )
    )
    text_counts_df = keyed_df.groupBy("text_key").count()
    queries_df = keyed_df.select("article_id", "story", "text_key")
    return (
        with_group_stats(
            queries_df,
            shortlists_df.join(prevent_broadcast(text_counts_df), "text_key"),
            ["text_key"],
            "count",
        )
        .selectExpr(
            "article_id",
            f"posexplode(slice(filter(peers, peer -> peer.story != story), 1, {count}))",
        )
        .selectExpr(
            "article_id",
            "pos + 1 AS peer_rank",
            "col.article_id AS related_id",
            "col.similarity",
        )
    )
