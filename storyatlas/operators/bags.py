"""Compute term counts and TF-IDF for bags of words within a task, without exploding to one row per term."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storyatlas.execution import register_pickle_by_value

register_pickle_by_value(__name__)


def find_term_positions(
    batch_terms: pa.Array, terms: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each batch term's index in ``terms``, or -1 if absent. The hash table holds only the batch's terms."""
    batch_idx = pc.index_in(terms, batch_terms).fill_null(-1).to_numpy()
    positions = np.full(len(batch_terms), -1)
    positions[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
    return positions


def count_terms(
    bags: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct terms and COO arrays of bag index, term index and count, sorted by bag and term."""
    tokens = bags.flatten()
    terms = tokens.unique().drop_null().sort()
    term_idx = pc.index_in(tokens, terms).fill_null(-1).to_numpy()
    bag_idx = np.repeat(np.arange(len(bags)), bags.value_lengths().fill_null(0))
    flat_idx, counts = np.unique(
        (bag_idx * len(terms) + term_idx)[term_idx >= 0], return_counts=True
    )
    return terms, *np.divmod(flat_idx, len(terms)), counts


def _compute_tf_idf(
    bags: pa.ListArray, vocabulary: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`count_terms`, but return ``tf * idf`` and drop entries missing from the ``term, idf`` table."""
    terms, bag_idx, term_idx, counts = count_terms(bags)
    vocab_idx = find_term_positions(terms, vocabulary["term"])[term_idx]
    known = vocab_idx >= 0
    return (
        terms,
        bag_idx[known],
        term_idx[known],
        counts[known] * vocabulary["idf"].to_numpy()[vocab_idx[known]],
    )


def _group_by_bag(values: pa.Array, bag_idx: np.ndarray, num_bags: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(bag_idx, np.arange(num_bags + 1)).astype(np.int32), values
    )


def build_unit_vectors(
    bags: pa.ListArray, vocabulary: pa.Table
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each bag's sorted terms and their L2-normalized TF-IDF weights."""
    terms, bag_idx, term_idx, tf_idf = _compute_tf_idf(bags, vocabulary)
    weights = tf_idf / np.sqrt(np.bincount(bag_idx, tf_idf * tf_idf))[bag_idx]
    return _group_by_bag(terms.take(term_idx), bag_idx, len(bags)), _group_by_bag(
        pa.array(weights), bag_idx, len(bags)
    )


def heaviest_terms(
    bags: pa.ListArray, vocabulary: pa.Table, count: int
) -> pa.ListArray:
    """Return each bag's top ``count`` terms by descending TF-IDF, breaking ties lexicographically."""
    terms, bag_idx, term_idx, tf_idf = _compute_tf_idf(bags, vocabulary)
    # Sorting on a single integer key is several times faster than sorting (bag, weight) pairs.
    weights = pa.array(tf_idf).dictionary_encode()
    weight_rank = np.argsort(np.argsort(-weights.dictionary.to_numpy()))[
        weights.indices.to_numpy()
    ]
    order = np.argsort(bag_idx * len(weights.dictionary) + weight_rank, kind="stable")
    rank_in_bag = (
        np.arange(len(order)) - np.searchsorted(bag_idx, np.arange(len(bags)))[bag_idx]
    )
    top_idx = order[rank_in_bag < count]
    return _group_by_bag(terms.take(term_idx[top_idx]), bag_idx[top_idx], len(bags))
