"""Run-length grammar of a sequence, supporting longest common extension (LCE) queries.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016) alternates two
steps until one symbol remains. Block compression replaces each run of equal symbols with a nonterminal. Pair
compression partitions the symbols into left and right sets and replaces each left-right pair with a nonterminal.
Both steps are local, so equal substrings are parsed identically except for a few boundary symbols per level. The
cost of comparing two substrings therefore scales with the grammar's height rather than their length (I, "Longest
common extensions with recompression", 2017).
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import concat_ranges

register_pickle_by_value(__name__)


class _Reading(NamedTuple):
    """View of the derivation tree for traversal in one ``direction``, 1 (forward) or -1 (backward).

    Attributes:
        top: For each position, the highest node that starts there.
        opening: For each node, its start position.
        child: For each node, its first child in traversal order.
        copies: For each node, the number of nodes remaining in its block, including itself.
    """

    direction: int
    top: np.ndarray
    opening: np.ndarray
    child: np.ndarray
    copies: np.ndarray

    @classmethod
    def of_leaves(cls, direction: int, num_leaves: int) -> "_Reading":
        leaves = np.arange(num_leaves, dtype=np.int32)
        child = np.zeros(2 * num_leaves, np.int32)
        copies = np.ones(2 * num_leaves, np.int32)
        return cls(direction, leaves, np.tile(leaves, 2), child, copies)

    def adopt(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Register new parent nodes, each with its first child in traversal order."""
        positions = self.opening[children]
        self.child[parents], self.opening[parents], self.top[positions] = (
            children,
            positions,
            parents,
        )


class Grammar:
    """Derivation tree of a ``sequence`` of non-negative integers. Uses 64 bytes per element.

    Nodes with the same symbol derive the same substring. Nonterminals are assigned by dictionary-encoding the rules
    rather than hashing them, so results are exact. The ``seed`` only affects how symbols are partitioned, and hence
    the ``height`` of the tree.
    """

    def __init__(self, sequence: np.ndarray, seed: int = 0) -> None:
        self._alphabet = int(sequence.max(initial=0)) + 3
        # A unique sentinel at each end keeps every extension in bounds.
        symbols = np.concatenate(
            [[self._alphabet - 2], sequence, [self._alphabet - 1]]
        ).astype(np.int32)
        self._symbol = np.tile(symbols, 2)
        self._ahead, self._behind = (
            _Reading.of_leaves(direction, len(symbols)) for direction in (1, -1)
        )
        self.height = 0
        self._compress(symbols, np.random.default_rng(seed))
        self._length = self._behind.opening - self._ahead.opening + 1

    def common_after(self, pos_a: np.ndarray, pos_b: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        return self._extend(self._ahead, pos_a + 1, pos_b + 1)

    def common_before(self, pos_a: np.ndarray, pos_b: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of distinct positions."""
        return self._extend(self._behind, pos_a, pos_b)

    def _compress(self, symbols: np.ndarray, rng: np.random.Generator) -> None:
        nodes = np.arange(len(symbols), dtype=np.int32)
        next_node = len(nodes)
        next_symbol = self._alphabet
        for is_block_step in itertools.cycle([True, False]):
            if len(nodes) == 1:
                return
            joins_next = (
                symbols[:-1] == symbols[1:]
                if is_block_step
                else _mark_random_pairs(symbols, rng)
            )
            joins_previous = np.concatenate([[False], joins_next, [False]])
            first, last = (
                np.flatnonzero(joins_previous[:-1] != joins_previous[1:])
                .reshape(-1, 2)
                .T
            )
            if len(first) == 0:
                continue
            if is_block_step:
                self._count_copies(nodes, first, last)
            rules = symbols[first].astype(np.int64) << 32 | (
                last - first + 1 if is_block_step else symbols[last]
            )
            encoded_rules = pa.array(rules).dictionary_encode()
            parents = np.arange(next_node, next_node + len(first))
            self._ahead.adopt(parents, nodes[first])
            self._behind.adopt(parents, nodes[last])
            nodes[first] = parents
            symbols[first] = self._symbol[parents] = (
                next_symbol + encoded_rules.indices.to_numpy()
            )
            keep_indices = np.flatnonzero(~joins_previous[:-1])
            nodes = nodes[keep_indices]
            symbols = symbols[keep_indices]
            next_node = next_node + len(first)
            next_symbol = next_symbol + len(encoded_rules.dictionary)
            self.height += 1

    def _count_copies(
        self, nodes: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> None:
        run_lengths = last - first + 1
        indices = concat_ranges(first, run_lengths)
        self._ahead.copies[nodes[indices]] = np.repeat(last, run_lengths) - indices + 1
        self._behind.copies[nodes[indices]] = (
            indices - np.repeat(first, run_lengths) + 1
        )

    def _extend(
        self, view: _Reading, pos_a: np.ndarray, pos_b: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths. Skip equal nodes a block at a time; on a mismatch, expand the newer symbol."""
        lce = np.zeros(len(pos_a), np.int64)
        active = np.arange(len(pos_a))
        nodes_a = view.top[pos_a]
        nodes_b = view.top[pos_b]
        while len(active):
            symbols_a = self._symbol[nodes_a]
            symbols_b = self._symbol[nodes_b]
            is_equal = symbols_a == symbols_b
            matched = active[is_equal]
            copies = np.minimum(
                view.copies[nodes_a[is_equal]], view.copies[nodes_b[is_equal]]
            )
            lce[matched] += copies * self._length[nodes_a[is_equal]]
            nodes_a = np.where(symbols_a > symbols_b, view.child[nodes_a], nodes_a)
            nodes_b = np.where(symbols_b > symbols_a, view.child[nodes_b], nodes_b)
            offset = view.direction * lce[matched]
            nodes_a[is_equal], nodes_b[is_equal] = (
                view.top[pos_a[matched] + offset],
                view.top[pos_b[matched] + offset],
            )
            is_active = is_equal | (np.maximum(symbols_a, symbols_b) >= self._alphabet)
            active = active[is_active]
            nodes_a = nodes_a[is_active]
            nodes_b = nodes_b[is_active]
        return lce


def _mark_random_pairs(symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly partition symbols into left and right sets and mark left-right pairs (about a quarter of positions)."""
    multiplier, offset = rng.integers(2**32, size=2, dtype=np.uint32)
    is_left = (symbols.view(np.uint32) * (multiplier | np.uint32(1)) + offset).view(
        np.int32
    ) < 0
    return is_left[:-1] & ~is_left[1:]
