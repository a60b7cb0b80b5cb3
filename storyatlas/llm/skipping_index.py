"""Per-task inverted index for the Jaccard similarity join, with two skipping optimizations.

Both are from Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity
join" (2017). First, posting lists are split into blocks by set size and sorted by position, so a probe
skips the rest of a block once an entry fails the position filter. Second, a set that is similar to the last
probed set needs no probe: its overlaps are computed incrementally from the shingles that differ.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from storyatlas.llm.shingles import sorted_distinct

register_pickle_by_value(__name__)

# Maximum Jaccard distance between a follower and its group's leader, as a fraction of the threshold.
_MAX_FOLLOWER_DISTANCE = 0.4
_MAX_FOLLOWERS = 256
# Keeps floating-point rounding from making the filters too strict.
_TOLERANCE = 1e-6


class OrderedSet(NamedTuple):
    """A set of ``size`` shingles in global order: those unique to this set come first, then the ``shared`` ones."""

    size: int
    shared: np.ndarray


class _SetDelta(NamedTuple):
    size: int
    added: np.ndarray
    removed: np.ndarray
    distance: float


class SkippingIndex:
    """Inverted index over sets numbered from 0. ``probed`` and ``derived`` count full and incremental lookups."""

    def __init__(self, sets: list[OrderedSet]) -> None:
        self.probed = self.derived = 0
        self._sizes = np.array([s.size for s in sets], np.int64)
        self._lengths = np.array([len(s.shared) for s in sets], np.int64)
        self._offsets = lengths_to_offsets(self._lengths)
        self._shingles, self._members = np.unique(
            np.concatenate([s.shared for s in sets]), return_inverse=True
        )
        self._stride = int(self._sizes.max()) + 1
        set_ids = lengths_to_parent_indices(self._lengths)
        positions = concat_ranges(self._sizes - self._lengths, self._lengths)
        self._blocks, block_ids = np.unique(
            self._members * self._stride + self._sizes[set_ids], return_inverse=True
        )
        entries = block_ids * self._stride + positions
        order = np.argsort(entries)
        self._entries = entries[order]
        self._owners = set_ids[order]
        self._block_starts = lengths_to_offsets(np.bincount(block_ids))
        self._list_starts = lengths_to_offsets(np.bincount(self._members))
        self._marked = np.zeros(len(self._shingles), bool)

    def join(
        self, probes: Iterable[OrderedSet], threshold: Fraction
    ) -> Iterator[np.ndarray]:
        """For each probe in order, yield the ids of indexed sets with a Jaccard similarity of at least ``threshold``.

        Jaccard distance obeys the triangle inequality, so probing with a group's leader finds every match for
        the group when the threshold is lowered by the distance to its farthest follower.
        """
        for leader, followers in _group_consecutive_similar_sets(
            probes, _MAX_FOLLOWER_DISTANCE * threshold
        ):
            relaxed_threshold = float(threshold) - max(
                (follower.distance for follower in followers), default=0
            )
            candidates, overlaps = self._probe(leader, relaxed_threshold)
            yield self._answers(candidates, overlaps, leader.size, threshold)
            for follower in followers:
                self.derived += 1
                overlap_delta = self._overlaps(follower.added) - self._overlaps(
                    follower.removed
                )
                yield self._answers(
                    candidates,
                    overlaps + overlap_delta[candidates],
                    follower.size,
                    threshold,
                )

    def _answers(
        self,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        size: int,
        threshold: Fraction,
    ) -> np.ndarray:
        union_sizes = size + self._sizes[candidates] - overlaps
        return candidates[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]

    def _lists_of(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``shingles`` found in the index, and their posting list ids."""
        list_ids = np.searchsorted(self._shingles, shingles)
        found = np.flatnonzero(self._shingles.take(list_ids, mode="clip") == shingles)
        return found, list_ids[found]

    def _overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many of the given shingles each indexed set contains."""
        _, list_ids = self._lists_of(shingles)
        starts = self._list_starts[list_ids]
        entries = concat_ranges(starts, self._list_starts[list_ids + 1] - starts)
        return np.bincount(self._owners[entries], minlength=len(self._sizes))

    def _probe(
        self, probe: OrderedSet, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that pass the size and position filters, and their exact overlaps with the probe."""
        self.probed += 1
        found, list_ids = self._lists_of(probe.shared)
        # Sets of sizes a and b must share ``overlap_ratio * (a + b)`` shingles, counting from their first common one.
        overlap_ratio = threshold / (1 + threshold)
        min_size = int(threshold * probe.size - _TOLERANCE) + 1
        remaining = len(probe.shared) - found
        max_sizes = np.minimum(
            remaining / overlap_ratio - probe.size + _TOLERANCE, self._stride - 1
        ).astype(np.int64)
        in_prefix = max_sizes >= min_size
        keys = list_ids[in_prefix] * self._stride
        first_blocks = np.searchsorted(self._blocks, keys + min_size)
        blocks = concat_ranges(
            first_blocks,
            np.searchsorted(self._blocks, keys + max_sizes[in_prefix], "right")
            - first_blocks,
        )
        sizes = self._blocks[blocks] % self._stride
        max_positions = (
            sizes - overlap_ratio * (sizes + probe.size) + _TOLERANCE
        ).astype(np.int64)
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entries, blocks * self._stride + max_positions, "right"
        )
        candidates = sorted_distinct(self._owners[concat_ranges(starts, ends - starts)])
        lengths = self._lengths[candidates]
        self._marked[list_ids] = True
        is_common = self._marked[
            self._members[concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._marked[list_ids] = False
        return candidates, np.add.reduceat(
            is_common, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def _group_consecutive_similar_sets(
    sets: Iterable[OrderedSet], max_distance: float
) -> Iterator[tuple[OrderedSet, list[_SetDelta]]]:
    """Yield each leader set with the deltas of the consecutive sets that follow it within ``max_distance``."""
    leader, followers = None, []
    for current in sets:
        if (
            leader
            and len(followers) < _MAX_FOLLOWERS
            and (follower := _compute_delta(leader, current)).distance <= max_distance
        ):
            followers.append(follower)
            continue
        if leader:
            yield leader, followers
        leader, followers = current, []
    if leader:
        yield leader, followers


def _compute_delta(leader: OrderedSet, other: OrderedSet) -> _SetDelta:
    base = np.sort(leader.shared)
    target = np.sort(other.shared)
    added = target[base.take(np.searchsorted(base, target), mode="clip") != target]
    removed = base[target.take(np.searchsorted(target, base), mode="clip") != base]
    overlap = len(base) - len(removed)
    return _SetDelta(
        other.size, added, removed, 1 - overlap / (leader.size + other.size - overlap)
    )
