"""Count BPE tokens without materializing token ids.

The distinct pre-tokens of a batch are stored in one ragged array. In each iteration, every pre-token merges
all occurrences of its lowest-ranked pair, and those with no mergeable pair are dropped from the array.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    MemoizedKernel,
    flatten_binary_array,
    apply_in_batches,
    lengths_to_offsets,
    sanitize_utf8,
)
from storyatlas.llm.vocabulary import BYTE_ALPHABET_SIZE, Vocabulary

register_pickle_by_value(__name__)

_BATCH_BYTES = 4 * 1024 * 1024
_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: Column | str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of each text without truncation. Requires no shuffle.

    Null or empty text has 0 tokens, and a special token counts as one. Rows are processed independently,
    so duplicates are preserved and empty input gives empty output. Other columns are kept; an existing
    ``n_tokens`` column is overwritten.
    """
    counts = apply_in_batches(
        sanitize_utf8(text),
        lambda: VectorizedBpeMerger(vocabulary).count,
        "bigint",
        _BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


class VectorizedBpeMerger:
    """Per-task BPE token counter backed by precomputed merge lookup tables."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._size = len(vocabulary.spellings)
        self._pairs_by_rank = pa.array(vocabulary.merges @ [self._size, 1])
        self._specials = pa.array(
            [text.encode() for text in vocabulary.special_ids], pa.binary()
        )
        self._joinable = np.zeros((BYTE_ALPHABET_SIZE, BYTE_ALPHABET_SIZE), bool)
        for left, right in vocabulary.merges.tolist():
            self._joinable[
                vocabulary.spellings[left][-1], vocabulary.spellings[right][0]
            ] = True
        self._counted = MemoizedKernel(self._count_pre_tokens)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        pre_tokens = self._vocabulary.pre_tokens(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(np.asarray(self._counted(pre_tokens.values)))[
                    pre_tokens.offsets
                ]
            )
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token count of each pre-token.

        Splitting between bytes that no merge can join keeps long pre-tokens cheap without changing the result.
        """
        data, offsets = flatten_binary_array(pre_tokens)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        merged_lengths = self._surviving_symbols(
            data.astype(np.int32), np.diff(boundaries)
        )
        counts = np.diff(
            lengths_to_offsets(merged_lengths)[np.searchsorted(boundaries, offsets)]
        )
        return pc.if_else(pc.is_in(pre_tokens, self._specials), 1, counts)

    def _ranks(self, left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
        keys = left_symbols.astype(np.int64) * self._size + right_symbols
        return np.array(pc.index_in(keys, self._pairs_by_rank).fill_null(_NO_MERGE))

    def _surviving_symbols(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges.

        ``ranks`` holds the rank of the pair starting at each symbol and is recomputed only around merged positions.
        """
        merged_lengths = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            merged_lengths[active] = lengths
            keep_mask = np.repeat(has_merge, lengths)
            left_idx = _drop_overlapping_positions(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            symbols[left_idx] = BYTE_ALPHABET_SIZE + ranks[left_idx]
            keep_mask[left_idx + 1] = False
            active = active[has_merge]
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[
                has_merge
            ]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            merged_idx = np.searchsorted(keep_idx, left_idx)
            changed_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols.take(changed_idx + 1, mode="wrap")
            )
        return merged_lengths


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]
