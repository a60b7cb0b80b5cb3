"""64-bit hashing of words and word n-grams (shingles)."""

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import lengths_to_offsets

register_pickle_by_value(__name__)

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(
    texts: pa.Array | pa.ChunkedArray, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, plus the start offset and word count of each text.

    Texts are lowercased (ASCII only) and split on ASCII whitespace. Each text is followed by ``padding``
    hashes of the empty string, so an n-gram can extend past its last word.
    """
    word_counts, pad_words = [], [b""] * padding

    def tokenize_and_pad(text: bytes) -> list[bytes]:
        words = text.lower().split()
        word_counts.append(len(words))
        words += pad_words
        return words

    words = chain.from_iterable(
        map(tokenize_and_pad, texts.cast(pa.large_binary()).to_pylist())
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    lengths = np.array(word_counts, np.int64)
    return hashes, lengths_to_offsets(lengths + padding)[:-1], lengths


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` word hashes into one n-gram hash."""
    ngram_hashes = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, plus the shingle count per text.

    A text with fewer than ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    hashes, starts, lengths = hash_words(texts, shingle_size - 1)
    ngram_hashes = hash_ngrams(hashes, shingle_size)
    ends = starts + np.maximum(lengths - shingle_size + 1, lengths > 0)
    sets = [
        sorted_distinct(ngram_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.concatenate([ngram_hashes[:0], *sets]), np.array(
        [len(shingles) for shingles in sets], np.int64
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. For integers, sorting is much faster than the hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
