"""Encode text to byte-level BPE token ids and decode it again, without a shuffle.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the
encoding of its own bytes (van Antwerpen and Neubeck, 2024). The encoder therefore never replays merges.
It greedily takes the longest token compatible with the previous one, and backtracks at dead ends.
"""

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    Kernel,
    MemoizedKernel,
    to_binary_array,
    to_list_array,
    flatten_list_array,
    apply_in_batches,
    lengths_to_offsets,
    concat_ranges,
    sanitize_utf8,
)
from storyatlas.llm.vocabulary import BYTE_ALPHABET_SIZE, Vocabulary

register_pickle_by_value(__name__)

_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_TOKEN_IDS = 256 * 1024
_SCAN_WINDOW = 64 * 1024
# The automaton reads bytes as Latin-1 characters, so this character cannot occur in any token.
_SEPARATOR = chr(BYTE_ALPHABET_SIZE)
_NONE = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: Column | str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full text, in time linear in the text length.

    Null or empty text yields an empty array. Special tokens in the text are recognized, but none are inserted.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    An existing ``token_ids`` column is overwritten; other columns are unchanged.
    """
    ids = apply_in_batches(
        sanitize_utf8(text),
        lambda: BacktrackingEncoder(vocabulary).encode,
        "array<int>",
        _BATCH_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: Column | str = "token_ids"
) -> DataFrame:
    """Add or overwrite a ``decoded`` column with the text of the token ids, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    Arrays can be of any length, duplicate rows are preserved, and empty input gives empty output.
    """
    id_lists = coalesce(ids, array().cast("array<int>"))
    texts = apply_in_batches(
        id_lists, lambda: OffsetDecoder(vocabulary).decode, "string", _BATCH_TOKEN_IDS
    )
    return docs.withColumn("decoded", texts)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: Column | str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, so each task needs one Python worker instead of two."""

    def create_kernel() -> Kernel:
        encoder = BacktrackingEncoder(vocabulary)
        decoder = OffsetDecoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    result = apply_in_batches(
        sanitize_utf8(text),
        create_kernel,
        "token_ids array<int>, decoded string",
        _BATCH_BYTES,
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


class PairCompatibilityCache(dict):
    """Lazy cache of whether two symbols can be adjacent in a BPE encoding, keyed by ``left * size + right``."""

    _MOST_ENTRIES = 500_000

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.size = len(vocabulary.spellings)
        self._lefts, self._rights = (
            [_NONE] * BYTE_ALPHABET_SIZE + side for side in vocabulary.merges.T.tolist()
        )
        self._merged = {
            key: symbol
            for symbol, key in enumerate(
                (vocabulary.merges @ [self.size, 1]).tolist(), BYTE_ALPHABET_SIZE
            )
        }

    def __missing__(self, key: int) -> bool:
        if len(self) >= self._MOST_ENTRIES:
            self.clear()
        self[key] = compatible = self.apart_until(*divmod(key, self.size), self.size)
        return compatible

    def apart_until(self, left: int, right: int, limit: int) -> bool:
        """Return True if no merge producing a symbol below ``limit`` crosses the boundary between two symbols.

        Undoes the merges at the boundary in reverse order to check whether a merge across it would take priority.
        """
        while self._merged.get(left * self.size + right, limit) >= limit:
            if left < BYTE_ALPHABET_SIZE and right < BYTE_ALPHABET_SIZE:
                return True
            if left > right:
                limit, left = left, self._rights[left]
            else:
                limit, right = right + 1, self._lefts[right]
        return False


class BacktrackingEncoder:
    """Per-task BPE encoder and its lookup tables. Results are memoized for each distinct pre-token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pairs = PairCompatibilityCache(vocabulary)
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._specials = {
            text.encode(): [n]
            for n, text in enumerate(vocabulary.special_ids, self._pairs.size)
        }
        self._token_ids = np.array(
            [*vocabulary.token_ids, *vocabulary.special_ids.values()], np.int32
        )
        symbols = self._reachable_symbols()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter = [_NONE] * len(vocabulary.spellings)
        for token_bytes, symbol in symbols.items():
            self._automaton.add_word(token_bytes.decode("latin-1"), symbol)
            prefix = token_bytes[:-1]
            while prefix and prefix not in symbols:
                prefix = prefix[:-1]
            self._next_shorter[symbol] = symbols.get(prefix, _NONE)
        self._automaton.make_automaton()
        self._encoded = MemoizedKernel(self._encode_pre_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens = self._vocabulary.pre_tokens(texts)
        ids = self._encoded(pre_tokens.values)
        return to_list_array(ids.values, np.asarray(ids.offsets)[pre_tokens.offsets])

    def _reachable_symbols(self) -> dict[bytes, int]:
        """Map token bytes to symbols, excluding symbols whose merge is always preempted by another."""
        reachable = set(range(BYTE_ALPHABET_SIZE))
        for symbol, (left, right) in enumerate(
            self._vocabulary.merges.tolist(), BYTE_ALPHABET_SIZE
        ):
            if (
                left in reachable
                and right in reachable
                and self._pairs.apart_until(left, right, symbol)
            ):
                reachable.add(symbol)
        return {self._vocabulary.spellings[symbol]: symbol for symbol in reachable}

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        pieces = pre_tokens.to_pylist()
        longest_matches = self._longest_matches(
            _SEPARATOR.join([piece.decode("latin-1") for piece in pieces])
        )
        dead_ends = bytearray(len(longest_matches) + 1)
        symbols, offsets, start = [], [0], 0
        for piece in pieces:
            end = start + len(piece)
            symbols += self._specials.get(piece) or self._search(
                longest_matches, dead_ends, start, end
            )
            offsets.append(len(symbols))
            start = end + 1
        return to_list_array(self._token_ids[symbols], offsets)

    def _longest_matches(self, data: str) -> memoryview:
        """Return the longest matching symbol starting at each position."""
        lengths = np.array(self._lengths)
        longest_matches = np.full(len(data), _NONE, np.int32)
        for start in range(0, len(data), _SCAN_WINDOW):
            matches = self._automaton.iter(
                data[start : start + _SCAN_WINDOW + lengths.max()]
            )
            end_indices, symbols = (
                np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
            )
            # Matches are ordered by end index, so the longest match for each start position is written last.
            longest_matches[start + end_indices + 1 - lengths[symbols]] = symbols
        return memoryview(longest_matches)

    def _search(
        self, longest_matches: memoryview, dead_ends: bytearray, position: int, end: int
    ) -> list[int]:
        """Find the unique sequence of compatible symbols from ``position`` to ``end``, entering no position twice."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        pairs = self._pairs
        size = self._pairs.size
        path, symbol = [], longest_matches[position]
        while True:
            next_position = position + lengths[symbol]
            if not dead_ends[next_position] and (
                not path or pairs[path[-1] * size + symbol]
            ):
                path.append(symbol)
                if next_position == end:
                    return path
                position = next_position
                symbol = longest_matches[next_position]
            elif (symbol := next_shorter[symbol]) == _NONE:
                dead_ends[position] = True
                symbol = path.pop()
                position -= lengths[symbol]


class OffsetDecoder:
    """Decoder backed by one buffer of all token bytes in id order and a table of start offsets."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = dict(zip(vocabulary.token_ids.tolist(), vocabulary.spellings))
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in vocabulary.special_ids.items()
        }
        self._unknown = max(bytes_by_id) + 1
        ordered_tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._bytes = np.frombuffer(b"".join(ordered_tokens), np.uint8)
        self._offsets = lengths_to_offsets(
            [len(token_bytes) for token_bytes in ordered_tokens]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids, counts = flatten_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown).astype(
            np.int64
        )
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        texts = to_binary_array(
            self._bytes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[lengths_to_offsets(counts)],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
