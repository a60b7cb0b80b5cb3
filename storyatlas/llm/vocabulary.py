"""Byte-level BPE vocabulary and pre-tokenization. Merges never cross pre-token boundaries."""

import json
import os
import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    to_binary_array,
    to_list_array,
    character_offsets,
    flatten_binary_array,
    lengths_to_offsets,
)

register_pickle_by_value(__name__)

DEFAULT_FILE = "byte_bpe_50k.json"
BYTE_ALPHABET_SIZE = 256

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contractions are split into separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE merges and token ids. Symbols 0 to 255 are raw bytes; the merge of rank ``r`` produces symbol ``256 + r``."""

    spellings: list[bytes]
    merges: np.ndarray
    token_ids: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a ``tokenizer.json`` file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.

        Raises ``ValueError`` for a file that is not plain byte-level BPE. Executors need no copy of it.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        symbols = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        token_bytes = [bytes([byte]) for byte in range(BYTE_ALPHABET_SIZE)]
        merges = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"Each merge must make a new token from earlier ones, unlike {merge}."
                )
            symbols[left + right] = len(token_bytes)
            merges.append((symbols[left], symbols[right]))
            token_bytes.append(token_bytes[symbols[left]] + token_bytes[symbols[right]])
        return cls(
            token_bytes,
            np.array(merges, np.int64).reshape(-1, 2),
            np.array([config["model"]["vocab"][token] for token in symbols], np.int32),
            {token["content"]: token["id"] for token in config.get("added_tokens", [])},
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into binary pre-tokens. Each special token is kept as a single pre-token."""
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        text_offsets = lengths_to_offsets([len(string) for string in strings])
        special_spans = self._special_spans(strings, text_offsets)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, int)] = True
        is_start = _mark_pre_token_starts(code_points, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        splits = np.flatnonzero(is_start)
        utf8, _ = flatten_binary_array(texts)
        return to_list_array(
            to_binary_array(utf8, character_offsets(utf8)[splits]),
            np.searchsorted(splits, text_offsets),
        )

    def _special_spans(
        self, strings: list[str], offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.special_ids:
            return []
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        return [
            (offset + match.start(), offset + match.end())
            for offset, string in zip(offsets, strings)
            for match in pattern.finditer(string)
        ]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in the tokenizer file: itself if visible, else the next unused one from U+0100."""
    unused_codes = iter(range(BYTE_ALPHABET_SIZE, 2 * BYTE_ALPHABET_SIZE))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(unused_codes)
        )
        for byte in range(BYTE_ALPHABET_SIZE)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, affixes or dropout is supported."
        )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as letter, number, whitespace or other."""
    counts = np.bincount(code_points, minlength=BYTE_ALPHABET_SIZE)
    present = np.flatnonzero(counts)
    characters = pa.array(map(chr, present), pa.string())
    table = np.full(len(counts), _OTHER, np.uint8)
    for category, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        table[present[np.asarray(predicate(characters))]] = category
    # Arrow treats the four ASCII separator control characters as whitespace; Unicode does not.
    table[0x1C:0x20] = _OTHER
    return table[code_points]


def _mark_pre_token_starts(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts and the end of input. No pre-token crosses a position set in ``is_boundary``.

    A pre-token is a contraction or a run of characters of the same category. The last whitespace character
    before other text is split from its run, and is prepended to that text if it is a plain space.
    """
    categories = _classify_code_points(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= categories[1:] != categories[:-1]
    is_last_space = (
        (categories[:-1] == _SPACE) & (categories[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start
