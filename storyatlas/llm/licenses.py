"""Detect licence notices in texts with MinHash LSH, without a shuffle.

MinHash signatures are computed over sliding windows of a text's word shingles. A window that collides with a
template in any band is a candidate, and is verified by exact containment of the template's shingles.
Windows are sized per template so that any matching passage fits entirely within one window. This gives a
lower bound on the Jaccard similarity, which determines the number of bands.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    lower,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    apply_in_batches,
    lengths_to_parent_indices,
    concat_ranges,
    sanitize_utf8,
)
from storyatlas.llm.license_templates import (
    PROPRIETARY_LICENSE,
    LicenseTemplate,
    default_templates,
)
from storyatlas.llm.shingles import hash_ngrams, build_shingle_sets, hash_words

register_pickle_by_value(__name__)

MAX_TEMPLATE_CHARACTERS = 4 * 1024 * 1024
ROWS_PER_BAND = 2

_BATCH_BYTES = 1024 * 1024
_FILTER_BITS = 16
_SPDX_TAG = "spdx-license-identifier:"
# Matches a hyphen or dot in an SPDX tag's identifier. Each later match is anchored to the end of the previous one.
_SPDX_ID_SEPARATOR = rf"((?:{_SPDX_TAG}\s*+|\G(?!\A))[a-z0-9]++)[-.](?=[a-z0-9])"
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings. A passage matches if it contains at least a ``containment`` fraction of a template's shingles.

    ``words`` is the shingle size; shorter templates must match exactly. A passage may be up to ``stretch`` times the
    template's length, to allow for names and dates. ``collision_probability`` is the minimum LSH recall for a match.
    """

    words: int = 5
    containment: float = 0.8
    stretch: float = 1.25
    collision_probability: float = 0.999

    def __post_init__(self) -> None:
        if (
            min(self.words, self.stretch) < 1
            or not 0 < self.containment <= 1
            or not 0 < self.collision_probability < 1
        ):
            raise ValueError(f"These rules cannot be met: {self}.")

    def bands_for(self, similarity: float) -> int:
        """Return the minimum number of bands that achieves ``collision_probability`` at this Jaccard similarity."""
        if similarity >= 1:
            return 1
        return math.ceil(
            math.log1p(-self.collision_probability)
            / math.log1p(-(similarity**ROWS_PER_BAND))
        )


DEFAULT_CONFIG = LicenseScanConfig()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    rules: LicenseScanConfig = DEFAULT_CONFIG,
    text: Column | str = "text",
) -> DataFrame:
    """Add ``matches`` (``license, containment, start, end`` structs in text order) and the distinct ``licenses``.

    The full text is scanned. Words are lowercased alphanumeric runs, and ``start`` and ``end`` are zero-based word
    offsets. Overlapping matches are resolved by most matched shingles, then highest containment, then licence
    name. "All rights reserved" also precedes many open licences, so it is reported in ``matches`` but is
    included in ``licenses`` only if no other licence is found.

    Null and empty texts have no matches. Rows are scanned independently, so duplicates are preserved and empty input
    produces no rows. Other columns are kept, except that existing columns with an output column's name are
    overwritten. Templates are shipped to every task, so ``ValueError`` is raised if their total length exceeds
    ``MAX_TEMPLATE_CHARACTERS``. Split larger template sets across several scans.
    """
    templates = default_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may have at most {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    schema = pa.schema(dict.fromkeys(LicenseTemplate._fields, pa.string()))
    table = pa.Table.from_pylist([template._asdict() for template in templates], schema)
    normalized_templates = (
        docs.sparkSession.createDataFrame(table)
        .select("license", _normalize_text("text").alias("text"))
        .toArrow()
    )
    return_type = (
        "array<struct<license: string, containment: double, start: int, end: int>>"
    )
    matches = apply_in_batches(
        _normalize_text(text),
        lambda: LicenseScanner(normalized_templates, rules).scan,
        return_type,
        _BATCH_BYTES,
    )
    detected = sort_array(array_distinct("matches.license"))
    licenses = when(
        size(detected) > 1, array_remove(detected, PROPRIETARY_LICENSE)
    ).otherwise(detected)
    return docs.withColumn("matches", matches).withColumn("licenses", licenses)


def _normalize_text(text: Column | str) -> Column:
    """Normalize to lowercase, space-separated words. SPDX tag identifiers become one word to avoid partial matches."""
    lowered = lower(sanitize_utf8(text))

    def collapse_spdx_ids(value: Column) -> Column:
        return when(
            value.contains(_SPDX_TAG), regexp_replace(value, _SPDX_ID_SEPARATOR, "$1")
        ).otherwise(value)

    return regexp_replace(
        transform(array(lowered), collapse_spdx_ids)[0], r"[^a-z \p{L}\p{N}]++", " "
    )


class _CompiledTemplate(NamedTuple):
    license: str
    shingles: frozenset[tuple[str, ...]]
    hashes: np.ndarray
    needed: int
    reach: int


class _Match(NamedTuple):
    license: str
    containment: float
    start: int
    end: int
    held: int


class LicenseScanner:
    """Per-task licence scanner. Templates with the same window parameters share an LSH band table."""

    def __init__(self, templates: pa.Table, rules: LicenseScanConfig) -> None:
        by_window = defaultdict(list)
        for template in templates.to_pylist():
            if not (words := template["text"].split()):
                continue
            width = min(rules.words, len(words))
            shingles = _shingles(words, width)
            distinct = frozenset(shingles)
            min_overlap = math.ceil(round(rules.containment * len(distinct), 9))
            max_span = (
                len(shingles)
                if min_overlap == len(distinct)
                else math.floor(rules.stretch * len(shingles))
            )
            stride = 1 << max(0, max_span.bit_length() - 2)
            hashes, _ = build_shingle_sets(pa.array([template["text"]]), width)
            compiled = _CompiledTemplate(
                template["license"],
                distinct,
                hashes.astype(np.uint32),
                min_overlap,
                max_span,
            )
            by_window[width, stride, math.ceil((max_span - 1) / stride) + 1].append(
                compiled
            )
        self.tables = [
            BandTable(*window, group, rules) for window, group in by_window.items()
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text. Texts must already be normalized."""
        hashes, starts, lengths = hash_words(texts, 0)
        shingle_hashes = {
            width: hash_ngrams(hashes, width).astype(np.uint32)
            for width in {table.width for table in self.tables}
        }
        candidates_by_row = defaultdict(list)
        for table in self.tables:
            counts = np.maximum(lengths - table.width + 1, 0)
            for row, start, template in table.retrieve(
                shingle_hashes[table.width], starts, counts
            ):
                candidates_by_row[row].append((table, start, template))
        matches: list[list[dict]] = [[]] * len(texts)
        for row, candidates in candidates_by_row.items():
            words = texts[row].as_py().split()
            verified = {
                table.verify(words, start, template)
                for table, start, template in candidates
            } - {None}
            matches[row] = [
                match._asdict() for match in _remove_overlaps(verified, len(words))
            ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))


class BandTable:
    """LSH index of templates, queried with windows of ``cells_per_window * stride`` shingles that slide by ``stride``."""

    def __init__(
        self,
        width: int,
        stride: int,
        cells_per_window: int,
        templates: list[_CompiledTemplate],
        rules: LicenseScanConfig,
    ) -> None:
        self.width = width
        self._stride = stride
        self._cells = cells_per_window
        self._wordings = templates
        window_size = stride * cells_per_window
        self.least_similarity = min(
            template.needed / (window_size + len(template.shingles) - template.needed)
            for template in templates
        )
        self.bands = rules.bands_for(self.least_similarity)
        self._multipliers = (
            np.random.default_rng(0).integers(
                0, 2**32, (self.bands, ROWS_PER_BAND), np.uint32
            )
            | 1
        )
        self._buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
        self._maybe_known = np.zeros((self.bands, 2**_FILTER_BITS), bool)
        for template_id, template in enumerate(templates):
            signature = (self._multipliers[:, :, None] * template.hashes).min(axis=2)
            for band, key in enumerate(self._band_key(signature.T).tolist()):
                self._buckets[band, key].append(template_id)
                self._maybe_known[band, key % 2**_FILTER_BITS] = True

    @staticmethod
    def _band_key(minhashes: Sequence[np.ndarray]) -> np.ndarray:
        key = minhashes[0]
        for minhash in minhashes[1:]:
            key = key * np.uint32(2**16 + 3) + minhash
        return key

    def retrieve(
        self, shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, _CompiledTemplate]]:
        """Yield the text index, window offset and template for each window-template collision in any band.

        Each text is split into cells of one stride and padded with its last shingle. A window's MinHash is the
        minimum over its cells, so overlapping windows reuse the per-cell results.
        """
        window_counts = -(-counts // self._stride)
        cell_counts = np.where(counts > 0, window_counts + self._cells - 1, 0)
        rows = lengths_to_parent_indices(cell_counts)
        offsets = concat_ranges(np.zeros_like(cell_counts), cell_counts) * self._stride
        if not len(rows):
            return
        grid = shingles[
            starts[rows]
            + np.minimum(offsets + np.arange(self._stride)[:, None], counts[rows] - 1)
        ]
        collisions = set()
        for band, multipliers in enumerate(self._multipliers):
            keys = self._band_key(
                [
                    self._window_minima((grid * multiplier).min(axis=0))
                    for multiplier in multipliers
                ]
            )
            hits = np.flatnonzero(self._maybe_known[band].take(keys.astype(np.uint16)))
            for window, key in zip(hits.tolist(), keys[hits].tolist()):
                collisions.update(
                    (window, template_id)
                    for template_id in self._buckets.get((band, key), ())
                )
        for window, template_id in collisions:
            if offsets[window] < counts[rows[window]]:
                yield int(rows[window]), int(offsets[window]), self._wordings[
                    template_id
                ]

    def _window_minima(self, cell_minima: np.ndarray) -> np.ndarray:
        minima = cell_minima
        for _ in range(self._cells - 1):
            minima = np.minimum(minima[:-1], minima[1:])
        return minima

    def verify(
        self, words: list[str], start: int, template: _CompiledTemplate
    ) -> _Match | None:
        """Return the highest-containment passage that overlaps the window, or ``None`` if it is below the threshold."""
        search_start = max(0, start - template.reach + 1)
        search_end = start + self._stride * self._cells + template.reach - 1
        nearby_shingles = _shingles(
            words[search_start : search_end + self.width - 1], self.width
        )
        hits = [
            (pos, shingle)
            for pos, shingle in enumerate(nearby_shingles, search_start)
            if shingle in template.shingles
        ]
        hit_counts: Counter[tuple[str, ...]] = Counter()
        best, left = None, 0
        for pos, shingle in hits:
            hit_counts[shingle] += 1
            while (
                pos - hits[left][0] >= template.reach or hit_counts[hits[left][1]] > 1
            ):
                hit_counts[hits[left][1]] -= 1
                if not hit_counts[hits[left][1]]:
                    del hit_counts[hits[left][1]]
                left += 1
            if len(hit_counts) >= template.needed and (
                best is None or len(hit_counts) > best.held
            ):
                containment = len(hit_counts) / len(template.shingles)
                best = _Match(
                    template.license,
                    containment,
                    hits[left][0],
                    pos + self.width,
                    len(hit_counts),
                )
        return best


def _shingles(words: list[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[shift:] for shift in range(width))))


def _remove_overlaps(matches: set[_Match], num_words: int) -> list[_Match]:
    covered, selected = np.zeros(num_words, bool), []
    for match in sorted(
        matches,
        key=lambda match: (-match.held, -match.containment, match.license, match.start),
    ):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
