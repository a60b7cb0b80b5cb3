"""Detect periodic runs of repeated words, such as those produced by broken scrapes and looping text generators.

A run of period ``q`` and length ``n`` has ``n - q`` consecutive words that equal the word ``q`` positions later.
Sampling with a stride of the minimum possible ``n - q`` therefore hits every run of that period. The stride grows with
the period, so the sample count over all periods is a harmonic sum, about two per word. At each sampled position, two
longest common extension (LCE) queries on a run-length grammar give the exact extent of the period in each direction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    to_list_array,
    apply_in_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_batch_slices,
    sanitize_utf8,
)
from storyatlas.llm.recompression import Grammar

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_BATCH_BYTES = 1024 * 1024
_BATCH_POINTS = 1_000_000


@dataclass(frozen=True)
class RunRules:
    """Detection thresholds: a run must span at least ``least_words`` words and ``least_repeats`` full periods."""

    least_words: int = 24
    least_repeats: int = 3

    def __post_init__(self) -> None:
        if self.least_repeats < 2:
            raise ValueError("A run must hold its period at least twice.")

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length, in words, for each period."""
        return np.maximum(self.least_words, self.least_repeats * periods)


DEFAULT_CONFIG = RunRules()


def find_runs(
    docs: DataFrame, rules: RunRules = DEFAULT_CONFIG, text: Column | str = "text"
) -> DataFrame:
    """Add the word count ``n_words``, the periodic ``runs`` and the ``collapsed`` text, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is a ``start, length, period``
    struct that uses its smallest period and cannot be extended in either direction. Runs may overlap or nest, and are
    sorted by start, then period. ``collapsed`` drops the words after the first period of each run and joins the rest
    with single spaces.

    Null or empty text yields no words, no runs and an empty ``collapsed`` string. Each text is searched for all periods
    by a single task, regardless of length. Duplicate rows are preserved and empty input gives empty output. Existing
    columns are kept, except that any with the same name as an output column is overwritten.
    """
    result = apply_in_batches(
        sanitize_utf8(text),
        lambda: partial(runs_in_texts, rules=rules),
        _RESULT_SCHEMA,
        _BATCH_BYTES,
    )
    return docs.withColumns(
        {name: result[name] for name in ("n_words", "runs", "collapsed")}
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there are none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def runs_in_texts(texts: pa.Array, rules: RunRules = DEFAULT_CONFIG) -> pa.StructArray:
    """Compute the :func:`find_runs` output columns for a batch of non-null texts, using one shared grammar."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    doc_ids = np.asarray(pc.list_parent_indices(tokens).filter(is_word))
    word_counts = np.bincount(doc_ids, minlength=len(texts))
    encoded = words.dictionary_encode()
    # Append a unique sentinel symbol to each text so that runs cannot cross text boundaries.
    offsets = lengths_to_offsets(word_counts + 1)
    symbols = len(encoded.dictionary) + lengths_to_parent_indices(word_counts + 1)
    symbols[np.arange(len(words)) + doc_ids] = encoded.indices.to_numpy()

    start, length, period = _search(
        symbols, _iter_candidate_batches(offsets, word_counts, rules), rules
    )
    run_doc_ids = np.searchsorted(offsets, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [start - offsets[run_doc_ids], length, period], ["start", "length", "period"]
    )
    drop_starts, drop_ends = (
        np.bincount(start - run_doc_ids + shift, minlength=len(words) + 1)
        for shift in (period, length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    kept_words = to_list_array(
        words.filter(keep_mask),
        lengths_to_offsets(np.bincount(doc_ids[keep_mask], minlength=len(texts))),
    )
    columns = [
        word_counts,
        to_list_array(runs, np.searchsorted(start, offsets)),
        pc.binary_join(kept_words, " "),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def _iter_candidate_batches(
    offsets: np.ndarray, word_counts: np.ndarray, rules: RunRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of candidate positions and periods for texts with the given word counts."""
    max_periods = word_counts // rules.least_repeats
    doc_ids = lengths_to_parent_indices(max_periods)
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    strides = rules.least_length(periods) - periods
    point_counts = (word_counts[doc_ids] - periods) // strides
    for batch_slice in iter_batch_slices(point_counts, _BATCH_POINTS):
        grid_ids = batch_slice.start + lengths_to_parent_indices(
            point_counts[batch_slice]
        )
        steps = concat_ranges(
            np.ones_like(point_counts[batch_slice]), point_counts[batch_slice]
        )
        yield offsets[doc_ids[grid_ids]] + steps * strides[grid_ids] - 1, periods[
            grid_ids
        ]


def _search(
    symbols: np.ndarray,
    candidates: Iterator[tuple[np.ndarray, np.ndarray]],
    rules: RunRules,
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs that contain the candidate positions."""
    grammar = Grammar(symbols)
    runs = np.empty((3, 0), np.int64)
    for position, period in candidates:
        is_match = symbols[position] == symbols[position + period]
        position = position[is_match]
        period = period[is_match]
        left_extension = grammar.common_before(position, position + period)
        length = (
            left_extension + period + grammar.common_after(position, position + period)
        )
        batch_runs = np.stack([position - left_extension, length, period])[
            :, length >= rules.least_length(period)
        ]
        runs = _dedup_by_smallest_period(np.concatenate([runs, batch_runs], axis=1))
    return runs


def _dedup_by_smallest_period(runs: np.ndarray) -> np.ndarray:
    """Sort and deduplicate runs by start and length, keeping the smallest period.

    Duplicates arise because a run is found from several positions and at multiples of its period.
    If two runs share a start, the longer one has the larger period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
