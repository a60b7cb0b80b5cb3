"""Proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996) of any number of sources and blocks.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due by slot ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. After any ``t`` slots, the number of blocks
scheduled for the source differs from ``w * t`` by less than one.

The result matches a sequential pass over all slots, but is computed in parallel over windows of slots:

1. Each window schedules its own blocks in isolation. Blocks that do not fit overflow into the next window.
2. Blocks due within their window stay there. The rest can be deferred and compete for the remaining slots.
   They are bucketed into tiers by deadline. A pass over their counts allocates slots per window to each tier,
   and each tier assigns those slots to its blocks.
3. Each window schedules the blocks assigned to it.
"""

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, percentile_approx, struct

from storyatlas.execution import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from storyatlas.operators.numbering import with_row_index

register_pickle_by_value(__name__)

_BLOCK_SCHEMA = "lane string, block bigint, release bigint, deadline bigint"
_BLOCK_COLUMNS = ["lane", "block", "release", "deadline"]
_BLOCKS_PER_WINDOW = 500_000
_BLOCKS_PER_RANGE = 10_000
_MAX_SLOT = 2**63 - 1


def earliest_deadline_first(releases: np.ndarray) -> np.ndarray:
    """Return the slot of each block, given release times in deadline order. Some slots may be left idle."""
    pending = sorted(zip(releases.tolist(), itertools.count()), reverse=True)
    slots = np.empty(len(releases), np.int64)
    ready_heap = []
    slot = 0
    while pending or ready_heap:
        if not ready_heap:
            slot = max(slot, pending[-1][0])
        while pending and pending[-1][0] <= slot:
            heapq.heappush(ready_heap, pending.pop()[1])
        slots[heapq.heappop(ready_heap)] = slot
        slot += 1
    return slots


def assign_block_slots(
    sources_df: DataFrame, period: int, total_blocks: int
) -> DataFrame:
    """Schedule the ``blocks`` of each source and return ``lane, block, release, deadline, slot``.

    ``total_blocks`` is the block count across all sources. Each source gets its ``share`` of every ``period`` slots.
    Deadline ties go to the smaller ``lane``. The driver holds two numbers per window and no per-source state.
    """
    num_partitions = max(
        get_shuffle_partitions(sources_df.sparkSession),
        total_blocks // _BLOCKS_PER_WINDOW + 1,
    )
    window_size = total_blocks // num_partitions + 1
    blocks_df = _blocks(
        sources_df, period, min(window_size, _BLOCKS_PER_RANGE), num_partitions
    )
    bounds = _window_bounds(blocks_df, num_partitions, window_size)

    def defer_overflow(key: tuple, rows: pa.Table) -> pa.Table:
        rows = _sort_by_deadline(rows)
        stop = bounds[key[0].as_py() + 1]
        releases = rows["release"].to_numpy()
        return _with_block_column(
            rows,
            "earliest",
            np.where(earliest_deadline_first(releases) < stop, releases, stop),
        )

    def schedule_window(key: tuple, rows: pa.Table) -> pa.Table:
        rows = _sort_by_deadline(rows)
        return _with_block_column(
            rows,
            "slot",
            earliest_deadline_first(
                np.maximum(rows["release"], bounds[key[0].as_py()])
            ),
        )

    # Blocks released at the start of their window can take any slot in it. Every source may have one such block.
    released_df = materialize(_assign_windows(blocks_df, "release", bounds))
    earliest_df = (
        released_df.filter("NOT opens")
        .groupBy("window")
        .applyInArrow(defer_overflow, f"{_BLOCK_SCHEMA}, earliest bigint")
    )
    eligible_df = materialize(
        _assign_windows(earliest_df, "earliest", bounds).union(
            released_df.filter("opens")
        )
    )
    capacity = np.diff(bounds)
    for window, count in (
        eligible_df.filter("is_due").groupBy("window").count().collect()
    ):
        capacity[window] -= count
    assigned_df = _assign_pending_blocks(
        eligible_df.filter("NOT is_due"), capacity, window_size
    )
    partitioned_df = assigned_df.union(
        eligible_df.filter("is_due").select(assigned_df.columns)
    ).repartitionById(len(capacity), "window")
    return partitioned_df.groupBy("window").applyInArrow(
        schedule_window, f"{_BLOCK_SCHEMA}, slot bigint"
    )


def _blocks(
    sources_df: DataFrame, period: int, step: int, num_partitions: int
) -> DataFrame:
    """Generate one row per block, computing release times and deadlines in exact arithmetic.

    Large sources are split into ranges and repartitioned before the final explode to avoid skew.
    """
    return (
        sources_df.selectExpr(
            "lane",
            "share",
            "blocks",
            f"explode(sequence(0L, blocks - 1, {step})) AS first",
        )
        .repartition(num_partitions, "lane", "first")
        .selectExpr(
            "lane",
            "share",
            f"explode(sequence(first, least(first + {step}, blocks) - 1)) AS block",
        )
        .selectExpr(
            "lane",
            "block",
            f"block * {period}BD DIV share AS release",
            f"((block + 1) * {period}BD + share - 1) DIV share AS deadline",
        )
    )


def _window_bounds(blocks_df: DataFrame, num_partitions: int, size: int) -> np.ndarray:
    """Return window boundaries such that at most about ``size`` blocks are released or scheduled in each window."""
    quantiles = [i / num_partitions for i in range(num_partitions)]
    releases = (
        blocks_df.agg(
            percentile_approx("release", quantiles, 20 * num_partitions)
        ).first()[0]
        or []
    )
    backlog_bounds = itertools.accumulate(
        releases, lambda prev_bound, release: max(prev_bound + size, release)
    )
    return np.array(sorted({0, *releases, *backlog_bounds, _MAX_SLOT}))


def _assign_windows(
    blocks_df: DataFrame, earliest_col: str, bounds: np.ndarray
) -> DataFrame:
    """Add the ``window`` containing each block's earliest slot.

    ``opens`` is true if that slot is the window's first, and ``is_due`` if the block is due by the window's end.
    """

    def find_window(slots: pa.Array, deadlines: pa.Array) -> pa.Array:
        window = np.searchsorted(bounds, slots, "right").astype(np.int32) - 1
        columns = [
            window,
            bounds[window] == slots.to_numpy(),
            bounds[window + 1] >= deadlines.to_numpy(),
        ]
        return pa.StructArray.from_arrays(columns, ["window", "opens", "is_due"])

    window_info = arrow_udf(find_window, "window int, opens boolean, is_due boolean")(
        earliest_col, "deadline"
    )
    return blocks_df.withColumn("found", window_info).select(*_BLOCK_COLUMNS, "found.*")


def _assign_pending_blocks(
    pending_df: DataFrame, capacity: np.ndarray, size: int
) -> DataFrame:
    """Assign each pending block to its final ``window``, given the remaining ``capacity`` of each window."""

    def allocate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_slots = capacity.copy()
        for tier, requests in (
            row
            for batch in batches
            for row in zip(batch["tier"].to_pylist(), batch["asks"])
        ):
            requested = np.zeros_like(free_slots)
            cumulative_free = np.cumsum(free_slots)
            requested[requests.values.field("window").to_numpy()] = (
                requests.values.field("count").to_numpy()
            )
            unused = np.maximum.accumulate(
                np.maximum(cumulative_free - np.cumsum(requested), 0)
            )
            allocated = np.diff(cumulative_free - unused, prepend=0)
            free_slots -= allocated
            yield pa.record_batch(
                {
                    "tier": [tier],
                    "windows": [allocated.nonzero()[0]],
                    "slots": [allocated[allocated > 0]],
                }
            )

    def assign_tier_blocks(rows: pa.Table, allocation: pa.Table) -> pa.Table:
        rows = _sort_by_deadline(rows)
        windows = np.repeat(
            allocation["windows"][0].values, allocation["slots"][0].values
        )
        slot_indices = earliest_deadline_first(np.searchsorted(windows, rows["window"]))
        return _with_block_column(
            rows, "window", windows[slot_indices].astype(np.int32)
        )

    ranked_df = with_row_index(
        pending_df.withColumn("urgency", struct("deadline", "lane")), "urgency", "rank"
    )
    tiers_df = ranked_df.selectExpr(
        *_BLOCK_COLUMNS, "window", f"rank DIV {size} AS tier"
    )
    allocations_df = (
        tiers_df.groupBy("tier", "window")
        .count()
        .groupBy("tier")
        .agg(collect_list(struct("window", "count")).alias("asks"))
        .repartition(1)
        .sortWithinPartitions("tier")
        .mapInArrow(
            allocate_slots, "tier bigint, windows array<bigint>, slots array<bigint>"
        )
    )
    return (
        tiers_df.groupBy("tier")
        .cogroup(allocations_df.groupBy("tier"))
        .applyInArrow(assign_tier_blocks, f"{_BLOCK_SCHEMA}, window int")
    )


def _sort_by_deadline(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("deadline", "ascending"), ("lane", "ascending")])


def _with_block_column(rows: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return rows.select(_BLOCK_COLUMNS).append_column(name, pa.array(values))
