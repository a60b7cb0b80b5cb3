"""Distribute the Jaccard similarity join of ordered shingle sets across tasks of bounded size.

Sets are sorted to co-locate similar ones, then split into chunks. A set probes only the chunks that
contain one of its rarest shingles. Each task builds a ``SkippingIndex`` over one chunk and joins it with
a slice of the probe sets. Tasks return match counts and a spanning forest, never one row per matching pair.

Input sets have ``size, shared`` as in ``shared_shingles``, plus ``rows``, the number of rows each set represents.
In column names, ``host`` refers to the build side of the join and ``visitors`` to the probe side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_or,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    xxhash64,
)

from storyatlas.execution import (
    materialize,
    register_pickle_by_value,
    prevent_broadcast,
)
from storyatlas.llm.batches import flatten_list_array, lengths_to_offsets
from storyatlas.llm.skipping_index import OrderedSet, SkippingIndex
from storyatlas.operators.graph import connected_components
from storyatlas.operators.skew import with_group_stats

register_pickle_by_value(__name__)

# Probe sets are tracked in packs of consecutive serial numbers, with one bitmask per pack.
_PACK_SIZE = 64
_SKEW_MIN_CHUNKS = 8
_NOT_SKEWED = -1


@dataclass(frozen=True)
class ChunkJoin:
    """Similarity join at ``threshold``, in chunks of at most ``2 ** set_bits`` sets and ``2 ** shingle_bits`` shingles.

    A set that exceeds the shingle limit gets its own chunk.
    """

    threshold: Fraction
    set_bits: int
    shingle_bits: int

    def arrange(self, sets: DataFrame) -> DataFrame:
        """Assign each set to a chunk and give it a unique ``node`` id."""
        return self._in_chunks(sets.withColumn("crowd", lit(_NOT_SKEWED))).withColumn(
            "node", col("serial")
        )

    def links(self, chunked: DataFrame) -> DataFrame:
        """Return ``node, links, tree``.

        A node's ``links`` sum to the number of rows it matches; ``tree`` is a node in the same connected component.
        """
        return self._join_once(
            chunked,
            self._guests(chunked).join(
                prevent_broadcast(self._hosts(chunked)), "shingle"
            ),
        )

    def forest(self, chunked: DataFrame) -> DataFrame:
        """Return ``node, tree`` edges with the same connected components as the full similarity graph.

        Sets with a skewed shingle (one found in many chunks) first probe only the chunk where it has the highest
        ``host_reach``. This groups them into clusters (``crowd``). The full join then skips pairs within a cluster,
        which keeps the work roughly linear for near-duplicates.
        """
        best_chunk = max_by(struct("*"), struct("host_reach", "chunk")).alias("host")
        shingle_stats = (
            self._hosts(chunked)
            .groupBy("shingle")
            .agg(count("*").alias("chunks"), best_chunk)
        )
        skewed_shingles = materialize(
            shingle_stats.filter(col("chunks") >= _SKEW_MIN_CHUNKS).select("host.*")
        )
        if skewed_shingles.isEmpty():
            return self.links(chunked).drop("links")
        initial_edges = self._join(
            chunked,
            self._guests(chunked).join(prevent_broadcast(skewed_shingles), "shingle"),
        )
        components = materialize(find_components(initial_edges))
        clusters = with_group_stats(
            components, components.groupBy("component").count(), ["component"], "count"
        )
        sets = self._in_chunks(
            chunked.join(
                prevent_broadcast(clusters.filter(col("count") >= _PACK_SIZE)),
                "node",
                "left",
            ).selectExpr(
                "node",
                "size",
                "shared",
                "rows",
                f"coalesce(component, {_NOT_SKEWED}) AS crowd",
            )
        )
        build_prefixes = self._hosts(sets)
        candidates = (
            self._guests(sets)
            .join(
                prevent_broadcast(
                    build_prefixes.select("shingle", "host_crowd").distinct()
                ),
                "shingle",
            )
            .filter(f"crowd != host_crowd OR crowd = {_NOT_SKEWED}")
            .join(prevent_broadcast(build_prefixes), ["shingle", "host_crowd"])
        )
        return initial_edges.union(self._join_once(sets, candidates)).drop("links")

    def _in_chunks(self, sets: DataFrame) -> DataFrame:
        """Add ``serial`` and ``chunk``, a range of ``2 ** bits`` serial numbers starting at ``first``.

        Similar sets usually share their minimum hash, so sorting by it makes them adjacent.
        """
        bits = f"int(greatest(0, least({self.set_bits}, {self.shingle_bits} - ceil(log2(size(shared))))))"
        sort_keys = [
            "crowd",
            "bits",
            array_min("shared"),
            "size",
            size("shared").desc(),
            xxhash64("shared"),
        ]
        sorted_sets = sets.withColumn("bits", expr(bits)).orderBy(*sort_keys)
        return materialize(
            sorted_sets.withColumn("serial", monotonically_increasing_id())
        ).selectExpr(
            "*",
            "struct(shiftleft(shiftright(serial, bits), bits) AS first, bits) AS chunk",
        )

    def _prefixes(self, sets: DataFrame, min_ratio: Fraction) -> DataFrame:
        """Explode each set's prefix shingles for prefix filtering.

        The prefix contains the first common shingle of any match that overlaps at least ``min_ratio`` of the set.
        ``reach`` is the size of the largest set that can meet the threshold with that first common shingle.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = f"({min_ratio.numerator} * size + {min_ratio.denominator - 1}) DIV {min_ratio.denominator}"
        prefix = f"slice(shared, 1, int(greatest(0, size(shared) - {min_overlap} + 1)))"
        return (
            sets.selectExpr(
                "serial",
                "chunk",
                "crowd",
                "size",
                "size(shared) AS length",
                f"{prefix} AS prefix",
            )
            .selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (at, shingle)")
            .selectExpr(
                "*",
                f"(length - at) * {numerator + denominator}L DIV {numerator} - size AS reach",
            )
        )

    def _hosts(self, sets: DataFrame) -> DataFrame:
        """Return each chunk's build-side prefix shingles, for lookup by sets of equal or greater size."""
        return (
            self._prefixes(sets, 2 * self.threshold / (1 + self.threshold))
            .groupBy("shingle", "chunk", col("crowd").alias("host_crowd"))
            .agg(F.min("size").alias("host_size"), F.max("reach").alias("host_reach"))
        )

    def _guests(self, sets: DataFrame) -> DataFrame:
        """Return each pack's probe-side prefix shingles, with a ``visitors`` bitmask of the sets that probe each."""
        return (
            self._prefixes(sets, self.threshold)
            .groupBy("shingle", "crowd", _pack_id("serial"))
            .agg(
                expr(f"bit_or(shiftleft(1L, int(serial % {_PACK_SIZE}))) AS visitors"),
                F.min("size").alias("smallest"),
                F.max("size").alias("largest"),
                F.max("reach").alias("reach"),
            )
        )

    def _join_once(self, sets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join in one direction only: the larger set probes the smaller, with ties going to the higher serial."""
        order_condition = f"host_size < largest OR (host_size = largest AND chunk.first DIV {_PACK_SIZE} <= pack)"
        return self._join(sets, candidates.filter(order_condition))

    def _join(self, sets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join each chunk with the probe sets that share a prefix shingle with it, one slice per task.

        A slice is about twice the maximum chunk size, which is capped at the size of a partition of ``sets``.
        """
        threshold = self.threshold

        def join_chunk(table: pa.Table) -> pa.Table:
            return _join_chunk(table, threshold)

        window = Window.partitionBy("chunk").orderBy("pack")
        sets_per_chunk = min(
            2**self.set_bits, sets.count() // max(1, sets.rdd.getNumPartitions()) + 1
        )
        cost = expr(
            f"bit_count(visitors) * greatest(largest, {2**self.shingle_bits // sets_per_chunk})"
        )
        chunk_packs = f"sequence(chunk.first DIV {_PACK_SIZE}, (chunk.first + shiftleft(1L, chunk.bits) - 1) DIV {_PACK_SIZE})"
        build_entries = f"transform({chunk_packs}, own -> struct(own AS pack, -1L AS visitors, true AS is_host))"
        probe_entry = "struct(pack, visitors, false AS is_host)"
        task_assignments = (
            candidates.filter("host_size <= reach AND smallest <= host_reach")
            .groupBy("chunk", "pack")
            .agg(
                bit_or("visitors").alias("visitors"), F.max("largest").alias("largest")
            )
            .withColumn(
                "slice",
                shiftright(F.sum(cost).over(window) - cost, self.shingle_bits + 1),
            )
            .withColumn(
                "opens_slice", ~lag("slice").over(window).eqNullSafe(col("slice"))
            )
            .selectExpr(
                "struct(chunk, slice) AS task",
                f"inline(array_append(IF(opens_slice, {build_entries}, array()), {probe_entry}))",
            )
        )
        return materialize(
            sets.select("*", _pack_id("serial"))
            .join(prevent_broadcast(task_assignments), "pack")
            .filter(
                f"IF(is_host, chunk = task.chunk, getbit(visitors, int(serial % {_PACK_SIZE})) = 1)"
            )
            .select(
                "task.chunk.*",
                "task.slice",
                "is_host",
                "node",
                "serial",
                "size",
                "rows",
                "shared",
            )
            .groupBy("first", "bits", "slice")
            .applyInArrow(join_chunk, "node bigint, links bigint, tree bigint")
        )


def find_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node that the join connected to another node."""
    return connected_components(
        edges.filter("node != tree").selectExpr("node AS a", "tree AS b")
    )


def _pack_id(serial_col: str) -> Column:
    return expr(f"{serial_col} DIV {_PACK_SIZE}").alias("pack")


def _to_ordered_sets(table: pa.Table) -> Iterator[OrderedSet]:
    shingles, lengths = flatten_list_array(table["shared"])
    return map(
        OrderedSet,
        table["size"].to_pylist(),
        np.split(shingles, lengths_to_offsets(lengths)[1:-1]),
    )


def _join_chunk(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one row for each build set and probe set that has a match in this task.

    A match is counted only if the probe set is larger, or is the same size and has a higher serial number.
    """
    build_sets = table.filter(table["is_host"])
    probe_sets = table.filter(~np.asarray(table["is_host"])).sort_by("serial")
    nodes, serials, sizes, row_counts = (
        np.asarray(build_sets[name]) for name in ("node", "serial", "size", "rows")
    )
    match_counts = np.zeros(len(build_sets), np.int64)
    is_matched = np.zeros(len(build_sets), bool)
    roots = nodes.copy()
    probe_results = []
    matches_per_probe = SkippingIndex(list(_to_ordered_sets(build_sets))).join(
        _to_ordered_sets(probe_sets), threshold
    )
    for matches, probe in zip(
        matches_per_probe,
        probe_sets.select(["node", "serial", "size", "rows"]).to_pylist(),
    ):
        if not len(matches := matches[serials[matches] != probe["serial"]]):
            continue
        is_matched[matches] = True
        if ((matched_roots := roots[matches]) != matched_roots[0]).any():
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
        counted_matches = matches[
            sizes[matches] - (serials[matches] < probe["serial"]) < probe["size"]
        ]
        match_counts[counted_matches] += probe["rows"]
        probe_results.append(
            (probe["node"], row_counts[counted_matches].sum(), matches[0])
        )
    probe_nodes, probe_match_counts, first_matches = (
        np.array(probe_results, np.int64).reshape(-1, 3).T
    )
    return pa.table(
        {
            "node": np.concatenate([nodes[is_matched], probe_nodes]),
            "links": np.concatenate([match_counts[is_matched], probe_match_counts]),
            "tree": np.concatenate([roots[is_matched], roots[first_matches]]),
        }
    )
