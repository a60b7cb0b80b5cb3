"""Connected components and PageRank for undirected graphs stored as edge DataFrames."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from storyatlas.execution import (
    get_broadcast_limit,
    materialize,
    register_pickle_by_value,
    total_bytes,
    prevent_broadcast,
)
from storyatlas.operators.skew import with_group_stats
from storyatlas.operators.tree_sum import Batches, tree_sum

register_pickle_by_value(__name__)

_EDGES_PER_BATCH = 1_000_000


def _find_local_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a batch of edges to its component's root, the node with the lowest ``priority``."""
    endpoints = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[endpoints.indices] = np.concatenate(
        [edges["a_priority"], edges["b_priority"]]
    )
    order = np.argsort(priority)
    a, b = np.argsort(order)[endpoints.indices].reshape(2, -1)
    parent = np.arange(len(order))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(parent),
            "priority": priority[order][parent],
        }
    )


def connected_components(
    edges: DataFrame, edges_at_once: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Return ``node, component`` for each node in the ``a, b`` edges. A component's ID is one of its nodes.

    Each task first finds the local components of its edges, in bounded batches. Each node is then assigned
    the lowest-priority root that any task found for it, and the roots form a contracted graph. Priorities
    are rehashed at each level, so even a long path shrinks by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). A high-degree node's edges never need to fit in one task.
    The first level is always distributed. Once the remaining edges fit in one batch, a single task processes them.
    """

    def find_partition_roots(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), edges_at_once):
                buffer.append(batch.slice(start, edges_at_once))
                if sum(map(len, buffer)) >= edges_at_once:
                    yield _find_local_component_roots(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _find_local_component_roots(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, priority bigint"
    mappings = []
    for level in itertools.count():
        ranked = edges.selectExpr(
            "a", "b", *(f"xxhash64({col}, {level}) AS {col}_priority" for col in "ab")
        )
        if level > 0 and edges.count() <= edges_at_once:
            components = (
                ranked.repartition(1)
                .mapInArrow(find_partition_roots, schema)
                .selectExpr("node", "leader AS component")
            )
            break
        local_roots = materialize(
            ranked.hint("rebalance", "a").mapInArrow(find_partition_roots, schema)
        )
        mapping = materialize(
            local_roots.groupBy("node").agg(
                expr("min(struct(priority, leader)).leader AS component")
            )
        )
        mappings.append(mapping)
        edges = materialize(
            local_roots.join(prevent_broadcast(mapping.toDF("node", "a")), "node")
            .select("a", "leader")
            .distinct()
            .join(prevent_broadcast(mapping.toDF("leader", "b")), "leader")
            .filter("a != b")
            .select("a", "b")
        )
    for mapping in reversed(mappings):
        roots = (
            mapping.groupBy("component")
            .count()
            .join(components.toDF("component", "merged"), "component", "left")
        )
        components = with_group_stats(
            mapping, roots, ["component"], "count"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return components


def _solve_by_conjugate_gradients(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve PageRank without shuffling edges: each iteration broadcasts a node vector and sums the partial products.

    Scaling by the square root of each node's strength (weighted degree) makes the system symmetric.
    It converges in about 20 iterations.
    """
    table = nodes.toArrow().combine_chunks()
    sc = nodes.sparkSession.sparkContext
    node_ids_bc = sc.broadcast(table["node"].chunk(0))
    sqrt_strength = np.sqrt(table["strength"].fill_null(1).to_numpy())

    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_bc = sc.broadcast(vector / sqrt_strength)

        def compute_inflows(batches: Batches) -> Iterator[list[np.ndarray]]:
            for batch in batches:
                a, b = (
                    pc.index_in(batch[col], node_ids_bc.value).to_numpy()
                    for col in ("a", "b")
                )
                for src, dst in ((a, b), (b, a)):
                    yield [
                        np.bincount(
                            dst,
                            batch["weight"].to_numpy() * vector_bc.value[src],
                            len(vector_bc.value),
                        )
                    ]

        (inflow,) = tree_sum(edges, compute_inflows, vector.nbytes) or [0]
        vector_bc.destroy()
        return vector - damping * inflow / sqrt_strength

    solution = np.zeros(len(sqrt_strength))
    direction = residual = (1 - damping) / sqrt_strength
    while np.abs(residual * sqrt_strength).max() > tolerance * (1 - damping):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return nodes.sparkSession.createDataFrame(
        table.append_column("score", pa.array(solution * sqrt_strength))
    )


def _solve_by_iterative_joins(
    nodes: DataFrame, directed_edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve PageRank by fixed-point iteration with shuffle joins, which scales to any number of nodes."""
    scores = nodes.withColumn("score", lit(1.0))
    while True:
        inflows = directed_edges.join(prevent_broadcast(scores), "node").groupBy(
            expr("target AS node")
        )
        scores = materialize(
            scores.join(
                prevent_broadcast(
                    inflows.agg(expr("sum(score * weight / strength) AS inflow"))
                ),
                "node",
                "left",
            )
            .selectExpr(
                "*", f"{1 - damping}D + {damping}D * coalesce(inflow, 0) AS renewed"
            )
            .selectExpr(
                *nodes.columns, "abs(1 - score / renewed) AS change", "renewed AS score"
            )
        )
        if scores.filter(F.col("change") > tolerance * (1 - damping)).isEmpty():
            return scores


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as ``node, neighbours, rank`` for a ``node`` table and its undirected ``a, b, weight`` edges.

    The random walk always teleports from an isolated node, so the ranks are proportional to the solution of
    ``score = 1 - damping + damping * inflow``. The tolerance is relative. The edges always stay
    distributed; the scores are broadcast if the nodes fit within the broadcast limit, and joined otherwise.
    """
    edges = materialize(edges.selectExpr("a", "b", "double(weight) AS weight"))
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "weight"
    )
    nodes = materialize(
        directed_edges.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(expr("count(target) AS neighbours"), expr("sum(weight) AS strength"))
    )
    if (
        0
        < nodes.agg(total_bytes()).first()[0]
        <= get_broadcast_limit(nodes.sparkSession)
    ):
        scores = _solve_by_conjugate_gradients(nodes, edges, damping, tolerance)
    else:
        scores = _solve_by_iterative_joins(nodes, directed_edges, damping, tolerance)
    return scores.select(
        "node",
        "neighbours",
        (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("rank"),
    )
