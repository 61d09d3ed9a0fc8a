"""Connected components by iterative graph contraction.

Each iteration assigns random priorities to the nodes. Every task finds the local components of its
partition, a bounded number of edges at a time, and proposes the node with the lowest priority value
in each as leader. Each node picks its lowest-valued proposal, and nodes with the same leader are
merged. The graph shrinks by a constant factor per iteration, so even long chains need only
logarithmically many, and the edges of high-degree nodes are spread across tasks like any others.
See Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import join_null_safe
from coverlake.sources.scratch import materialize

MAX_IN_MEMORY_EDGES_SETTING = "spark.coverlake.edgesInMemory"
DEFAULT_MAX_IN_MEMORY_EDGES = 500_000

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, return ``node``, ``component`` for every node with a neighbour.

    Each component is identified by an arbitrary one of its nodes. No task holds more than about
    ``spark.coverlake.edgesInMemory`` edges, and contraction stops once the graph fits that limit.
    """
    limit = int(
        edges.sparkSession.conf.get(
            MAX_IN_MEMORY_EDGES_SETTING, str(DEFAULT_MAX_IN_MEMORY_EDGES)
        )
    )
    edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while edges.count() > limit:
        leaders = materialize(_choose_leaders(edges, limit, seed=len(leader_mappings)))
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
            )
        )
        leader_mappings.append(leaders)

    # Resolve in reverse order so that each join is only as large as that iteration's graph.
    resolved = materialize(
        _propose_leaders(edges.coalesce(1), limit, len(leader_mappings)).drop(
            "priority"
        )
    )
    for leaders in reversed(leader_mappings):
        resolved = materialize(_relabel_nodes(leaders, "leader", resolved))
    return resolved.withColumnRenamed("leader", "component")


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index reachable from each node. Indices are zero-based."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = join_null_safe(df, leaders.toDF(column, "_next"), [column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def _choose_leaders(edges: DataFrame, limit: int, seed: int) -> DataFrame:
    symmetric_edges = (
        edges.union(edges.select("b", "a"))
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
    )
    best_leader = F.min(F.struct("priority", "leader"))["leader"]
    return (
        _propose_leaders(symmetric_edges, limit, seed)
        .groupBy("node")
        .agg(best_leader.alias("leader"))
    )


def _propose_leaders(edges: DataFrame, limit: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("a", "b")
    }
    return edges.withColumns(priorities).mapInArrow(
        partial(_propose_leaders_in_partition, limit),
        f"node {node_type}, leader {node_type}, priority bigint",
    )


def _propose_leaders_in_partition(limit: int, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > limit:
            yield _find_local_leaders(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_leaders(pa.Table.from_batches(buffer))


def _find_local_leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])

    # Renumber the nodes by priority so that each component's leader has its lowest index.
    sort_order = np.argsort(priority)
    root = find_component_roots(
        *np.split(np.argsort(sort_order)[codes], 2), len(sort_order)
    )
    nodes = endpoints.dictionary.take(sort_order)
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(root),
            "priority": priority[sort_order][root],
        }
    )
