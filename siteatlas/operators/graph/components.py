"""Connected components by iterative graph contraction.

Each task computes the components of its local edges and labels each one with its minimum node, the root. A node
that appears in several tasks links their roots, and those links form the next, smaller graph. Nodes are ordered
by hash, so even a long chain shrinks by a constant fraction per iteration. This is the min-selection and pruning
of Lulli et al., "Fast Connected Components Computation in Large Graphs by Vertex Pruning" (2017), applied to a
whole partition instead of one node's neighbourhood. Once the remaining edge count is known to fit in memory, a
single task completes the computation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.joins import hot_keys, lookup, salted_hash
from siteatlas.session import register_pickle_by_value
from siteatlas.storage.scratch import materialize_with_count, materialize_measured

register_pickle_by_value(__name__)

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame,
    max_edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    n_edges: int | None = None,
) -> DataFrame:
    """Label each `node` with its `component`, identified by one of its member nodes. Edges are undirected.

    Endpoints must be non-null. A self-loop only adds its node to the graph.
    The edges are scanned twice. Pass `n_edges` if they are materialized and their count is known.
    """
    levels, hot_nodes = [], None
    while True:
        if n_edges is not None and n_edges < max_edges_in_memory:
            partitioned = edges.coalesce(1)
        else:
            # Co-locate each node's edges, unless it is a hot key in the input or has become one through contraction.
            hot_nodes = (
                hot_keys(_symmetrize_edges(edges), "src")
                if hot_nodes is None
                else hot_nodes
            )
            partitioned = (
                _symmetrize_edges(edges)
                .withColumn("route", salted_hash("src", hot_nodes))
                .hint("rebalance", "route")
            )
        roots, n_chunks = _find_local_roots(partitioned, max_edges_in_memory)
        levels.append(roots)
        if n_chunks <= 1:
            break
        root_edges = lookup(roots, _select_min_roots(roots), "node", "inner").filter(
            "root != component"
        )
        edges, n_edges = materialize_with_count(
            root_edges.selectExpr("root AS src", "component AS dst").distinct()
        )

    labels = _select_min_roots(levels.pop())
    for roots in reversed(levels):
        merged = lookup(
            _select_min_roots(roots), labels.toDF("component", "merged"), "component"
        )
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def _select_min_roots(roots: DataFrame) -> DataFrame:
    return roots.groupBy("node").agg(
        F.min(F.struct(F.xxhash64("root"), "root"))["root"].alias("component")
    )


def _find_local_roots(edges: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return each `node` with its `root` in every chunk that contains it, and the number of chunks."""
    node_type = edges.schema["src"].dataType.simpleString()
    ranked = edges.selectExpr(
        "src", "xxhash64(src) AS src_rank", "dst", "xxhash64(dst) AS dst_rank"
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, limit):
            yield from _contract_edges(chunk).to_batches()

    roots = ranked.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}, opens_chunk boolean"
    )
    return materialize_measured(roots, F.count_if("opens_chunk"))


def _iter_chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = [
        edges.select([f"{col}_rank", col]).rename_columns(["rank", "node"])
        for col in ("src", "dst")
    ]
    distinct = (
        pa.concat_tables(endpoints)
        .group_by(["rank", "node"], use_threads=False)
        .aggregate([])
    )
    nodes = distinct.sort_by([("rank", "ascending"), ("node", "ascending")])["node"]
    src, dst = (pc.index_in(edges[col], nodes).to_numpy() for col in ("src", "dst"))

    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pa.table(
        {
            "node": nodes,
            "root": nodes.take(root),
            "opens_chunk": np.arange(len(nodes)) == 0,
        }
    )
