"""Multi-source breadth-first search.

One Spark job per hop is efficient while the frontier is wide, but a long chain would need one job per edge. The
unvisited subgraph is therefore periodically split into connected components. Components within a size limit are
searched locally in a task, and only the larger ones continue hop by hop.
"""

import math
from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.frames import union_all
from siteatlas.operators.graph.components import connected_components
from siteatlas.operators.joins import lookup
from siteatlas.session import register_pickle_by_value
from siteatlas.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

register_pickle_by_value(__name__)

HOPS_BETWEEN_SPLITS = 12
MAX_EDGES_PER_COMPONENT = 500_000


def multi_source_bfs(
    edges: DataFrame,
    sources: DataFrame,
    hops_between_splits: int = HOPS_BETWEEN_SPLITS,
    max_edges_per_piece: int = MAX_EDGES_PER_COMPONENT,
) -> DataFrame:
    """Return each `node` reachable from `sources`, with its minimum `hops` and its nearest source as `origin`.

    `sources` must be distinct. Ties are broken by the smallest `origin`.
    """
    edges = materialize(edges.filter("src != dst").distinct())
    frontier = materialize(sources.selectExpr("node", "0 AS hops", "node AS origin"))
    visited = frontier
    while True:
        levels = [visited]
        for _ in range(hops_between_splits):
            frontier, n_nodes = materialize_with_count(
                _expand_frontier(edges, frontier, union_all(levels))
            )
            if n_nodes == 0:
                return union_all(levels)
            levels.append(frontier)

        unvisited = lookup(
            edges, union_all(levels).selectExpr("node AS dst"), "dst", "anti"
        )
        local_results, edges = _search_small_components(
            materialize(unvisited), frontier, max_edges_per_piece
        )
        visited = materialize(union_all([*levels, local_results]))


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, visited: DataFrame
) -> DataFrame:
    frontier_edges = lookup(
        edges, frontier.withColumnRenamed("node", "src"), "src", "inner"
    )
    neighbours = frontier_edges.selectExpr("dst AS node", "hops + 1 AS hops", "origin")
    deduped = neighbours.groupBy("node", "hops").agg(F.min("origin").alias("origin"))
    return deduped.join(visited, "node", "anti")


def _search_small_components(
    edges: DataFrame, frontier: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes reached in components with at most `limit` edges, and the edges of the larger components."""
    labelled_edges = materialize(
        lookup(edges, connected_components(edges).toDF("src", "piece"), "src")
    )
    sizes = labelled_edges.groupBy("piece").agg(F.count("*").alias("n_edges"))
    is_small = F.col("n_edges") <= limit
    sizes, n_small_edges = materialize_measured(
        sizes, F.sum(F.when(is_small, F.col("n_edges")))
    )
    with_sizes = lookup(labelled_edges, sizes, "piece")

    n_buckets = max(
        math.ceil((n_small_edges or 0) / limit),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    small_edges = lookup(
        with_sizes.filter(is_small), frontier.withColumnRenamed("node", "src"), "src"
    )
    bucketed = small_edges.withColumn(
        "bundle", F.pmod(F.xxhash64("piece"), F.lit(n_buckets))
    )
    local_results = bucketed.groupBy("bundle").applyInArrow(_local_bfs, frontier.schema)
    return local_results, with_sizes.filter(~is_small).select("src", "dst")


def _local_bfs(edges: pa.Table) -> pa.Table:
    """Run an in-memory BFS over whole components. The frontier's outgoing edges carry `hops` and `origin`."""
    adjacency, frontier = defaultdict(list), set()
    for src, dst, hops, origin in zip(
        *(edges[name].to_pylist() for name in ("src", "dst", "hops", "origin"))
    ):
        adjacency[src].append(dst)
        if hops is not None:
            frontier.add((hops, origin, src))
    # The queue stays sorted by (hops, origin), so the first visit to a node is optimal.
    queue, visited = deque(sorted(frontier)), {}
    while queue:
        hops, origin, node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in visited:
                visited[neighbour] = {
                    "node": neighbour,
                    "hops": hops + 1,
                    "origin": origin,
                }
                queue.append((hops + 1, origin, neighbour))
    schema = (
        edges.select(["dst", "hops", "origin"])
        .rename_columns(["node", "hops", "origin"])
        .schema
    )
    return pa.Table.from_pylist(list(visited.values()), schema)
