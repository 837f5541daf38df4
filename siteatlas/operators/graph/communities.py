"""Modularity-based community detection using a synchronous variant of the Louvain method (Blondel et al., 2008).

In each sweep, nodes move to the neighbouring community with the largest modularity gain. Once the sweeps
converge, each community is collapsed into a single node and the process repeats on the coarsened graph.

Each level's edges are partitioned into blocks once, by source node, and are not shuffled again. A sweep shuffles
only the nodes' community assignments and volumes.
"""

import math

from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from siteatlas.operators.graph.moves import (
    Pace,
    move_block,
    pack_block,
    send_offers,
    settle_block,
)
from siteatlas.operators.joins import lookup
from siteatlas.operators.ranking import with_row_index
from siteatlas.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

EDGES_PER_BLOCK = 1_000_000
# A level whose measured edge count is at most this fraction of a block is optimised in a single task.
SMALL_LEVEL_RATIO = 0.2


def find_communities(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Assign a `community` to each `node`. Edges are undirected and need non-null endpoints and a positive `weight`.

    Each level runs until no node can move to a better community, and levels are added until one makes no changes.
    `edges_per_block` controls the amount of data per task and does not affect the result.
    """
    edges = materialize(edges.select("src", "dst", F.col("weight").cast("double")))
    node_names, n_nodes = materialize_with_count(
        edges.selectExpr("explode(array(src, dst)) AS name").distinct()
    )
    # Assign node ids in name order so that breaking ties by id is the same as breaking them by name.
    nodes = materialize(with_row_index(node_names, "name", "node", n_rows=n_nodes))
    seeds = nodes.select("node", F.xxhash64("name").alias("seed"))

    indexed_edges = _relabel_edges(edges, nodes.select("name", "node"))
    levels = []
    graph_metrics = F.struct(2 * F.count("*"), 2 * F.sum("weight"))
    graph, (n_edges, total_volume) = materialize_measured(indexed_edges, graph_metrics)
    while n_edges and math.isfinite(total_volume):
        members = _optimize_level(graph, seeds, total_volume, n_edges / edges_per_block)
        if members is None:
            break
        levels.append(members)
        graph, (n_edges, _) = materialize_measured(
            _relabel_edges(graph, members), graph_metrics
        )

    labels = levels.pop() if levels else nodes.selectExpr("node", "node AS community")
    for members in reversed(levels):
        merged_df = lookup(members, labels.toDF("community", "merged"), "community")
        labels = merged_df.selectExpr("node", "merged AS community")
    named_labels = lookup(
        labels, nodes.selectExpr("node AS community", "name AS label"), "community"
    )
    return named_labels.join(nodes, "node").selectExpr(
        "name AS node", "label AS community"
    )


def _relabel_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using an old-to-new node mapping, and sum the weights of each unordered pair."""
    for endpoint in ("src", "dst"):
        edges = (
            lookup(edges, node_mapping.toDF(endpoint, "new"), endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("new", endpoint)
        )
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "weight"
    )
    return canonical_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _optimize_level(
    graph: DataFrame, seeds: DataFrame, total_volume: float, n_blocks: float
) -> DataFrame | None:
    """Sweep from singleton communities until convergence. Return the assignments, or None if no node could improve."""
    symmetric_edges = graph.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    degrees = symmetric_edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    edges = symmetric_edges.filter("src != dst")
    members = degrees.join(seeds, "node")
    if n_blocks > SMALL_LEVEL_RATIO:
        n_cores = graph.sparkSession.sparkContext.defaultParallelism
        members, n_sweeps = _sweep_blocks(
            edges,
            materialize(members),
            total_volume,
            math.ceil(n_blocks / n_cores) * n_cores,
        )
    else:
        cogrouped = _group_by_block(edges, "src", 1).cogroup(
            _group_by_block(members, "node", 1)
        )
        converged_df = cogrouped.applyInArrow(
            lambda block_edges, block_members: settle_block(
                block_edges, block_members, total_volume
            ),
            "node long, community long, sweeps long",
        )
        members, n_sweeps = materialize_measured(converged_df, F.max("sweeps"))
    return members.select("node", "community") if n_sweeps else None


def _sweep_blocks(
    edges: DataFrame, members: DataFrame, total_volume: float, n_blocks: int
) -> tuple[DataFrame, int]:
    """Sweep a multi-block graph until convergence. Return the community assignments and the number of sweeps."""
    cogrouped = _group_by_block(edges, "src", n_blocks).cogroup(
        _group_by_block(members, "node", n_blocks)
    )
    packed_df = cogrouped.applyInArrow(
        lambda block_edges, block_members: pack_block(
            block_edges, block_members, n_blocks
        ),
        "block int, edges binary, routes binary",
    )
    # Unlike a written table, a populated cache keeps its partitioning. Lost blocks are recomputed from the stored graph.
    blocks = packed_df.repartitionById(n_blocks, "block").persist()
    members = members.selectExpr("node", "degree", "node AS community")
    schedule = Pace()
    try:
        blocks.count()
        while True:
            updated_members, modularity, n_improvable = _run_sweep(
                blocks, n_blocks, members, total_volume, schedule
            )
            if n_improvable == 0:
                return members, schedule.sweep
            members, schedule = updated_members, schedule.after(
                modularity, n_improvable
            )
    finally:
        blocks.unpersist()


def _run_sweep(
    blocks: DataFrame,
    n_blocks: int,
    members: DataFrame,
    total_volume: float,
    schedule: Pace,
) -> tuple[DataFrame, float, int]:
    """Run one sweep. Return the new assignments, the prior modularity and the count of nodes with a better community."""
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    node_states = _group_by_block(
        lookup(members.drop("degree"), volumes, "community"), "node", n_blocks
    )
    routes, edges = (
        blocks.selectExpr("block AS block", name).groupBy("block")
        for name in ("routes", "edges")
    )
    messages_df = routes.cogroup(node_states).applyInArrow(
        send_offers, "block int, sender int, offers binary"
    )
    updated_members = edges.cogroup(
        messages_df.repartitionById(n_blocks, "block").groupBy("block")
    ).applyInArrow(
        lambda block, messages: move_block(block, messages, total_volume, schedule),
        "node long, degree double, community long, own_pull double, had_better boolean",
    )
    # Up to a constant, the pre-sweep modularity is the sum of each node's score for its own community (`own_pull`).
    observation = Observation()
    observed_df = updated_members.observe(
        observation,
        F.sum("own_pull").alias("pull"),
        F.count_if("had_better").alias("unsettled"),
    )
    materialized_df = materialize(observed_df.drop("own_pull", "had_better"))
    return (
        materialized_df,
        observation.get["pull"] / total_volume,
        observation.get["unsettled"],
    )


def _group_by_block(df: DataFrame, node_col: str, n_blocks: int) -> GroupedData:
    keyed_df = df.withColumn("block", (F.col(node_col) % n_blocks).cast("int"))
    return keyed_df.repartitionById(n_blocks, "block").groupBy("block")
