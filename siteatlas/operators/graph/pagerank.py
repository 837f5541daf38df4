"""Weighted PageRank.

Teleport mass and the scores of dangling nodes are redistributed uniformly. Computing that total separately would
block each iteration on a global sum over the previous one. Instead it is held by a virtual pool node, and a node's
score is its incoming contributions plus its share of the pool. The pool's outgoing edges point to where those
shares would flow next. Each iteration is then one join and one aggregation, and several iterations run in a single
query plan that reuses the shuffled transitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.joins import lookup
from siteatlas.storage.scratch import materialize, materialize_with_count

ITERATIONS_PER_PLAN = 5

_POOL_NODE_ID = -1


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` with its `score` after exactly `iterations`, starting from uniform scores. Scores sum to 1.

    `edges` must have one row per directed pair, with a positive `weight`.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
    out_weights = endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    # Shuffle numeric IDs instead of node names. Materializing the IDs keeps them stable across task retries.
    nodes, n_nodes = materialize_with_count(
        out_weights.withColumn("number", F.monotonically_increasing_id())
    )
    transitions = _build_transitions(edges, nodes, n_nodes, damping)

    mass = edges.sparkSession.range(
        _POOL_NODE_ID, _POOL_NODE_ID + 1, numPartitions=1
    ).selectExpr("id AS src", "1D AS amount")
    for iteration in range(1, iterations + 1):
        contributions = lookup(transitions, mass, "src", "inner")
        mass = contributions.groupBy(F.col("dst").alias("src")).agg(
            F.expr("sum(share * amount) AS amount")
        )
        if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            mass = materialize(mass)

    pool_mass = mass.filter(f"src = {_POOL_NODE_ID}").select("amount").scalar()
    node_mass = nodes.join(mass.toDF("number", "amount"), "number", "left")
    return node_mass.select(
        "node", (F.expr("coalesce(amount, 0)") + pool_mass / n_nodes).alias("score")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Return the transition probability (`share`) from each `src` to each `dst`, including the pool node."""
    indexed = lookup(
        edges, nodes.selectExpr("node AS src", "number AS sender", "out_weight"), "src"
    )
    indexed = lookup(
        indexed, nodes.selectExpr("node AS dst", "number AS receiver"), "dst"
    )
    direct = indexed.selectExpr(
        "sender AS src", "receiver AS dst", f"{damping}D * weight / out_weight AS share"
    )
    to_pool = nodes.selectExpr(
        "number",
        f"bigint({_POOL_NODE_ID})",
        f"IF(out_weight IS NULL, 1, 1 - {damping}D)",
    )
    from_nodes = materialize(direct.union(to_pool))
    from_pool = from_nodes.groupBy(
        F.expr(f"bigint({_POOL_NODE_ID}) AS src"), "dst"
    ).agg(F.expr(f"sum(share) / {n_nodes} AS share"))
    return from_nodes.union(materialize(from_pool))
