import itertools
import random
from collections import Counter

from siteatlas.operators.graph.communities import find_communities
from siteatlas.operators.graph.components import connected_components
from siteatlas.operators.graph.pagerank import pagerank
from siteatlas.operators.graph.reach import multi_source_bfs
from siteatlas.plans import network
from siteatlas.session import scoped_settings
from tests.brute_force import group_by_key, sum_strengths_by_pair
from tests.building import read_parquet_rows
from tests.comparing import assert_same_rows
from tests.measuring import count_shuffled_rows, task_metrics


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def reference_reachability(edges, sources):
    visited, hops = {node: (0, node) for node in sources}, 0
    while True:
        frontier = group_by_key(
            (dst, visited[src][1])
            for src, dst in edges
            if src in visited and dst not in visited
        )
        if not frontier:
            return [(node, *label) for node, label in visited.items()]
        hops += 1
        visited |= {node: (hops, min(origins)) for node, origins in frontier.items()}


def reference_pagerank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(group)
        for node, group in group_by_key(
            (src, weight) for (src, _), weight in weights.items()
        ).items()
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        contribs = group_by_key(
            (dst, scores[src] * weight / out_weights[src])
            for (src, dst), weight in weights.items()
        )
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (sum(contribs[node]) + dangling_mass / len(nodes))
            for node in nodes
        }
    return list(scores.items())


def modularity(weights, labels):
    total_weight = sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[labels[node]] += weight
    internal_weight = sum(
        weight for (src, dst), weight in weights.items() if labels[src] == labels[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def sequential_louvain(weights):
    """Return each node's community label using the Louvain method, moving one node at a time."""
    adjacency = group_by_key(
        (src, (dst, weight))
        for edge, weight in weights.items()
        for src, dst in (edge, edge[::-1])
    )
    degrees = {
        node: sum(weight for _, weight in adjacency[node]) for node in sorted(adjacency)
    }
    labels = {node: node for node in adjacency}
    volumes = dict(degrees)
    total_degree = sum(degrees.values())
    has_moved = True
    while has_moved:
        has_moved = False
        for node, degree in degrees.items():
            volumes[labels[node]] -= degree
            candidates = group_by_key(
                [
                    (labels[node], 0),
                    *(
                        (labels[neighbour], weight)
                        for neighbour, weight in adjacency[node]
                        if neighbour != node
                    ),
                ]
            )
            best_label = max(
                candidates,
                key=lambda label: round(
                    sum(candidates[label]) - degree * volumes[label] / total_degree, 6
                ),
            )
            has_moved, labels[node] = (
                has_moved or best_label != labels[node],
                best_label,
            )
            volumes[best_label] += degree
    if len(set(labels.values())) == len(labels):
        return labels
    community_edges = group_by_key(
        ((labels[src], labels[dst]), weight) for (src, dst), weight in weights.items()
    )
    parent_labels = sequential_louvain(
        {edge: sum(edge_weights) for edge, edge_weights in community_edges.items()}
    )
    return {node: parent_labels[label] for node, label in labels.items()}


def read_relation_edges(data_dir):
    return [(row[1], row[5]) for row in read_parquet_rows(data_dir, "relations")]


def partition(labels_df):
    return {
        frozenset(nodes)
        for nodes in group_by_key(
            (label, node) for node, label in labels_df.collect()
        ).values()
    }


def test_relation_components_match_reference(spark, data_dir):
    non_null_endpoints = (
        [node for node in edge if node is not None]
        for edge in read_relation_edges(data_dir)
    )
    edges = [
        (endpoints[0], endpoints[-1]) for endpoints in non_null_endpoints if endpoints
    ]
    expected = [
        (node, min(members), len(members))
        for node, members in reference_connected_components(edges).items()
    ]
    assert_same_rows(network.relation_components(spark, data_dir), expected)


def test_components_with_chain_and_hub_split_across_small_batches(spark):
    edges = (
        [(n, n + 1) for n in range(1_500)]
        + [(-1, -n) for n in range(2, 800)]
        + [(5_000, 5_000), (6_000, 6_001)]
    )
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with scoped_settings(spark, small_batch_conf):
        labels_df = connected_components(
            spark.createDataFrame(edges, ["src", "dst"]), max_edges_in_memory=20
        )
        assert partition(labels_df) == set(
            map(frozenset, reference_connected_components(edges).values())
        )


def test_listed_site_neighbourhood_matches_reference(spark, data_dir):
    sources = {row[1] for row in read_parquet_rows(data_dir, "id_list")} - {None}
    expected = reference_reachability(
        [edge for edge in read_relation_edges(data_dir) if None not in edge], sources
    )
    assert_same_rows(network.listed_site_neighbourhood(spark, data_dir), expected)


def test_bfs_finishes_long_chains_locally_while_large_component_stays_distributed(
    spark,
):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)] + [
        ("chain200", "chain100"),
        ("lost", "chain50"),
    ]
    edges += [
        ("b", "chain0"),
        ("a", "side"),
        ("side", "chain1"),
        ("b", "web0"),
        ("c", "web1"),
    ]
    edges += [
        (f"web{rng.randrange(150)}", f"web{rng.randrange(150)}") for _ in range(900)
    ]
    sources_df = spark.createDataFrame([(node,) for node in "abcd"], ["node"])
    reached_df = multi_source_bfs(
        spark.createDataFrame(edges, ["src", "dst"]),
        sources_df,
        3,
        max_edges_per_piece=310,
    )
    assert_same_rows(reached_df, reference_reachability(edges, "abcd"))


def test_relation_pagerank_matches_reference(spark, odd_dir):
    assert_same_rows(
        network.relation_pagerank(spark, odd_dir),
        reference_pagerank(sum_strengths_by_pair(odd_dir), 20),
    )


def test_pagerank_with_dangling_and_source_nodes(spark):
    weights = (
        {(0, n): float(n) for n in range(1, 60)}
        | {(n, n % 7): 1.0 for n in range(7, 30)}
        | {(99, 0): 2.0}
    )
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], ["src", "dst", "weight"]
    )
    assert_same_rows(pagerank(edges_df, 3), reference_pagerank(weights, 3))


def test_communities_recover_cliques_joined_by_low_weight_edges(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = [
        (src, dst, 5.0)
        for clique in cliques
        for src, dst in itertools.combinations(clique, 2)
    ]
    edges += [(clique[0], (clique[-1] + 4) % 48, 1.0) for clique in cliques]
    labels_df = find_communities(spark.createDataFrame(edges, ["src", "dst", "weight"]))
    assert partition(labels_df) == set(map(frozenset, cliques))


def test_communities_cover_all_sites_and_match_sequential_louvain_modularity(
    spark, larger_dir
):
    weights = sum_strengths_by_pair(larger_dir)
    rows = network.relation_communities(spark, larger_dir).collect()
    members = group_by_key((row.community_id, row.site_id) for row in rows)
    assert sorted(row.site_id for row in rows) == sorted(
        {site for edge in read_relation_edges(larger_dir) for site in edge} - {None}
    )
    assert all(
        (min(members[label]), len(members[label])) == (label, size)
        for _, label, size in rows
    )

    actual_modularity = modularity(
        weights, {row.site_id: row.community_id for row in rows}
    )
    assert actual_modularity > modularity(
        weights,
        {
            node: min(component)
            for node, component in reference_connected_components(weights).items()
        },
    )
    assert actual_modularity > modularity(weights, sequential_louvain(weights)) - 0.005


def test_community_iterations_do_not_reshuffle_edges(spark, tmp_path):
    rng = random.Random(5)
    pairs = itertools.combinations(range(150), 2)
    edges = [
        (src, dst, float(rng.randint(1, 9) * (20 if src // 50 == dst // 50 else 1)))
        for src, dst in pairs
    ]
    edges_df = spark.createDataFrame(edges, ["src", "dst", "weight"])
    with task_metrics(spark, tmp_path) as tasks:
        baseline_rows = find_communities(edges_df).collect()
    assert count_shuffled_rows(tasks) < 10 * len(edges)
    with task_metrics(spark, tmp_path) as tasks:
        assert_same_rows(
            find_communities(edges_df, edges_per_block=5_000), baseline_rows
        )
    assert count_shuffled_rows(tasks) < 10 * len(edges)
