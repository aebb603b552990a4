import random
from collections import defaultdict

import pytest

from tests.support import make_df, sort_nulls_first, collect_sorted_rows
from wardflow.operators import graph
from wardflow.operators.graph import (
    connected_components,
    find_nearest_labels,
    find_roots,
)


def reference_distances(edges, sources) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture
def passes(monkeypatch):
    """Record the intermediate DataFrames that the graph operators materialize."""
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    return materialized_dfs


def test_find_roots_resolves_long_chain_in_few_passes_and_returns_null_for_cycles(
    spark, passes
):
    chain = [(node, node - 1) for node in range(1, 1001)]
    cyclic_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4)]
    actual = collect_sorted_rows(
        find_roots(make_df(spark, "node int, parent int", chain + cyclic_edges))
    )
    assert actual == sort_nulls_first(
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cyclic_edges]
    )
    assert len(passes) <= 6


def test_connected_components_of_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((399, leaf) for leaf in range(200, 400)),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    component_by_node = {
        node: min(reference_distances(edges, [node])) for edge in edges for node in edge
    }
    expected = [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(make_df(spark, "a int, b int", [(1, 1)])).collect() == []
    )


@pytest.mark.parametrize("pools_per_node", [1, graph.POOLS_PER_NODE])
def test_nearest_labels_match_bfs_for_each_query(spark, monkeypatch, pools_per_node):
    monkeypatch.setattr(graph, "POOLS_PER_NODE", pools_per_node)
    rng = random.Random(5)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(110)] + [
        (99, node) for node in range(12)
    ]
    edges += [
        (99, 98),
        (98, 97),
        (200, 201),
        (201, 202),
        (202, 200),
        (98, 96),
        (96, 95),
        (95, 98),
    ]
    labels = [(rng.randrange(14), rng.randrange(9)) for _ in range(30)]
    nodes = [*range(80), 95, 96, 97, 98, 99, 200, 300]
    sources_by_query = {
        query_id: {node, rng.choice([node, *nodes[60:]])}
        for query_id, node in enumerate(nodes)
    }

    expected = []
    for query_id, sources in sources_by_query.items():
        distances = reference_distances(edges, sources)
        if candidates := [
            (distances[node], label) for node, label in labels if node in distances
        ]:
            nearest_labels = {
                label
                for distance, label in candidates
                if distance == min(candidates)[0]
            }
            expected.append(
                (query_id, min(candidates)[0], len(nearest_labels), min(nearest_labels))
            )
    result_df = find_nearest_labels(
        make_df(spark, "a int, b int", edges),
        make_df(spark, "node int, label int", labels),
        make_df(
            spark,
            "asker int, node int",
            [
                (query_id, node)
                for query_id, sources in sources_by_query.items()
                for node in sources
            ],
        ),
    )
    assert (
        collect_sorted_rows(result_df, "asker", "distance", "labels", "label")
        == expected
    )


def test_nearest_labels_converge_in_few_passes_on_chain_labelled_at_both_ends(
    spark, passes
):
    edges_df = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    labels_df = make_df(spark, "node bigint, label int", [(0, 7), (1000, 8)])
    result_df = find_nearest_labels(
        edges_df, labels_df, spark.range(1001).selectExpr("id as asker", "id as node")
    )
    expected = [
        (n, min(n, 1000 - n), 2 if n == 500 else 1, 7 if n <= 500 else 8)
        for n in range(1001)
    ]
    assert (
        collect_sorted_rows(result_df, "asker", "distance", "labels", "label")
        == expected
    )
    assert len(passes) < 20


def test_nearest_labels_converge_in_few_passes_on_chain_with_side_branches(
    spark, passes
):
    edges_df = spark.range(1, 1001).selectExpr(
        "stack(3, id - 1, id, id, id + 1000, id + 1000, id + 2000) as (a, b)"
    )
    labels_df = make_df(spark, "node bigint, label int", [(0, 7)])
    result_df = find_nearest_labels(
        edges_df, labels_df, spark.range(3001).selectExpr("id as asker", "id as node")
    )
    expected = [
        (node, distance, 1, 7)
        for node, distance in sorted(
            reference_distances(edges_df.collect(), [0]).items()
        )
    ]
    assert (
        collect_sorted_rows(result_df, "asker", "distance", "labels", "label")
        == expected
    )
    assert len(passes) < 25


def test_nearest_labels_converge_in_fewer_passes_than_bfs_on_ladder_graph(
    spark, passes, monkeypatch
):
    monkeypatch.setattr(graph, "DIRECT_PASSES", 2)
    rng = random.Random(7)
    edges = [(node, node + 2) for node in range(998)] + [
        (node, node + 1) for node in range(0, 1000, 2)
    ]
    edges += [(rng.randrange(995, 1020), rng.randrange(995, 1020)) for _ in range(40)]
    labels = [(0, 7), (1, 8), (100, 9), (1010, 7)]
    result_df = find_nearest_labels(
        make_df(spark, "a bigint, b bigint", edges),
        make_df(spark, "node bigint, label int", labels),
        spark.range(1020).selectExpr("id as asker", "id as node"),
    )
    bfs_results = [
        (reference_distances(edges, [node]), label) for node, label in labels
    ]
    expected = []
    for node, distance in sorted(reference_distances(edges, dict(labels)).items()):
        nearest_labels = {
            label for distances, label in bfs_results if distances.get(node) == distance
        }
        expected.append((node, distance, len(nearest_labels), min(nearest_labels)))
    assert (
        collect_sorted_rows(result_df, "asker", "distance", "labels", "label")
        == expected
    )
    assert len(passes) < 0.6 * max(distance for _, distance, _, _ in expected)
