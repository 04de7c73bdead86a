"""Tests that graph algorithms match brute force on hubs, long paths and disconnected components."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from tallyworks.operators import graph
from tallyworks.operators.graph.communities import count_common_neighbours
from tallyworks.operators.graph.links import EdgeIndex, build_adjacency_lists
from tallyworks.plans.heroes.network import Network
from tallyworks.sources.workspace import new_temp_path
from tests.support import to_multiset, make_df, settings, to_tuples


def make_path_edges(nodes):
    return set(pairwise(nodes))


def make_mixed_graph_edges():
    """Build a random graph with a hub and a dangling path, plus a separate clique, star and edge."""
    rng = random.Random(3)
    random_edges = {tuple(sorted(rng.sample(range(1, 90), 2))) for _ in range(260)}
    hub = {(0, node) for node in range(1, 90, 3)}
    star = {(2**62, node) for node in range(300, 330)}
    clique = set(combinations(range(200, 207), 2))
    return (
        random_edges
        | hub
        | star
        | clique
        | make_path_edges([1, *range(100, 106)])
        | {(400, 401)}
    )


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def distances_from(adjacency, sources):
    distances, frontier, distance = {}, set(sources), 0
    while frontier:
        distances.update(dict.fromkeys(frontier, distance))
        frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - distances.keys()
        distance += 1
    return distances


def make_edges_df(spark, edges):
    shuffled = random.Random(4).sample(sorted(edges), len(edges))
    return make_df(spark, "a bigint, b bigint", shuffled)


def make_nodes_df(spark, nodes):
    return make_df(spark, "node bigint", zip(nodes))


def test_hub_adjacency_list_is_split_into_chunks(spark):
    edges = {(0, node) for node in range(1, 401)}
    chunks = to_tuples(
        build_adjacency_lists(make_edges_df(spark, edges), 50).filter("node = 0")
    )
    assert sorted(node for _, _, neighbours in chunks for node in neighbours) == list(
        range(1, 401)
    )
    assert all(
        degree == 400 and len(neighbours) < 100 for _, degree, neighbours in chunks
    )


def test_distances_from_multiple_sources(spark):
    edges = make_mixed_graph_edges()
    sources = [105, 300, 999]
    result = graph.distances(make_edges_df(spark, edges), make_nodes_df(spark, sources))
    assert to_multiset(result) == to_multiset(
        distances_from(build_adjacency(edges), sources).items()
    )


def test_distances_have_no_depth_limit(spark):
    cycle = make_path_edges([0, *range(5000, 5101), 0])
    edges = make_path_edges(range(3000)) | cycle | {(1000, 2000), (8000, 8001)}
    result = graph.distances(make_edges_df(spark, edges), make_nodes_df(spark, [0]))
    assert to_multiset(result) == to_multiset(
        distances_from(build_adjacency(edges), [0]).items()
    )


@pytest.mark.parametrize("nodes", [2, 8, 15, 18])
def test_distances_on_path_graph(spark, nodes):
    result = graph.distances(
        make_edges_df(spark, make_path_edges(range(nodes))), make_nodes_df(spark, [0])
    )
    assert to_multiset(result) == to_multiset((node, node) for node in range(nodes))


def make_band_edges(nodes, width):
    return {(a, b) for a, b in combinations(nodes, 2) if b - a <= width}


def test_distances_use_shortest_of_alternate_paths(spark):
    alternate_paths = make_path_edges([0, *range(100, 140), 35]) | make_path_edges(
        [0, *range(200, 206), 22]
    )
    disconnected_cycles = make_path_edges([*range(300, 312), 300]) | make_path_edges(
        [400, 401, 402, 400]
    )
    edges = make_band_edges(range(36), 2) | alternate_paths | disconnected_cycles
    result = graph.distances(make_edges_df(spark, edges), make_nodes_df(spark, [0]))
    assert to_multiset(result) == to_multiset(
        distances_from(build_adjacency(edges), [0]).items()
    )


def test_k_core_reads_fewer_edges_in_later_iterations(spark, monkeypatch):
    edges = make_band_edges(range(30), 3) | make_band_edges(range(14, 20), 5)
    edges_read = []
    original_leaving = EdgeIndex.leaving

    def record_edges_read(index, nodes, buckets):
        edges_read.append(index.edges.filter(index.edges.bucket.isin(buckets)).count())
        return original_leaving(index, nodes, buckets)

    monkeypatch.setattr(EdgeIndex, "leaving", record_edges_read)
    result = graph.core(make_edges_df(spark, edges), 4)
    assert to_multiset(result.drop("degree")) == to_multiset(
        (node, 5) for node in range(14, 20)
    )
    assert edges_read[-1] < edges_read[0] < 2 * len(edges)


@pytest.mark.parametrize("measure", ["core", "components", "influence", "distances"])
def test_intermediate_files_are_cleaned_up(spark, measure):
    temp_dir = Path(new_temp_path(spark, "unused")).parent
    paths_before = set(temp_dir.glob("*"))
    extra_args = {"core": [3], "distances": [make_nodes_df(spark, [0])]}
    result = getattr(graph, measure)(
        make_edges_df(spark, make_mixed_graph_edges()), *extra_args.get(measure, [])
    )
    (result_path,) = set(temp_dir.glob("*")) - paths_before
    assert all(result_path.name in file for file in result.inputFiles())


def test_common_neighbours(spark):
    adjacency = build_adjacency(make_mixed_graph_edges())
    counts = to_tuples(
        count_common_neighbours(make_edges_df(spark, make_mixed_graph_edges()))
    )
    assert to_multiset(
        (frozenset(edge), count) for *edge, count in counts
    ) == to_multiset(
        (frozenset((a, b)), len(adjacency[a] & adjacency[b]))
        for a, b in make_mixed_graph_edges()
    )


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_connected_components(spark, batch_size):
    edges = make_mixed_graph_edges() | make_path_edges(range(1000, 2500))
    adjacency = build_adjacency(edges)
    nodes = [*adjacency, 999]
    expected = {}
    for node in nodes:
        if node not in expected:
            component = distances_from(adjacency, [node])
            expected.update(dict.fromkeys(component, (min(component), len(component))))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        result = graph.groups(make_nodes_df(spark, nodes), make_edges_df(spark, edges))
    assert to_multiset(result) == to_multiset(
        (node, *component) for node, component in expected.items()
    )


@pytest.fixture(scope="module")
def network(spark):
    """Load the mixed graph from lines with duplicates, bad tokens and an isolated self-loop."""
    lines = [f"{a} {b} {b}  junk" for a, b in make_mixed_graph_edges()] + [
        "999 999",
        "",
        " 7 8",
        "# 1 2",
    ]
    return Network.from_lines(make_df(spark, "hero_lines", zip(lines + lines[:20])))


@pytest.mark.parametrize("k", [2, 5, 7])
def test_k_core(network, k):
    adjacency = build_adjacency(make_mixed_graph_edges())
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < k
    }:
        core -= low_degree_nodes
    expected = [
        (node, len(adjacency[node]), len(adjacency[node] & core)) for node in core
    ]
    assert to_multiset(network.core(k)) == to_multiset(expected)


@pytest.mark.parametrize("tolerance", [0.01, 0.0001])
def test_pagerank_is_within_tolerance(network, tolerance):
    adjacency = build_adjacency(make_mixed_graph_edges())
    nodes = list(adjacency)
    transition_matrix = np.array(
        [[(b in adjacency[a]) / len(adjacency[b]) for b in nodes] for a in nodes]
    )
    exact = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.full(len(nodes), 0.15)
    )
    expected = {**dict(zip(nodes, exact)), 999: 0.15}
    assert dict(to_tuples(network.influence(tolerance))) == pytest.approx(
        expected, rel=tolerance
    )


def test_degrees_of_separation_from_given_hero(network):
    reachable_df = network.separation(start=400).dropna()
    assert to_multiset(reachable_df) == to_multiset([(400, 0), (401, 1)])
