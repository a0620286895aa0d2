"""Test graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support.compare import get_reference_rows, collect_sorted_rows
from tollbook.graph import queries, shards
from tollbook.graph.communities import detect_communities, fees_by_community
from tollbook.graph.connectivity import (
    find_connected_components,
    find_strongly_connected_components,
)
from tollbook.graph.pagerank import pagerank
from tollbook.graph.reach import find_nearest_named_contracts
from tollbook.sources.scratch import IterationStore
from tollbook.sources.warehouse import CONTRACT_FEES_SCHEMA


def make_cyclic_graph():
    """Build a graph with random edges, chained cycles, a hub in a cycle, and an isolated pair."""
    rng = random.Random(2)
    pairs = [tuple(rng.sample(range(60), 2)) for _ in range(85)]
    for start in range(100, 124, 3):
        pairs += [*pairwise([start, start + 1, start + 2, start]), (start, start + 3)]
    pairs += [(account, 200) for account in range(210, 260)] + [
        (200, 201),
        (201, 200),
        (300, 301),
    ]
    return {(hex(a), hex(b)): rng.choice([1, 1, 4, 90]) for a, b in pairs}


def make_long_path_graph():
    pairs = [*pairwise([*range(300), 0]), *pairwise(range(1000, 1040))]
    return {(hex(a), hex(b)): 1 for a, b in pairs}


def make_edges_df(spark, graph):
    rows = [(*pair, n_calls) for pair, n_calls in graph.items()]
    return spark.createDataFrame(rows, "caller string, callee string, n_calls long")


def shortest_path_lengths(pairs):
    """Return the minimum hop count from each node to every reachable node, using BFS."""
    adjacency = defaultdict(set)
    for a, b in pairs:
        adjacency[a].add(b)
    distances = {node: {node: 0} for pair in pairs for node in pair}
    for start, hops in distances.items():
        queue = [start]
        for node in queue:
            for neighbor in adjacency[node] - hops.keys():
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return distances


@pytest.mark.parametrize(
    "graph", [make_cyclic_graph(), make_long_path_graph()], ids=["tangle", "long paths"]
)
def test_connected_components(spark, graph):
    undirected_distances = shortest_path_lengths([*graph, *((b, a) for a, b in graph)])
    expected = sorted(
        (node, min(group), len(group)) for node, group in undirected_distances.items()
    )
    assert (
        collect_sorted_rows(find_connected_components(make_edges_df(spark, graph)))
        == expected
    )


def test_converged_components_are_pruned(spark, monkeypatch):
    edge_counts = []
    original_store = IterationStore.store_measured

    def store_and_record_count(*args):
        edges_df, n_edges = original_store(*args)
        edge_counts.append(n_edges)
        return edges_df, n_edges

    monkeypatch.setattr(IterationStore, "store_measured", store_and_record_count)
    pairs = [
        *pairwise(range(30)),
        *((account, 100 + account % 50) for account in range(200, 900)),
    ]
    components_df = find_connected_components(
        make_edges_df(spark, {(hex(a), hex(b)): 1 for a, b in pairs})
    )
    assert collect_sorted_rows(components_df.groupBy("component_size").count()) == [
        (15, 750),
        (30, 30),
    ]
    assert edge_counts[0] < 29


@pytest.mark.parametrize(
    "graph", [make_cyclic_graph(), make_long_path_graph()], ids=["tangle", "long paths"]
)
def test_strongly_connected_components(spark, graph):
    distances = shortest_path_lengths(graph)
    sccs = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in distances
    }
    expected = sorted((node, min(g), len(g)) for node, g in sccs.items() if len(g) > 1)
    assert (
        collect_sorted_rows(
            find_strongly_connected_components(make_edges_df(spark, graph))
        )
        == expected
    )


def reference_pagerank(graph):
    nodes = sorted(shortest_path_lengths(graph))
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), n_calls in graph.items():
        weights[nodes.index(a), nodes.index(b)] = n_calls
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0], strict=True)
    )


def test_pagerank_is_within_one_percent_of_reference(spark):
    scores = dict(pagerank(make_edges_df(spark, make_cyclic_graph())).collect())
    assert scores == pytest.approx(reference_pagerank(make_cyclic_graph()), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    "graph", [make_cyclic_graph(), make_long_path_graph()], ids=["tangle", "long paths"]
)
def test_nearest_named_contract(spark, graph):
    named = {
        "0x3": "Three",
        "0x11": "Seventeen",
        "0x64": "Head",
        "0xd2": "Left",
        "0xd3": "Right",
    }
    name_rows = [("0x003", "ERROR"), ("0x5", ""), ("0x6", None), ("0xffff", "Absent")]
    name_rows += [
        *((address.replace("x", "x00"), name) for address, name in named.items())
    ]
    name_rows += [("0x3", "Later")]
    names_df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(name_rows)],
        "row_id long, contract string, names string",
    )
    distances = shortest_path_lengths(graph)
    candidates = {
        n: [(distances[s][n], s, named[s]) for s in named if n in distances[s]]
        for n in distances
    }
    expected = sorted(
        (node, *min(matches)) for node, matches in candidates.items() if matches
    )
    assert max(hops for _, hops, *_ in expected) > 8
    assert (
        collect_sorted_rows(
            find_nearest_named_contracts(make_edges_df(spark, graph), names_df)
        )
        == expected
    )


def test_detects_planted_communities_sharing_a_hub(spark):
    rng = random.Random(4)
    groups = [
        [hex(100 * group + member) for member in range(14)] for group in range(1, 7)
    ]
    graph = {
        p: rng.randint(1, 5)
        for g in groups
        for p in combinations(g, 2)
        if rng.random() < 0.5
    }
    graph |= {(member, "0x1"): 2 for group in groups for member in group}

    assignments = {
        row.contract: row
        for row in detect_communities(make_edges_df(spark, graph)).collect()
    }
    labels = [{assignments[member].community for member in group} for group in groups]
    assert all(len(label) == 1 for label in labels)
    assert len(set.union(*labels)) == len(groups)
    sizes = Counter(row.community for row in assignments.values())
    assert all(
        row.community_size == sizes[row.community] for row in assignments.values()
    )
    assert (
        assignments["0x1"].inside_share
        < 0.2
        < 0.5
        < assignments[groups[0][0]].inside_share
    )


def test_communities_are_independent_of_sharding_and_hub_splitting(spark, monkeypatch):
    pairs = [
        pair
        for first in (10, 20, 30)
        for pair in combinations(range(first, first + 4), 2)
    ]
    pairs += [
        (10 * group + n, hub) for group in (1, 2, 3) for n in range(3) for hub in (1, 2)
    ]
    graph = {(hex(a), hex(b)): 1 + a * b % 5 for a, b in [*pairs, (1, 2), (40, 41)]}
    edges_df = make_edges_df(spark, graph)
    baseline = collect_sorted_rows(detect_communities(edges_df))
    assert 2 < len({community for _, community, *_ in baseline}) < 7
    monkeypatch.setattr(shards, "LINKS_PER_SHARD", 40)
    assert collect_sorted_rows(detect_communities(edges_df)) == baseline
    monkeypatch.setattr(shards, "LINKS_PER_SHARD", 10)
    assert collect_sorted_rows(detect_communities(edges_df)) == baseline


def test_aggregates_fees_by_community(spark):
    graph = {("0xa", "0xb"): 2, ("0xc", "0xb"): 1, ("0xd", "0xe"): 3}
    fees = [
        ("0xa", 1e18, 2e18),
        ("0xb", 0.0, 1e18),
        ("0xd", 1e18, None),
        ("0xf", 1e18, 1e18),
    ]
    members_df = detect_communities(make_edges_df(spark, graph))
    assert collect_sorted_rows(
        fees_by_community(members_df, spark.createDataFrame(fees, CONTRACT_FEES_SCHEMA))
    ) == [
        ("0xb", 3, 1.0, 4.0, "0xa", 3.0),
        ("0xd", 2, 1.0, 0.0, "0xd", 0.0),
    ]


def test_components_are_not_split_when_one_edge_dominates_total_weight(spark):
    rng = random.Random(6)
    components = [
        [hex(1000 * component + n) for n in range(60)] for component in range(1, 6)
    ]
    graph = {pair: 1 for component in components for pair in pairwise(component)}
    graph |= {
        tuple(rng.sample(component, 2)): 1
        for component in components
        for _ in range(60)
    }
    members_df = detect_communities(
        make_edges_df(spark, graph | {("0x1", "0x2"): 100_000})
    )
    assert collect_sorted_rows(members_df.groupBy("community").count(), "count") == [
        (2,),
        *[(60,)] * 5,
    ]


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return sample_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def real_graph(small_dir):
    edges = get_reference_rows("call_graph_edges", small_dir)
    return {(edge["caller"], edge["callee"]): edge["n_calls"] for edge in edges}


def test_connectivity_queries_on_real_calls(spark, small_dir, real_graph):
    distances = shortest_path_lengths(real_graph)
    undirected_distances = shortest_path_lengths(
        [*real_graph, *((b, a) for a, b in real_graph)]
    )
    sccs = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in distances
    }
    assert collect_sorted_rows(queries.contract_components(spark, small_dir)) == sorted(
        (node, min(group), len(group)) for node, group in undirected_distances.items()
    )
    assert collect_sorted_rows(
        queries.contract_call_cycles(spark, small_dir)
    ) == sorted(
        (node, min(group), len(group)) for node, group in sccs.items() if len(group) > 1
    )
    named = distances.keys() & {
        row["contract"] for row in get_reference_rows("kept_names", small_dir)
    }
    candidates = {
        node: [(distances[s][node], s) for s in named if node in distances[s]]
        for node in distances
    }
    assert collect_sorted_rows(
        queries.named_contract_reach(spark, small_dir).drop("names")
    ) == sorted(
        (node, *min(matches)) for node, matches in candidates.items() if matches
    )


def test_pagerank_on_real_calls(spark, small_dir, real_graph):
    scores = dict(queries.contract_pagerank(spark, small_dir).collect())
    assert scores == pytest.approx(reference_pagerank(real_graph), rel=0.01)


def test_modularity_is_locally_optimal_on_real_calls(spark, small_dir, real_graph):
    members_df = queries.contract_communities(spark, small_dir)
    labels = dict(collect_sorted_rows(members_df, "contract", "community"))
    weights, volume = defaultdict(Counter), Counter()
    for pair, n_calls in real_graph.items():
        for node, neighbor in (pair, pair[::-1]):
            weights[node][labels[neighbor]] += n_calls
            volume[labels[node]] += n_calls
    total = volume.total()

    def modularity_gain(node, community):
        other_volume = volume[community] - weights[node].total() * (
            community == labels[node]
        )
        return weights[node][community] - weights[node].total() * other_volume / total

    assert all(
        modularity_gain(n, labels[n]) >= modularity_gain(n, other) - 1e-9
        for n in labels
        for other in weights[n]
    )
    internal_fraction = sum(weights[node][labels[node]] for node in labels) / total
    assert (
        internal_fraction - sum((size / total) ** 2 for size in volume.values()) >= 0.7
    )
