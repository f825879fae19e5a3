"""Test graph algorithms against plain-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from askmill.operators import graph
from askmill.plans import sql, tags
from tests.support import data_dir, run_sql, create_df, collect_sorted_tuples


def create_edges(spark, pairs):
    return graph.to_bidirectional_edges(
        create_df(spark, "a string, b string, weight bigint", pairs)
    )


def build_adjacency(pairs):
    neighbours = defaultdict(dict)
    for a, b, weight in pairs:
        neighbours[a][b] = neighbours[b][a] = weight
    return neighbours


def find_reachable_nodes(neighbours, start, allowed_nodes):
    visited, frontier = {start}, [start]
    while frontier:
        unvisited = (neighbours[frontier.pop()].keys() & allowed_nodes) - visited
        visited |= unvisited
        frontier.extend(unvisited)
    return visited


def reference_pagerank(pairs, nodes):
    neighbours, ranks = build_adjacency(pairs), dict.fromkeys(nodes, 1 / len(nodes))
    strength = {node: sum(neighbours[node].values()) for node in nodes}
    for _ in range(20):
        dangling_share = sum(ranks[node] for node in nodes if not strength[node]) / len(
            nodes
        )
        contributions = {
            node: sum(ranks[n] * w / strength[n] for n, w in neighbours[node].items())
            for node in nodes
        }
        ranks = {
            node: 0.15 / len(nodes) + 0.85 * (dangling_share + contributions[node])
            for node in nodes
        }
    return ranks


def check_communities(pairs, rows):
    """Validate community connectivity, labels and reported modularity, and return the modularity."""
    neighbours = build_adjacency(pairs)
    community = {node: label for node, label, _ in rows}
    assert sorted(neighbours) == [node for node, _, _ in rows]
    for label in set(community.values()):
        members = {node for node in community if community[node] == label}
        assert (
            label == min(members)
            and find_reachable_nodes(neighbours, label, members) == members
        )
    total_weight = sum(weight for _, _, weight in pairs)
    strengths = Counter()
    for node, label in community.items():
        strengths[label] += sum(neighbours[node].values())
    intra_weight = sum(weight for a, b, weight in pairs if community[a] == community[b])
    modularity = intra_weight / total_weight - sum(
        (s / 2 / total_weight) ** 2 for s in strengths.values()
    )
    assert [reported for _, _, reported in rows] == pytest.approx(
        [modularity] * len(rows)
    )
    return modularity


def sample_pairs(folder):
    return [
        tuple(row.values())[:3]
        for row in run_sql(folder, sql.load_statement("tag_cooccurrence")).to_pylist()
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark, tiny_blocks):
    chain = [f"c{n:03}" for n in random.Random(1).sample(range(200), 200)]
    star = [f"s{n:03}" for n in range(300)]
    pairs = (
        [(a, b, 1) for a, b in pairwise(chain)]
        + [(star[-1], leaf, 1) for leaf in star[:-1]]
        + [("x", "y", 1)]
    )
    expected = sorted(
        (node, min(component), len(component))
        for component in (chain, star, "xy")
        for node in component
    )
    assert (
        collect_sorted_tuples(graph.connected_components(create_edges(spark, pairs)))
        == expected
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per graph contraction pass."""
    calls, original_contract = [], graph._contract
    monkeypatch.setattr(
        graph, "_contract", lambda *args: calls.append(1) or original_contract(*args)
    )
    return calls


def test_large_star_graph_contracts_in_two_passes(spark, passes):
    star = create_edges(spark, [("hub", f"leaf{n}", 1) for n in range(5000)])
    assert (
        collect_sorted_tuples(graph.connected_components(star).drop("node").distinct())
        == [("hub", 5001)]
        and len(passes) == 2
    )


def test_graphs_without_edges(spark):
    edges = create_edges(spark, [])
    assert (
        collect_sorted_tuples(graph.connected_components(edges))
        == collect_sorted_tuples(graph.communities(edges))
        == []
    )
    nodes = create_df(spark, "node string", [("a",), ("b",)])
    assert dict(
        collect_sorted_tuples(graph.pagerank(edges, nodes, iterations=2))
    ) == pytest.approx({"a": 0.5, "b": 0.5})


def test_communities_separate_cliques_joined_by_weak_edges(spark):
    pairs = [
        (a, b, 5)
        for clique in ("abcd", "efgh", "ijk")
        for a, b in combinations(clique, 2)
    ]
    pairs += [("d", "e", 1), ("h", "i", 1)]
    rows = collect_sorted_tuples(
        graph.communities(create_edges(spark, pairs)), "node", "group", "modularity"
    )
    check_communities(pairs, rows)
    assert "".join(group for _, group, _ in rows) == "aaaaeeeeiii"


def test_long_chain_communities_reach_high_modularity_in_few_passes(spark, passes):
    pairs = [(a, b, 1) for a, b in pairwise(f"t{n:03}" for n in range(300))]
    rows = collect_sorted_tuples(
        graph.communities(create_edges(spark, pairs)), "node", "group", "modularity"
    )
    assert check_communities(pairs, rows) >= 0.85 and len(passes) <= 16


def test_tag_communities_have_high_modularity_on_sample_data(spark):
    folder = data_dir("sf0.01")
    rows = collect_sorted_tuples(
        tags.tag_communities(spark, folder), "tag", "community", "modularity"
    )
    assert check_communities(sample_pairs(folder), rows) >= 0.5


def test_pagerank_with_hub_and_isolated_nodes(spark, tiny_blocks):
    pairs = [("hub", f"leaf{n}", n + 1) for n in range(60)] + [
        ("leaf1", "leaf2", 9),
        ("x", "y", 1),
    ]
    nodes = [*build_adjacency(pairs), "alone", "apart"]
    ranks = graph.pagerank(
        create_edges(spark, pairs),
        create_df(spark, "node string", [(node,) for node in nodes]),
    )
    assert dict(collect_sorted_tuples(ranks)) == pytest.approx(
        reference_pagerank(pairs, nodes), rel=1e-9
    )


def test_tag_centrality_matches_reference_on_sample_data(spark):
    folder = data_dir("sf0.01")
    pairs = sample_pairs(folder)
    nodes = run_sql(folder, sql.load_statement("tag_engagement"))["tag"].to_pylist()
    rows = collect_sorted_tuples(tags.compute_tag_centrality(spark, folder))
    neighbours = build_adjacency(pairs)
    assert {tag: degree for tag, degree, _ in rows} == {
        tag: len(neighbours[tag]) for tag in nodes
    }
    assert {tag: rank for tag, _, rank in rows} == pytest.approx(
        reference_pagerank(pairs, nodes), rel=1e-9
    )
