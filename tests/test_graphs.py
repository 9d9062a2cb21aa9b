"""Test the graph algorithms against brute-force reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.support import make_df, collect_rows, run_sql
from viewtide.graphs.communities import detect_communities
from viewtide.graphs.components import connected_components
from viewtide.graphs.pagerank import pagerank
from viewtide.queries import games
from viewtide.queries.sql import plain_sql

EDGE_SCHEMA = {"source": "string", "target": "string", "weight": "bigint"}


def make_edges_df(spark, edges):
    rows = [
        {"source": str(a), "target": str(b), "weight": weight} for a, b, weight in edges
    ]
    return make_df(spark, rows, EDGE_SCHEMA)


def get_game_switch_edges(data_dir):
    return [
        row[:3]
        for row in collect_rows(run_sql(data_dir, plain_sql("game_switch_flows")))
    ]


def compute_reference_pagerank(edges, damping):
    """Return the stationary distribution of the full transition matrix."""
    nodes = sorted({str(node) for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[str(source)], node_index[str(target)]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0], strict=True)
    )


def compute_modularity(edges, get_community):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            volumes[get_community(node)] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if get_community(a) == get_community(b)
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(1000, 1200), 200)
    subgraphs = [
        list(pairwise(path_nodes)),
        [(99, leaf) for leaf in range(60)],
        [(70, 71), (71, 70)],
    ]
    edges = [(a, b, 1) for subgraph in subgraphs for a, b in subgraph] + [(500, 500, 1)]
    components = [
        {str(node) for edge in subgraph for node in edge} for subgraph in subgraphs
    ]
    expected = sorted((node, min(nodes)) for nodes in components for node in nodes)
    assert (
        sorted(collect_rows(connected_components(make_edges_df(spark, edges))))
        == expected
    )


def test_pagerank_handles_hub_and_dangling_nodes_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("viewtide.sources.storage.fits_broadcast", lambda *_: False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(4)
    edges = [(n, rng.choice([0, *rng.sample(range(40), 2)]), n) for n in range(1, 30)]
    edges += [(0, 1, 2), (0, 2, 5), (3, 3, 1)]
    scores_df = pagerank(make_edges_df(session, edges), damping=0.5)
    assert dict(collect_rows(scores_df)) == pytest.approx(
        compute_reference_pagerank(edges, 0.5), rel=1e-8
    )


def test_pagerank_converges_on_hub_linked_to_long_path(spark):
    edges = [(leaf, 30, 1) for leaf in range(100, 900)] + [
        (n + 1, n, 1) for n in range(30)
    ]
    scores_df = pagerank(make_edges_df(spark, edges))
    assert dict(collect_rows(scores_df)) == pytest.approx(
        compute_reference_pagerank(edges, 0.85), rel=1e-8
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_game_switch_rank_matches_reference_pagerank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    scores = dict(collect_rows(games.game_switch_rank(spark, data_dir)))
    assert scores == pytest.approx(
        compute_reference_pagerank(get_game_switch_edges(data_dir), 0.85), rel=1e-8
    )


def test_detects_sparsely_connected_cliques_as_communities(spark):
    cliques = [[f"{letter}{i}" for i in range(5)] for letter in "abcd"]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(left[4], right[1], 1) for left, right in pairwise(cliques)] + [
        ("y", "x", 1)
    ]
    expected = [
        (node, members[0], len(members))
        for members in [*cliques, ["x", "y"]]
        for node in members
    ]
    assert (
        sorted(collect_rows(detect_communities(make_edges_df(spark, edges))))
        == expected
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_game_community_modularity_is_at_least_genre_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    edges = get_game_switch_edges(data_dir)
    actual = collect_rows(games.game_communities(spark, data_dir))
    community_by_game = {game: community for game, community, _ in actual}
    genre_by_game = dict(
        collect_rows(run_sql(data_dir, "SELECT game_id, genres[1] FROM game_catalog"))
    )

    assert sorted(game for game, *_ in actual) == sorted(
        {node for edge in edges for node in edge[:2]}
    )
    for _, community, size in actual:
        members = [
            game for game in community_by_game if community_by_game[game] == community
        ]
        assert (community, size) == (min(members), len(members))
    assert compute_modularity(edges, community_by_game.get) >= max(
        0, compute_modularity(edges, genre_by_game.get)
    )


def test_merging_any_two_communities_does_not_increase_modularity(spark):
    rng = Random(2)
    edges = [
        (n, (n + rng.randint(1, 4)) % 120, rng.randint(1, 3)) for n in [*range(120)] * 2
    ]
    labels = {
        int(node): label
        for node, label, _ in collect_rows(
            detect_communities(make_edges_df(spark, edges))
        )
    }
    modularity = compute_modularity(edges, labels.get)
    for target_label, source_label in combinations(set(labels.values()), 2):
        merged_labels = {
            node: target_label if label == source_label else label
            for node, label in labels.items()
        }
        assert compute_modularity(edges, merged_labels.get) <= modularity + 1e-12


def test_pagerank_raises_on_nan_weights_or_non_convergence(spark, monkeypatch):
    edges_df = make_edges_df(spark, [(node, node + 1, 1) for node in range(60)])
    with pytest.raises(ArithmeticError, match="not finite"):
        pagerank(edges_df.selectExpr("source", "target", "double('NaN') AS weight"))
    monkeypatch.setattr("viewtide.graphs.pagerank.MAX_CYCLES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        pagerank(edges_df)
