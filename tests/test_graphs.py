"""Tests for the graph algorithms against reference solutions."""

import numpy as np
import pytest

from hitmill.analytics.navigation import compute_url_pagerank
from hitmill.operators.graphs import (
    MIN_HUB_EDGES,
    connected_components,
    page_rank,
    shortest_paths,
)
from tests.helpers import at, make_df, make_requests_df, collect_sorted

EDGE_SCHEMA = "source int, target int"


def solve_page_rank(num_nodes, edges, damping=0.85):
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def test_page_rank_handles_salted_hub_closed_cycle_and_dangling_nodes(spark):
    edges = [(0, n, n) for n in range(1, 30)] + [
        (1, 2, 1),
        (2, 1, 1),
        (3, 0, 5),
        (30, 3, 1),
    ]
    scores_df = page_rank(
        make_df(spark, "node int", [(n,) for n in range(32)]),
        make_df(spark, f"{EDGE_SCHEMA}, weight int", edges),
        damping=0.5,
        min_hub_edges=1,
    )
    expected = solve_page_rank(32, edges, damping=0.5)
    assert [score for _, score in collect_sorted(scores_df)] == pytest.approx(
        expected, abs=1e-8
    )


def test_url_pagerank_counts_only_transitions_between_different_urls(spark):
    visit_rows = [
        {"url": url, "logged_at": at(minutes=9 * n)} for n, url in enumerate("aababcad")
    ]
    unlinked_rows = [
        {"url": "e", "logged_at": at(days=1)},
        {"url": "f", "ip": None},
        {"url": None},
    ]
    requests_df = make_requests_df(spark, visit_rows + unlinked_rows)
    expected = solve_page_rank(
        5, [(0, 1, 2), (1, 0, 1), (1, 2, 1), (2, 0, 1), (0, 3, 1)]
    )
    scores = dict(
        collect_sorted(compute_url_pagerank(requests_df.union(requests_df.limit(3))))
    )
    assert scores == pytest.approx(dict(zip("abcde", expected)), abs=1e-8)


@pytest.mark.parametrize("min_hub_edges", [1, MIN_HUB_EDGES])
def test_shortest_paths_follow_long_chains_and_break_ties_by_smallest_parent(
    spark, min_hub_edges
):
    hub_edges = [(0, n) for n in range(100, 130)] + [(n, 1) for n in range(100, 130)]
    chain_edges = [(n, n + 1) for n in range(1, 11)] + [(11, 0), (5, 5), (200, 0)]
    roots_df = make_df(spark, "node int", [(0,)])
    paths_df = shortest_paths(
        make_df(spark, EDGE_SCHEMA, hub_edges + chain_edges), roots_df, min_hub_edges
    )
    assert collect_sorted(paths_df) == [
        (0, 0, None),
        (1, 2, 100),
        *((n, n + 1, n - 1) for n in range(2, 12)),
        *((n, 1, 0) for n in range(100, 130)),
    ]


def test_connected_components_finds_long_chain_star_and_pair(spark, each_join_strategy):
    chain_edges = [(n, n + 1) for n in range(199)]
    star_edges = [(n, 300) for n in range(250, 300)]
    labels_df = connected_components(
        make_df(spark, EDGE_SCHEMA, chain_edges + star_edges + [(400, 401), (401, 400)])
    )
    components = {}
    for node, component in collect_sorted(labels_df):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == [
        list(range(200)),
        list(range(250, 301)),
        [400, 401],
    ]
