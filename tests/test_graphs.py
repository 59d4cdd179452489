"""Tests for graph algorithms on long chains, star graphs, cycles and dangling nodes."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.graphs import (
    connected_components,
    page_rank,
    shortest_paths,
    find_roots,
)
from tests.support import assert_rows, exact_page_rank, table


def test_connected_components_handles_long_chains(spark):
    chain = Random(0).sample(range(500), 500)
    star = list(range(1000, 1100))
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        (2000, 2000),
        (3000, 3001),
        (3001, 3000),
    ]
    components_df = connected_components(table(spark, "src int, dst int", *edges))
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_rows(
        members_df.select("nodes"),
        [(sorted(chain),), (star,), ([2000],), ([3000, 3001],)],
    )


def test_find_roots_resolves_roots_and_detects_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    star_edges = [(node, 5) for node in range(100, 160)]
    cycle_edges = [
        (200, 200),
        (201, 202),
        (202, 203),
        (203, 201),
        (204, 201),
        (205, 204),
    ]
    expected = [(node, 0, node) for node, _ in chain_edges] + [
        (node, 0, 6) for node, _ in star_edges
    ]
    expected += [(node, None, None) for node, _ in cycle_edges]
    assert_rows(
        find_roots(
            table(
                spark, "node int, parent int", *chain_edges, *star_edges, *cycle_edges
            )
        ),
        expected,
    )


def test_shortest_paths_match_bfs_on_hub_with_long_chain(spark):
    spokes = [edge for node in range(1, 40) for edge in [(0, node), (node, 0)]]
    edges = [*spokes, *[(node, node + 1) for node in range(39, 70)], (41, 45), (42, 46)]
    expected = []
    for src in range(71):
        visited, hops, frontier = (
            {src},
            1,
            {dst: dst for edge_src, dst in edges if edge_src == src},
        )
        while frontier:
            expected += [
                (src, dst, hops, first_hop) for dst, first_hop in frontier.items()
            ]
            visited |= frontier.keys()
            candidates = [
                (dst, frontier[edge_src])
                for edge_src, dst in edges
                if edge_src in frontier and dst not in visited
            ]
            hops, frontier = hops + 1, dict(sorted(candidates, reverse=True))
    assert_rows(shortest_paths(table(spark, "src int, dst int", *edges)), expected)


def test_shortest_paths_are_directed_and_break_ties_by_smallest_first_hop(spark):
    edges_df = table(
        spark,
        "src string, dst string",
        *map(tuple, ["ac", "ab", "bd", "cd", "de", "ba"])
    )
    expected = [
        "ab1b",
        "ac1c",
        "ad2b",
        "ae3b",
        "ba1a",
        "bc2a",
        "bd1d",
        "be2d",
        "cd1d",
        "ce2d",
        "de1e",
    ]
    assert_rows(
        shortest_paths(edges_df),
        [(src, dst, int(hops), first_hop) for src, dst, hops, first_hop in expected],
    )


def test_page_rank_matches_exact_solution(spark):
    rng = Random(0)
    # Nodes 12 to 14 have no outgoing edges, and node 0 has no incoming edges.
    edges = [
        (rng.randrange(12), rng.randrange(1, 15), rng.randrange(1, 50))
        for _ in range(60)
    ]
    scores = dict(
        page_rank(
            table(spark, "src int, dst int, weight int", *edges), tolerance=1e-10
        ).collect()
    )
    assert scores == pytest.approx(exact_page_rank(edges), abs=1e-10)
