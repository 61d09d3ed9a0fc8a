"""Tests for connected components against a flood fill reference implementation."""

import random
from collections import defaultdict

import pytest

from coverlake.operators.components import (
    MAX_IN_MEMORY_EDGES_SETTING,
    connected_components,
)
from tests.support import NO_COALESCE_CONF, collect_sorted_rows, settings


def flood_fill_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components = set()
    while neighbours:
        visited = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - visited
        components.add(frozenset(visited))
    return components


@pytest.mark.parametrize("edges_in_memory", [20, 10_000])
def test_matches_flood_fill_on_chain_star_and_random_graphs(spark, edges_in_memory):
    rng = random.Random(4)
    chain_edges = [(f"link {n}", f"link {n + 1}") for n in range(300)]
    star_edges = [("hub", f"spoke {n}") for n in range(300)]
    random_edges = [
        (str(rng.randrange(500)), str(rng.randrange(500))) for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges + [("loop", "loop")]

    nodes_by_component = defaultdict(list)
    with settings(
        spark, NO_COALESCE_CONF | {MAX_IN_MEMORY_EDGES_SETTING: edges_in_memory}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, flood_fill_components(edges))
    )
