"""Test tree traversal and connected components against pure Python reference implementations."""

import random
from itertools import pairwise

import pytest

from starloom.operators.components import connected_components
from starloom.operators.trees import find_roots, subtree_totals
from tests.shop import create_df, values


def generate_random_ids(count: int, seed: int) -> list[int]:
    return random.Random(seed).sample(range(-(2**50), 2**50), count)


def random_parents(seed: int) -> dict:
    nodes = generate_random_ids(200, seed)
    rng = random.Random(seed)
    return {node: rng.choice([*nodes, None, None, 404]) for node in nodes}


def build_chain(length: int, cycle_start: int | None) -> dict:
    """Build a parent chain that links back to index `cycle_start`, or ends in a root if None."""
    nodes = generate_random_ids(length, length)
    return dict(pairwise([*nodes, None if cycle_start is None else nodes[cycle_start]]))


FORESTS = {
    "random": random_parents(1) | random_parents(2) | {1: 1, 2: 3, 3: 2},
    "long chain": build_chain(257, None),
    "long cycles": build_chain(64, 0) | build_chain(70, 0) | build_chain(50, 45),
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("shape", FORESTS)
def test_find_roots(spark, scratch, shape):
    parents = FORESTS[shape]

    def get_expected_row(node):
        path = get_ancestor_path(parents, node)
        if parents[path[-1]] in parents:
            return (node, "loop", None, None)
        status = "rooted" if parents[path[-1]] is None else "orphaned"
        return (node, status, path[-1], len(path) - 1)

    result = find_roots(
        create_df(spark, "node bigint, parent bigint", parents.items()), scratch
    )
    assert values(result) == [get_expected_row(node) for node in sorted(parents)]


@pytest.mark.parametrize("shape", FORESTS)
def test_subtree_totals(spark, scratch, shape):
    parents = FORESTS[shape]
    amounts = {node: node % 100 - 30 for node in parents}
    subtree_amounts = {node: [] for node in parents}
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            subtree_amounts[ancestor].append(amounts[node])

    rows = [(node, parent, amounts[node]) for node, parent in parents.items()]
    result = subtree_totals(
        create_df(spark, "node bigint, parent bigint, amount bigint", rows), scratch
    )
    assert values(result) == [
        (n, amounts[n], len(subtree_amounts[n]), sum(subtree_amounts[n]))
        for n in sorted(parents)
    ]


def test_connected_components_of_chains_hubs_and_random_edges(spark, scratch):
    rng = random.Random(3)
    nodes = generate_random_ids(1000, 3)
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[300], spoke) for spoke in nodes[300:600]),
        *(rng.sample(nodes[600:], 2) for _ in range(200)),
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])

    actual = {}
    labels = connected_components(
        create_df(spark, "a bigint, b bigint", edges + edges[:9]), scratch
    )
    for node, component in labels.collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
