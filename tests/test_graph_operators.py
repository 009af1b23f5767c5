"""Test graph component operators against a pure-Python reachability reference."""

from collections import Counter
from random import Random

import pytest

from cubbyhouse.operators.graphs import (
    describe_components,
    find_roots,
    strongly_connected_components,
)
from tests.support import to_multiset


def reference_strong_components(edges):
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in reachable:
        for source, target in edges:
            reachable[source] |= reachable[target]
    components = {
        node: [other for other in descendants if node in reachable[other]]
        for node, descendants in reachable.items()
    }
    return Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )


def sparse_graph():
    rng = Random(1)
    return [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]


def shuffled_ring():
    nodes = Random(2).sample(range(1000), 200)
    return list(zip(nodes, nodes[1:] + nodes[:1]))


def chain_of_pairs():
    return [
        edge
        for n in range(0, 16, 2)
        for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2))
    ]


@pytest.mark.parametrize("graph", [sparse_graph, shuffled_ring, chain_of_pairs])
def test_strongly_connected_components_match_reference(spark, graph):
    components_df = strongly_connected_components(
        spark.createDataFrame(graph(), "source long, target long")
    )
    assert to_multiset(
        describe_components(components_df)
    ) == reference_strong_components(graph())


def test_finds_roots_of_long_chains(spark):
    forest_df = spark.range(600).selectExpr(
        "id AS node", "IF(id % 300 = 0, id, id - 1) AS parent"
    )
    assert to_multiset(find_roots(forest_df)) == Counter(
        (node, node // 300 * 300) for node in range(600)
    )
