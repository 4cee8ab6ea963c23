"""Tests for graph algorithms on graphs that span multiple blocks."""

import random
from itertools import pairwise

from polypin.operators.graph import connected_components, shortest_hops_from
from tests.support import geometry
from tests.support.compare import assert_same, rows
from tests.support.frames import frame


def test_connected_components_of_long_chain_and_star_graph(spark, either_size):
    nodes = random.Random(1).sample(range(-(10**15), 10**15), 1500)
    edges = [*pairwise(nodes[:900]), *((nodes[900], leaf) for leaf in nodes[901:1400])]
    edges += zip(nodes[1400::2], nodes[1401::2])
    result = connected_components(frame(spark, "a bigint, b bigint", [*edges, (7, 7)]))
    assert_same(rows(result), geometry.components(nodes, edges).items())


def test_shortest_hops_has_no_depth_limit_and_breaks_ties_by_smallest_seed(
    spark, either_size
):
    edges = [
        (*edge, edge[0]) for a, b in pairwise(range(401)) for edge in ((a, b), (b, a))
    ]
    graph = frame(
        spark, "source bigint, target bigint, place int", [*edges, (900, 901, 0)]
    )
    result = shortest_hops_from(graph, frame(spark, "node bigint", [(10,), (20,)]))
    expected = [
        (n, *min((abs(n - seed), seed) for seed in (10, 20))) for n in range(401)
    ]
    assert_same(rows(result), expected)
