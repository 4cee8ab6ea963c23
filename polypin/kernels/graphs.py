"""Connected components and hop counts within one block of edges, with nodes numbered from 0."""

import numpy as np

UNREACHED = np.iinfo(np.int64).max


def smallest_connected(
    source: np.ndarray, target: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest id in its connected component. Edges are undirected."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[source] != parent[target]).any():
        source = parent[source[unmerged]]
        target = parent[target[unmerged]]
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def relax_edges(
    source: np.ndarray, target: np.ndarray, cost: np.ndarray, step: int
) -> np.ndarray:
    """Return each node's minimum cost by relaxing directed edges of weight ``step``."""
    cost, improved = cost.copy(), cost != UNREACHED
    while improved.any():
        previous_cost = cost.copy()
        active = improved[source]
        np.minimum.at(cost, target[active], previous_cost[source[active]] + step)
        improved = cost < previous_cost
    return cost
