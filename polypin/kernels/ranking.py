"""K-nearest-neighbour search over a small set of sites, for one block of points."""

import numpy as np

from polypin.functions.sphere import EARTH_RADIUS_M

# Small enough for a batch to fit in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 17


def _unit_vectors(coords: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(coords).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _great_circle_m(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    lat_term, lon_term = np.sin(np.radians(end - start) / 2).T
    haversine = (
        lat_term**2
        + np.cos(np.radians(start[:, 0])) * np.cos(np.radians(end[:, 0])) * lon_term**2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def nearest_in_block(points: np.ndarray, sites: np.ndarray, k: int) -> list[np.ndarray]:
    """Find the ``k`` nearest sites to each point, breaking ties by lowest site index.

    Takes rows of (lat, lon) and returns arrays of point index, site index, rank and distance in
    metres. Dot products select candidates quickly but are too imprecise to order nearly equidistant
    sites, so the threshold includes a tolerance and the final ranking uses haversine distance.
    """
    k = min(k, len(sites))
    point_vectors = _unit_vectors(points)
    site_vectors = _unit_vectors(sites).T.copy()
    batch_size = max(1, _PAIR_BATCH_SIZE // len(sites))
    results = []
    for start in range(0, len(points), batch_size):
        similarity = np.einsum(
            "pk,ks->ps", point_vectors[start : start + batch_size], site_vectors
        )
        threshold = np.partition(similarity, -k, axis=1)[:, [-k]]
        point_idx, site_idx = np.nonzero(similarity >= threshold - 1e-14)
        distance_m = _great_circle_m(points[start + point_idx], sites[site_idx])
        order = np.lexsort((site_idx, distance_m, point_idx))
        rank = np.arange(len(point_idx)) - np.searchsorted(point_idx, point_idx) + 1
        top_k = order[rank <= k]
        results.append(
            (
                start + point_idx[top_k],
                site_idx[top_k],
                rank[rank <= k],
                distance_m[top_k],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]
