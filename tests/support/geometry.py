"""Brute-force geometry helpers. A shape is a nested list of polygons, rings and (x, y) tuples."""

import ast
import re
from itertools import pairwise

import numpy as np

RADIUS_M = 6371008.8
ANY, ALL = np.any, np.all
_NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def is_valid_coordinate(lat, lon):
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def wkt(*polygons):
    """Serialize polygons, each given as a list of rings, to WKT."""
    bodies = [
        "("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )
        + ")"
        for rings in polygons
    ]
    return (
        f"POLYGON {bodies[0]}"
        if len(bodies) == 1
        else f"MULTIPOLYGON ({', '.join(bodies)})"
    )


def parse_wkt(text):
    """Parse a well-formed POLYGON or MULTIPOLYGON into a shape; return None for anything else."""
    match = re.fullmatch(r"\s*(MULTI)?POLYGON\s*(\(.*\))\s*", text or "", re.I | re.S)
    if not match or re.search(r",\s*\)", match[2]):
        return None
    body = match[2].replace("(", "[").replace(")", "]")
    body = re.sub(
        f"({_NUMBER_PATTERN})\\s+({_NUMBER_PATTERN})",
        lambda m: str((float(m[1]), float(m[2]))),
        body,
    )
    try:
        shape = ast.literal_eval(body if match[1] else f"[{body}]")
    except (SyntaxError, ValueError):
        return None

    def has_depth(value, depth):
        if depth == 0:
            return isinstance(value, tuple)
        return (
            isinstance(value, list)
            and value
            and all(has_depth(v, depth - 1) for v in value)
        )

    return shape if has_depth(shape, 3) and (match[1] or len(shape) == 1) else None


def rings(shape):
    return [ring for polygon in shape for ring in polygon]


def positions(shape):
    return [position for ring in rings(shape) for position in ring]


def extent(shape):
    xs, ys = zip(*positions(shape))
    return min(xs), max(xs), min(ys), max(ys)


def edges(shape):
    """Return the edges of a shape as an array of (x1, y1, x2, y2) rows."""
    return np.array(
        [[*a, *b] for r in rings(shape) for a, b in pairwise(r)], float
    ).reshape(-1, 4)


def status(text):
    """Return the WKT validation error code, or None if valid. Self-intersection isn't checked."""
    shape = parse_wkt(text)
    if re.fullmatch(r"\s*((MULTI)?POLYGON\s+EMPTY\s*)?", text or "", re.I):
        return "missing"
    if shape is None:
        return "not_polygon"
    if any(len(ring) < 4 for ring in rings(shape)):
        return "short_ring"
    if any(ring[0] != ring[-1] for ring in rings(shape)):
        return "open_ring"
    return (
        None
        if all(is_valid_coordinate(y, x) for x, y in positions(shape))
        else "out_of_range"
    )


def covers(shape, xs, ys):
    """Return a point-in-polygon mask, boundary included, using northward even-odd ray casting."""
    west, east, south, north = extent(shape)
    xs = np.asarray(xs, float)
    ys = np.asarray(ys, float)
    mask = (xs >= west) & (xs <= east) & (ys >= south) & (ys <= north)
    x1, y1, x2, y2 = edges(shape).T
    for index in np.flatnonzero(mask):
        ax = x1 - xs[index]
        ay = y1 - ys[index]
        bx = x2 - xs[index]
        by = y2 - ys[index]
        orientation = ax * by - bx * ay
        crossings = ((ax <= 0) != (bx <= 0)) & ((orientation < 0) == (ax < bx))
        mask[index] = (
            (orientation == 0) & (ax * bx + ay * by <= 0)
        ).any() or crossings.sum() % 2
    return mask


def _orientations(edge, other_edges):
    """Return the orientations of the other edges' endpoints relative to an edge, and vice versa."""
    x1, y1, x2, y2 = edge
    u1, v1, u2, v2 = other_edges.T
    return (
        (x2 - x1) * (v1 - y1) - (u1 - x1) * (y2 - y1),
        (x2 - x1) * (v2 - y1) - (u2 - x1) * (y2 - y1),
        (u2 - u1) * (y1 - v1) - (x1 - u1) * (v2 - v1),
        (u2 - u1) * (y2 - v1) - (x2 - u1) * (v2 - v1),
    )


def crossing_xs(left_edges, right_edges):
    """Return the x coordinates where two sets of edges cross, excluding endpoint contacts."""
    xs = []
    for edge in left_edges:
        a, b, c, d = _orientations(edge, right_edges)
        is_proper = (a * b < 0) & (c * d < 0)
        xs.extend(
            edge[0] + (edge[2] - edge[0]) * c[is_proper] / (c[is_proper] - d[is_proper])
        )
    return xs


def self_intersects(shape):
    return bool(crossing_xs(edges(shape), edges(shape)))


def intersects(left, right):
    """Return whether two shapes share at least one point."""
    for inner, outer in ((left, right), (right, left)):
        if covers(outer, *zip(*positions(inner))).any():
            return True
    return bool(crossing_xs(*sorted((edges(left), edges(right)), key=len)))


def intersecting_bbox_pairs(left, right):
    """Yield the key pairs from two dictionaries of shapes whose bounding boxes intersect."""
    right_keys = list(right)
    bboxes = np.array([extent(s) for s in right.values()]).reshape(-1, 4)
    for left_key, shape in left.items():
        west, east, south, north = extent(shape)
        disjoint = (bboxes[:, 0] > east) | (bboxes[:, 1] < west)
        disjoint |= (bboxes[:, 2] > north) | (bboxes[:, 3] < south)
        yield from (
            (left_key, right_keys[index]) for index in np.flatnonzero(~disjoint)
        )


def measure(edge_lists, combine=ANY):
    """Return the planar area, spherical area in km2 and centroid of a union or intersection.

    Pass ``ANY`` for the union of the shapes or ``ALL`` for their intersection. The region is
    split into vertical strips, which are integrated by Gaussian quadrature.
    """
    segments = np.concatenate(edge_lists)
    shape_ids = np.repeat(
        np.arange(len(edge_lists)), [len(edge_list) for edge_list in edge_lists]
    )
    west, east = -np.inf, np.inf
    if combine is ALL:
        west = max(edge_list[:, 0].min() for edge_list in edge_lists)
        east = min(edge_list[:, 0].max() for edge_list in edge_lists)
    in_range = (segments[:, ::2].max(axis=1) >= west) & (
        segments[:, ::2].min(axis=1) <= east
    )
    segments = segments[in_range]
    shape_ids = shape_ids[in_range]
    min_xs = segments[:, ::2].min(axis=1)
    max_xs = segments[:, ::2].max(axis=1)
    nodes, weights = np.polynomial.legendre.leggauss(7)
    totals = np.zeros(4)
    for start, stop in pairwise(
        np.unique(
            np.clip([*min_xs, *max_xs, *crossing_xs(segments, segments)], west, east)
        )
    ):
        spanning = np.flatnonzero((min_xs <= start) & (max_xs >= stop))
        x1, y1, x2, y2 = segments[spanning].T[:, :, None]
        xs = (start + stop) / 2 + nodes * (stop - start) / 2
        ys = y1 + (y2 - y1) * (xs - x1) / (x2 - x1)
        order = np.argsort(ys[:, 3])
        crossings = np.cumsum(
            shape_ids[spanning][order, None] == np.arange(len(edge_lists)), axis=0
        )
        inside = np.flatnonzero(combine(crossings % 2, axis=1))
        lower = ys[order][inside]
        upper = ys[order][inside + 1]
        sin_lat_diff = np.sin(np.radians(upper)) - np.sin(np.radians(lower))
        integrands = [
            upper - lower,
            sin_lat_diff,
            (upper - lower) * xs,
            (upper**2 - lower**2) / 2,
        ]
        totals += [
            (integrand @ weights).sum() * (stop - start) / 2 for integrand in integrands
        ]
    area, spherical_area, x_moment, y_moment = totals.tolist()
    centroid = (x_moment / area, y_moment / area) if area else (None, None)
    return area, float(np.radians(spherical_area)) * (RADIUS_M / 1000) ** 2, *centroid


def shoelace(ring):
    """Return the signed area of a ring, positive if it is counterclockwise."""
    (x0, y0), pairs = ring[0], pairwise(ring)
    return (
        sum(
            (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
            for (x1, y1), (x2, y2) in pairs
        )
        / 2
    )


def distance_to_edges(segments, x, y, x_scale=1.0):
    """Return the planar distance from a point to the nearest edge, scaling x by ``x_scale``."""
    scale = np.array([x_scale, 1.0])
    start = (segments[:, :2] - (x, y)) * scale
    delta = (segments[:, 2:] - segments[:, :2]) * scale
    fraction = -(start * delta).sum(axis=1) / np.maximum(
        (delta * delta).sum(axis=1), 1e-300
    )
    return float(np.hypot(*(start + np.clip(fraction, 0, 1)[:, None] * delta).T).min())


def great_circle_distances(origin, targets):
    """Return the haversine distance in metres from a (lat, lon) origin to each target."""
    lat, lon = origin
    lats, lons = np.asarray(targets, float).reshape(-1, 2).T
    lon_term = (
        np.cos(np.radians(lat))
        * np.cos(np.radians(lats))
        * np.sin(np.radians(lons - lon) / 2) ** 2
    )
    haversine = np.sin(np.radians(lats - lat) / 2) ** 2 + lon_term
    return 2 * RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def buffer_rings(circles, steps=400):
    """Build a 20-vertex ring for each (lat, lon, radius_m) by integrating the geodesic equations."""
    lat, lon, radius_m = np.array(circles, float).reshape(-1, 3).T[:, :, None]
    flattening = 1 / 298.257223563
    e2 = flattening * (2 - flattening)

    def derivative(state):
        phi, _, azimuth = state
        w2 = 1 - e2 * np.sin(phi) ** 2
        dlon_ds = np.sin(azimuth) * np.sqrt(w2) / (6378137 * np.cos(phi))
        return np.array(
            [
                np.cos(azimuth) * w2**1.5 / (6378137 * (1 - e2)),
                dlon_ds,
                dlon_ds * np.sin(phi),
            ]
        )

    state, step = (
        np.radians(np.broadcast_arrays(lat, lon, np.arange(20) * 18.0)),
        radius_m / steps,
    )
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    lats, lons = np.degrees(state[0]), lon + np.degrees(state[1] - np.radians(lon))
    lons = np.where(lons > 180, lons - 360, np.where(lons < -180, lons + 360, lons))
    return [
        [*zip(xs, ys), (xs[0], ys[0])] for xs, ys in zip(lons.tolist(), lats.tolist())
    ]


def cut(ring):
    """Split a ring at the antimeridian into named parts; return no parts if it encloses a pole."""
    crossings = sum(abs(a[0] - b[0]) > 180 for a, b in pairwise(ring))
    if crossings == 0 or crossings % 2:
        return {} if crossings else {"whole": ring}
    parts = {"east": [], "west": []}
    for a, b in pairwise(ring):
        parts["east" if a[0] > 0 else "west"].append(a)
        if abs(a[0] - b[0]) > 180:
            (west_x, west_y), (east_x, east_y) = sorted((a, b))
            y = float(np.interp(180, (east_x, west_x + 360), (east_y, west_y)))
            parts["east"].append((180.0, y))
            parts["west"].append((-180.0, y))
    return {name: [*r, r[0]] for name, r in parts.items() if shoelace([*r, r[0]]) != 0}


def components(nodes, graph_edges):
    """Label each node with the smallest node in its connected component."""
    adjacency = {node: [] for node in nodes}
    for src, dst in graph_edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(adjacency[node])
    return labels


def dbscan(points, radius_m, min_points):
    """Return the DBSCAN role and cluster label of each (lat, lon). Points must be distinct."""
    coords = np.array(points)
    neighbours = {
        p: [
            points[i]
            for i in np.flatnonzero(great_circle_distances(p, coords) <= radius_m)
        ]
        for p in points
    }
    cores = {point for point in points if len(neighbours[point]) >= min_points}
    labels = components(
        cores, ((p, q) for p in cores for q in neighbours[p] if q in cores)
    )
    result = {}
    for point in points:
        label = min(
            (labels[other] for other in neighbours[point] if other in cores),
            default=None,
        )
        result[point] = (
            "core" if point in cores else "edge" if label else "noise"
        ), label
    return result
