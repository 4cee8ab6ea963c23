"""Test species ranges against monotone chain convex hulls and numerically integrated areas."""

import math

import numpy as np
import pytest

from polypin.functions.sphere import KM2_PER_SQUARE_DEGREE
from polypin.plans import quality, ranges
from tests.support import geometry
from tests.support.compare import assert_result, grouped, rows

ALSO_ON = ["sf0.001", "handmade-as-if-huge"]


def chain(points):
    """Return the half of the convex hull to the right of the path through the sorted points."""
    hull = []
    for point in points:
        while len(hull) > 1 and geometry.shoelace([*hull[-2:], point, hull[-2]]) <= 0:
            hull.pop()
        hull.append(point)
    return hull


def areas(points):
    """Return the planar area and midpoint-rule spherical area of the hull of (x, y) points."""
    sorted_by_y = sorted(points, key=lambda point: point[::-1])
    east = chain(sorted_by_y)
    west = chain(sorted_by_y[::-1])
    edges = np.linspace(sorted_by_y[0][1], sorted_by_y[-1][1], 20_001)
    mid_lats = (edges[1:] + edges[:-1]) / 2
    right, left = (
        np.interp(mid_lats, *np.array(side).T[::-1]) for side in (east, west[::-1])
    )
    spherical_area = (
        (right - left) * np.cos(np.radians(mid_lats)) * np.diff(edges)
    ).sum()
    return float(geometry.shoelace(east + west)), float(
        spherical_area * KM2_PER_SQUARE_DEGREE
    )


def test_build_species_range_layer(run, model):
    status_by_id = dict(rows(run(quality.clean_occurrences)))
    valid_records = [
        r for r in model.records if status_by_id[r.occurrence_id] == "kept"
    ]
    expected = []
    for key, records in grouped(
        valid_records, lambda record: record.specieskey
    ).items():
        lats, lons = np.array(list({record.point for record in records})).T
        wrapped = bool(np.ptp(lons) - np.ptp(lons % 360) > 1e-7)
        area_deg2, area_km2 = areas(list(zip(lons % 360 if wrapped else lons, lats)))
        if key is not None and area_deg2 > 1e-6:
            expected.append(
                (key, len(records), len(lats), wrapped, area_deg2, area_km2)
            )
    result = run(ranges.build_species_range_layer)
    assert_result(
        result.drop("wkt"),
        """specieskey bigint, records bigint, points bigint, wrapped boolean, area_deg2 double,
           area_km2 double""",
        expected,
        relative=1e-4,
    )
    for area_deg2, wkt in rows(result.select("area_deg2", "wkt")):
        assert not geometry.status(wkt)
        wkt_area = math.fsum(
            map(geometry.shoelace, geometry.rings(geometry.parse_wkt(wkt)))
        )
        assert wkt_area == pytest.approx(area_deg2)
