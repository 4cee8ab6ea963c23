"""Tests for splitting, validating, repairing, measuring and simplifying polygons."""

from polypin.plans import outlines
from tests.support import geometry
from tests.support.compare import (
    EXTENT_COLUMNS,
    assert_columns,
    assert_result,
    assert_same,
    rows,
)
from tests.support.outlines import (
    assert_repaired,
    assert_simplified,
    douglas_peucker_count,
)


def test_split_multipolygons(run, model):
    assert_result(
        run(outlines.split_multipolygons),
        f"""area_id bigint, piece int, pieces int, designation string, iso3 string, holes int,
            vertices int, {EXTENT_COLUMNS}, wkt string""",
        [
            (
                *(
                    key,
                    piece,
                    len(area.shape),
                    area.designation,
                    area.iso3,
                    len(polygon) - 1,
                ),
                *(sum(map(len, polygon)), *geometry.extent([polygon]), [polygon]),
            )
            for key, area in model.areas.items()
            for piece, polygon in enumerate(area.shape, start=1)
        ],
    )


def test_validate_polygons(spark, run, model, tmp_path):
    def get_expected_status(area):
        return geometry.status(area.wkt) or (
            "ok" if area.area_id in model.sound_areas else "self_crossing"
        )

    assert_result(
        run(outlines.validate_polygons, str(tmp_path)),
        "area_id bigint, status string",
        [
            (area.area_id, get_expected_status(area))
            for area in model.table("protected_areas")
        ],
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/outcome=accepted").select(
        "area_id", "wkt"
    )
    assert_same(
        rows(accepted_df), [(key, area.wkt) for key, area in model.sound_areas.items()]
    )


def test_repair_polygons(spark, run, model, tmp_path):
    expected, closed_shapes = [], {}
    for area in model.table("protected_areas"):
        shape = geometry.parse_wkt(area.wkt)
        if shape and all(
            geometry.is_valid_coordinate(y, x) for x, y in geometry.positions(shape)
        ):
            closed_shapes[area.area_id] = [
                [[*ring, ring[0]] for ring in geometry.rings(shape)]
            ]
            area_deg2 = geometry.measure([geometry.edges(closed_shapes[area.area_id])])[
                0
            ]
            if area_deg2 > 0:
                open_ring_count = sum(
                    ring[0] != ring[-1] for ring in geometry.rings(shape)
                )
                expected.append((area.area_id, open_ring_count, area_deg2))

    result = run(outlines.repair_polygons, str(tmp_path))
    assert_columns(
        result, "area_id bigint, rings_closed int, area_deg2 double, wkt string"
    )
    actual = rows(result)
    assert_same([row[:3] for row in actual], expected, relative=1e-8)
    for key, *_, wkt in actual:
        assert_repaired(geometry.parse_wkt(wkt), closed_shapes[key])
    unrepaired_df = spark.read.parquet(f"{tmp_path}/unrepaired")
    assert unrepaired_df.count() + len(actual) == len(model.table("protected_areas"))


def test_measure_polygons(run, model):
    shapes = [
        ("admin_areas", area.admin_id, area.shape)
        for area in model.table("admin_areas")
    ]
    shapes += [
        ("protected_areas", key, area.shape) for key, area in model.sound_areas.items()
    ]
    expected = []
    for origin, key, shape in shapes:
        edges = geometry.edges(shape)
        _, area_km2, *centroid = geometry.measure([edges])
        perimeter_km = (
            geometry.great_circle_distances(edges[:, 1::-1].T, edges[:, :1:-1]).sum()
            / 1000
        )
        expected.append((origin, key, area_km2, perimeter_km, *centroid))
    assert_result(
        run(outlines.measure_polygons),
        """origin string, id bigint, area_km2 double, perimeter_km double, centroid_lon double,
           centroid_lat double""",
        expected,
        tolerance=1e-10,
        relative=1e-8,
    )


def test_simplify_polygons(run, model):
    result = run(outlines.simplify_polygons)
    assert_columns(
        result,
        "area_id bigint, rings int, vertices_before int, vertices_after int, wkt string",
    )
    actual = rows(result)
    assert sorted(row[0] for row in actual) == sorted(model.areas)
    for key, ring_count, before, after, wkt in actual:
        original = model.areas[key].shape
        simplified = geometry.parse_wkt(wkt)
        assert ring_count == len(geometry.rings(original))
        assert (before, after) == (
            len(geometry.positions(original)),
            len(geometry.positions(simplified)),
        )
        assert_simplified(simplified, original, 0.001)
    all_rings = (
        ring for area in model.areas.values() for ring in geometry.rings(area.shape)
    )
    assert sum(row[3] for row in actual) <= 1.05 * sum(
        max(4, douglas_peucker_count(r, 0.001)) for r in all_rings
    )
