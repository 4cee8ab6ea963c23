"""Tests for reprojection against worked examples in Snyder (1987) and EPSG Guidance Note 7-2."""

from polypin.functions.shapes import SHAPE_TYPE
from polypin.operators.reprojection import to_wgs84
from polypin.sources.shapefiles import coordinate_system
from polypin.workspace import checkpoint
from tests.support.compare import assert_same, rows
from tests.support.frames import frame
from tests.support.shapefile_bytes import WGS84


def make_geographic_crs(spheroid, datum_shift=""):
    return (
        f'GEOGCS["old",DATUM["Old",SPHEROID["old",{spheroid}]{datum_shift}],PRIMEM["Greenwich",0],'
        'UNIT["degree",0.0174532925199433]]'
    )


def make_projected_crs(base_crs, name, **parameters):
    parameters_wkt = "".join(
        f'PARAMETER["{key}",{value}],' for key, value in parameters.items()
    )
    return (
        f'PROJCS["map",{base_crs},PROJECTION["{name}"],{parameters_wkt}UNIT["metre",1]]'
    )


CLARKE_CRS = make_geographic_crs("6378206.4,294.9786982")
CONIC_PARAMS = {
    "standard_parallel_1": 33,
    "standard_parallel_2": 45,
    "latitude_of_origin": 23,
}
MIRRORED_CONIC_PARAMS = {name: -latitude for name, latitude in CONIC_PARAMS.items()}

# Each case: .prj text, source coordinates, and the expected (conversion quality, lon, lat).
EXAMPLES = [
    (
        make_projected_crs(CLARKE_CRS, "Mercator", central_meridian=-180),
        (11_688_673.7, 4_139_145.6),
        ("approximate", -75.0, 35.0),
    ),
    (
        make_projected_crs(
            CLARKE_CRS, "Transverse_Mercator", central_meridian=-75, scale_factor=0.9996
        ),
        (127_106.5, 4_484_124.4),
        ("approximate", -73.5, 40.5),
    ),
    (
        make_projected_crs(
            CLARKE_CRS, "Lambert_Conformal_Conic", central_meridian=-96, **CONIC_PARAMS
        ),
        (1_894_410.9, 1_564_649.5),
        ("approximate", -75.0, 35.0),
    ),
    (
        make_projected_crs(
            CLARKE_CRS,
            "Lambert_Conformal_Conic_2SP",
            central_meridian=-96,
            **MIRRORED_CONIC_PARAMS,
        ),
        (1_894_410.9, -1_564_649.5),
        ("approximate", -75.0, -35.0),
    ),
    (
        make_projected_crs(WGS84, "Mercator_Auxiliary_Sphere"),
        (-11_169_055.58, 2_800_000.0),
        ("exact", -100 - 20 / 60, 24 + 22 / 60 + 54.433 / 3600),
    ),
    (
        make_geographic_crs("6378135,298.26", ",TOWGS84[0,0,4.5,0,0,0.554,0.219]"),
        (4.0, 55.0),
        ("exact", 4 + 0.554 / 3600, 55 + 0.090 / 3600),
    ),
]


def test_reprojected_coordinates_match_published_examples(spark):
    unsupported_case = (make_projected_crs(WGS84, "Fancy"), (0.0, 0.0), None)
    input_rows = [
        (n, prj, [[[point] * 4]])
        for n, (prj, point, _) in enumerate([*EXAMPLES, unsupported_case])
    ]
    layer = frame(spark, f"id int, prj string, shape {SHAPE_TYPE}", input_rows)
    layer_with_crs = checkpoint(layer.withColumn("crs", coordinate_system()))
    reprojected = to_wgs84(
        layer_with_crs.selectExpr("id", "crs.conversion AS quality", "crs", "shape")
    )
    assert_same(
        rows(
            reprojected.selectExpr(
                "id", "quality", "shape[0][0][0].x", "shape[0][0][0].y"
            )
        ),
        [(n, *expected) for n, (*_, expected) in enumerate(EXAMPLES)],
        tolerance=2e-6,
    )
