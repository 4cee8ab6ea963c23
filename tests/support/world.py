"""A small synthetic test database of edge cases. All names and malformed data are fictitious."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from polypin.sources.tables import SCHEMAS
from tests.support.geometry import box, parse_wkt, positions, wkt
from tests.support.shapefile_bytes import WGS84, pack_shapefile

NAN, INF = math.nan, math.inf
HOT_POINT = (15.0, 5.0)
EDGE_CASE_TEXTS = [
    "a\tb",
    "two\nlines",
    "cr\r\nlf",
    '"quoted',
    "back\\slash\\n",
    "\\N",
    " pad ",
    "",
    None,
    "Łąka 森",
]
PLOT_FIELDS = [
    ("ID", "N", 18, 0),
    ("iso2", "C", 2, 0),
    ("iso3", "C", 3, 0),
    ("source", "C", 20, 0),
]
REGIONAL_BOXES = {7: (3.9, 13.9, 6.1, 16.1), 8: (177.2, -15.3, 183.4, -8.1)}
START = datetime(2024, 3, 1, tzinfo=UTC)

# Two synthetic dataset keys with the same 32-bit hash.
COLLIDING_KEYS = ("dataset-84957296", "dataset-04417675")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder, **tables):
    """Write each table's rows (tuples or dicts) to Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            (c, _ARROW_TYPES[dtype]) for c, dtype in map(str.split, columns.split(","))
        )
        rows = [
            r if isinstance(r, dict) else dict(zip(schema.names, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def write_test_database(folder):
    rng = random.Random(7)
    areas = _make_protected_areas(rng)
    institutions = _institutions(rng)
    points = _make_coordinates(rng, areas, institutions)
    records = [_make_occurrence(rng, points, 3 * n + 1) for n in range(4000)]
    for record, point in zip(records, points):
        record["decimallatitude"], record["decimallongitude"] = point
    return write_tables(
        folder,
        occurrences=records,
        occurrence_updates=_make_updates(rng, points, records),
        protected_areas=areas,
        admin_areas=_make_admin_areas(rng),
        shapefiles=_make_shapefiles(),
        regional_shapefiles=_make_regional_shapefiles(),
        atlas_records=_make_atlas_records(random.Random(8)),
        institutions=institutions,
        gazetteer_responses=_make_responses(),
        hex_vertices=[
            *_make_hex_grid(4, 40, 0),
            *_make_hex_grid(5, 10, 2.5),
            *_make_hex_grid(6, 8, 1),
        ],
        **_make_country_tables(),
    )


def make_star_ring(rng, x, y, radius, num_vertices):
    """Return a closed, star-shaped ring with no self-intersections."""
    polar = [
        (radius * rng.uniform(0.6, 1), math.tau * k / num_vertices)
        for k in range(num_vertices)
    ]
    ring = [
        (round(x + r * math.cos(a), 6), round(y + r * math.sin(a), 6)) for r, a in polar
    ]
    return [*ring, ring[0]]


def make_random_ring(rng, num_vertices):
    """Return a closed ring of whole-degree vertices that may cross, touch or overlap itself."""
    ring = [
        (float(rng.randint(-4, 4)), float(rng.randint(-4, 4)))
        for _ in range(num_vertices)
    ]
    return [*ring, ring[0]]


def _make_admin_areas(rng):
    trapezoid = [(0, 0), (20, 0), (10, 20), (0, 20), (0, 0)]
    hole = box(2, 2, 8, 8)
    adjacent_ring = [(20, 0), (10, 20), (30, 20), (30, 0), (20, 0)]
    antimeridian_parts = [box(170, -20, 180, -5)], [box(-180, -20, -172, -10)]
    south = [(0, 0), (20, 0), (15, 10), (0, 10), (0, 0)]
    north = [(0, 10), (15, 10), (10, 20), (0, 20), (0, 10)]
    return [
        (
            1,
            "country",
            "Aland",
            "AA",
            "AAA",
            wkt([trapezoid, hole], [box(-4, -4, -3, -3)]),
        ),
        (2, "country", "Beland", "BB", "BBB", wkt([adjacent_ring])),
        (3, "country", "Celand", "CC", "CCC", wkt(*antimeridian_parts)),
        (4, "country", "Enclave", "EE", "ABA", wkt([box(2, 2, 4, 4)])),
        (5, "country", None, "JJ", "JJJ", wkt([make_star_ring(rng, -12, 10, 8, 600)])),
        (6, "country", "Over the line", "OO", "OOO", wkt([box(-179.8, -8, -175, -2)])),
        (7, "country", "Polar", "PP", "PPP", wkt([box(-30, 88, 30, 89.9)])),
        (
            11,
            "county",
            "Orvessa",
            "AA",
            "AAA",
            wkt([south, hole], [box(-4, -4, -3, -3)]),
        ),
        (12, "county", "orvessa", "AA", "AAA", wkt([north])),
        (13, "county", "Orvessa", "BB", "BBB", wkt([adjacent_ring])),
        (14, "county", None, "CC", "CCC", wkt(*antimeridian_parts)),
        (15, "county", "Unvisited", "UU", "UUU", wkt([box(100, 60, 101, 61)])),
    ]


def _make_protected_areas(rng):
    geometries = [
        *[wkt([box(4, 14, 6, 16)])] * 4,
        wkt([box(4, 14, 6, 16)[::-1]]),
        wkt([box(6, 16, 7, 17)]),
        wkt([box(10, 2, 16, 8), box(11, 3, 15, 7)]),
        wkt([box(12, 4, 13, 5)]),
        wkt([box(20, 10, 28, 11)]),
        wkt([box(23, 8, 24, 13)]),
        wkt([box(178, -12, 180, -10)], [box(-180, -12, -179, -10)]),
        wkt([box(-180, -16, -179, -15)]),
        wkt([box(179, -16, 180, -15)]),
        wkt([box(20, 14, 26, 20)], [box(22, 16, 24, 18)]),
        wkt([make_star_ring(rng, -12, 10, 3, 900)]),
        wkt([box(5, 15, 5.0001, 15.0001)]),
        "polygon((0 0,2 2,2 0,0 2,0 0))",
        "POLYGON ((0 4, 1 5, 2 6, 2 4, 1 5, 0 6, 0 4))",
        " MultiPolygon\t( ( (-3 -3 ,\n-1 -3, -1e0 -1., -1 -1, -3 -.1E1, -3 -3 ) ) ) ",
        "POLYGON ((26 2, 29 2, 29 5, 26 5, 26 2), (28 4, 30 4, 30 6, 28 6, 28 4))",
        "POLYGON ((8 18, 9 19, 10 20, 8 18))",
        "POLYGON ((9 9, 9 9, 9 9, 9 9))",
        "POLYGON ((0 10, 2 10, 2 12, 0 12))",
        "POLYGON ((0 10, 2 10, 2 12))",
        "POLYGON ((0 10, 2 10, 0 10))",
        "POLYGON ((1 1))",
        "POLYGON ((179 0, 181 0, 181 1, 179 0))",
        "POLYGON ((0 0 1, 1 0 1, 1 1 1, 0 0 1))",
        "POLYGON ((0 0, 1 0, 1 1, 0",
        "POINT (5 15)",
        "POLYGON EMPTY",
        " ",
        None,
        *(
            wkt([make_star_ring(rng, rng.uniform(-20, 0), rng.uniform(0, 20), 1.5, 9)])
            for _ in range(25)
        ),
    ]
    dates = [
        None,
        date(2001, 5, 5),
        date(2015, 1, 1),
        date(2019, 9, 9),
        date(2024, 1, 1),
    ]
    return [
        (
            1000 - 7 * n,
            [*EDGE_CASE_TEXTS, "é" * 200][n % 11],
            rng.choice(["Park", "Reserve", None]),
            rng.choice(["AAA", "AAA", "BBB", "aaa", " B ", "", "../x", None]),
            rng.choice(dates),
            rng.choice([None, None, None, *dates]),
            geometry,
        )
        for n, geometry in enumerate(geometries)
    ]


def _institutions(rng):
    points = [(10.0, 25.0)] * 5 + [
        (-12.0, 179.995),
        (-12.0, -179.99),
        (-7.0, 180.0),
        (89.5, 10.0),
    ]
    points += [(3.0, 22 + 0.03 * step) for step in range(12)]
    points += [
        (round(rng.gauss(12, 0.03), 5), round(rng.gauss(-12, 0.03), 5))
        for _ in range(30)
    ]
    points += [(None, 1.0), (1.0, None), (NAN, 1.0), (95.0, 1.0), (1.0, 200.0)]
    rng.shuffle(points)
    institution_types = ["Zoo", "Herbarium", None]
    countries = ["AAA", "BBB", None]
    return [
        (
            500 - 3 * n,
            "Made-up Museum",
            rng.choice(institution_types),
            rng.choice(countries),
            EDGE_CASE_TEXTS[n % 10],
            lon,
            lat,
        )
        for n, (lat, lon) in enumerate(points)
    ]


def _make_coordinates(rng, areas, institutions):
    """Return (lat, lon) pairs: a grid hitting edges and vertices, site clusters and bad values."""
    points = [
        (None, None),
        (None, 3.0),
        (NAN, 1.0),
        (1.0, NAN),
        (INF, 0.0),
        (5e5, 4e6),
        (91.0, 0.0),
    ]
    points += [
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, -0.0),
        (-15.0, 185.0),
        (1.0, 10000.0),
        (175.0, -15.0),
    ]
    points += [
        (90.0, 0.0),
        (-90.0, 7.0),
        (89.99, 170.0),
        (-11.0, 180.0),
        (-11.0, -180.0),
        (-4.0, 179.9),
    ]
    points += [(rng.randint(-10, 44) / 2, rng.randint(-44, 64) / 2) for _ in range(900)]
    points += [(rng.randint(-44, 0) / 2, rng.randint(336, 384) / 2) for _ in range(150)]
    points[-150:] = [
        (lat, lon - 360 if lon > 180 else lon) for lat, lon in points[-150:]
    ]
    points += [
        (-rng.uniform(0, 0.6), rng.choice([20.0, rng.uniform(0, 30)]))
        for _ in range(30)
    ]
    points += [
        (y, x)
        for area in areas
        if parse_wkt(area[-1])
        for x, y in positions(parse_wkt(area[-1]))[:3]
    ]
    sites = [HOT_POINT, (-12.0, 179.999), (10.0, 25.0), (12.0, -12.0)]
    for lat, lon in sites * 60:
        lon = round(rng.gauss(lon, 0.012), 5)
        points.append(
            (round(rng.gauss(lat, 0.012), 5), lon - 360 if lon > 180 else lon)
        )
    return points + [(row[-1], row[-2]) for row in institutions]


def _make_occurrence(rng, points, occurrence_id):
    lat, lon = HOT_POINT if rng.random() < 0.5 else rng.choice(points)
    region = 0 if lon is None or not abs(lon) <= 180 else int(lon // 15)
    species_key = rng.choice(
        [None, 1, *range(100 * region + 5000, 100 * region + 5012)]
    )
    return {
        "occurrence_id": occurrence_id,
        "datasetkey": rng.choice(
            ["big", "big", "Big", "small", "big" if lat else "unplaced"]
        ),
        "specieskey": species_key,
        "genuskey": rng.choice([None, (species_key or 0) // 4]),
        "basisofrecord": rng.choice(["HUMAN_OBSERVATION", "LIVING_SPECIMEN", None]),
        "countrycode": rng.choice(
            ["AA", "AA", "aa", " BB ", "CC", "JJ", "ZZ", "", " ", None]
        ),
        "locality": rng.choice(EDGE_CASE_TEXTS),
        "decimallatitude": lat,
        "decimallongitude": lon,
        "coordinateuncertaintyinmeters": rng.choice(
            [None, NAN, INF, 0, -1, 1, 30, 9e3, 6e4, 5e5, 3e7]
        ),
        "eventdate": rng.choice(
            [
                None,
                date(1990, 1, 1),
                date(2015, 1, 1),
                date(2020, 6, 1),
                date(2024, 1, 1),
            ]
        ),
        "georeference_ok": rng.choice(
            [None, ((lat, lon) != HOT_POINT) == (rng.random() < 0.95)]
        ),
        "lastinterpreted": START + timedelta(hours=12 * rng.randint(0, 20)),
    }


def _make_updates(rng, points, records):
    existing_ids = [record["occurrence_id"] for record in records[:1400:7]]
    messages = []
    for update_id in rng.sample(range(-50, 2000), 600):
        message = _make_occurrence(
            rng, points, rng.choice([*existing_ids, *range(-30, 0), *[4] * 60])
        )
        if rng.random() < 0.3:
            message["decimallatitude"] = rng.randint(0, 80) / 4
            message["decimallongitude"] = rng.choice([-0.0, 5.25, 23.25])
        if message["datasetkey"] == "small" and rng.random() < 0.4:
            message["decimallatitude"] = 1.25
        delay = timedelta(hours=rng.choice([0, 1, 24, 24.001, 300]))
        metadata = {"update_id": update_id, "is_deleted": rng.random() < 0.2}
        messages.append(
            {**message, **metadata, "published_at": message["lastinterpreted"] + delay}
        )
    return messages + rng.sample(messages, 80)


def _make_hex_grid(resolution, width, lon_offset):
    """Return vertex rows for a global band of planar hexagons, an isolated and a polar cell."""
    vertex_offsets = [(0, 2), (-2, 1), (-2, -1), (0, -2), (2, -1), (2, 1), (0, 2)]
    centres = [
        (lon_offset + width * (column + row % 2 / 2), 0.75 * width * row)
        for row in range(-int(40 / width), int(40 / width) + 1)
        for column in range(360 // width)
    ]
    cells = [
        [
            (x, y),
            *((x + dx * width / 4, y + dy * width / 4) for dx, dy in vertex_offsets),
        ]
        for x, y in centres
    ]
    cells.append([(100.5, 60.5), *box(100, 60, 101, 61)])
    cells.append([(0, 90), (10, 80), (130, 80), (250, 80), (10, 80)])
    return [
        (cell_id, resolution, order, x - 360 if x > 180 else x, y, int(order == 0))
        for cell_id, cell in enumerate(cells, start=1)
        for order, (x, y) in reversed(list(enumerate(cell)))
    ]


def _make_shapefiles():
    def make_shell(*bounds):
        return box(*bounds)[::-1]

    plots = [
        ([make_shell(4, 14, 6, 16)], (1, "AA", "AAA", "a\tb\nc"), False),
        ([make_shell(4, 14, 6, 16)], (1, "AA", "AAA", "a\tb\nc"), False),
        ([make_shell(6, 14, 8, 16)], (2, "", "AAA", " Łąka "), False),
        ([make_shell(0, 0, 30, 20)], (3, "AA", "AAA", "withdrawn"), True),
        ([], (4, "AA", "AAA", "no shape"), False),
        ([make_shell(10, 2, 16, 8), box(11, 3, 15, 7)], ("", "BB", "", '"x'), False),
    ]
    nested_rings = [
        box(22, 12, 23, 13),
        make_shell(20, 10, 28, 18),
        box(21, 11, 27, 17),
        make_shell(21.5, 11.5, 25, 15),
    ]
    habitat_fields = [
        ("siteCode", "C", 6, 0),
        ("AREA KM2", "N", 8, 2),
        ("area_km2", "N", 4, 0),
        ("_Mapped-", "D", 8, 0),
    ]
    habitats = [(nested_rings, ("H-1", "12.50", 12, "20240229"), False)]
    valid = {**pack_shapefile(PLOT_FIELDS, plots), "prj": WGS84}
    projected_crs = (
        f'PROJCS["flat",{WGS84},PROJECTION["Equirectangular"],UNIT["metre",1]]'
    )
    files = {
        "survey_plots/good": valid,
        "survey_plots/_odd name: 100%+.v2": {
            **valid,
            **pack_shapefile(
                PLOT_FIELDS[:2], [([make_shell(178, -12, 180, -10)], (9, "CC"), False)]
            ),
        },
        "survey_plots/empty": {**valid, **pack_shapefile(PLOT_FIELDS, [])},
        "survey_plots/no_index": {**valid, "shx": None},
        "survey_plots/no_prj": {**valid, "prj": None},
        "survey_plots/cut_short": {**valid, "shp": valid["shp"][:-8]},
        "survey_plots/stub": {**valid, "shx": b"\0\0"},
        "survey_plots/hollow": {**valid, "dbf": b""},
        "survey_plots/short_table": {**valid, "dbf": valid["dbf"][:-9]},
        "survey_plots/uneven": {
            **valid,
            "dbf": pack_shapefile(PLOT_FIELDS, plots[:2])["dbf"],
        },
        "survey_plots/lines": {
            **valid,
            **pack_shapefile(PLOT_FIELDS, plots, shape_type=3),
        },
        "survey_plots/projected": {
            **pack_shapefile(
                PLOT_FIELDS, [([make_shell(0, 0, 2e5, 1e5)], plots[0][1], False)]
            ),
            "prj": projected_crs,
        },
        "survey_plots/old_datum": {**valid, "prj": WGS84.replace("WGS_1984", "Old")},
        "survey_plots/unknown_projection": {
            **valid,
            "prj": projected_crs.replace("Equirectangular", "Fancy"),
        },
        "habitats/nested": {**valid, **pack_shapefile(habitat_fields, habitats)},
    }
    return [
        {"file_stem": stem, "layer": stem.split("/")[0], **parts}
        for stem, parts in files.items()
    ]


def _make_regional_shapefiles():
    """Return a shapefile of ``REGIONAL_BOXES`` along with several invalid variants.

    The valid file uses Web Mercator in feet, with a central meridian of 170 degrees east.
    """

    def project(lon, lat):
        radius_ft = 6378137 / 0.3048
        return radius_ft * math.radians(lon - 170), radius_ft * math.asinh(
            math.tan(math.radians(lat))
        )

    records = [
        (
            [[project(*vertex) for vertex in box(*bounds)[::-1]]],
            (key, "CC", "", " pad "),
            False,
        )
        for key, bounds in REGIONAL_BOXES.items()
    ]
    prj = f"""PROJCS["a [b]", {WGS84}, PROJECTION["Mercator_Auxiliary_Sphere"],
        PARAMETER["Central_Meridian", 170], UNIT["foot", 0.3048], AXIS["x", EAST]]"""
    valid = {**pack_shapefile(PLOT_FIELDS, records), "prj": prj}
    files = {
        "good": valid,
        "prj_cut_short": {**valid, "prj": prj[: prj.rindex("UNIT")]},
        "local": {
            **valid,
            "prj": 'LOCAL_CS["site",LOCAL_DATUM["post",0],UNIT["metre",1]]',
        },
        "old_datum": {**valid, "prj": prj.replace("WGS_1984", "Old")},
        "no_prj": {**valid, "prj": None},
        "shp_cut_short": {**valid, "shp": valid["shp"][:-8]},
    }
    return [
        {"file_stem": f"maps/{name}", "layer": "maps", **parts}
        for name, parts in files.items()
    ]


def _make_atlas_records(rng):
    datasets = {
        "raster": [
            (rng.randint(0, 9) / 6, 179 + rng.randint(0, 6) / 6) for _ in range(150)
        ],
        "small": [
            (40 + row / 2, 60 + column / 2) for row in range(5) for column in range(5)
        ],
        "free": [(rng.gauss(0, 0.3), rng.gauss(0, 0.3)) for _ in range(300)],
        "far apart": [(-90.0, -180.0), (90.0, 180.0)],
        "one station": [(0.0, 0.0), (-0.0, 0.0)],
        "nowhere": [(None, None), (NAN, 1.0), (95.0, 1.0)],
    }
    records = [(name, *point) for name, points in datasets.items() for point in points]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _make_responses():
    def feature(name, coordinates, radius=301):
        properties = {"parsePattern": name, "uncertaintyRadiusMeters": radius}
        return {"geometry": {"coordinates": coordinates}, "properties": properties}

    def make_body(*features):
        return json.dumps({"resultSet": {"features": features}})

    centroid = feature("Aland", [5, 15])
    bodies = [
        make_body(
            centroid,
            centroid,
            feature("Aland", ["5.0", "15.00"], "301"),
            feature("Åland", [5.0, 15.0]),
        ),
        make_body(feature("Aland", [5.004, 15.003]), feature("Aland", [7, 7], 3036)),
        make_body(
            feature("Celand", [179.999, -12]),
            feature("Shared", [25, 10]),
            feature("aland", [1, 1]),
        ),
        make_body(
            feature("Beland", None),
            feature("Beland", [22]),
            feature("Beland", ["n/a", "1e-3"]),
        ),
        make_body(
            feature("Beland", ["22,5", "NaN"]),
            feature(None, [1, 2]),
            feature("Beland", [3, 4], None),
        ),
        make_body(
            feature("Beland", [3, 4], "Unavailable"),
            feature("Beland", "22 5"),
            None,
            7,
            {},
        ),
        make_body(
            feature("Tiny", [3, 3]),
            feature("B & B", [24, 4]),
            feature("Polar", [0, 89.5]),
        ),
        make_body(),
        '{"resultSet": {"features": "none"}}',
        " {} ",
        make_body(feature("Beland", [21, 3]))[:-3],
        make_body(feature("Beland", [21, 4])) + " trailing",
        make_body(feature("Beland", [21, 5])) + ', "y": 1',
        make_body(feature("Beland", [21, 6])) + ", {}",
        make_body(feature("Beland", [21, 7])) + "]",
        make_body(feature("Beland", [21, 8])).replace('"', "'"),
        make_body(feature("Beland", [3, 5], 9)).replace(
            '{"', '{"unused": 1, "unused": [2], "'
        ),
        f"[{make_body(centroid)}]",
        "<html>busy</html>",
        "null",
        "",
        None,
    ]
    return [
        (n, ["Aland", "Shared", "Nowhere"][n % 3], body)
        for n, body in enumerate(bodies)
    ]


def _make_country_tables():
    area_indicator = "AG.LND.TOTL.K2"
    return {
        "codelist": [
            *[("AA", "AAA", "Aland", "Åland", "Aland", None, "ALAND")] * 2,
            ("BB", "BBB", "Beland", "B & B", "Shared", None, None),
            ("CC", "CCC", "Celand", "Shared", None, None, None),
            ("EE", "ABA", "Tiny", None, None, None, None),
            ("PP", "PPP", "Polar", None, None, None, None),
            (None, "OLD", "Former", None, None, None, None),
        ],
        "countryref": [
            *[("AAA", "AA", "Aland", "country", 5.0, 15.0)] * 2,
            ("BBB", "BB", "Beland", "country", 5.01, 15.0),
            ("BBB", "BB", None, "Country", 25.0, 10.0),
            ("CCC", "CC", "Celand", "country", -179.995, -12.0),
            ("CCC", "CC", "Celand", "country", NAN, -12.0),
            ("CCC", "CC", "Celand", "country", 190.0, -12.0),
            ("JJJ", "JJ", "At odds", "country", -12.0, 10.0),
            ("NNN", "NN", "Unmapped", "country", -40.0, -0.0),
            ("OOO", "OO", "Untitled", "country", -177.0, -5.0),
            ("AAA", "AA", "Province", "province", 0.0, 0.0),
            ("AAA", None, "Province", "province", -0.0, 0.0),
            ("AAA", "AA", "Province", "province", None, 3.0),
        ],
        "country_list": [
            *((code * 2, code * 3, f"{code}-land") for code in "ABCNP"),
            ("EE", "ABA", "Enclave"),
            ("JJ", "JXJ", "At odds"),
            ("OO", "OOO", None),
        ],
        "land_area": [
            ("AA", area_indicator, 2018, 9000.0),
            ("AA", area_indicator, 2019, 10000.0),
            ("BB", area_indicator, 2018, 50000.0),
            ("BB", area_indicator, 2019, NAN),
            ("CC", area_indicator, 2018, 70000.0),
            ("CC", area_indicator, 2019, None),
            ("EE", area_indicator, 2018, 20000.0),
            ("EE", area_indicator, 2019, 9999.0),
            ("NN", area_indicator, 2017, 99999.0),
            ("NN", "OTHER", 2019, 99999.0),
            ("PP", area_indicator, 2019, 99999.0),
            ("XX", area_indicator, 2019, 99999.0),
        ],
    }
