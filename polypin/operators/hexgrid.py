"""Build a global grid of equal-area hexagons and twelve pentagons, and compute cell adjacency.

Resolution r has 10 * 3 ** r + 2 cells. They are laid out on the twenty faces of an icosahedron and
mapped to the sphere by Snyder's equal-area projection (1992). A pentagon has five sixths of a
hexagon's area. The projection curves some edges slightly, so polygons built from the corners alone
have an area error: a few percent for hexagons and up to a sixth for pentagons.
"""

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, expr, lit

from polypin import settings
from polypin.functions.sphere import AXES, EARTH_RADIUS_KM
from polypin.operators.cubes import sum_over_axes
from polypin.operators.numbering import number_rows

# Cosine of the angle between adjacent vertices of an icosahedron.
_EDGE_COSINE = 1 / math.sqrt(5)
# The arc from a face centre to an edge midpoint, and the area of a sixth of a face.
_APOTHEM = math.acos(math.cos(math.pi / 5) / math.sin(math.pi / 3))
_SIXTH_OF_FACE = 4 * math.pi / 120

# An icosahedron with one vertex on each pole, as (lat, lon).
UPRIGHT_ICOSAHEDRON = [
    (90.0, 0.0),
    *(((-1) ** k * math.degrees(math.atan(0.5)), 36.0 * k - 162) for k in range(10)),
    (-90.0, 0.0),
]

# The angle around the centre from the first corner to the corner c.
_TRIPLE_PRODUCT = """centre.x * (corners[0].y * c.z - corners[0].z * c.y)
    + centre.y * (corners[0].z * c.x - corners[0].x * c.z)
    + centre.z * (corners[0].x * c.y - corners[0].y * c.x)"""
_ANGLE = f"atan2({_TRIPLE_PRODUCT}, {sum_over_axes('(corners[0].{0} - centre.{0}) * (c.{0} - centre.{0})')})"
_VERTEX_LIST = f"""concat(
    array(centre),
    sort_array(transform(corners, c -> struct(pmod({_ANGLE}, 2 * pi()) AS angle, c AS at))).at,
    array(corners[0]))"""


def cell_spacing_km(resolution: int) -> float:
    """Return the mean distance between the centres of neighbouring hexagons."""
    area = 4 * math.pi * EARTH_RADIUS_KM**2 / (10 * 3**resolution)
    return math.sqrt(2 * area / math.sqrt(3))


def cell_spacing_degrees(resolution: int) -> float:
    """Return ``cell_spacing_km`` in degrees of latitude."""
    return math.degrees(cell_spacing_km(resolution) / EARTH_RADIUS_KM)


def resolution_for(spacing_km: float) -> int:
    """Return the coarsest resolution whose cells are at most ``spacing_km`` apart."""
    if not spacing_km > 0:
        raise ValueError("The cell spacing must be positive.")
    return next(r for r in itertools.count() if cell_spacing_km(r) <= spacing_km)


def resolution_nearest(spacing_km: float) -> int:
    """Return the resolution whose spacing is closest to ``spacing_km`` on a log scale."""
    return resolution_for(spacing_km * 3**0.25)


def hex_grid(
    spark: SparkSession,
    resolution: int,
    pentagons: list[tuple[float, float]] = UPRIGHT_ICOSAHEDRON,
) -> DataFrame:
    """Generate the grid as vertex rows ``cell_id, res, ord, lon, lat, centroid``.

    ``pentagons`` gives the twelve pentagon centres as (lat, lon). Each cell has its centre at
    ``ord`` 0, followed by a closed anticlockwise ring. Centres and corners use integer barycentric
    coordinates, so neighbouring cells get exactly equal corners.
    """
    subdivisions = 3 ** (resolution // 2 + 1)
    cells = (
        _project_to_sphere(
            _lattice(spark, resolution, subdivisions, pentagons), subdivisions
        )
        .groupBy("cell")
        .agg(
            expr("min(at) FILTER (WHERE is_centre) AS centre"),
            expr("sort_array(collect_set(at) FILTER (WHERE NOT is_centre)) AS corners"),
        )
        .selectExpr("cell", f"{_VERTEX_LIST} AS rows")
    )
    return (
        number_rows(cells, ["cell"], "cell_id")
        .selectExpr("cell_id", "posexplode(rows) AS (ord, at)")
        .selectExpr(
            "cell_id",
            f"{resolution} AS res",
            "ord",
            "rint(degrees(atan2(at.y, at.x)) * 1e9) / 1e9 + 0D AS lon",
            "rint(degrees(atan2(at.z, hypot(at.x, at.y))) * 1e9) / 1e9 + 0D AS lat",
            "int(ord = 0) AS centroid",
        )
    )


def _lattice(
    spark: SparkSession,
    resolution: int,
    subdivisions: int,
    pentagons: list[tuple[float, float]],
) -> DataFrame:
    """Generate the centre and corners of each ``cell`` as barycentric weights ``w`` on a face.

    The weights i, j and k sum to ``subdivisions``. A cell is keyed by the non-zero weights of its
    centre, so all faces that share the cell produce the same key.
    """
    directions = [(1, -1, 0)] if resolution % 2 else [(2, -1, -1), (-2, 1, 1)]
    offsets = sorted(
        {p for direction in directions for p in itertools.permutations(direction)}
    )
    estimated_rows = 7 * 10 * 3**resolution
    num_partitions = max(
        settings.shuffle_partitions(spark), estimated_rows // settings.task_rows(spark)
    )

    def sorted_weights_sql(i: str, j: str, k: str) -> str:
        structs = [
            f"struct({w} AS weight, face[{n}] AS vertex)"
            for n, w in enumerate((i, j, k))
        ]
        return f"sort_array(array({', '.join(structs)}), false)"

    return (
        spark.range(0, 20 * (subdivisions + 1), numPartitions=num_partitions)
        .selectExpr(f"{_faces_sql(pentagons)}[id % 20] AS face", "id DIV 20 AS i")
        .where(f"i % 3 <= {subdivisions} - i" if resolution % 2 else "i % 3 = 0")
        .selectExpr("*", f"explode(sequence(i % 3, {subdivisions} - i, 3)) AS j")
        .selectExpr("*", f"{subdivisions} - i - j AS k")
        .selectExpr(
            "*",
            f"filter({sorted_weights_sql('i', 'j', 'k')}, w -> w.weight > 0) AS centre",
        )
        .selectExpr("*", "concat(centre.vertex.id, centre.weight) AS cell")
        .withColumn("offset", explode(lit([[0, 0, 0], *map(list, offsets)])))
        .selectExpr(
            "cell",
            "offset = array(0, 0, 0) AS is_centre",
            f"{sorted_weights_sql('i + offset[0]', 'j + offset[1]', 'k + offset[2]')} AS w",
        )
        # A corner outside the face is generated by the adjacent face that shares the cell centre.
        .where("w[2].weight >= 0")
    )


def _faces_sql(pentagons: list[tuple[float, float]]) -> str:
    lat, lon = np.radians(pentagons).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    adjacent = np.abs(vectors @ vectors.T - _EDGE_COSINE) < 1e-4
    faces = [
        (a, b, c)
        for a, b, c in itertools.combinations(range(len(vectors)), 3)
        if adjacent[a, b] and adjacent[b, c] and adjacent[a, c]
    ]
    if len(faces) != 20:
        raise ValueError(
            "The pentagons don't lie at the twelve vertices of an icosahedron."
        )
    vertex_sql = "struct({}L AS id, {}D AS x, {}D AS y, {}D AS z)".format
    face_arrays = [
        f"array({', '.join(vertex_sql(v, *vectors[v]) for v in face)})"
        for face in faces
    ]
    return f"array({', '.join(face_arrays)})"


def _vector_sql(component: str) -> str:
    return (
        f"struct({', '.join(f'{component.format(axis)} AS {axis}' for axis in AXES)})"
    )


def _unit_vector_sql(component: str) -> str:
    return _vector_sql(f"({component}) / sqrt({sum_over_axes(f'pow({component}, 2)')})")


def _project_to_sphere(lattice: DataFrame, subdivisions: int) -> DataFrame:
    """Project the barycentric weights ``w``, sorted in descending order, to the unit vector ``at``.

    A ray from the face centre through the point intersects the nearest edge. The projection
    preserves two area fractions: the part of the face cut off by the ray, and the part of the ray's
    infinitesimal sector cut off by the point.
    """
    area_fraction = "coalesce(try_divide(w[0].weight - w[1].weight, outwards), 0)"
    arc = f"2 * atan(tan({area_fraction} * {_SIXTH_OF_FACE / 2}D) / {math.tan(_APOTHEM / 2)}D)"
    slerp = "(sin(ray - part) * middle.{0} + sin(part) * rim.{0}) / sin(ray)"
    return (
        lattice.selectExpr("*", f"{subdivisions} - 3 * w[2].weight AS outwards")
        .selectExpr(
            "*",
            f"{arc} AS arc",
            f"{_unit_vector_sql('w[0].vertex.{0} + w[1].vertex.{0} + w[2].vertex.{0}')} AS middle",
            f"{_unit_vector_sql('w[0].vertex.{0} + w[1].vertex.{0}')} AS mid_edge",
            f"{_unit_vector_sql('w[0].vertex.{0} - w[1].vertex.{0}')} AS along",
        )
        .selectExpr(
            "*",
            f"{_vector_sql('cos(arc) * mid_edge.{0} + sin(arc) * along.{0}')} AS rim",
            f"acos({math.cos(_APOTHEM)}D * cos(arc)) AS ray",
        )
        .selectExpr("*", f"2 * asin(outwards / {subdivisions} * sin(ray / 2)) AS part")
        .selectExpr(
            "cell",
            "is_centre",
            f"if(outwards = {subdivisions}, rim, {_vector_sql(slerp)}) AS at",
        )
    )


def neighbours(rings: DataFrame) -> DataFrame:
    """Return ``cell_id, neighbour`` pairs for rings that share at least two distinct corners.

    Each pair appears in both directions. Candidates are limited to the few cells sharing a corner.
    """
    cells_by_corner = (
        rings.selectExpr("cell_id", "inline(ring)")
        .groupBy(expr("if(x = -180, 180, x)"), "y")
        .agg(collect_set("cell_id").alias("cells"))
    )
    return (
        cells_by_corner.selectExpr("cells", "explode(cells) AS cell_id")
        .selectExpr("cell_id", "explode(array_remove(cells, cell_id)) AS neighbour")
        .groupBy("cell_id", "neighbour")
        .count()
        .where("count >= 2")
        .drop("count")
    )
