"""A 3D grid index over the unit sphere that turns distance searches into equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from polypin.functions.sphere import AXES

# A key has 21 bits per axis, which allows cubes down to about 12 m on the Earth.
MIN_SIDE = 2.0**-19

# Added to the search radius so that rounding errors never exclude a neighbour.
EPSILON = 1e-12


def _pack_key(x: str, y: str, z: str) -> Column:
    return expr(f"shiftleft({x}, 42) + shiftleft({y}, 21) + {z}")


def cube_key(vector_col: str, side: float) -> Column:
    """Return the key of the cube of size ``side`` that contains a ``struct<x, y, z>`` vector."""
    if side < MIN_SIDE:
        raise ValueError(
            f"Cubes can't be smaller than {MIN_SIDE} of the Earth's radius."
        )
    return _pack_key(*(f"floor({vector_col}.{axis} / {side}D)" for axis in AXES))


def explode_bbox_cubes(
    df: DataFrame,
    lower_bounds: Sequence[str],
    upper_bounds: Sequence[str],
    side: float,
    key_col: str,
) -> DataFrame:
    """Explode each row into one row per cube that its bounding box intersects.

    The bounds are SQL expressions, one per axis. The cube key is added as ``key_col``.
    """
    exploded = df
    for axis, low, high in zip(AXES, lower_bounds, upper_bounds):
        indexes = f"sequence(floor(({low}) / {side}D), floor(({high}) / {side}D))"
        exploded = exploded.selectExpr("*", f"explode({indexes}) AS _cube_{axis}")
    return exploded.select(
        *df.columns, _pack_key(*(f"_cube_{axis}" for axis in AXES)).alias(key_col)
    )


def bounding_box(vector_col: str) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""

    def corner(agg_name: str) -> Column:
        return expr(
            f"struct({', '.join(f'{agg_name}({vector_col}.{axis}) AS {axis}' for axis in AXES)})"
        )

    return [corner("min").alias("low"), corner("max").alias("high")]


def sum_over_axes(template: str) -> str:
    """Return SQL that sums ``template`` over the three axes, substituting each for ``{0}``."""
    return f"({' + '.join(template.format(axis) for axis in AXES)})"


def squared_distance_sql(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two vectors."""
    return sum_over_axes(f"pow({left}.{{0}} - {right}.{{0}}, 2)")
