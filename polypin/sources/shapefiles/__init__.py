"""Read shapefiles from folders or a table of file contents, and write them to folders."""

from polypin.sources.shapefiles.prj import coordinate_system
from polypin.sources.shapefiles.reader import (
    BYTES_PER_SMALL_TASK,
    ShapefileFolder,
    ShapefileTable,
    as_layer,
    field_value,
    open_folder,
    polygons,
)
from polypin.sources.shapefiles.writer import unpack_deliveries, write_shapefiles

__all__ = [
    "BYTES_PER_SMALL_TASK",
    "ShapefileFolder",
    "ShapefileTable",
    "as_layer",
    "coordinate_system",
    "field_value",
    "open_folder",
    "polygons",
    "unpack_deliveries",
    "write_shapefiles",
]
