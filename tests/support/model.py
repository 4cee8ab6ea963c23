"""In-memory reference model of a database, with brute-force helpers shared across tests."""

import json
import re
from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.support import geometry, shapefile_bytes
from tests.support.compare import grouped

NAME_COLUMNS = (
    "genc_name",
    "iso_name_en",
    "cldr_short_en",
    "cldr_variant_en",
    "country_name_en",
)


def covering(layer, points):
    """Map each (lat, lon) point to the sorted keys of the (key, shape) pairs that cover it."""
    points = list(set(points) - {None})
    lats, lons = np.array(points, float).reshape(-1, 2).T
    keys_by_point = defaultdict(list)
    for key, shape in sorted(layer, key=lambda entry: entry[0]):
        for index in np.flatnonzero(geometry.covers(shape, lons, lats)):
            keys_by_point[points[index]].append(key)
    return keys_by_point


def split_at_antimeridian(ring):
    return [[part] for part in geometry.cut(ring).values()]


def in_force(area, as_of_date):
    is_listed = area.listed_on is None or area.listed_on <= as_of_date
    return is_listed and (area.delisted_on is None or area.delisted_on > as_of_date)


def _get_nested_value(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def _parse_number(value):
    is_decimal = re.fullmatch(
        r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", str(value)
    )
    return float(value) if is_decimal else None


class Model:
    """Reference model that loads table rows as namespaces.

    Rows with coordinate columns also have ``point``: (lat, lon) if valid, otherwise None.
    """

    def __init__(self, database):
        self.database = database
        self.table, self.cells, self.cells_at = map(
            cache, (self._read, self._cells, self._cells_at)
        )

    def _read(self, table_name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(
                f"{self.database}/{table_name}.parquet"
            ).to_pylist()
        ]
        for row in rows:
            if hasattr(row, "decimallatitude"):
                lat_lon = row.decimallatitude, row.decimallongitude
                row.point = lat_lon if geometry.is_valid_coordinate(*lat_lon) else None
            if hasattr(row, "countrycode"):
                row.stated = (row.countrycode or "").strip(" ").upper() or None
            if hasattr(row, "wkt"):
                row.shape = (
                    None if geometry.status(row.wkt) else geometry.parse_wkt(row.wkt)
                )
        return rows

    @property
    def records(self):
        return self.table("occurrences")

    @cached_property
    def located(self):
        return [record for record in self.records if record.point]

    @cached_property
    def records_at(self):
        return dict(grouped(self.located, lambda record: record.point))

    @property
    def points(self):
        return list(self.records_at)

    def records_by(self, keys_by_point):
        """Group records by the key of each shape that covers them, given a ``covering`` result."""
        records_by_key = defaultdict(list)
        for record in self.located:
            for key in keys_by_point[record.point]:
                records_by_key[key].append(record)
        return records_by_key

    @cached_property
    def messages(self):
        return list(
            {row.update_id: row for row in self.table("occurrence_updates")}.values()
        )

    @cached_property
    def located_messages(self):
        return [
            message
            for message in self.messages
            if message.point and not message.is_deleted
        ]

    @cached_property
    def merged(self):
        latest_by_id = {record.occurrence_id: record for record in self.records}
        for message in sorted(self.messages, key=lambda message: message.update_id):
            existing = latest_by_id.get(message.occurrence_id)
            if existing is None or message.lastinterpreted >= existing.lastinterpreted:
                latest_by_id[message.occurrence_id] = message
        return [
            record
            for record in latest_by_id.values()
            if not getattr(record, "is_deleted", False)
        ]

    def covering(self, layer):
        """Apply ``covering`` to the coordinates of all records and update messages."""
        return covering(
            layer, self.points + [message.point for message in self.messages]
        )

    def admin(self, level):
        return {
            area.admin_id: area
            for area in self.table("admin_areas")
            if area.admin_level == level
        }

    @cached_property
    def countries(self):
        return self.admin("country")

    @cached_property
    def countries_at(self):
        return self.covering((key, area.shape) for key, area in self.countries.items())

    def codes_at(self, point, column):
        """Return the sorted, distinct 'iso2' or 'iso3' codes of the countries covering a point."""
        return sorted(
            {getattr(self.countries[key], column) for key in self.countries_at[point]}
        )

    @cached_property
    def counties_at(self):
        return self.covering(
            (key, area.shape) for key, area in self.admin("county").items()
        )

    @cached_property
    def areas(self):
        return {
            area.area_id: area for area in self.table("protected_areas") if area.shape
        }

    @cached_property
    def sound_areas(self):
        return {
            key: a
            for key, a in self.areas.items()
            if not geometry.self_intersects(a.shape)
        }

    @cached_property
    def areas_at(self):
        return self.covering((key, area.shape) for key, area in self.areas.items())

    @cached_property
    def area_pairs(self):
        shapes = {key: area.shape for key, area in self.areas.items()}
        pairs = geometry.intersecting_bbox_pairs(shapes, shapes)
        return [
            (a, b)
            for a, b in pairs
            if a < b and geometry.intersects(shapes[a], shapes[b])
        ]

    @cached_property
    def grid_rings(self):
        boundary_vertices = sorted(
            (v for v in self.table("hex_vertices") if not v.centroid),
            key=lambda v: v.ord,
        )
        cells = grouped(boundary_vertices, lambda vertex: (vertex.res, vertex.cell_id))
        return {
            key: [(v.lon, v.lat) for v in vertices] for key, vertices in cells.items()
        }

    def _cells(self, resolution):
        rings = {
            cell: ring
            for (res, cell), ring in self.grid_rings.items()
            if res == resolution
        }
        return {
            cell: split_at_antimeridian(ring)
            for cell, ring in rings.items()
            if geometry.cut(ring)
        }

    def _cells_at(self, resolution):
        return self.covering(self.cells(resolution).items())

    @cached_property
    def land_cells(self):
        """Map each resolution 5 land cell to the iso3 codes of the countries it intersects."""
        cells = self.cells(5)
        codes_by_cell = defaultdict(set)
        shapes = {key: country.shape for key, country in self.countries.items()}
        for cell, key in geometry.intersecting_bbox_pairs(cells, shapes):
            if geometry.intersects(cells[cell], shapes[key]):
                codes_by_cell[cell].add(self.countries[key].iso3)
        return codes_by_cell

    def neighbours(self, resolution):
        by_cell = {
            cell: {
                (180 if x == -180 else x, y)
                for x, y in self.grid_rings[resolution, cell]
            }
            for cell in self.cells(resolution)
        }
        by_vertex = grouped(
            ((v, cell) for cell in by_cell for v in by_cell[cell]), lambda e: e[0]
        )
        return {
            cell: {
                other
                for v in vertices
                for _, other in by_vertex[v]
                if other != cell and len(vertices & by_cell[other]) > 1
            }
            for cell, vertices in by_cell.items()
        }

    @cached_property
    def features(self):
        """Parse gazetteer responses to (response_id, feature_no, status, name, radius, lon, lat)."""
        rows = []
        for response in self.table("gazetteer_responses"):
            try:
                body = json.loads(response.body)
            except (TypeError, ValueError):
                body = None
            features = _get_nested_value(body, "resultSet", "features")
            if not features or not isinstance(features, list):
                status = "empty" if isinstance(body, dict) else "unreadable"
                rows.append((response.response_id, 0, status, None, None, None, None))
                continue
            for feature_no, feature in enumerate(features, start=1):
                radius = _get_nested_value(
                    feature, "properties", "uncertaintyRadiusMeters"
                )
                coords = [
                    _parse_number(
                        _get_nested_value(feature, "geometry", "coordinates", axis)
                    )
                    for axis in (0, 1)
                ]
                properties = (
                    _get_nested_value(feature, "properties", "parsePattern"),
                    None if radius is None else str(radius),
                )
                rows.append(
                    (response.response_id, feature_no, "found", *properties, *coords)
                )
        return rows

    @cached_property
    def name_variants(self):
        names = {
            (c.iso2c, c.iso3c, getattr(c, n))
            for c in self.table("codelist")
            for n in NAME_COLUMNS
        }
        return {name for name in names if None not in name and "&" not in name[2]}

    @cached_property
    def gazetteer_centroids(self):
        places = {
            (name, lon, lat)
            for *_, name, radius, lon, lat in self.features
            if radius == "301"
        }
        return [
            (*place, iso2, iso3, "gazetteer")
            for place in places
            for iso2, iso3, variant in self.name_variants
            if variant == place[0] and None not in place
        ]

    @cached_property
    def land_areas(self):
        return {
            (row.iso2c, row.obs_year): (
                row.obs_value if row.obs_value == row.obs_value else None
            )
            for row in self.table("land_area")
            if row.indicator_code == "AG.LND.TOTL.K2" and row.obs_year in (2018, 2019)
        }

    @cached_property
    def centroids(self):
        """Return country centroids as (iso2, iso3, lon, lat, source, country_name, area_km2)."""
        candidates = [
            (iso2, iso3, lon, lat, s)
            for _, lon, lat, iso2, iso3, s in self.gazetteer_centroids
        ]
        candidates += [
            (row.iso2, row.iso3, row.centroid_lon, row.centroid_lat, "countryref")
            for row in self.table("countryref")
            if row.place_type == "country"
        ]
        country_names = {
            (row.iso2, row.iso3): row.title for row in self.table("country_list")
        }
        rows = []
        for row in candidates:
            if country_names.get(row[:2]) is not None and all(
                v is not None and v == v for v in row
            ):
                areas = [self.land_areas.get((row[0], year)) for year in (2019, 2018)]
                rows.append((*row, country_names[row[:2]], areas[areas[0] is None]))
        return rows

    @cached_property
    def centroid_buffers(self):
        """Map each buffer ID to ((iso2, iso3, source), ring)."""
        sites = sorted(
            (iso2, iso3, source, lon, lat)
            for iso2, iso3, lon, lat, source, _, area in self.centroids
            if (area or 0) >= 10000 and abs(lat) < 89 and abs(lon) <= 180
        )
        rings = geometry.buffer_rings(
            [(lat, lon, 2000) for *_, lon, lat in sites], steps=8
        )
        return {
            n: (site[:3], ring)
            for n, (site, ring) in enumerate(zip(sites, rings), start=1)
        }

    @cached_property
    def institutions(self):
        georeferenced = (row for row in self.table("institutions") if row.point)
        return sorted(georeferenced, key=lambda row: row.institution_id)

    @cached_property
    def institution_buffers(self):
        """Map each buffer ID to (institution, ring)."""
        sites = [row for row in self.institutions if abs(row.decimallatitude) < 89]
        rings = geometry.buffer_rings([(*site.point, 2000) for site in sites], steps=8)
        return dict(enumerate(zip(sites, rings), start=1))

    @cached_property
    def centroids_at(self):
        return self.covering(
            (n, split_at_antimeridian(ring))
            for n, (_, ring) in self.centroid_buffers.items()
        )

    @cached_property
    def institutions_at(self):
        return self.covering(
            (n, split_at_antimeridian(ring))
            for n, (_, ring) in self.institution_buffers.items()
        )

    @cached_property
    def shapefile_records(self):
        """Return the records of valid shapefiles, excluding records flagged as deleted."""
        valid_files = (
            file
            for file in self.table("shapefiles")
            if shapefile_bytes.status(file) == "sound"
        )
        return [
            r
            for file in valid_files
            for r in shapefile_bytes.unpack_shapefile(file)
            if not r.deleted
        ]

    @cached_property
    def shapefile_shapes(self):
        """Return records with rings, adding a ``shape`` that lists holes after their outer ring."""
        records = [record for record in self.shapefile_records if record.rings]
        for record in records:
            record.shape = [
                [ring] for ring in record.rings if geometry.shoelace(ring) <= 0
            ]
            for hole in (ring for ring in record.rings if geometry.shoelace(ring) > 0):
                enclosing = [
                    p
                    for p in record.shape
                    if geometry.covers([p[:1]], *zip(*hole)).all()
                ]
                max(
                    enclosing, key=lambda polygon: geometry.shoelace(polygon[0])
                ).append(hole)
        return records

    @cached_property
    def shapefile_shapes_at(self):
        return self.covering(
            enumerate(record.shape for record in self.shapefile_shapes)
        )
