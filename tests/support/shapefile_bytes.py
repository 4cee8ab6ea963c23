"""Minimal shapefile serialization and parsing, independent of the library's implementation."""

import struct
from itertools import accumulate, pairwise
from types import SimpleNamespace

WGS84 = 'GEOGCS["g",DATUM["WGS_1984",SPHEROID["s",6378137,298.257223563]],PRIMEM["p",0],{}]'.format(
    'UNIT["degree",0.0174532925199433]'
)


def pack_shapefile(fields, records, shape_type=5):
    """Serialize records to the shp, shx and dbf bytes of a shapefile.

    Fields are (name, type, width, decimals) and records are (rings, values, is_deleted).
    """
    shp, shx, dbf_rows = b"", b"", b""
    for record_no, (rings, values, is_deleted) in enumerate(records, start=1):
        content = struct.pack("<i", shape_type if rings else 0)
        if rings:
            xs, ys = zip(*(position for ring in rings for position in ring))
            content += struct.pack(
                "<4d2i", min(xs), min(ys), max(xs), max(ys), len(rings), len(xs)
            )
            content += struct.pack(
                f"<{len(rings)}i", *accumulate(map(len, rings[:-1]), initial=0)
            )
            content += b"".join(struct.pack("<2d", x, y) for x, y in zip(xs, ys))
        shx += struct.pack(">2i", (100 + len(shp)) // 2, len(content) // 2)
        shp += struct.pack(">2i", record_no, len(content) // 2) + content
        dbf_rows += b"*" if is_deleted else b" "
        dbf_rows += b"".join(
            str(v).encode().ljust(field[2]) for v, field in zip(values, fields)
        )
    shp, shx = (
        struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
        for body in (shp, shx)
    )
    sizes = len(records), 33 + 32 * len(fields), 1 + sum(field[2] for field in fields)
    dbf = struct.pack("<4BIHH20x", 3, 124, 1, 1, *sizes)
    for name, dtype, width, decimals in fields:
        dbf += struct.pack(
            "<11sc4xBB14x", name.encode(), dtype.encode(), width, decimals
        )
    return {"shp": shp, "shx": shx, "dbf": dbf + b"\r" + dbf_rows + b"\x1a"}


def status(file):
    """Return the validation status of a shapefile object with shp, shx, dbf and prj attributes."""
    if None in (file.shp, file.shx, file.dbf, file.prj):
        return "incomplete"
    if not file.prj.startswith("GEOGCS") or "WGS_1984" not in file.prj:
        return "wrong_crs"
    if len(file.shp) < 100 or len(file.shx) < 100 or len(file.dbf) < 32:
        return "damaged"
    num_records, header_size, row_size = struct.unpack_from("<IHH", file.dbf, 4)
    if any(
        2 * struct.unpack_from(">i", part, 24)[0] != len(part)
        for part in (file.shp, file.shx)
    ):
        return "damaged"
    if (
        len(file.dbf) < header_size + num_records * row_size
        or len(file.shx) != 100 + 8 * num_records
    ):
        return "damaged"
    return "sound" if struct.unpack_from("<i", file.shp, 32)[0] == 5 else "not_polygons"


def unpack_shapefile(file):
    """Yield the records of a readable shapefile.

    Each has ``file``, ``number``, ``deleted``, ``rings`` and ``fields`` as (name, type, value).
    """
    num_records, header_size, row_size = struct.unpack_from("<IHH", file.dbf, 4)
    fields = [
        struct.unpack_from("<11sc4xB", file.dbf, offset)
        for offset in range(32, header_size - 1, 32)
    ]
    start = 100
    for index in range(num_records):
        content = file.shp[
            start + 8 : start + 8 + 2 * struct.unpack_from(">i", file.shp, start + 4)[0]
        ]
        start += 8 + len(content)
        rings = []
        if struct.unpack_from("<i", content)[0]:
            num_parts, num_points = struct.unpack_from("<2i", content, 36)
            points = list(struct.iter_unpack("<2d", content[44 + 4 * num_parts :]))
            rings = [
                points[a:b]
                for a, b in pairwise(
                    [*struct.unpack_from(f"<{num_parts}i", content, 44), num_points]
                )
            ]
        row = file.dbf[header_size + index * row_size :]
        values = []
        for (name, dtype, width), offset in zip(
            fields, accumulate((f[2] for f in fields), initial=1)
        ):
            text = row[offset : offset + width].decode().strip(" ")
            values.append((name.rstrip(b"\0").decode(), dtype.decode(), text or None))
        yield SimpleNamespace(
            file=file,
            number=index + 1,
            deleted=row[:1] == b"*",
            rings=rings,
            fields=values,
        )
