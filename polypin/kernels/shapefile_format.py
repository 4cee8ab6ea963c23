"""The byte layout of polygon shapefiles (.shp and .shx) and their dBASE III tables (.dbf)."""

import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from polypin.functions.names import to_unique_snake_case
from polypin.kernels.arrays import Shape
from polypin.kernels.rings import group_rings, orient_polygon, signed_area

FILE_CODE, VERSION, POLYGON_TYPE = 9994, 1000, 5
HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8
DBF_BLOCK_BYTES = 32
MAX_TEXT_BYTES = 254

_POLYGON_HEAD = "<i4d2i"
_DBF_HEAD = "<4BIHH20x"
_DBF_FIELD = "<11sc4xBB14x"
_POLYGON_HEADER_BYTES = struct.calcsize(_POLYGON_HEAD)
_END_OF_FIELDS = b"\r"
_END_OF_FILE = b"\x1a"
_DELETED = b"*"

ReadRange = Callable[[str, int, int], bytes]


class Field(NamedTuple):
    """A column descriptor in a dBASE table."""

    name: str
    type: str
    width: int
    decimals: int


def read_records(
    read_range: ReadRange, first: int, stop: int
) -> Iterator[tuple[int, bool, Shape, list[tuple]]]:
    """Yield (record number, deletion flag, shape, fields) for each index in ``[first, stop)``.

    ``read_range(extension, offset, length)`` fetches only the byte ranges these records need.
    Each field is a tuple of (snake_case name, original name, type code, decimals, text value).
    """
    index = read_range(
        "shx",
        HEADER_BYTES + first * INDEX_ENTRY_BYTES,
        (stop - first) * INDEX_ENTRY_BYTES,
    )
    offsets, lengths = 2 * np.frombuffer(index, ">u4").astype(np.int64).reshape(-1, 2).T
    starts = offsets + INDEX_ENTRY_BYTES
    base = int(starts.min())
    contents = read_range("shp", base, int((starts + lengths).max()) - base)

    *_, header_bytes, row_bytes = struct.unpack(
        _DBF_HEAD, read_range("dbf", 0, DBF_BLOCK_BYTES)
    )
    fields = _read_fields(read_range("dbf", 0, header_bytes))
    names = to_unique_snake_case(field.name for field in fields)
    spans = list(pairwise(np.cumsum([1, *(field.width for field in fields)]).tolist()))
    rows = read_range(
        "dbf", header_bytes + first * row_bytes, (stop - first) * row_bytes
    )

    for i, (start, length) in enumerate(
        zip((starts - base).tolist(), lengths.tolist())
    ):
        row = rows[i * row_bytes : (i + 1) * row_bytes]
        values = [
            (name, field.name, field.type, field.decimals, _text(row[low:high]) or None)
            for name, field, (low, high) in zip(names, fields, spans)
        ]
        shape = _read_shape(contents[start : start + length])
        yield first + i + 1, row[:1] == _DELETED, shape, values


def _text(raw: bytes) -> str:
    return raw.rstrip(b"\0").strip(b" ").decode("utf-8", "replace")


def _read_fields(header: bytes) -> list[Field]:
    fields = []
    for start in range(
        DBF_BLOCK_BYTES, len(header) - DBF_BLOCK_BYTES + 1, DBF_BLOCK_BYTES
    ):
        if header[start : start + 1] == _END_OF_FIELDS:
            break
        name, field_type, width, decimals = struct.unpack_from(
            _DBF_FIELD, header, start
        )
        name = name.split(b"\0")[0].decode("utf-8", "replace")
        fields.append(Field(name, field_type.decode("latin-1"), width, decimals))
    return fields


def _read_shape(content: bytes) -> Shape:
    """Parse a record's polygons, returning an empty list for a null or malformed shape."""
    if len(content) < _POLYGON_HEADER_BYTES:
        return []
    shape_type, *_, n_parts, n_points = struct.unpack_from(_POLYGON_HEAD, content)
    points_offset = _POLYGON_HEADER_BYTES + 4 * n_parts
    if (
        shape_type != POLYGON_TYPE
        or min(n_parts, n_points) < 1
        or points_offset + 16 * n_points > len(content)
    ):
        return []
    starts = struct.unpack_from(f"<{n_parts}i", content, _POLYGON_HEADER_BYTES)
    coords = np.frombuffer(content, "<f8", 2 * n_points, points_offset).reshape(-1, 2)
    rings = [
        coords[a:b] for a, b in pairwise([*starts, n_points]) if 0 <= a < b <= n_points
    ]
    if len(rings) == 1:
        return [rings]
    return group_rings(rings, [signed_area(ring) > 0 for ring in rings])


def write_geometry(shapes: Sequence[Shape]) -> tuple[bytes, bytes]:
    """Serialize one or more shapes to .shp and .shx bytes.

    Outer rings are written clockwise and holes anticlockwise.
    """
    records = []
    index = []
    bboxes = []
    offset_words = HEADER_BYTES // 2
    for record_number, shape in enumerate(shapes, start=1):
        rings = [
            ring
            for polygon in shape
            for ring in orient_polygon(polygon, outer_anticlockwise=False)
        ]
        coords = np.concatenate(rings).astype("<f8")
        bboxes.append([*coords.min(axis=0), *coords.max(axis=0)])
        starts = np.cumsum([0, *map(len, rings[:-1])]).astype("<i4")
        header = struct.pack(
            _POLYGON_HEAD, POLYGON_TYPE, *bboxes[-1], len(rings), len(coords)
        )
        content = header + starts.tobytes() + coords.tobytes()
        index.append(struct.pack(">2i", offset_words, len(content) // 2))
        records.append(struct.pack(">2i", record_number, len(content) // 2) + content)
        offset_words += len(records[-1]) // 2
    file_bbox = [*np.min(bboxes, axis=0)[:2], *np.max(bboxes, axis=0)[2:]]

    def with_header(body: bytes) -> bytes:
        prefix = struct.pack(">i20xi", FILE_CODE, (HEADER_BYTES + len(body)) // 2)
        return (
            prefix + struct.pack("<2i4d32x", VERSION, POLYGON_TYPE, *file_bbox) + body
        )

    return with_header(b"".join(records)), with_header(b"".join(index))


def write_table(
    fields: Sequence[Field], columns: Sequence[Sequence[str | None]]
) -> bytes:
    """Serialize text columns to .dbf bytes, widening fields to fit values of up to 254 bytes."""
    descriptors, padded = [], []
    for field, column in zip(fields, columns):
        values = [_encode_truncated(value or "") for value in column]
        width = max(field.width, *map(len, values))
        padded.append(
            [v.rjust(width) if field.type == "N" else v.ljust(width) for v in values]
        )
        name = field.name.encode()
        field_type = field.type.encode()
        descriptors.append(
            struct.pack(_DBF_FIELD, name, field_type, width, field.decimals)
        )
    rows = [b" " + b"".join(cells) for cells in zip(*padded)]
    header_bytes = DBF_BLOCK_BYTES * (len(fields) + 1) + 1
    # Use a fixed last-modified date so that task retries produce byte-identical output.
    header = struct.pack(_DBF_HEAD, 3, 100, 1, 1, len(rows), header_bytes, len(rows[0]))
    return b"".join([header, *descriptors, _END_OF_FIELDS, *rows, _END_OF_FILE])


def _encode_truncated(text: str) -> bytes:
    return text.encode()[:MAX_TEXT_BYTES].decode("utf-8", "ignore").encode()
