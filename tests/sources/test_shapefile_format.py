"""Tests for decoding records from a shapefile with valid headers."""

import random

import pytest

from polypin.kernels.arrays import write_shapes
from polypin.kernels.shapefile_format import read_records
from tests.support.geometry import box
from tests.support.shapefile_bytes import pack_shapefile
from tests.support.world import PLOT_FIELDS

RINGS = [box(0, 0, 9, 9)[::-1], box(1, 1, 2, 2), box(20, 0, 21, 1)[::-1]]
SHAPEFILE = pack_shapefile(
    PLOT_FIELDS, [(RINGS, (n, "AA", "AAA", "Łąka"), n == 2) for n in range(4)]
)


def decode(shapefile, start=0, stop=4):
    def read(part, offset, length):
        return bytes(shapefile[part][offset : offset + length])

    return list(read_records(read, start, stop))


def test_slice_preserves_record_numbers_and_groups_holes():
    records = decode(SHAPEFILE, 1, 3)
    assert [(number, deleted) for number, deleted, *_ in records] == [
        (2, False),
        (3, True),
    ]
    assert [len(polygon) for polygon in records[0][2]] == [2, 1]


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    ("part", "header_bytes"), [("shp", 100), ("shx", 100), ("dbf", 12)]
)
def test_corrupt_records_do_not_raise(part, header_bytes):
    # Simulate corruption by overwriting random bytes that header validation does not cover.
    rng = random.Random(11)
    for _ in range(500):
        corrupted = bytearray(SHAPEFILE[part])
        for _ in range(rng.randint(1, 30)):
            corrupted[rng.randrange(header_bytes, len(corrupted))] = rng.choice(
                b"\0\1\5\x7f\xff"
            )
        records = decode({**SHAPEFILE, part: corrupted})
        assert len(write_shapes([shape for _, _, shape, _ in records])) == 4
