"""Test gridded dataset detection against brute-force nearest-neighbour distances."""

import math
from collections import Counter

from polypin.plans import rasters
from tests.support.compare import assert_result, grouped

ALSO_ON = ["sf0.001", "handmade-as-if-huge"]


def test_detect_gridded_datasets(run, model):
    expected = []
    datasets = grouped(
        model.records + model.table("atlas_records"), lambda row: row.datasetkey
    )
    for key, records in datasets.items():
        points = {record.point for record in records} - {None}
        distances = [
            min((math.dist(p, q) for q in points if q != p), default=0) for p in points
        ]
        counts = Counter(
            spacing for d in distances if (spacing := round(d + 1e-9, 3)) >= 0.02
        )
        spacing = min(counts, key=lambda d: (-counts[d], d), default=None)
        regular_count = counts[spacing]
        is_gridded = regular_count >= 20 and 10 * regular_count >= 3 * len(points)
        share = regular_count / len(points) if points else None
        expected.append((key, len(points), spacing, regular_count, share, is_gridded))
    assert any(row[-1] for row in expected)
    assert_result(
        run(rasters.detect_gridded_datasets),
        """datasetkey string, points bigint, spacing_deg double, regular_points bigint,
           share double, gridded boolean""",
        expected,
    )
