"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from collections import defaultdict
from pathlib import Path

from pyspark.sql.types import StructType

from tests.support.geometry import parse_wkt

EXTENT_COLUMNS = "min_lon double, max_lon double, min_lat double, max_lat double"


def rows(df):
    """Collect the rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_columns(df, schema_ddl):
    assert df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()


def assert_result(df, schema_ddl, expected, tolerance=0.0, relative=0.0):
    """Assert that the schema and rows match, parsing ``wkt`` and ``polygon_wkt`` as shapes."""
    assert_columns(df, schema_ddl)
    wkt_mask = [name in ("wkt", "polygon_wkt") for name in df.columns]
    actual = [
        [parse_wkt(v) if is_wkt else v for v, is_wkt in zip(row, wkt_mask)]
        for row in rows(df)
    ]
    assert_same(actual, expected, tolerance, relative)


def assert_same(actual, expected, tolerance=0.0, relative=0.0):
    """Assert that two collections contain the same rows, comparing floats within a tolerance."""

    def sort_key(row):
        ranked = [(2, 0) if v is None else (1, 0) if v != v else (0, v) for v in row]
        if tolerance or relative:
            return [
                (rank, round(v, 7) if isinstance(v, float) else v) for rank, v in ranked
            ]
        return ranked

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=relative, abs_tol=tolerance
            )
        return left == right

    actual, expected = (
        sorted(map(tuple, records), key=sort_key) for records in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def grouped(items, key):
    """Group items by key into a defaultdict that returns an empty list for missing keys."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def distinct(records, attribute):
    """Count the distinct non-null values of an attribute."""
    return len({getattr(record, attribute) for record in records} - {None})


def date_range(records):
    dates = [record.eventdate for record in records if record.eventdate is not None]
    return min(dates, default=None), max(dates, default=None)


def read_tsv_rows(folder):
    """Read the part files in a Spark output folder and split each line on tabs."""
    part_files = Path(folder).glob("part-*")
    return [
        line.split("\t")
        for file in part_files
        for line in file.read_text().split("\n")[:-1]
    ]
