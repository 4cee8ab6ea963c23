"""Tests for the species richness and distribution jobs."""

from collections import Counter

import pytest

from polypin.plans import richness
from tests.support import geometry
from tests.support.compare import (
    assert_columns,
    assert_result,
    assert_same,
    distinct,
    grouped,
    rows,
)


def species_counts(records):
    return Counter(
        record.specieskey for record in records if record.specieskey is not None
    )


def test_land_grid_richness(run, model):
    records_by_cell = model.records_by(model.cells_at(5))
    expected = []
    for cell in model.land_cells:
        counts = species_counts(records_by_cell[cell])
        singletons = sum(count == 1 for count in counts.values())
        completeness = 1 - singletons / counts.total() if counts else None
        taxon_counts = len(counts), distinct(records_by_cell[cell], "genuskey")
        expected.append(
            (cell, len(records_by_cell[cell]), *taxon_counts, singletons, completeness)
        )
    assert_result(
        run(richness.land_grid_richness),
        """cell_id bigint, occurrences bigint, species bigint, genera bigint, singletons bigint,
           completeness double""",
        expected,
    )


def test_top_species_per_cell(run, model):
    expected = []
    for cell, records in model.records_by(model.cells_at(5)).items():
        counts = species_counts(
            record for record in records if not model.centroids_at[record.point]
        )
        for rank, species in enumerate(
            sorted(counts, key=lambda s: (-counts[s], s))[:5], start=1
        ):
            expected.append(
                (cell, rank, species, counts[species], counts[species] / counts.total())
            )
    assert_result(
        run(richness.top_species_per_cell),
        "cell_id bigint, rank int, specieskey bigint, records bigint, share double",
        expected,
    )


def test_hex_neighbourhood_richness(run, model):
    records_by_cell = model.records_by(model.cells_at(6))
    expected = []
    for cell, neighbours in model.neighbours(6).items():
        records = [
            record
            for member in (cell, *neighbours)
            for record in records_by_cell[member]
        ]
        pooled = distinct(records, "specieskey"), distinct(records, "occurrence_id")
        expected.append(
            (
                cell,
                len(neighbours),
                distinct(records_by_cell[cell], "specieskey"),
                *pooled,
            )
        )
    assert_result(
        run(richness.hex_neighbourhood_richness),
        """cell_id bigint, neighbours bigint, own_species bigint, pooled_species bigint,
           pooled_occurrences bigint""",
        expected,
    )


def test_species_range_patches(run, model):
    cells_at = model.cells_at(6)
    neighbours = model.neighbours(6)
    expected = []
    identified = (record for record in model.located if record.specieskey is not None)
    for species, records in grouped(
        identified, lambda record: record.specieskey
    ).items():
        cells = {cell for record in records for cell in cells_at[record.point]}
        patch_ids = geometry.components(
            cells, ((a, b) for a in cells for b in neighbours[a] & cells)
        )
        counts = Counter(
            p for r in records for p in {patch_ids[cell] for cell in cells_at[r.point]}
        )
        main_patch = min(
            counts, key=lambda patch: (-counts[patch], patch), default=None
        )
        expected += [
            (species, p, n, counts[p], p == main_patch)
            for p, n in Counter(patch_ids.values()).items()
        ]
    assert_result(
        run(richness.species_range_patches),
        "specieskey bigint, patch_id bigint, cells bigint, records bigint, is_main boolean",
        expected,
    )


def test_approx_cell_richness(spark, run, model, tmp_path):
    def compute_expected(predicate):
        records_by_cell = {
            k: list(filter(predicate, rs))
            for k, rs in model.records_by(model.cells_at(5)).items()
        }
        return [
            (k, len(rs), distinct(rs, "specieskey"), distinct(rs, "point"))
            for k, rs in records_by_cell.items()
            if rs
        ]

    def assert_close(result, expected):
        assert_columns(
            result, "cell_id bigint, occurrences bigint, species bigint, points bigint"
        )
        estimates = [
            (cell, n, float(species), float(points))
            for cell, n, species, points in rows(result)
        ]
        assert_same(estimates, expected, relative=0.04)

    assert_close(
        run(richness.approx_cell_richness, str(tmp_path)),
        compute_expected(lambda _: True),
    )
    sketches_df = spark.read.parquet(str(tmp_path)).where("datasetkey > 'c'")
    assert_close(
        richness.richness_from_sketches(sketches_df),
        compute_expected(lambda r: r.datasetkey > "c"),
    )


def test_high_cardinality_estimate_ignores_order_and_duplicates(spark):
    def estimate_counts(species_expr, num_records):
        sketch = f"hll_sketch_agg({species_expr}, {richness.SKETCH_BITS})"
        sketches_df = spark.range(num_records, numPartitions=1).selectExpr(
            "1 AS cell_id",
            "count(*) AS occurrences",
            f"{sketch} AS species",
            f"{sketch} AS points",
        )
        return rows(
            richness.richness_from_sketches(sketches_df).select("species", "points")
        )[0]

    assert estimate_counts("id", 20_000) == estimate_counts(
        "19999 - id % 20000", 30_000
    )
    assert estimate_counts("id", 20_000) == pytest.approx((20_000, 20_000), rel=0.03)
